"""Tests that compare graph algorithms with Python reference implementations on small graphs."""

import random
from itertools import pairwise

import numpy as np
import pytest

from footfall.operators import graph, skew
from tests.comparing import collect_rows


@pytest.fixture
def stored_steps(monkeypatch):
    """Record the edge DataFrames an algorithm materializes, one per iteration."""
    edge_dfs = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda df: edge_dfs.append(df) or original_materialize(df)
    )
    return edge_dfs


def make_edges_df(spark, edges):
    return spark.createDataFrame(
        [(f"{src:04}", f"{dst:04}") for src, dst in edges],
        "source string, target string",
    )


def compute_bfs_depths(edges, start) -> dict[str, int]:
    depths, frontier, depth = {}, {start}, 0
    while frontier:
        depths |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            dst for src, dst in edges if src in frontier and dst not in depths
        }, depth + 1
    return {f"{node:04}": depth for node, depth in depths.items()}


def test_propagation_matches_matrix_power_with_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_ROWS", 4)
    rng = np.random.default_rng(1)
    weights = rng.random((12, 12)) * (rng.random((12, 12)) < 0.2)
    weights[0] = 0.1
    edges = [
        (int(src), int(dst), float(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    edges_df = spark.createDataFrame(edges, "source int, target int, weight double")
    initial_df = spark.createDataFrame([(0, 1.0)], "node int, value double")
    values = dict(collect_rows(graph.propagate(edges_df, initial_df, steps=13)))
    assert [values.get(node, 0) for node in range(12)] == pytest.approx(
        np.linalg.matrix_power(weights, 13)[0]
    )


def test_depths_converge_in_few_iterations_on_long_chain(spark, stored_steps):
    chain = list(pairwise(range(600)))
    shortcuts = [(100, 180), (300, 250), (599, 0), (7, 7)]
    unreachable = [(700, 701), (701, 702), (702, 700), (702, 400)]
    edges = chain + shortcuts + unreachable
    depths_df = graph.compute_depths(
        make_edges_df(spark, edges), spark.createDataFrame([("0000",)], "node string")
    )
    assert dict(collect_rows(depths_df)) == compute_bfs_depths(edges, 0)
    assert len(stored_steps) < 30


def test_connected_components_converge_in_few_iterations_on_chains_stars_and_random_edges(
    spark, stored_steps
):
    rng = random.Random(4)
    edges = [
        *pairwise(range(500)),
        *((600, leaf) for leaf in range(550, 700)),
        (800, 800),
    ]
    edges += [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(50)]
    undirected_edges = edges + [(dst, src) for src, dst in edges]
    members = {}
    for node, component in collect_rows(
        graph.connected_components(make_edges_df(spark, edges))
    ):
        members.setdefault(component, set()).add(node)
    assert all(
        nodes == set(compute_bfs_depths(undirected_edges, int(component)))
        for component, nodes in members.items()
    )
    assert sum(map(len, members.values())) == len(
        {src for src, dst in undirected_edges if src != dst}
    )
    assert len(stored_steps) < 25
