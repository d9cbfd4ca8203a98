"""Iterative graph algorithms on edge DataFrames with ``source`` and ``target`` node columns.

Intermediate results are materialized to shared storage to truncate lineage and limit recomputation on executor loss.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from footfall.operators.skew import LookupTable, prepare_salted_join
from footfall.workspace import materialize

# Iterations in the same query plan reuse a single shuffle of the edges.
_STEPS_PER_PLAN = 11

# Beyond this depth the BFS is probably following long chains, so it switches to pointer jumping.
_MAX_BFS_LEVELS = 16
_MAX_PATH_LENGTH = 2**31 - 1


def propagate(edges: DataFrame, values: DataFrame, steps: int) -> DataFrame:
    """Iteratively set each ``node``'s ``value`` to the sum of source value times ``weight`` over its incoming edges.

    Nodes that receive no contributions are omitted and have an implicit value of 0.
    """
    join_edges = prepare_salted_join(materialize(edges), "source", spread_by="target")
    for step in range(1, steps + 1):
        values = (
            join_edges(values.withColumnRenamed("node", "source"))
            .groupBy(col("target").alias("node"))
            .agg(F.sum(col("value") * col("weight")).alias("value"))
        )
        if step % _STEPS_PER_PLAN == 0 and step < steps:
            values = materialize(values)
    return values


def compute_depths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the ``depth`` of each reachable ``node``: its shortest-path distance from any of ``start_nodes``.

    Runs a breadth-first search, pruning edges into visited nodes at each level. Most edges point to popular nodes,
    so deeper levels process only a small fraction of the graph.
    """
    edges = edges.select("source", "target")
    levels = []
    frontier = start_nodes.select("node")
    for depth in range(_MAX_BFS_LEVELS):
        level = LookupTable(frontier, "node")
        levels.append(level.table.withColumn("depth", lit(depth)))
        if level.is_empty():
            break
        edges = materialize(level.join(edges, "target", "anti"))
        frontier = (
            level.join(edges, "source", "semi")
            .select(col("target").alias("node"))
            .distinct()
        )
    else:
        levels[-1] = _compute_depths_by_pointer_jumping(edges, levels[-1])
    return reduce(DataFrame.union, levels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative of its ``component``, ignoring edge direction.

    Each iteration contracts the graph by merging every node into the minimum of itself and its neighbours. The
    ordering alternates between node name, which collapses star graphs, and a reseeded hash, which shrinks any graph
    by a constant factor on average. The number of iterations is therefore logarithmic, even for long chains.
    """
    mappings = []
    while True:
        edges = materialize(_to_undirected(edges))
        mapping = LookupTable(
            _find_min_neighbours(
                edges, shuffle_seed=len(mappings) if len(mappings) % 2 else None
            ),
            "node",
        )
        if mapping.is_empty():
            break
        mappings.append(mapping.table)
        for endpoint in ("source", "target"):
            edges = (
                mapping.join(edges, endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )

    components = mappings.pop() if mappings else mapping.table
    for previous_mapping in reversed(mappings):
        final_labels = LookupTable(
            components.withColumnRenamed("component", "final"), "node"
        )
        components = final_labels.join(previous_mapping, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return edges.filter(col("source") != col("target")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, shuffle_seed: int | None) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, ordered by name, or by hash if a seed is given."""
    endpoints = [
        struct(
            (
                lit(0)
                if shuffle_seed is None
                else xxhash64(lit(shuffle_seed), endpoint)
            ).alias("rank"),
            col(endpoint).alias("name"),
        )
        for endpoint in ("source", "target")
    ]
    return (
        edges.select(
            explode(array("source", "target")).alias("node"),
            least(*endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["name"].alias("component"))
    )


def _compute_depths_by_pointer_jumping(
    edges: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Compute the remaining depths by alternating pointer jumping and edge relaxation.

    Nodes in ``frontier`` must have a known depth and no incoming edges.
    """
    edges = edges.withColumn("length", lit(1).cast("long"))
    depths = LookupTable(frontier.withColumn("improved", lit(True)), "node")
    while not depths.table.filter("improved").isEmpty():
        edges = materialize(_shortcut_chains(edges))
        candidate_depths = depths.join(edges, "source").select(
            col("target").alias("node"), (col("depth") + col("length")).alias("offer")
        )
        min_depth = least(F.min("depth"), F.min("offer"))
        depths = LookupTable(
            depths.table.unionByName(candidate_depths, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                min_depth.alias("depth"),
                (~min_depth.eqNullSafe(F.min("depth"))).alias("improved"),
            ),
            "node",
        )
    return depths.table.select("node", col("depth").cast("int"))


def _shortcut_chains(edges: DataFrame) -> DataFrame:
    """Move the outgoing edges of each node with in-degree 1 to its predecessor, halving the hops in every chain."""
    sole_predecessors = (
        edges.groupBy("target")
        .agg(
            count("*").alias("ways"),
            F.min("source").alias("earlier"),
            F.min("length").alias("approach"),
        )
        .filter(col("ways") == 1)
    )
    return (
        LookupTable(sole_predecessors, "target")
        .join(edges, "source", "left")
        .groupBy(coalesce("earlier", "source").alias("source"), "target")
        .agg(F.min(col("length") + coalesce("approach", lit(0))).alias("length"))
        .filter((col("source") != col("target")) & (col("length") <= _MAX_PATH_LENGTH))
    )
