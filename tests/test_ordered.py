"""Partitioned rankings, running aggregates and quantiles match a sequential computation."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, shiftright

from footfall.operators import ordered
from tests.comparing import executed_plan, collect_rows


def test_running_aggregates_propagate_across_all_block_levels(spark):
    rng = random.Random(1)
    positions = sorted(rng.sample(range(-500, 500), 150))
    values = [rng.randrange(-50, 50) + position // 10 for position in positions]
    df = spark.createDataFrame(
        zip(positions, values, strict=True), "position long, value long"
    )
    block_fns = [
        lambda position: shiftright(position, 4),
        lambda block: shiftright(block, 3),
    ]
    for spark_agg, python_agg in ((F.sum, int.__add__), (F.max, max)):
        result = ordered.with_running_aggregate(
            df, spark_agg, "value", "before", "position", block_fns
        )
        assert [before for *_, before in collect_rows(result)] == [
            None,
            *accumulate(values[:-1], python_agg),
        ]


def test_rolling_sums_span_block_boundaries(spark):
    rng = random.Random(2)
    rows = sorted(
        (key, pos, rng.randrange(9))
        for key in "ab"
        for pos in rng.sample(range(-60, 60), 50)
    )
    df = spark.createDataFrame(rows, "key string, at long, value long")
    for lookback, block_size in ((3, 10), (10, 10), (25, 10)):
        expected = [
            sum(v for k, p, v in rows if k == key and pos - lookback <= p <= pos)
            for key, pos, _ in rows
        ]
        result = ordered.with_rolling_sum(
            df, ["key"], "at", "value", "sum", lookback, block_size
        )
        assert [total for *_, total in collect_rows(result)] == expected


def test_quantiles_are_exact_with_ties_negative_values_and_outliers(spark):
    rng = random.Random(3)
    groups = {
        "one": [5],
        "two": [-1, 0],
        "tied": [7] * 30 + [8],
        "wide": [rng.randrange(-300, 300) for _ in range(500)] + [-(2**57), 2**57],
    }
    value_counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    quantiles = {
        "least": Fraction(1, 1000),
        "median": Fraction(1, 2),
        "p90": Fraction(9, 10),
        "most": Fraction(1),
    }
    df = spark.createDataFrame(value_counts, "key string, value long, count long")
    assert collect_rows(
        ordered.exact_quantiles(df, "key", "value", "count", quantiles, (7, 3))
    ) == [
        (
            key,
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in sorted(groups.items())
    ]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    ranked = ordered.top_n_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )
    assert collect_rows(ranked) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in executed_plan(ranked)
