"""Ranking, running aggregates and quantiles over arbitrarily large groups.

A standard window function shuffles all rows of a group to one task. These functions return the same exact results
while splitting each group into blocks of bounded size.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from footfall.functions.numbers import ceil_div, floor_div


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the rank limit in each task before the shuffle, so no single task receives all of a large group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= n)


def with_running_aggregate(
    df: DataFrame,
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
    order: str,
    blocks: Sequence[Callable[[Column], Column]],
) -> DataFrame:
    """Add ``agg_func`` (sum, max or min) of ``value_col`` over all preceding rows; null for the first row.

    ``order`` must be unique and non-null. The first function in ``blocks`` maps it to a block ID, preserving order;
    the next maps those IDs to coarser blocks, and so on. Each block is scanned independently, seeded with one row
    holding the aggregate of all preceding blocks. Only the coarsest block totals pass through a single task.
    """
    preceding_window = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    if not blocks:
        return df.withColumn(output_col, agg_func(value_col).over(preceding_window))
    block_id = blocks[0](col(order))
    block_totals = df.groupBy(block_id.alias(order)).agg(
        agg_func(value_col).alias(value_col)
    )
    seed_rows = with_running_aggregate(
        block_totals, agg_func, value_col, output_col, order, blocks[1:]
    ).select(col(order).alias("_block"), col(output_col).alias(value_col))
    return (
        df.withColumn("_block", block_id)
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            output_col, agg_func(value_col).over(preceding_window.partitionBy("_block"))
        )
        .filter(col(order).isNotNull())
        .drop("_block")
    )


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    lookback: int,
    block_width: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns from ``build_columns`` that look back at most ``lookback`` on the integer ``position_col``.

    Each key is partitioned into blocks of positions, and rows near the end of a block are replicated into the next.
    """
    source_block = floor_div(col(position_col), block_width)
    last_block = floor_div(col(position_col) + lookback, block_width)
    return (
        df.withColumn("_block", explode(sequence(source_block, last_block)))
        .withColumns(
            dict(
                build_columns(Window.partitionBy(*keys, "_block").orderBy(position_col))
            )
        )
        .filter(col("_block") == source_block)
        .drop("_block")
    )


def with_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    lookback: int,
    block_width: int,
) -> DataFrame:
    """Add a per-key rolling sum of ``value_col`` over the current position and the ``lookback`` positions before it."""

    def build_rolling_sum(window: WindowSpec) -> dict[str, Column]:
        # Subtract two cumulative sums: Spark recomputes a sliding frame per row, but a growing frame is incremental.
        cumulative_sum = F.sum(value_col).over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        )
        expired_sum = F.sum(value_col).over(
            window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
        )
        return {output_col: cumulative_sum - coalesce(expired_sum, lit(0))}

    return with_lookback(
        df, keys, position_col, lookback, block_width, build_rolling_sum
    )


def exact_quantiles(
    value_counts: DataFrame,
    key: str,
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, Fraction],
    shifts: Sequence[int],
) -> DataFrame:
    """Compute exact nearest-rank quantiles per key: for quantile q, the k-th smallest of n values, k = ceil(q * n).

    ``value_counts`` has one row per key and integer ``value_col``, with its frequency in ``weight_col``. The search
    starts with a histogram that drops the lowest ``shifts[0]`` bits, then refines the bucket containing the target
    rank with each subsequent shift, and finally at full precision. This avoids a full sort of any key's values.
    """

    def build_histogram(shift: int) -> DataFrame:
        buckets = value_counts.select(
            key,
            shiftright(value_col, shift).alias("bucket"),
            col(weight_col).alias("size"),
        )
        return (
            buckets.groupBy(key, "bucket").agg(F.sum("size").alias("size"))
            if shift
            else buckets
        )

    def find_target_buckets(buckets: DataFrame) -> DataFrame:
        preceding_count = F.sum("size").over(
            Window.partitionBy(key, "quantile").orderBy("bucket")
        ) - col("size")
        return (
            buckets.withColumn("rank", col("rank") - preceding_count)
            .filter(col("rank").between(1, col("size")))
            .select(key, "quantile", "rank", col("bucket").alias("found"))
        )

    target_ranks = [
        struct(
            lit(name).alias("quantile"),
            ceil_div(col("n") * q.numerator, q.denominator).alias("rank"),
        )
        for name, q in quantiles.items()
    ]
    coarse_histogram = build_histogram(shifts[0]).withColumn(
        "n", F.sum("size").over(Window.partitionBy(key))
    )
    target_buckets = find_target_buckets(
        coarse_histogram.select("*", inline(array(*target_ranks)))
    )
    for coarse_shift, fine_shift in zip(shifts, [*shifts[1:], 0], strict=True):
        fine_histogram = build_histogram(fine_shift).withColumn(
            "found", shiftright("bucket", coarse_shift - fine_shift)
        )
        target_buckets = find_target_buckets(
            fine_histogram.join(target_buckets, [key, "found"])
        )
    return target_buckets.groupBy(key).agg(
        *(
            F.max(when(col("quantile") == name, col("found"))).alias(name)
            for name in quantiles
        )
    )
