"""Detection of missing offsets in the partitions of a message log."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, shiftright, struct

from footfall.workspace import materialize

# Right shifts that map an offset to its block at each level. A block has at most 2 ** 16 entries from the level below.
_LEVEL_SHIFTS = (16, 32, 48)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per contiguous range of missing offsets between each ``partition_id``'s minimum and maximum.

    Each row has ``first_missing``, ``last_missing`` and ``missing_messages``, plus ``time_before`` and ``time_after``,
    the earliest ``broker_time`` of each adjacent offset. Gaps are found hierarchically, first within blocks of offsets
    and then between blocks, so no task processes a whole partition and the cost is independent of gap length.
    """
    endpoint = struct(
        col("message_offset").alias("offset"), F.min("broker_time").alias("time")
    )
    ranges = messages.groupBy("partition_id", "message_offset").agg(
        endpoint.alias("first"), endpoint.alias("last")
    )
    gaps = []
    for shift in _LEVEL_SHIFTS:
        ranges = ranges.withColumn("block", shiftright("first.offset", shift))
        gaps.append(_find_gaps_between_ranges(ranges, "partition_id", "block"))
        ranges = ranges.groupBy("partition_id", "block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        if shift == _LEVEL_SHIFTS[0]:
            ranges = materialize(ranges)
    return reduce(
        DataFrame.union, gaps, _find_gaps_between_ranges(ranges, "partition_id")
    )


def _find_gaps_between_ranges(ranges: DataFrame, *partition_cols: str) -> DataFrame:
    previous_end = lag("last").over(
        Window.partitionBy(*partition_cols).orderBy("first.offset")
    )
    return (
        ranges.withColumn("before", previous_end)
        .filter(col("before.offset") + 1 < col("first.offset"))
        .select(
            "partition_id",
            (col("before.offset") + 1).alias("first_missing"),
            (col("first.offset") - 1).alias("last_missing"),
            (col("first.offset") - col("before.offset") - 1).alias("missing_messages"),
            col("before.time").alias("time_before"),
            col("first.time").alias("time_after"),
        )
    )
