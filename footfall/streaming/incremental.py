"""Building blocks for incrementally maintained views that stay exact when messages arrive out of order.

A view stores its input in an :class:`EventHistory`. After each batch it computes the changes to its result in one pass
over the history that the batch can affect, and appends them to a :class:`ChangelogTable`. Late messages therefore
correct earlier output, and all work runs as ordinary distributed queries rather than as one task per visitor.
Both tables compact accumulated batches, so the number of files a batch reads doesn't grow with the age of the job.
"""

import json
from collections.abc import Collection, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.types import StructType

from footfall.files import Location
from footfall.functions.time import to_micros
from footfall.sources.table import (
    CombineFn,
    Table,
    partition_by_month,
    partition_by_period,
)
from footfall.streaming.jobs import StreamJob
from footfall.streaming.sinks import TableSink

# Sentinel batch id for compacted rows, all of which precede any batch that can still run.
_COMPACTED_BATCH_ID = -1


class TimeRange(NamedTuple):
    """An inclusive time range in microseconds since the Unix epoch."""

    first: int
    last: int


class EventHistory:
    """Event rows stored in a job's checkpoint, with one partition per ``period`` of ``event_time``.

    The period must be at least as long as the time span over which one row can affect the result. ``fold`` compacts
    rows into a minimal equivalent set, and files are sorted by ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: StreamJob,
        columns: str,
        period: timedelta,
        fold: CombineFn = lambda df: df.distinct(),
        order: Sequence[str] = ("event_time",),
    ):
        def compact_batches(df: DataFrame) -> DataFrame:
            return fold(df.drop("batch_id")).withColumn(
                "batch_id", lit(_COMPACTED_BATCH_ID).cast("long")
            )

        columns = f"event_time timestamp, {columns}, batch_id bigint"
        partitioning = partition_by_period("period", "event_time", period)
        self._table = Table(
            spark, f"{job.checkpoint}/history", columns, partitioning, order
        )
        self._store = TableSink(self._table, fold=compact_batches)
        self._period = to_micros(period)

    def add(self, df: DataFrame, batch_id: int) -> set[int]:
        """Append a batch's rows and return the affected periods. The caller should cache ``df``."""
        affected_periods = self.periods_of(df)
        if affected_periods:
            self._store(
                df.withColumn("batch_id", lit(batch_id).cast("long")),
                batch_id,
                affected_periods,
            )
        return affected_periods

    def periods_of(self, df: DataFrame) -> set[int]:
        return self._table.partitions_of(df)

    def read(self, periods: Collection[int]) -> DataFrame:
        return self._table.read(periods)

    def near(
        self, affected_periods: Collection[int], *time_ranges: TimeRange
    ) -> DataFrame:
        """Read the rows in the given periods and time ranges, plus those in adjacent periods."""
        periods = {
            period + offset for period in affected_periods for offset in (-1, 0, 1)
        }
        for time_range in time_ranges:
            periods.update(
                self._table.partitions(
                    range(
                        time_range.first // self._period - 1,
                        time_range.last // self._period + 2,
                    )
                )
            )
        return self.read(periods)


def is_from_earlier_batch(batch_id: int) -> Column:
    """Return a predicate for history rows from earlier batches. For batch 0 it is a literal Spark can optimise away."""
    return col("batch_id") < batch_id if batch_id else lit(False)


def compute_delta(in_old_result: Column, in_new_result: Column) -> Column:
    """Return the changelog ``amount`` for a result row: 1 if inserted, -1 if retracted, otherwise 0."""
    return when(in_new_result, 1).otherwise(0) - when(in_old_result, 1).otherwise(0)


class ArrivalClock:
    """Tracks the range of ``broker_time`` that a job has read, checkpointed for its last two batches.

    Deadlines are measured in broker time because, unlike client clocks, it can't jump ahead.
    """

    def __init__(self, spark: SparkSession, job: StreamJob):
        self._folder = Location(spark, f"{job.checkpoint}/arrivals")

    @staticmethod
    def readings() -> list[Column]:
        """Return the aggregate expressions that :meth:`advance` needs for each group of a batch's messages."""
        arrival_micros = unix_micros("broker_time")
        return [
            F.min(arrival_micros).alias("first_arrival"),
            F.max(arrival_micros).alias("last_arrival"),
        ]

    def advance(
        self, aggregates: DataFrame, batch_id: int
    ) -> tuple[TimeRange, TimeRange] | None:
        """Record a batch and return the time ranges before and after it, or ``None`` if no message has arrived yet."""
        old_bounds = (
            json.loads((self._folder / str((batch_id - 1) % 2)).read_text())
            if batch_id
            else []
        )
        batch_bounds = aggregates.agg(
            F.min("first_arrival"), F.max("last_arrival")
        ).first()
        timestamps = [
            *old_bounds,
            *(micros for micros in batch_bounds if micros is not None),
        ]
        new_bounds = [min(timestamps), max(timestamps)] if timestamps else []
        (self._folder / str(batch_id % 2)).write_text(json.dumps(new_bounds))
        if not new_bounds:
            return None
        return (
            TimeRange(*old_bounds)
            if old_bounds
            else TimeRange(new_bounds[0], new_bounds[0])
        ), TimeRange(*new_bounds)


class ChangelogTable:
    """A result stored as signed deltas to an ``amount`` per key, so that it can be corrected by appending.

    The first column of ``key_schema`` must be a timestamp; the table is partitioned by its month. A changelog is tied
    to one checkpoint: a job that restarts from scratch needs a new table.
    """

    def __init__(self, spark: SparkSession, path: str, key_schema: str):
        self._keys = StructType.fromDDL(key_schema).fieldNames()
        self._table = Table(
            spark,
            path,
            f"{key_schema}, amount bigint",
            partition_by_month(self._keys[0]),
            self._keys[:1],
        )
        self._store = TableSink(self._table, exclusive=True, fold=self._balance)

    def book(self, deltas: DataFrame, batch_id: int) -> None:
        """Append a batch's net change in ``amount`` for each key."""
        self._store(self._balance(deltas), batch_id)

    def read(self) -> DataFrame:
        return self._balance(self._table.read())

    def _balance(self, deltas: DataFrame) -> DataFrame:
        return (
            deltas.groupBy(*self._keys)
            .agg(F.sum("amount").alias("amount"))
            .filter(col("amount") != 0)
        )
