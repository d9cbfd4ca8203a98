"""Hourly rollups maintained from a stream of running per-minute totals."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, inline, struct
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.time import HOUR, in_range, period_start
from footfall.operators.counts import get_latest_counts
from footfall.sources.table import Table, partition_by_period
from footfall.streaming.jobs import StreamJob
from footfall.workspace import cached

_KEYS = ("hour_start", "page_url")
_HOURLY_SCHEMA = (
    "hour_start timestamp, page_url string, clicks bigint, active_minutes bigint, "
    "minutes array<struct<window_start: timestamp, click_count: bigint>>"
)


class HourlyTotals:
    """Maintains one row per hour and page, with its ``clicks`` and ``active_minutes``.

    Each row also stores its underlying per-minute counts (up to 60), so a larger total replaces the previous one for
    that minute. Late totals are never dropped, and the upsert is idempotent and independent of batch order.

    A batch rewrites only the files that contain its hours and pages. A ``partition_length`` of one hour suits a live
    stream; one day suits batches that span the whole history.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_length: timedelta = HOUR
    ):
        partitioning = partition_by_period("period", "hour_start", partition_length)
        self._table = Table(spark, path, _HOURLY_SCHEMA, partitioning, _KEYS)
        self._partition_length = partition_length

    def start(self, minute_totals: DataFrame, job: StreamJob) -> StreamingQuery:
        self._create()
        return job.write_updates(minute_totals, self._merge)

    def read(self) -> DataFrame:
        return self._table.read().drop("minutes", "period")

    def restate(self, start: datetime, end: datetime, count_log: DataFrame) -> None:
        """Overwrite the hours in ``[start, end)`` with totals from ``count_log``, even if the new totals are lower."""
        self._create()
        is_in_range = in_range("hour_start", start, end)
        files = self._table.files_holding(lambda df: df.filter(is_in_range))
        self._table.rewrite(
            files,
            lambda df: df.filter(~is_in_range).unionByName(
                _aggregate_by_hour(count_log).filter(is_in_range)
            ),
        )

    def _create(self) -> None:
        self._table.create().pin("partition_length", str(self._partition_length))

    def _merge(self, minute_totals: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_by_hour(minute_totals)) as updates:
            self._table.upsert(
                updates,
                _KEYS,
                lambda df: _aggregate_by_hour(df.select("page_url", inline("minutes"))),
            )


def _aggregate_by_hour(minute_totals: DataFrame) -> DataFrame:
    return (
        get_latest_counts(minute_totals)
        .groupBy(period_start("window_start", HOUR).alias("hour_start"), "page_url")
        .agg(
            F.sum("click_count").alias("clicks"),
            count("*").alias("active_minutes"),
            collect_list(struct("window_start", "click_count")).alias("minutes"),
        )
    )
