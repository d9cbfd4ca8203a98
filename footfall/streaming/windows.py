"""Stateful streaming views. Spark manages their state and evicts it once the watermark has passed.

Each view is backed by a table directory: ``start`` launches the query that writes it, and ``read`` returns its
current contents.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_estimate,
    max_by,
    session_window,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.text import is_known_address
from footfall.functions.time import MINUTE, format_interval, shift_for_watermark
from footfall.operators.audience import visitor_sketch
from footfall.operators.bots import BOT_CLICKS_PER_MINUTE
from footfall.operators.catalogue import with_page_type
from footfall.operators.counts import (
    aggregate_windows,
    get_latest_counts,
    count_by_window,
)
from footfall.operators.ordered import top_n_per_group
from footfall.operators.sessions import SESSION_GAP
from footfall.sources.count_table import CountTable
from footfall.sources.table import Table, partition_by_month
from footfall.streaming.jobs import StreamJob
from footfall.streaming.sinks import TableSink


def _create_monthly_table(
    spark: SparkSession, path: str, time_col: str, other_columns: str
) -> Table:
    return Table(
        spark,
        path,
        f"{time_col} timestamp, {other_columns}",
        partition_by_month(time_col),
        [time_col],
    )


class PageTypeCounts:
    """Click counts per minute and page type."""

    def __init__(self, spark: SparkSession, path: str, catalogue: DataFrame):
        self._table = _create_monthly_table(
            spark, path, "window_start", "page_type string, click_count bigint"
        )
        self._catalogue = catalogue

    def start(self, messages: DataFrame, job: StreamJob) -> StreamingQuery:
        enriched_df = with_page_type(job.clicks(messages), self._catalogue)
        return job.write_updates(
            count_by_window(enriched_df, ["page_type"], lateness=job.lateness),
            TableSink(self._table),
        )

    def read(self) -> DataFrame:
        return get_latest_counts(self._table.read(), ["page_type"]).drop("window_end")


class AddressRateAlerts:
    """IP addresses with at least ``threshold`` clicks in a minute, emitted by the micro-batch that reaches it."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: int = BOT_CLICKS_PER_MINUTE
    ):
        columns = "ip_address string, click_count bigint, first_click timestamp, last_click timestamp"
        self._table = _create_monthly_table(spark, path, "window_start", columns)
        self._threshold = threshold

    def start(self, messages: DataFrame, job: StreamJob) -> StreamingQuery:
        agg_exprs = [
            count("*").alias("click_count"),
            F.min("event_time").alias("first_click"),
            F.max("event_time").alias("last_click"),
        ]
        clicks_df = job.clicks(messages, "ip_address").filter(is_known_address())
        rates_df = aggregate_windows(
            clicks_df, ["ip_address"], agg_exprs, lateness=job.lateness
        )
        return job.write_updates(
            rates_df.filter(col("click_count") >= self._threshold),
            TableSink(self._table),
        )

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .groupBy("window_start", "ip_address")
            .agg(
                F.max("click_count").alias("click_count"),
                F.min("first_click").alias("first_click"),
                F.max("last_click").alias("last_click"),
            )
        )


class ActiveUsers:
    """Click counts and approximate distinct visitors per window of ``length``, sliding by one minute."""

    def __init__(self, spark: SparkSession, path: str, length: timedelta = 5 * MINUTE):
        columns = "window_end timestamp, clicks bigint, active_users bigint"
        self._table = _create_monthly_table(spark, path, "window_start", columns)
        self._length = length

    def start(self, messages: DataFrame, job: StreamJob) -> StreamingQuery:
        agg_exprs = [
            count("*").alias("clicks"),
            hll_sketch_estimate(visitor_sketch()).alias("active_users"),
        ]
        windowed_df = aggregate_windows(
            job.clicks(messages), [], agg_exprs, self._length, MINUTE, job.lateness
        )
        return job.write_updates(windowed_df, TableSink(self._table))

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .groupBy("window_start", "window_end")
            .agg(
                F.max("clicks").alias("clicks"),
                max_by("active_users", "clicks").alias("active_users"),
            )
        )


class TopPages:
    """Top N pages by click count per window of ``length``, sliding by one minute. Ties are broken by URL.

    Counts never decrease, so a page in a window's current top N was also in the top N of the updated pages in the
    micro-batch that last updated it. Only each micro-batch's top N rows per window are therefore stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: timedelta = 5 * MINUTE,
        top_n: int = 10,
    ):
        self._table = CountTable(spark, path, length)
        self._places = top_n

    def start(self, messages: DataFrame, job: StreamJob) -> StreamingQuery:
        counts_df = count_by_window(
            job.clicks(messages),
            length=self._table.window,
            slide=MINUTE,
            lateness=job.lateness,
        )
        sink = TableSink(self._table)
        return job.write_updates(
            counts_df, lambda batch_df, batch_id: sink(self._ranked(batch_df), batch_id)
        )

    def read(self) -> DataFrame:
        return self._ranked(self._table.counts())

    def _ranked(self, counts_df: DataFrame) -> DataFrame:
        ranked_df = top_n_per_group(
            counts_df, ["window_start"], [desc("click_count"), "page_url"], self._places
        )
        return ranked_df.select(
            "window_start", "window_end", "place", "page_url", "click_count"
        )


class LiveSessions:
    """Visitor sessions, written once they close. Open sessions are extended and merged in the state store."""

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        columns = "user_id string, session_end timestamp, clicks bigint"
        self._table = _create_monthly_table(spark, path, "session_start", columns)
        self._gap = gap

    def start(self, messages: DataFrame, job: StreamJob) -> StreamingQuery:
        sessions_df = (
            job.clicks(messages)
            .withColumn("clock", shift_for_watermark("event_time"))
            .withWatermark("clock", format_interval(job.lateness))
            .groupBy("user_id", session_window("clock", format_interval(self._gap)))
            .agg(
                F.min("event_time").alias("min"),
                F.max("event_time").alias("max"),
                count("*").alias("count"),
            )
        )
        return job.write_final(
            self._described(sessions_df), TableSink(self._table, exclusive=True)
        )

    def read(self) -> DataFrame:
        """Return the closed sessions."""
        return self._table.read().select(
            "user_id", "session_start", "session_end", "clicks"
        )

    def still_open(self, job: StreamJob) -> DataFrame:
        """Return the sessions still open after the job's last micro-batch, read from its checkpoint."""
        return self._described(
            self._table.spark.read.format("statestore")
            .load(job.checkpoint)
            .select("value.*")
        )

    @staticmethod
    def _described(sessions_df: DataFrame) -> DataFrame:
        """Rename the aggregates to the output schema; the state store names them only by aggregate function."""
        return sessions_df.select(
            "user_id",
            col("min").alias("session_start"),
            col("max").alias("session_end"),
            col("count").alias("clicks"),
        )
