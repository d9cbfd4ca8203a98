"""Live page counts that deduplicate retried events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.text import is_present
from footfall.functions.time import MINUTE, period_start, shift_timestamp
from footfall.streaming.incremental import (
    EventHistory,
    ChangelogTable,
    is_from_earlier_batch,
)
from footfall.streaming.jobs import StreamJob
from footfall.workspace import cached

# The batch, window and page in which an id was counted. Its history event_time is that of the first batch with the id.
_COUNTED_EVENT_SCHEMA = (
    "event_id string, batch timestamp, window_start timestamp, page_url string"
)


class UniqueClickCounts:
    """Counts clicks per page and window, deduplicating by ``event_id`` and keeping the first occurrence in the log.

    The first occurrence is the one with the lowest offset. In a partitioned log, where offsets aren't comparable, it
    is the earliest arrival, with partition and offset as tie-breakers. Clicks without an id are always counted.

    ``dropDuplicates`` would keep an arbitrary click, so the job tracks each id's first occurrence in Spark's state
    store. Retries are detected however late they arrive, at the cost of one on-disk entry per id. A click that sorts
    before the counted one retracts its count, which is looked up by the minute in which the id was first seen.
    """

    def __init__(self, spark: SparkSession, path: str, window: timedelta = MINUTE):
        self._ledger = ChangelogTable(
            spark, path, "window_start timestamp, page_url string"
        )
        self._window = window

    def start(self, messages: DataFrame, job: StreamJob) -> StreamingQuery:
        history = EventHistory(
            messages.sparkSession,
            job,
            _COUNTED_EVENT_SCHEMA,
            MINUTE,
            _get_latest_counted_events,
        )
        has_id = is_present("event_id")
        # In a streaming query, current_timestamp() is the batch timestamp, which stays the same on replay.
        clicks = job.clicks(messages, "event_id").withColumns(
            {
                "batch": current_timestamp(),
                "window_start": period_start("event_time", self._window),
            }
        )
        arrival_columns = (
            ("broker_time", "partition_id")
            if "partition_id" in messages.columns
            else ()
        )
        count_keys = ("batch", "window_start", "page_url")
        first_occurrences = (
            clicks.withColumn("no_id", when(~has_id, struct(*count_keys)))
            .withColumn("event_id", when(has_id, col("event_id")))
            .groupBy("event_id", "no_id")
            .agg(
                F.min(struct(*arrival_columns, "message_offset", *count_keys)).alias(
                    "leader"
                ),
                F.min("batch").alias("first_batch"),
                F.max("batch").alias("this_batch"),
                count("*").alias("copies"),
            )
            .filter(col("leader.batch") == col("this_batch"))
            .select(
                col("first_batch").alias("event_time"),
                "event_id",
                *(f"leader.{name}" for name in count_keys),
                when(col("event_id").isNull(), col("copies"))
                .otherwise(1)
                .alias("amount"),
            )
        )

        def process_batch(increments: DataFrame, batch_id: int) -> None:
            with cached(increments):
                replacements = increments.filter(col("event_time") < col("batch"))
                deltas = increments
                if periods := history.periods_of(replacements):
                    superseded = (
                        history.read(periods)
                        .filter(is_from_earlier_batch(batch_id))
                        .join(replacements, "event_id", "semi")
                    )
                    deltas = increments.unionByName(
                        _get_latest_counted_events(superseded).withColumn(
                            "amount", lit(-1)
                        )
                    )
                self._ledger.book(deltas, batch_id)
                history.add(increments.filter(col("event_id").isNotNull()), batch_id)

        return job.write_updates(first_occurrences, process_batch)

    def read(self) -> DataFrame:
        return self._ledger.read().select(
            "window_start",
            shift_timestamp("window_start", self._window).alias("window_end"),
            "page_url",
            col("amount").alias("click_count"),
        )


def _get_latest_counted_events(bookings: DataFrame) -> DataFrame:
    latest = F.max(struct("batch", "window_start", "page_url")).alias("latest")
    return (
        bookings.groupBy("event_time", "event_id")
        .agg(latest)
        .select("event_time", "event_id", "latest.*")
    )
