"""Live alerts for critical pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.numbers import sum_if
from footfall.functions.time import (
    HOUR,
    MINUTE,
    to_micros,
    period_start_from_index,
    period_index,
    period_start,
)
from footfall.operators.catalogue import critical_pages
from footfall.operators.messages import parse_messages
from footfall.operators.skew import broadcast_if_small
from footfall.operators.validation import REQUIRED_FIELDS, is_click
from footfall.streaming.incremental import (
    ArrivalClock,
    EventHistory,
    ChangelogTable,
    TimeRange,
    is_from_earlier_batch,
)
from footfall.streaming.jobs import StreamJob
from footfall.workspace import cached


class CriticalPageAlerts:
    """Detects minutes in which a critical page's click count drops or spikes relative to its trailing mean.

    A minute is evaluated once broker time has passed it, so pages with no clicks in that minute are detected too.
    Evaluation starts once the log covers ``lookback_minutes`` and requires ``min_previous_clicks`` in that window.
    Late clicks update or retract the alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        catalogue: DataFrame,
        lookback_minutes: int = 10,
        min_previous_clicks: int = 10,
        drop_factor: int = 4,
        spike_factor: int = 3,
    ):
        key_schema = "window_start timestamp, page_url string, alert string, click_count bigint, previous_clicks bigint"
        self._ledger = ChangelogTable(spark, path, key_schema)
        self._catalogue = catalogue
        self._lookback = lookback_minutes
        self._min_previous = min_previous_clicks
        self._drop_factor = drop_factor
        self._spike_factor = spike_factor

    def start(self, messages: DataFrame, job: StreamJob) -> StreamingQuery:
        lookback = self._lookback * MINUTE
        history = EventHistory(
            messages.sparkSession,
            job,
            "page_url string, clicks bigint",
            max(HOUR, lookback),
            _sum_clicks,
        )
        clock = ArrivalClock(messages.sparkSession, job)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = batch_df.groupBy("event_time", "page_url").agg(
                count("*").alias("clicks"), *clock.readings()
            )
            with cached(counts):
                arrival_ranges = clock.advance(counts, batch_id)
                affected_periods = history.add(counts.dropna(), batch_id)
            if arrival_ranges:
                old_range, new_range = arrival_ranges
                ranges_to_evaluate = [TimeRange(old_range.last, new_range.last)]
                if new_range.first < old_range.first:
                    ranges_to_evaluate.append(
                        TimeRange(
                            new_range.first, old_range.first + to_micros(lookback)
                        )
                    )
                affected_counts = history.near(
                    affected_periods, *ranges_to_evaluate
                ).withColumn("was_known", is_from_earlier_batch(batch_id))
                self._ledger.book(
                    self._changes(affected_counts, old_range, new_range), batch_id
                )

        # All other messages only advance the arrival clock.
        is_critical_click = is_click(job.max_ahead) & col("is_critical")
        critical_lookup = broadcast_if_small(
            critical_pages(self._catalogue).withColumn("is_critical", lit(True))
        )
        arrivals = (
            parse_messages(messages, REQUIRED_FIELDS)
            .join(critical_lookup, "page_url", "left")
            .select(
                "broker_time",
                when(is_critical_click, period_start("event_time", MINUTE)).alias(
                    "event_time"
                ),
                when(is_critical_click, col("page_url")).alias("page_url"),
            )
        )
        return job.write_updates(arrivals, process_batch)

    def read(self) -> DataFrame:
        return self._ledger.read().select(
            "page_url", "window_start", "alert", "click_count", "previous_clicks"
        )

    def _changes(
        self, counts: DataFrame, old_range: TimeRange, new_range: TimeRange
    ) -> DataFrame:
        """Return alert deltas: -1 for each alert as evaluated before the batch, and +1 for each as evaluated after it."""

        def build_version(
            delta: int, is_included: Column, arrival_range: TimeRange
        ) -> Column:
            first_minute, last_minute = (
                micros // to_micros(MINUTE) for micros in arrival_range
            )
            return struct(
                lit(delta).alias("amount"),
                col("minute")
                .between(first_minute + self._lookback, last_minute - 1)
                .alias("is_judged"),
                sum_if(is_included & (col("ahead") == 0), "clicks").alias(
                    "click_count"
                ),
                sum_if(is_included & (col("ahead") > 0), "clicks").alias(
                    "previous_clicks"
                ),
            )

        scaled_clicks = self._lookback * col("click_count")
        previous_clicks = col("previous_clicks")
        alert = when(self._drop_factor * scaled_clicks <= previous_clicks, "drop").when(
            scaled_clicks >= self._spike_factor * previous_clicks, "spike"
        )
        return (
            counts.withColumn("ahead", explode(sequence(lit(0), lit(self._lookback))))
            .withColumn("minute", period_index("event_time", MINUTE) + col("ahead"))
            .groupBy("page_url", "minute")
            .agg(
                array(
                    build_version(-1, col("was_known"), old_range),
                    build_version(1, lit(True), new_range),
                ).alias("versions")
            )
            .select("page_url", "minute", inline("versions"))
            .withColumns(
                {
                    "window_start": period_start_from_index(col("minute"), MINUTE),
                    "alert": alert,
                }
            )
            .filter(
                col("is_judged")
                & (previous_clicks >= self._min_previous)
                & col("alert").isNotNull()
            )
        )


def _sum_clicks(counts: DataFrame) -> DataFrame:
    return counts.groupBy("event_time", "page_url").agg(F.sum("clicks").alias("clicks"))
