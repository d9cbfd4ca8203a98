"""Replays of the message log that show how the counting job handles late clicks, clock skew and restarts.

Unless a plan says otherwise, the log arrives in six batches that cover equal intervals of ``broker_time``.
"""

import time
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, timestamp_micros

from footfall.functions.time import SECOND, micros_between
from footfall.operators.counts import dropped_clicks, compute_stored_totals
from footfall.operators.messages import parse_messages
from footfall.operators.validation import (
    CLOCK_TOLERANCE,
    REQUIRED_FIELDS,
    filter_clicks,
    future_time_rules,
)
from footfall.plans.inputs import (
    MESSAGE_CLICKS_CTE,
    MESSAGES_CTE,
    PAGE_MINUTE_COLUMNS_SQL,
    read_messages,
    stream_messages,
)
from footfall.sources.count_table import COUNT_SORT_COLUMNS, COUNT_SCHEMA, CountTable
from footfall.sources.quarantine import QuarantineTable
from footfall.sources.table import Table
from footfall.sources.topics import FolderTopic, KafkaTopic, Topic
from footfall.streaming.counting import (
    start_page_counts,
    start_pipeline,
    start_quarantine,
)
from footfall.streaming.health import HealthLog
from footfall.streaming.jobs import (
    ZERO_INTERVAL,
    StreamJob,
    create_temporary_job,
    running,
    await_queries,
)
from footfall.streaming.replay import Replay, arrival_span
from footfall.streaming.sinks import Sink, TableSink, console_sink
from footfall.workspace import work_folder

NUM_BATCHES = 6

# Session config keys for the Kafka brokers and the empty topic used in a test run of the live job.
BROKERS_SETTING = "spark.footfall.rehearsal.brokers"
TOPIC_SETTING = "spark.footfall.rehearsal.topic"

_BATCHED_MESSAGES_CTE = f"""{MESSAGES_CTE}, batched AS (
    SELECT *, 6 * (epoch_us(broker_time) - epoch_us(min(broker_time) OVER ()))
              // (epoch_us(max(broker_time) OVER ()) - epoch_us(min(broker_time) OVER ()) + 1) AS batch_id,
           coalesce(user_id <> '' AND page_url <> '' AND event_time IS NOT NULL, false) AS is_click
    FROM messages
)"""

# The watermark that filters late clicks in batch N is based on the maximum event time through batch N - 2.
_WATERMARK_CTE = """fronts AS (
    SELECT batch_id,
           max(max(event_time)) OVER (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS front
    FROM clicks GROUP BY batch_id
), judged AS (
    SELECT *, coalesce(date_trunc('minute', event_time) + INTERVAL 3 MINUTE > front, true) AS kept
    FROM clicks JOIN fronts USING (batch_id)
)"""

_WATERMARKED_CLICKS_CTE = f"{_BATCHED_MESSAGES_CTE}, clicks AS (SELECT * FROM batched WHERE is_click), {_WATERMARK_CTE}"


def _build_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.by_arrival(read_messages(spark, data_dir), NUM_BATCHES)


def _replay_counts(spark: SparkSession, data_dir: str, *sinks: Sink) -> None:
    job = create_temporary_job(spark, "page-counts", ZERO_INTERVAL)
    _build_replay(spark, data_dir).run(
        lambda messages: [start_page_counts(messages, job, *sinks)]
    )


def stream_update_log(
    spark: SparkSession, data_dir: str, show_batches: bool = False
) -> DataFrame:
    """Return each batch's output: the running total of every minute and page that changed."""
    update_log = Table(
        spark,
        work_folder(spark, "updates"),
        f"batch_id bigint, {COUNT_SCHEMA}",
        order=COUNT_SORT_COLUMNS,
    )
    log_sink = TableSink(update_log)
    sinks = [
        lambda totals, batch_id: log_sink(
            totals.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
    ]
    if show_batches:
        sinks.append(console_sink())
    _replay_counts(spark, data_dir, *sinks)
    return update_log.read()


UPDATE_LOG_SQL = f"""WITH {_WATERMARKED_CLICKS_CTE}
SELECT batch_id, window_start, window_end, page_url,
       (sum(click_count) OVER (PARTITION BY window_start, page_url ORDER BY batch_id))::BIGINT AS click_count
FROM (SELECT batch_id, {PAGE_MINUTE_COLUMNS_SQL} FROM judged WHERE kept GROUP BY ALL)"""


def stream_late_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late clicks dropped by the watermark by comparing the streamed counts with a full recount."""
    table = CountTable(spark, work_folder(spark, "counts"))
    _replay_counts(spark, data_dir, TableSink(table))
    return dropped_clicks(
        filter_clicks(parse_messages(read_messages(spark, data_dir), REQUIRED_FIELDS)),
        table.read(),
    )


LATE_DROPS_SQL = f"""WITH {_WATERMARKED_CLICKS_CTE}
SELECT date_trunc('minute', event_time) AS window_start, page_url, count(*) AS all_clicks,
       count(*) FILTER (kept) AS counted_clicks, count(*) FILTER (NOT kept) AS dropped_clicks
FROM judged GROUP BY ALL HAVING dropped_clicks > 0"""


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job's health metrics for each batch: volume, error rate, event-time progress and throughput."""
    health_log = HealthLog(spark, work_folder(spark, "health"))
    _replay_counts(
        spark,
        data_dir,
        TableSink(CountTable(spark, work_folder(spark, "counts"))),
        health_log,
    )
    return health_log.read().drop("seconds_behind")


# The progress report's columns, excluding runtime measurements.
BATCH_VOLUMES_SQL = f"""WITH {_BATCHED_MESSAGES_CTE}
SELECT batch_id, count(*) AS input_messages, count(*) FILTER (is_click) AS clicks,
       count(*) FILTER (NOT is_click) / count(*) AS error_rate,
       date_trunc('second', max(max(event_time) FILTER (is_click)) OVER (
           ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - INTERVAL 2 MINUTE AS closed_until
FROM batched GROUP BY batch_id"""


def stream_future_time_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counts with future-dated messages quarantined, so that they can't advance the watermark."""
    table = CountTable(spark, work_folder(spark, "counts"))
    quarantine = QuarantineTable(spark, work_folder(spark, "quarantine"))
    job = create_temporary_job(
        spark, "page-counts", ZERO_INTERVAL, max_ahead=CLOCK_TOLERANCE
    )
    _build_replay(spark, data_dir).run(
        lambda messages: [
            start_page_counts(messages, job, TableSink(table)),
            start_quarantine(
                messages,
                job.companion("quarantine"),
                future_time_rules(),
                TableSink(quarantine),
            ),
        ]
    )
    return table.counts()


GUARDED_COUNTS_SQL = f"""WITH {_BATCHED_MESSAGES_CTE}, clicks AS (
    SELECT * FROM batched WHERE is_click AND event_time <= broker_time + INTERVAL 2 MINUTE
), {_WATERMARK_CTE}
SELECT {PAGE_MINUTE_COLUMNS_SQL} FROM judged WHERE kept GROUP BY ALL"""


def stream_live_topic_counts(
    spark: SparkSession, data_dir: str, interval: timedelta = SECOND
) -> DataFrame:
    """Consume a topic while the stored log is being published to it; return the counts and the maximum lag.

    The whole pipeline runs as it does under ``footfall count``: counts, clock skew check, quarantine and health log,
    triggered every ``interval``. An independent producer publishes a batch of the log at the same interval. The job
    is stopped once it has caught up, and ``max_seconds_behind`` is the longest that a message waited to be counted.

    The topic is on Kafka if the session configures one, and a new folder otherwise. Hours of clicks arrive within
    seconds, so the watermark delay is extended by the clicks' event-time span. This makes the counts independent of
    consumer lag.
    """
    topic = _build_replay_topic(spark)
    batches = _build_replay(spark, data_dir).batches()
    table = CountTable(spark, work_folder(spark, "counts"))
    health_log = HealthLog(spark, work_folder(spark, "health"))
    quarantine = QuarantineTable(spark, work_folder(spark, "quarantine"))
    job = create_temporary_job(spark, "pipeline", interval, max_ahead=CLOCK_TOLERANCE)
    job = replace(
        job,
        lateness=job.lateness
        + _get_accepted_event_time_span(read_messages(spark, data_dir), job),
    )
    queries = start_pipeline(
        topic.stream(spark),
        job,
        [TableSink(table), health_log],
        [TableSink(quarantine)],
    )
    with running(*queries):
        for batch in batches:
            next_publish_time = time.monotonic() + interval.total_seconds()
            topic.forward(batch)
            time.sleep(max(0.0, next_publish_time - time.monotonic()))
        for query in queries:
            query.processAllAvailable()
    return table.counts().withColumn(
        "max_seconds_behind", health_log.read().agg(F.max("seconds_behind")).scalar()
    )


def _get_accepted_event_time_span(messages: DataFrame, job: StreamJob) -> timedelta:
    """Return the event-time span of the clicks that the job would accept if the messages arrived now."""
    clicks = job.clicks(messages.withColumn("broker_time", current_timestamp()))
    span_micros = clicks.agg(
        micros_between(F.min("event_time"), F.max("event_time"))
    ).first()[0]
    return timedelta(microseconds=span_micros or 0)


def _build_replay_topic(spark: SparkSession) -> Topic:
    brokers = spark.conf.get(BROKERS_SETTING, None)
    return (
        KafkaTopic(brokers, spark.conf.get(TOPIC_SETTING))
        if brokers
        else FolderTopic(work_folder(spark, "topic"))
    )


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the job halfway, restart it from its checkpoint, and return each count with its number of stored rows."""
    table = CountTable(spark, work_folder(spark, "counts"))
    replay = _build_replay(spark, data_dir)
    job = create_temporary_job(spark, "page-counts", ZERO_INTERVAL)
    for max_batches in (NUM_BATCHES // 2, None):
        replay.run(
            lambda messages: [start_page_counts(messages, job, TableSink(table))],
            max_batches,
        )
    return compute_stored_totals(table.read()).select(
        "window_start", "page_url", "click_count", "stored_rows"
    )


RESUMED_COUNTS_SQL = f"""WITH {_WATERMARKED_CLICKS_CTE}
SELECT date_trunc('minute', event_time) AS window_start, page_url, count(*) AS click_count,
       count(DISTINCT batch_id) AS stored_rows
FROM judged WHERE kept GROUP BY ALL"""


def stream_replay_from_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first half of the log, then reprocess the whole log into the same table with a new checkpoint.

    Summing the stored rows then overcounts, but their maximum is still each minute's correct count.
    """
    table = CountTable(spark, work_folder(spark, "counts"))
    midpoint = timestamp_micros(
        lit(sum(arrival_span(read_messages(spark, data_dir))) // 2)
    )
    messages = stream_messages(spark, data_dir)
    for input_stream in (messages.filter(col("broker_time") <= midpoint), messages):
        await_queries(
            start_page_counts(
                input_stream,
                create_temporary_job(spark, "page-counts"),
                TableSink(table),
            )
        )
    return compute_stored_totals(table.read())


REPLAYED_COUNTS_SQL = f"""WITH {MESSAGE_CLICKS_CTE}, runs AS (
    SELECT {PAGE_MINUTE_COLUMNS_SQL} FROM clicks
    WHERE 2 * epoch_us(broker_time) <= (SELECT epoch_us(min(broker_time)) + epoch_us(max(broker_time)) FROM bodies)
    GROUP BY ALL
    UNION ALL
    SELECT {PAGE_MINUTE_COLUMNS_SQL} FROM clicks GROUP BY ALL
)
SELECT window_start, page_url, count(*) AS stored_rows, sum(click_count)::BIGINT AS stored_sum,
       max(click_count) AS click_count
FROM runs GROUP BY ALL"""
