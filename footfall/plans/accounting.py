"""Message reconciliation: offset gap detection, per-partition audits and quarantine recovery."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.counts import count_by_window
from footfall.operators.messages import parse_messages
from footfall.operators.offsets import find_offset_gaps
from footfall.operators.validation import (
    CLOCK_TOLERANCE,
    REQUIRED_FIELDS,
    filter_clicks,
    strict_rules,
)
from footfall.plans.inputs import MESSAGES_CTE, read_messages
from footfall.sources.datasets import read_table
from footfall.sources.quarantine import QuarantineTable
from footfall.sources.recovery import RecoverableCounts
from footfall.streaming.jobs import ZERO_INTERVAL, create_temporary_job
from footfall.streaming.partitions import ExactlyOnceArchiver
from footfall.streaming.replay import Replay
from footfall.workspace import work_folder


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each partition of the retained log, to detect message loss."""
    return find_offset_gaps(read_table(spark, data_dir, "partitioned_messages"))


OFFSET_GAPS_SQL = """WITH present AS (
    SELECT partition_id, message_offset, make_timestamp(epoch_us(min(broker_time))) AS arrival
    FROM partitioned_messages GROUP BY ALL
)
SELECT partition_id, lag(message_offset) OVER log + 1 AS first_missing, message_offset - 1 AS last_missing,
       message_offset - lag(message_offset) OVER log - 1 AS missing_messages,
       lag(arrival) OVER log AS time_before, arrival AS time_after
FROM present WINDOW log AS (PARTITION BY partition_id ORDER BY message_offset) QUALIFY missing_messages > 0"""


def stream_partition_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume a partitioned log exactly once across redeliveries and a restart, and reconcile all offsets."""
    archiver = ExactlyOnceArchiver(spark, work_folder(spark, "ledger"))
    job = create_temporary_job(spark, "partition-ledger", ZERO_INTERVAL)
    replay = Replay.in_order_of(
        read_table(spark, data_dir, "partitioned_messages"), "record_id", batches=3
    )
    for batches in (2, None):
        replay.run(lambda records: [archiver.start(records, job)], batches)
    return archiver.read()


PARTITION_RECONCILIATION_SQL = f"""WITH click_messages AS (
    SELECT record_id AS message_offset, broker_time, payload FROM partitioned_messages
), {MESSAGES_CTE}, firsts AS (
    SELECT partition_id, message_offset AS position, min(record_id) AS record_id, count(*) AS deliveries
    FROM partitioned_messages GROUP BY ALL
)
SELECT partition_id, min(position) AS first_offset, max(position) AS last_offset,
       count(*) FILTER (user_id <> '' AND page_url <> '' AND event_time IS NOT NULL) AS archived,
       count(*) - archived AS quarantined, sum(deliveries - 1)::BIGINT AS redelivered,
       max(position) - min(position) + 1 - count(*) AS missing
FROM firsts JOIN messages ON record_id = message_offset GROUP BY partition_id"""


def recover_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid messages, repair the recoverable quarantined messages, and return the updated counts."""
    messages = read_messages(spark, data_dir)
    counts = RecoverableCounts(spark, work_folder(spark, "counts"))
    quarantine_table = QuarantineTable(spark, work_folder(spark, "quarantine"))
    quarantine_table.screen(messages, strict_rules())
    counts.merge(
        count_by_window(
            filter_clicks(parse_messages(messages, REQUIRED_FIELDS), CLOCK_TOLERANCE)
        )
    )
    counts.recover(quarantine_table)
    return counts.read()


RECOVERED_COUNTS_SQL = f"""WITH texts AS MATERIALIZED (
    SELECT *, TRY(decode(payload)) AS text FROM click_messages
), unwrapped AS MATERIALIZED (
    SELECT *, CASE WHEN TRY(json_array_length(text)) = 1 THEN TRY(encode((text -> 0)::VARCHAR)) END AS element
    FROM texts
), parsed AS (
    WITH click_messages AS (SELECT message_offset, broker_time, coalesce(element, payload) AS payload FROM unwrapped),
    {MESSAGES_CTE} FROM messages
), spellings AS (
    SELECT message_offset, translate(key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_', 'abcdefghijklmnopqrstuvwxyz') AS name,
           first(body ->> key) AS value
    FROM (SELECT *, unnest(json_keys(body)) AS key FROM parsed) WHERE name IN ('userid', 'pageurl') GROUP BY ALL
), mended AS (
    SELECT CASE WHEN 'user_id' IN json_keys(body) THEN user_id ELSE users.value END AS mended_user,
           CASE WHEN 'page_url' IN json_keys(body) THEN page_url ELSE pages.value END AS mended_page,
           CASE WHEN event_time <= broker_time + INTERVAL 2 MINUTE THEN event_time END AS plausible, broker_time,
           user_id <> '' AND page_url <> '' AND plausible IS NOT NULL
               AND message_offset IN (SELECT message_offset FROM unwrapped WHERE element IS NULL) AS was_accepted
    FROM parsed
    LEFT JOIN (FROM spellings WHERE name = 'userid') AS users USING (message_offset)
    LEFT JOIN (FROM spellings WHERE name = 'pageurl') AS pages USING (message_offset)
)
SELECT date_trunc('minute', coalesce(plausible, broker_time)) AS window_start, mended_page AS page_url,
       count(*) AS click_count, count(*) FILTER (was_accepted IS NOT TRUE) AS recovered_clicks
FROM mended WHERE mended_user <> '' AND mended_page <> '' GROUP BY ALL"""
