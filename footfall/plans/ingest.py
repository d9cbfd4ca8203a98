"""Batch ingestion plans: publish tracker events, and parse, validate and aggregate click messages."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.catalogue import assign_weighted
from footfall.operators.counts import count_by_window
from footfall.operators.messages import (
    EVENT_COLUMNS,
    TEXT_FIELDS,
    decode_payload,
    parse_messages,
)
from footfall.operators.validation import (
    REQUIRED_FIELDS,
    filter_clicks,
    deduplicate_events,
    quarantine,
    strict_rules,
    filter_valid_events,
)
from footfall.plans.inputs import (
    CATALOGUE_CTE,
    CLICKS_CTE,
    EVENTS_CTE,
    MESSAGE_CLICKS_CTE,
    MESSAGES_CTE,
    PAGE_MINUTE_COLUMNS_SQL,
    read_catalogue,
    read_clicks,
    read_messages,
)
from footfall.sources.datasets import read_table
from footfall.sources.quarantine import QuarantineTable
from footfall.sources.topics import FolderTopic
from footfall.workspace import work_folder


def page_clicks_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per page and minute from archived events. This is the batch version of the main job."""
    return count_by_window(read_clicks(spark, data_dir))


PAGE_CLICKS_PER_MINUTE_SQL = (
    f"WITH {CLICKS_CTE} SELECT {PAGE_MINUTE_COLUMNS_SQL} FROM clicks GROUP BY ALL"
)


def recount_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild click counts per page and minute from the retained messages, without streaming state."""
    return count_by_window(
        filter_clicks(parse_messages(read_messages(spark, data_dir), REQUIRED_FIELDS))
    )


MESSAGE_COUNTS_SQL = f"WITH {MESSAGE_CLICKS_CTE} SELECT {PAGE_MINUTE_COLUMNS_SQL} FROM clicks GROUP BY ALL"


def parse_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed event. Fields that cannot be parsed are null."""
    return parse_messages(read_messages(spark, data_dir)).select(
        "message_offset", *EVENT_COLUMNS
    )


PARSED_MESSAGES_SQL = f"""WITH {MESSAGES_CTE}
SELECT message_offset, event_id, user_id, page_url, ip_address, user_agent, event_time FROM messages"""


def valid_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a non-empty user ID and page URL."""
    return filter_valid_events(read_table(spark, data_dir, "click_events"))


VALID_EVENTS_SQL = (
    f"WITH {EVENTS_CTE} SELECT * FROM events WHERE user_id <> '' AND page_url <> ''"
)


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events that fail validation (missing user ID or page URL), with the rejection reason."""
    return quarantine(read_table(spark, data_dir, "click_events"))


QUARANTINED_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT *, CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user_id' ELSE 'missing_page_url' END AS reason
FROM events WHERE coalesce(user_id, '') = '' OR coalesce(page_url, '') = ''"""


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages to a quarantine table and return its rows with their rejection reasons."""
    quarantine_table = QuarantineTable(spark, work_folder(spark, "quarantine"))
    stats = quarantine_table.screen(read_messages(spark, data_dir), strict_rules())
    quarantined_df = quarantine_table.read().select(
        "message_offset", "broker_time", "payload", "reason"
    )
    if stats.accepted + quarantined_df.count() != stats.messages:
        raise RuntimeError(f"the quarantine doesn't hold what was rejected: {stats}")
    return quarantined_df


REJECTED_MESSAGES_SQL = f"""WITH {MESSAGES_CTE}
SELECT message_offset, broker_time, payload,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN coalesce(user_id, '') = '' THEN 'missing_user_id'
            WHEN coalesce(page_url, '') = '' THEN 'missing_page_url'
            WHEN event_time IS NULL THEN 'bad_timestamp'
            WHEN event_time > broker_time + INTERVAL 2 MINUTE THEN 'future_timestamp' END AS reason
FROM messages WHERE reason IS NOT NULL"""


def dedupe_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tracker retries by event ID, recording the number of copies of each event."""
    return deduplicate_events(read_table(spark, data_dir, "click_events"))


DEDUPLICATED_EVENTS_SQL = f"""WITH {EVENTS_CTE}
SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM events WHERE event_id <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_time NULLS LAST, user_id NULLS LAST,
                           page_url NULLS LAST, ip_address NULLS LAST, user_agent NULLS LAST) = 1
UNION ALL
SELECT *, 1 FROM events WHERE coalesce(event_id, '') = ''"""


def publish_click_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every event as a JSON message to a folder topic, and return the messages as a consumer reads them."""
    topic = FolderTopic(work_folder(spark, "topic"))
    topic.publish(read_table(spark, data_dir, "click_events"))
    return parse_messages(topic.read(spark)).select(
        decode_payload().alias("payload"), *TEXT_FIELDS, "timestamp_text"
    )


PUBLISHED_MESSAGES_SQL = f"""WITH {EVENTS_CTE}, texts AS (
    SELECT * EXCLUDE (event_time),
           replace(strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp_text
    FROM events
)
SELECT json_object('event_id', event_id, 'user_id', user_id, 'page_url', page_url, 'ip_address', ip_address,
                   'user_agent', user_agent, 'timestamp', timestamp_text)::VARCHAR AS payload, *
FROM texts"""


def assign_weighted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign a page to each row of ``events``, in proportion to the catalogue weights."""
    return assign_weighted(
        read_table(spark, data_dir, "events"),
        "event_id",
        read_catalogue(spark, data_dir),
    )


WEIGHTED_PAGES_SQL = f"""WITH {CATALOGUE_CTE}, owners AS (
    SELECT page_url, (sum(weight) OVER (ORDER BY page_path) - weight)::BIGINT AS first_slot
    FROM catalogue WHERE weight > 0
), slots AS (
    SELECT event_id, ((event_id % total + total) % total)::BIGINT AS slot
    FROM (SELECT event_id, (SELECT sum(weight) FROM catalogue WHERE weight > 0) AS total FROM events)
)
SELECT event_id, slot, page_url FROM slots ASOF JOIN owners ON slot >= first_slot"""
