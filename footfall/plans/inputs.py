"""Shared input readers for the plans, each followed by its equivalent SQL common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.catalogue import build_catalogue
from footfall.operators.sessions import sessionize
from footfall.operators.validation import filter_clicks
from footfall.sources.datasets import read_table, stream_table

# Base URL for catalogue paths, unless overridden in the Spark session config.
DEFAULT_SITE_URL = "https://shop.example"
SITE_SETTING = "spark.footfall.site"


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_clicks(read_table(spark, data_dir, "click_events"))


EVENTS_CTE = """events AS (
    SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM click_events
)"""

CLICKS_CTE = f"""{EVENTS_CTE}, clicks AS (
    SELECT * FROM events WHERE user_id <> '' AND page_url <> '' AND event_time IS NOT NULL
)"""


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize(read_clicks(spark, data_dir))


VISITS_CTE = f"""{CLICKS_CTE}, pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, page_url) AS pause
    FROM (SELECT DISTINCT user_id, event_time, page_url FROM clicks)
), in_sessions AS (
    SELECT user_id, event_time, page_url,
           max(event_time) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
               OVER (PARTITION BY user_id ORDER BY event_time, page_url) AS session_start
    FROM pauses
), visits AS (
    SELECT *, row_number() OVER session AS step, lag(page_url) OVER session AS previous_page,
           lead(page_url) OVER session AS next_page,
           (epoch_us(lead(event_time) OVER session) - epoch_us(event_time)) / 1e6 AS stay
    FROM in_sessions
    WINDOW session AS (PARTITION BY user_id, session_start ORDER BY event_time, page_url)
)"""


def get_site_url(spark: SparkSession) -> str:
    return spark.conf.get(SITE_SETTING, DEFAULT_SITE_URL)


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_catalogue(
        read_table(spark, data_dir, "site_pages"), get_site_url(spark)
    )


CATALOGUE_CTE = f"""catalogue AS (
    SELECT *, '{DEFAULT_SITE_URL}' || page_path AS page_url FROM site_pages
)"""


def read_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_count_log")


COUNT_LOG_CTE = """log AS (
    SELECT make_timestamp(epoch_us(window_start)) AS window_start, make_timestamp(epoch_us(window_end)) AS window_end,
           page_url, click_count
    FROM page_count_log
)"""

MINUTE_COUNTS_CTE = f"""{COUNT_LOG_CTE}, counts AS (
    SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, page_url, max(click_count) AS click_count
    FROM log GROUP BY ALL
)"""


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_messages")


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "click_messages")


MESSAGES_CTE = r"""decoded AS MATERIALIZED (
    SELECT message_offset, make_timestamp(epoch_us(broker_time)) AS broker_time, payload, TRY(decode(payload)) AS text
    FROM click_messages
), bodies AS MATERIALIZED (
    SELECT *, CASE WHEN TRY(json_type(text)) = 'OBJECT' THEN text END AS body FROM decoded
), stamped AS (
    SELECT *, regexp_extract(
        body ->> 'timestamp',
        '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?(?:Z|([+-])(\d\d):([0-5]\d))?$',
        ['whole', 'fraction', 'sign', 'hours', 'minutes']) AS stamp
    FROM bodies
), messages AS (
    SELECT message_offset, broker_time, payload, body, body ->> 'event_id' AS event_id, body ->> 'user_id' AS user_id,
           body ->> 'page_url' AS page_url, body ->> 'ip_address' AS ip_address, body ->> 'user_agent' AS user_agent,
           TRY_CAST(stamp.whole || stamp.fraction AS TIMESTAMP) - to_minutes(coalesce(
               60 * TRY_CAST(stamp.sign || stamp.hours AS INT) + TRY_CAST(stamp.sign || stamp.minutes AS INT), 0
           )) AS event_time
    FROM stamped
)"""

MESSAGE_CLICKS_CTE = f"""{MESSAGES_CTE}, clicks AS (
    SELECT * FROM messages WHERE user_id <> '' AND page_url <> '' AND event_time IS NOT NULL
)"""

# Parses the browser and device from the user agent. Use after either CLICKS_CTE or MESSAGE_CLICKS_CTE.
CLIENTS_CTE = """agents AS (
    SELECT *, CASE WHEN contains(user_agent, '/') THEN split_part(user_agent, '/', 1) END AS product,
           CASE WHEN contains(user_agent, '(')
                THEN replace(substr(user_agent, strpos(user_agent, '(') + 1), ')', ';') END AS details
    FROM clicks
), clients AS (
    SELECT *, coalesce(nullif(product, ''), 'unknown') AS browser,
           CASE WHEN strpos(details, ';') > 1 THEN split_part(details, ';', 1) ELSE 'unknown' END AS device
    FROM agents
)"""

# SELECT list for click counts per minute and page.
PAGE_MINUTE_COLUMNS_SQL = """date_trunc('minute', event_time) AS window_start,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, page_url, count(*) AS click_count"""
