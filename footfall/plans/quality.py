"""Data quality reports for the message log, the events and the stored counts."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import quality
from footfall.operators.counts import audit_overcounts
from footfall.plans.inputs import (
    CLIENTS_CTE,
    MESSAGE_CLICKS_CTE,
    MESSAGES_CTE,
    MINUTE_COUNTS_CTE,
    read_count_log,
    read_messages,
)
from footfall.sources.datasets import read_table


def ingest_health_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message log's throughput, error rate and delivery delay per arrival minute."""
    return quality.compute_ingest_health(read_messages(spark, data_dir))


INGEST_HEALTH_SQL = f"""WITH {MESSAGES_CTE}, delays AS (
    SELECT *, CASE WHEN user_id <> '' AND page_url <> ''
                   THEN (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 END AS delay
    FROM messages
)
SELECT date_trunc('minute', broker_time) AS arrival_minute, count(*) AS messages,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes, count(delay) AS clicks,
       (count(*) - count(delay)) / count(*) AS error_rate, count(*) FILTER (delay > 120) AS late_clicks,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay_seconds
FROM delays GROUP BY ALL"""


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 delivery delay for each ten-minute window of the log."""
    return quality.estimate_delay_percentiles(read_messages(spark, data_dir))


# Sorted delays per window, used to check the rank of each percentile estimate.
SORTED_DELAYS_SQL = f"""WITH {MESSAGE_CLICKS_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, broker_time),
       list_sort(list((epoch_us(broker_time) - epoch_us(event_time)) / 1e6))
FROM clicks GROUP BY ALL"""


def client_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find browsers and devices with clock skew, which can close windows early or make clicks appear late."""
    return quality.detect_clock_skew(read_messages(spark, data_dir))


CLOCK_SKEW_SQL = f"""WITH {MESSAGE_CLICKS_CTE}, {CLIENTS_CTE}, judged AS (
    SELECT *, event_time > broker_time + INTERVAL 2 MINUTE AS ahead, event_time < broker_time - INTERVAL 1 DAY AS behind
    FROM clients
)
SELECT browser, device, count(*) AS clicks, count(*) FILTER (ahead) AS ahead_clicks,
       count(*) FILTER (behind) AS behind_clicks, count(DISTINCT user_id) FILTER (ahead OR behind) AS faulty_users,
       min(broker_time) FILTER (ahead OR behind) AS first_fault
FROM judged GROUP BY ALL HAVING faulty_users > 0"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types that producers send, including those the fixed schema ignores or coerces."""
    return quality.detect_schema_drift(read_messages(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""WITH {MESSAGES_CTE}, members AS (
    SELECT broker_time, member.key AS json_key,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(member.type)
                ELSE 'number' END AS json_type
    FROM bodies, json_each(body) AS member
)
SELECT json_key, json_type, count(*) AS messages, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
       json_key IN ('event_id', 'user_id', 'page_url', 'ip_address', 'user_agent', 'timestamp')
           AND json_type IN ('string', 'null') AS expected
FROM members GROUP BY json_key, json_type"""


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string field of the events for missing values, cardinality, length and skew."""
    return quality.profile_fields(read_table(spark, data_dir, "click_events"))


FIELD_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{field}' AS field, count(*) AS total_rows, count(*) FILTER ({field} IS NULL) AS null_rows,
       count(*) FILTER ({field} = '') AS empty_rows, count(*) FILTER (regexp_full_match({field}, ' +')) AS blank_rows,
       count(DISTINCT nullif({field}, '')) AS distinct_values, coalesce(max(length({field})), 0) AS max_length,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM click_events WHERE {field} <> '' GROUP BY {field}))
           AS top_value_rows
FROM click_events"""
    for field in ("event_id", "user_id", "page_url", "ip_address", "user_agent")
)


def lateness_allowance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late clicks dropped in the worst case by each candidate watermark delay, from zero to one hour."""
    return quality.count_late_drops_by_threshold(read_messages(spark, data_dir))


LATE_DROPS_BY_THRESHOLD_SQL = f"""WITH {MESSAGE_CLICKS_CTE}, fronts AS (
    SELECT date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           max(event_time) OVER (ORDER BY message_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM clicks WHERE event_time <= broker_time + INTERVAL 2 MINUTE
), losses AS (
    SELECT allowance_seconds, (SELECT count(*) FROM fronts) AS clicks,
           (SELECT count(*) FROM fronts WHERE window_end + to_seconds(allowance_seconds) <= front) AS lost_clicks
    FROM unnest([0, 30, 60, 120, 300, 900, 3600]) AS allowances(allowance_seconds)
)
SELECT *, lost_clicks / nullif(clicks, 0) AS lost_share FROM losses"""


def count_log_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a naive sum of the stored running totals overcounts clicks per day."""
    return audit_overcounts(read_count_log(spark, data_dir))


OVERCOUNT_AUDIT_SQL = f"""WITH {MINUTE_COUNTS_CTE}, stored AS (
    SELECT window_start::DATE AS day, count(*) AS stored_rows,
           count(*) - count(DISTINCT (window_start, window_end, page_url, click_count)) AS repeated_rows,
           sum(click_count)::BIGINT AS plain_sum
    FROM log GROUP BY ALL
), resolved AS (
    SELECT window_start::DATE AS day, count(*) AS page_minutes, sum(click_count)::BIGINT AS true_clicks
    FROM counts GROUP BY ALL
)
SELECT day, stored_rows, repeated_rows, page_minutes, plain_sum, true_clicks,
       plain_sum / true_clicks AS overcount_ratio
FROM stored JOIN resolved USING (day)"""
