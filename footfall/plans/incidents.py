"""Incident detection on the stored counts: spikes, drops and outages."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import incidents
from footfall.plans.inputs import (
    CATALOGUE_CTE,
    MINUTE_COUNTS_CTE,
    read_catalogue,
    read_count_log,
)

_BASELINE_WINDOW_SQL = "ORDER BY window_start RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING"

_OBSERVED_MINUTES_CTE = f"""{MINUTE_COUNTS_CTE}, observed AS (
    SELECT window_start, count(*) OVER ({_BASELINE_WINDOW_SQL}) AS minutes_before
    FROM (SELECT DISTINCT window_start FROM log)
)"""


def page_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes in which a page had at least 20 clicks and at least 3 times its trailing 30-minute average."""
    return incidents.detect_spikes(read_count_log(spark, data_dir))


SPIKES_SQL = f"""WITH {_OBSERVED_MINUTES_CTE}, compared AS (
    SELECT *, coalesce(sum(click_count) OVER (PARTITION BY page_url {_BASELINE_WINDOW_SQL}), 0) AS clicks_before
    FROM counts JOIN observed USING (window_start)
)
SELECT page_url, window_start, click_count, clicks_before / minutes_before AS baseline
FROM compared WHERE minutes_before >= 10 AND click_count >= 20 AND click_count * minutes_before >= 3 * clicks_before"""


def critical_page_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals in which a high-traffic critical page fell to 25% or less of its trailing 30-minute average."""
    return incidents.detect_critical_drops(
        read_count_log(spark, data_dir), read_catalogue(spark, data_dir)
    )


CRITICAL_DROPS_SQL = f"""WITH {_OBSERVED_MINUTES_CTE}, {CATALOGUE_CTE}, grid AS (
    SELECT *, unnest((SELECT list(page_url) FROM catalogue WHERE is_critical)) AS page_url FROM observed
), drops AS (
    SELECT page_url, window_start, minutes_before, coalesce(click_count, 0) AS clicks,
           sum(click_count) OVER (PARTITION BY page_url {_BASELINE_WINDOW_SQL}) AS clicks_before
    FROM grid LEFT JOIN counts USING (page_url, window_start)
    QUALIFY minutes_before >= 10 AND clicks_before >= 10 * minutes_before
        AND 4 * clicks * minutes_before <= clicks_before
), runs AS (
    SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY page_url ORDER BY window_start)) AS run
    FROM drops
)
SELECT page_url, min(window_start) AS drop_start, max(window_start) + INTERVAL 1 MINUTE AS drop_end,
       sum(clicks)::BIGINT AS clicks, arg_min(clicks_before / minutes_before, window_start) AS baseline
FROM runs GROUP BY page_url, run"""


def traffic_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intervals with no counts for any page, indicating that the site or the counting job was down."""
    return incidents.detect_outages(read_count_log(spark, data_dir))


OUTAGES_SQL = f"""WITH {MINUTE_COUNTS_CTE}, site AS (
    SELECT window_start, sum(click_count)::BIGINT AS clicks FROM counts GROUP BY ALL
), gaps AS (
    SELECT lag(window_start) OVER by_time + INTERVAL 1 MINUTE AS outage_start, window_start AS outage_end,
           lag(clicks) OVER by_time AS clicks_before, clicks AS clicks_after
    FROM site WINDOW by_time AS (ORDER BY window_start)
)
SELECT outage_start, outage_end, date_diff('minute', outage_start, outage_end) AS minutes, clicks_before, clicks_after
FROM gaps WHERE outage_start < outage_end"""
