"""Dashboard reports, all computed from the stored running totals."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import counts, traffic
from footfall.plans.inputs import (
    CATALOGUE_CTE,
    MINUTE_COUNTS_CTE,
    DEFAULT_SITE_URL,
    read_catalogue,
    read_count_log,
    get_site_url,
)

_HOURLY_CLICKS_CTE = f"""{MINUTE_COUNTS_CTE}, hours AS (
    SELECT date_trunc('hour', window_start) AS hour_start, page_url, sum(click_count)::BIGINT AS clicks
    FROM counts GROUP BY ALL
)"""


def latest_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest count (the maximum running total) per minute and page."""
    return counts.get_latest_counts(read_count_log(spark, data_dir))


LATEST_COUNTS_SQL = f"WITH {MINUTE_COUNTS_CTE} SELECT * FROM counts"


def dashboard_clicks_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total clicks per page."""
    return counts.clicks_per_page(read_count_log(spark, data_dir)).select(
        "page_url", "total_clicks"
    )


CLICKS_PER_PAGE_SQL = f"""WITH {MINUTE_COUNTS_CTE}
SELECT page_url, sum(click_count)::BIGINT AS total_clicks FROM counts GROUP BY ALL"""


def dashboard_last_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clicks per page for the latest stored minute."""
    return counts.get_latest_window(read_count_log(spark, data_dir))


LAST_MINUTE_SQL = f"WITH {MINUTE_COUNTS_CTE} SELECT * FROM counts WHERE window_start = (SELECT max(window_start) FROM log)"


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each page's clicks, peak clicks per minute and traffic share by hour, day and month."""
    return traffic.rollup_clicks(read_count_log(spark, data_dir))


ROLLUP_SQL = f"""WITH {MINUTE_COUNTS_CTE}, periods AS (
    SELECT grain, date_trunc(grain, window_start) AS period_start, page_url, sum(click_count)::BIGINT AS clicks,
           max(click_count) AS peak_minute_clicks
    FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM counts) GROUP BY ALL
)
SELECT *, clicks / sum(clicks) OVER (PARTITION BY grain, period_start) AS share FROM periods"""


def top_pages_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most clicked pages per hour."""
    return traffic.top_pages(read_count_log(spark, data_dir))


TOP_PAGES_SQL = f"""WITH {_HOURLY_CLICKS_CTE}
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY clicks DESC, page_url))::INT AS place,
       page_url, clicks
FROM hours QUALIFY place <= 10"""


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top 5 pages by hour-over-hour click gain."""
    return traffic.find_trending_pages(read_count_log(spark, data_dir))


TRENDING_PAGES_SQL = f"""WITH {_HOURLY_CLICKS_CTE}, gains AS (
    SELECT later.*, coalesce(earlier.clicks, 0) AS previous_clicks, later.clicks - previous_clicks AS gain
    FROM hours AS later LEFT JOIN hours AS earlier
        ON earlier.page_url = later.page_url AND earlier.hour_start = later.hour_start - INTERVAL 1 HOUR
    WHERE later.hour_start - INTERVAL 1 HOUR IN (SELECT hour_start FROM hours)
)
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY gain DESC, page_url))::INT AS place,
       page_url, clicks, previous_clicks, gain
FROM gains WHERE gain > 0 QUALIFY place <= 5"""


def critical_page_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 24 hours of zero-filled minute counts per critical page, with a 15-minute moving average."""
    return traffic.build_critical_page_series(
        read_count_log(spark, data_dir), read_catalogue(spark, data_dir)
    )


CRITICAL_SERIES_SQL = f"""WITH {MINUTE_COUNTS_CTE}, {CATALOGUE_CTE}, grid AS (
    SELECT page_url, (SELECT max(window_start) FROM log) - to_minutes(unnest(range(1440))) AS window_start
    FROM catalogue WHERE is_critical AND EXISTS (FROM log)
)
SELECT grid.*, coalesce(max(click_count) FILTER (counts.window_start = grid.window_start), 0) AS click_count,
       coalesce(sum(counts.click_count), 0) / 15 AS moving_average
FROM grid LEFT JOIN counts ON counts.page_url = grid.page_url
    AND counts.window_start BETWEEN grid.window_start - INTERVAL 14 MINUTE AND grid.window_start
GROUP BY ALL"""


def page_type_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page type's share of daily clicks and its planned share from the catalogue."""
    return traffic.compute_page_type_shares(
        read_count_log(spark, data_dir), read_catalogue(spark, data_dir)
    )


TYPE_SHARES_SQL = f"""WITH {MINUTE_COUNTS_CTE}, {CATALOGUE_CTE}, typed AS (
    SELECT page_url, weight, coalesce(page_type, 'untyped') AS page_type FROM catalogue
), days AS (
    SELECT window_start::DATE AS day, coalesce(typed.page_type, 'unlisted') AS page_type,
           sum(click_count)::BIGINT AS clicks
    FROM counts LEFT JOIN typed USING (page_url) GROUP BY ALL
)
SELECT *, clicks / sum(clicks) OVER (PARTITION BY day) AS share,
       coalesce((SELECT sum(weight) FROM typed WHERE typed.page_type = days.page_type)
                / (SELECT nullif(sum(weight), 0) FROM typed), 0) AS planned_share
FROM days"""


def canonical_page_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total clicks per page after normalizing URL variants to a canonical URL."""
    return traffic.sum_clicks_by_canonical_url(read_count_log(spark, data_dir))


_CANONICAL_URLS_CTE = f"""{MINUTE_COUNTS_CTE}, {CATALOGUE_CTE}, cut AS (
    SELECT page_url,
           split_part(split_part(trim(page_url, ' ' || chr(9) || chr(13) || chr(10)), '?', 1), '#', 1) AS url,
           regexp_extract(url, '^[hH][tT][tT][pP][sS]?://[^/]*') AS origin
    FROM (SELECT page_url FROM counts UNION SELECT page_url FROM catalogue)
), canonical AS (
    SELECT page_url,
           rtrim(translate(split_part(origin, '://', 2), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                 || substr(url, length(origin) + 1), '/') AS canonical_url
    FROM cut
)"""

CANONICAL_CLICKS_SQL = f"""WITH {_CANONICAL_URLS_CTE}
SELECT canonical_url, count(DISTINCT page_url) AS url_variants, sum(click_count)::BIGINT AS total_clicks
FROM counts JOIN canonical USING (page_url) GROUP BY ALL"""


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's unlisted or retired pages that have clicks, and active catalogue pages that have none."""
    return traffic.find_catalogue_mismatches(
        read_count_log(spark, data_dir),
        read_catalogue(spark, data_dir),
        get_site_url(spark),
    )


CATALOGUE_GAPS_SQL = f"""WITH {_CANONICAL_URLS_CTE}, pages AS (
    SELECT canonical_url, coalesce(sum(click_count), 0)::BIGINT AS total_clicks, max(weight) AS weight
    FROM canonical LEFT JOIN counts USING (page_url) LEFT JOIN catalogue USING (page_url)
    WHERE 'https://' || split_part(canonical_url, '/', 1) = '{DEFAULT_SITE_URL}' GROUP BY ALL
)
SELECT canonical_url,
       CASE WHEN weight IS NULL THEN 'unlisted' WHEN weight <= 0 AND total_clicks > 0 THEN 'retired'
            WHEN weight > 0 AND total_clicks = 0 THEN 'unvisited' END AS finding, total_clicks
FROM pages WHERE finding IS NOT NULL"""
