"""Plans that run a live view over the full stored log and return its output."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.time import DAY
from footfall.plans.inputs import (
    CATALOGUE_CTE,
    MESSAGE_CLICKS_CTE,
    MINUTE_COUNTS_CTE,
    PAGE_MINUTE_COLUMNS_SQL,
    read_catalogue,
    read_count_log,
    stream_messages,
)
from footfall.streaming.alerts import CriticalPageAlerts
from footfall.streaming.jobs import (
    ZERO_INTERVAL,
    LiveView,
    create_temporary_job,
    await_queries,
)
from footfall.streaming.journeys import AbandonedCarts, PageFlow
from footfall.streaming.replay import Replay
from footfall.streaming.retries import UniqueClickCounts
from footfall.streaming.rollups import HourlyTotals
from footfall.streaming.windows import (
    ActiveUsers,
    AddressRateAlerts,
    LiveSessions,
    PageTypeCounts,
    TopPages,
)
from footfall.workspace import work_folder


def _refresh_and_read_view(
    view: LiveView, spark: SparkSession, data_dir: str
) -> DataFrame:
    await_queries(
        view.start(
            stream_messages(spark, data_dir),
            create_temporary_job(spark, type(view).__name__),
        )
    )
    return view.read()


def stream_page_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per minute and page type, looking up the type in the catalogue as clicks arrive."""
    view = PageTypeCounts(
        spark, work_folder(spark, "type-counts"), read_catalogue(spark, data_dir)
    )
    return _refresh_and_read_view(view, spark, data_dir)


PAGE_TYPE_COUNTS_SQL = f"""WITH {MESSAGE_CLICKS_CTE}, {CATALOGUE_CTE}
SELECT date_trunc('minute', event_time) AS window_start,
       CASE WHEN page_path IS NULL THEN 'unlisted' ELSE coalesce(catalogue.page_type, 'untyped') END AS page_type,
       count(*) AS click_count
FROM clicks LEFT JOIN catalogue USING (page_url) GROUP BY ALL"""


def stream_sliding_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages by clicks in five-minute windows that slide every minute."""
    return _refresh_and_read_view(
        TopPages(spark, work_folder(spark, "top-pages")), spark, data_dir
    )


SLIDING_TOP_PAGES_SQL = f"""WITH {MESSAGE_CLICKS_CTE}, windows AS (
    SELECT page_url, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start FROM clicks
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, page_url))::INT AS place,
       page_url, count(*) AS click_count
FROM windows GROUP BY window_start, page_url QUALIFY place <= 10"""


def stream_approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct visitor count in five-minute windows that slide every minute."""
    return _refresh_and_read_view(
        ActiveUsers(spark, work_folder(spark, "active-users")), spark, data_dir
    )


# Exact counts to compare the estimates against.
EXACT_ACTIVE_USERS_SQL = f"""WITH {MESSAGE_CLICKS_CTE}
SELECT start, start + INTERVAL 5 MINUTE, count(*), count(DISTINCT user_id)
FROM (SELECT user_id, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS start FROM clicks)
GROUP BY ALL"""


def stream_address_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each IP address with 30 or more clicks in a one-minute tumbling window."""
    return _refresh_and_read_view(
        AddressRateAlerts(spark, work_folder(spark, "rate-alerts")), spark, data_dir
    )


ADDRESS_RATE_ALERTS_SQL = f"""WITH {MESSAGE_CLICKS_CTE}
SELECT date_trunc('minute', event_time) AS window_start, ip_address, count(*) AS click_count,
       min(event_time) AS first_click, max(event_time) AS last_click
FROM clicks WHERE ip_address NOT IN ('', 'unknown') GROUP BY ALL HAVING click_count >= 30"""


def stream_critical_page_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute alerts for traffic drops and spikes on critical pages, including minutes with no clicks."""
    view = CriticalPageAlerts(
        spark, work_folder(spark, "page-alerts"), read_catalogue(spark, data_dir)
    )
    return _refresh_and_read_view(view, spark, data_dir)


CRITICAL_PAGE_ALERTS_SQL = f"""WITH {MESSAGE_CLICKS_CTE}, {CATALOGUE_CTE}, counts AS (
    SELECT {PAGE_MINUTE_COLUMNS_SQL} FROM clicks GROUP BY ALL
), grid AS (
    SELECT page_url, unnest((
        SELECT range(date_trunc('minute', min(broker_time)) + INTERVAL 10 MINUTE,
                     date_trunc('minute', max(broker_time)), INTERVAL 1 MINUTE) FROM bodies)) AS window_start
    FROM catalogue WHERE is_critical
), compared AS (
    SELECT grid.*, coalesce(sum(click_count) FILTER (counts.window_start = grid.window_start), 0)::BIGINT AS clicks,
           sum(click_count) FILTER (counts.window_start < grid.window_start)::BIGINT AS previous_clicks
    FROM grid JOIN counts ON counts.page_url = grid.page_url
        AND counts.window_start BETWEEN grid.window_start - INTERVAL 10 MINUTE AND grid.window_start
    GROUP BY ALL
)
SELECT page_url, window_start,
       CASE WHEN 40 * clicks <= previous_clicks THEN 'drop' WHEN 10 * clicks >= 3 * previous_clicks THEN 'spike' END
           AS alert, clicks AS click_count, previous_clicks
FROM compared WHERE previous_clicks >= 10 AND alert IS NOT NULL"""


def stream_dedup_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks per page and minute after deduplicating tracker retries."""
    return _refresh_and_read_view(
        UniqueClickCounts(spark, work_folder(spark, "unique-counts")), spark, data_dir
    )


UNIQUE_CLICK_COUNTS_SQL = f"""WITH {MESSAGE_CLICKS_CTE}, firsts AS (
    SELECT * FROM clicks
    QUALIFY coalesce(event_id, '') = '' OR message_offset = min(message_offset) OVER (PARTITION BY event_id)
)
SELECT {PAGE_MINUTE_COLUMNS_SQL} FROM firsts GROUP BY ALL"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the click stream and return both closed sessions and those still open when it ends."""
    view = LiveSessions(spark, work_folder(spark, "closed-sessions"))
    job = create_temporary_job(spark, "sessions")
    await_queries(view.start(stream_messages(spark, data_dir), job))
    return view.read().unionByName(view.still_open(job))


MESSAGE_SESSIONS_SQL = f"""WITH {MESSAGE_CLICKS_CTE}, openings AS (
    SELECT user_id, event_time, coalesce(event_time > lag(event_time) OVER timeline + INTERVAL 30 MINUTE, true) AS opens
    FROM clicks WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time)
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS clicks
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS session FROM openings)
GROUP BY user_id, session"""


def stream_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions in five-minute tumbling windows."""
    return _refresh_and_read_view(
        PageFlow(spark, work_folder(spark, "page-flow")), spark, data_dir
    )


PAGE_FLOW_SQL = f"""WITH {MESSAGE_CLICKS_CTE}, pairs AS (
    SELECT event_time, lag(event_time) OVER timeline AS from_time, lag(page_url) OVER timeline AS from_page,
           page_url AS to_page
    FROM (SELECT DISTINCT user_id, event_time, page_url FROM clicks)
    WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, page_url)
)
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, from_page, to_page, count(*) AS moves
FROM pairs WHERE event_time <= from_time + INTERVAL 30 MINUTE GROUP BY ALL"""


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart visits that were not followed by a checkout within 15 minutes."""
    view = AbandonedCarts(
        spark, work_folder(spark, "abandoned-carts"), read_catalogue(spark, data_dir)
    )
    return _refresh_and_read_view(view, spark, data_dir)


ABANDONED_CARTS_SQL = f"""WITH {MESSAGE_CLICKS_CTE}, {CATALOGUE_CTE}, typed AS (
    SELECT user_id, event_time, page_type FROM clicks JOIN catalogue USING (page_url)
)
SELECT DISTINCT user_id, event_time AS cart_time, event_time + INTERVAL 15 MINUTE AS deadline
FROM typed AS cart
WHERE page_type = 'cart' AND event_time + INTERVAL 17 MINUTE < (SELECT max(broker_time) FROM bodies)
    AND NOT EXISTS (FROM typed WHERE page_type = 'checkout' AND user_id = cart.user_id
                        AND event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 15 MINUTE)"""


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly page totals from running minute totals replayed in three out-of-order batches."""
    view = HourlyTotals(
        spark, work_folder(spark, "hourly-totals"), partition_length=DAY
    )
    job = create_temporary_job(spark, "hourly-rollup", ZERO_INTERVAL)
    Replay.shuffled(read_count_log(spark, data_dir), batches=3).run(
        lambda totals_df: [view.start(totals_df, job)]
    )
    return view.read()


HOURLY_TOTALS_SQL = f"""WITH {MINUTE_COUNTS_CTE}
SELECT date_trunc('hour', window_start) AS hour_start, page_url, sum(click_count)::BIGINT AS clicks,
       count(*) AS active_minutes
FROM counts GROUP BY ALL"""
