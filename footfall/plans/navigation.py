"""Reports on sessions and navigation paths."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import navigation, sessions
from footfall.operators.affinity import find_co_viewed_pages
from footfall.plans.inputs import CATALOGUE_CTE, VISITS_CTE, read_catalogue, read_visits


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each visitor's sessions. A session ends after more than 30 minutes of inactivity."""
    return sessions.summarize_sessions(read_visits(spark, data_dir))


SESSIONS_SQL = f"""WITH {VISITS_CTE}
SELECT user_id, session_start, max(event_time) AS session_end, count(*) AS clicks, count(DISTINCT page_url) AS pages,
       arg_min(page_url, step) AS entry_page, arg_max(page_url, step) AS exit_page
FROM visits GROUP BY ALL"""


def problem_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions where repeated reloads or backtracking between two pages suggest the visitor is stuck."""
    return sessions.find_stuck_sessions(read_visits(spark, data_dir))


PROBLEM_SESSIONS_SQL = f"""WITH {VISITS_CTE}, signs AS (
    SELECT *, page_url = previous_page AND lag(stay) OVER session <= 10 AS is_reload,
           page_url <> previous_page AND page_url = lag(page_url, 2) OVER session AS is_backtrack
    FROM visits WINDOW session AS (PARTITION BY user_id, session_start ORDER BY step)
)
SELECT user_id, session_start, count(*) AS clicks, count(*) FILTER (is_reload) AS reloads,
       count(*) FILTER (is_backtrack) AS backtracks
FROM signs GROUP BY ALL HAVING reloads + backtracks >= 3 AND 3 * (reloads + backtracks) >= clicks"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitions between each pair of pages."""
    return navigation.transitions(read_visits(spark, data_dir))


TRANSITIONS_SQL = f"""WITH {VISITS_CTE}
SELECT page_url AS from_page, next_page AS to_page, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY page_url) AS share
FROM visits WHERE next_page IS NOT NULL GROUP BY page_url, next_page"""


def top_navigation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 three-page navigation paths by session count."""
    return navigation.find_top_paths(read_visits(spark, data_dir))


TOP_PATHS_SQL = f"""WITH {VISITS_CTE}, paths AS (
    SELECT user_id, session_start, page_url AS first_page, lead(page_url) OVER session AS second_page,
           lead(page_url, 2) OVER session AS third_page
    FROM visits WHERE page_url IS DISTINCT FROM previous_page
    WINDOW session AS (PARTITION BY user_id, session_start ORDER BY step)
), totals AS (
    SELECT first_page, second_page, third_page, count(DISTINCT (user_id, session_start)) AS sessions,
           count(*) AS occurrences
    FROM paths WHERE third_page IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY sessions DESC, first_page, second_page, third_page))::INT AS place, *
FROM totals QUALIFY place <= 100"""


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions that reach each stage of the ordered funnel: product, cart, checkout."""
    return navigation.compute_funnel(
        read_visits(spark, data_dir), read_catalogue(spark, data_dir)
    )


FUNNEL_SQL = f"""WITH {VISITS_CTE}, {CATALOGUE_CTE}, routes AS (
    SELECT session_start, string_agg('<' || coalesce(page_type, '') || '>', '' ORDER BY step) AS route
    FROM visits LEFT JOIN catalogue USING (page_url) GROUP BY user_id, session_start
)
SELECT session_start::DATE AS day, count(*) AS sessions,
       count(*) FILTER (route LIKE '%<product>%') AS reached_product,
       count(*) FILTER (route LIKE '%<product>%<cart>%') AS reached_cart,
       count(*) FILTER (route LIKE '%<product>%<cart>%<checkout>%') AS reached_checkout,
       reached_checkout / sessions AS conversion
FROM routes GROUP BY day"""


def traffic_source_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions, bounces and checkout conversions per day and traffic source."""
    return navigation.compute_source_conversions(
        read_visits(spark, data_dir), read_catalogue(spark, data_dir)
    )


SOURCE_CONVERSIONS_SQL = f"""WITH {VISITS_CTE}, {CATALOGUE_CTE}, sessions AS (
    SELECT session_start, count(*) AS clicks, count(*) FILTER (page_type = 'checkout') > 0 AS converted,
           regexp_extract(split_part(arg_min(page_url, step), '#', 1), '(?s)[?](.*)', 1) AS query
    FROM visits LEFT JOIN catalogue USING (page_url) GROUP BY user_id, session_start
)
SELECT session_start::DATE AS day,
       coalesce(nullif(url_decode(replace(regexp_extract('&' || query, '&from=([^&]*)', 1), '+', ' ')), ''), 'direct')
           AS source,
       count(*) AS sessions, count(*) FILTER (clicks = 1) AS bounces, count(*) FILTER (converted) AS checkouts,
       checkouts / count(*) AS conversion
FROM sessions GROUP BY day, source"""


def entry_exit_bounce_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, exits and bounces per page."""
    return navigation.count_entries_and_exits(read_visits(spark, data_dir))


ENTRIES_AND_EXITS_SQL = f"""WITH {VISITS_CTE}
SELECT page_url, count(*) AS clicks, count(*) FILTER (step = 1) AS entries,
       count(*) FILTER (next_page IS NULL) AS exits, count(*) FILTER (step = 1 AND next_page IS NULL) AS bounces,
       exits / count(*) AS exit_rate, bounces / nullif(entries, 0) AS bounce_rate
FROM visits GROUP BY page_url"""


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dwell time per page, measured as the time until the session's next click."""
    return navigation.compute_dwell_times(read_visits(spark, data_dir))


DWELL_TIMES_SQL = f"""WITH {VISITS_CTE}
SELECT page_url, count(*) AS stays, avg(stay) AS mean_seconds,
       list(stay ORDER BY stay)[(count(*) + 1) // 2] AS median_seconds,
       list(stay ORDER BY stay)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM visits WHERE stay IS NOT NULL GROUP BY ALL"""


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-viewed products for each product, ranked by shared session count."""
    return find_co_viewed_pages(
        read_visits(spark, data_dir), read_catalogue(spark, data_dir)
    )


VIEWED_TOGETHER_SQL = f"""WITH {VISITS_CTE}, {CATALOGUE_CTE}, seen AS (
    SELECT DISTINCT user_id, session_start, page_url
    FROM visits JOIN catalogue USING (page_url) WHERE page_type = 'product'
), shared AS (
    SELECT one.page_url, other.page_url AS other_page, count(*) AS shared_sessions
    FROM seen AS one JOIN seen AS other USING (user_id, session_start)
    WHERE one.page_url <> other.page_url GROUP BY ALL
)
SELECT page_url, (row_number() OVER (PARTITION BY page_url ORDER BY shared_sessions DESC, other_page))::INT AS place,
       other_page, shared_sessions
FROM shared QUALIFY place <= 5"""
