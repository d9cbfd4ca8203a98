"""Plans that fit a model and return its scores."""

from pyspark.sql import DataFrame, SparkSession

from footfall.models.bots import score_visitors
from footfall.models.checkout import score_sessions
from footfall.models.forecast import backtest
from footfall.models.navigation import predict_next_pages, score_session_surprisal
from footfall.models.segments import segment_visitors
from footfall.operators.catalogue import PAGE_TYPES
from footfall.plans.inputs import (
    CATALOGUE_CTE,
    CLICKS_CTE,
    MINUTE_COUNTS_CTE,
    VISITS_CTE,
    read_catalogue,
    read_clicks,
    read_count_log,
    read_visits,
)
from footfall.sources.datasets import read_table

_HOLDOUT_PREDICATE = "right(user_id, 1) IN ('0', '1', '2', '3')"


def bot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on the labelled visitors and score every visitor."""
    return score_visitors(
        read_clicks(spark, data_dir), read_table(spark, data_dir, "bot_labels")
    )


# Expected output, excluding the bot scores.
LABELLED_VISITORS_SQL = f"""WITH {CLICKS_CTE}
SELECT DISTINCT user_id, is_bot,
       CASE WHEN is_bot IS NULL THEN 'unlabelled' WHEN {_HOLDOUT_PREDICATE} THEN 'test' ELSE 'train' END AS split
FROM clicks LEFT JOIN bot_labels USING (user_id)"""


def checkout_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from each session's first three clicks whether it will reach checkout."""
    return score_sessions(read_visits(spark, data_dir), read_catalogue(spark, data_dir))


# Expected output, excluding the propensity scores.
PROPENSITY_SESSIONS_SQL = f"""WITH {VISITS_CTE}, {CATALOGUE_CTE}
SELECT user_id, session_start, count(*) FILTER (page_type = 'checkout') > 0 AS reached_checkout, {_HOLDOUT_PREDICATE} AS held_out
FROM visits LEFT JOIN catalogue USING (page_url) GROUP BY user_id, session_start
HAVING count(*) >= 3 AND count(*) FILTER (page_type = 'checkout' AND step <= 3) = 0"""


def next_page_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three most likely next pages for each catalogue page."""
    return predict_next_pages(
        read_visits(spark, data_dir), read_catalogue(spark, data_dir)
    )


# Page transitions used to train and evaluate the model.
CATALOGUE_TRANSITIONS_SQL = f"""WITH {VISITS_CTE}, {CATALOGUE_CTE}
SELECT page_url AS from_page, next_page, {_HOLDOUT_PREDICATE} AS held_out FROM visits
WHERE page_url <> next_page AND page_url IN (SELECT page_url FROM catalogue)
    AND next_page IN (SELECT page_url FROM catalogue)"""


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors with five or more clicks into five segments by their share of clicks per page type."""
    return segment_visitors(
        read_clicks(spark, data_dir), read_catalogue(spark, data_dir)
    )


# Per-visitor features used for clustering.
PROFILES_SQL = f"""WITH {CLICKS_CTE}, {CATALOGUE_CTE}
SELECT user_id, count(*) AS clicks,
       {", ".join(f"count(*) FILTER (page_type = '{name}') / count(*) AS {name}" for name in PAGE_TYPES)}
FROM clicks LEFT JOIN catalogue USING (page_url) GROUP BY user_id HAVING count(*) >= 5"""


def page_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each critical page's forecast against actual counts for the latest 20% of the stored minutes."""
    return backtest(read_count_log(spark, data_dir), read_catalogue(spark, data_dir))


# Expected output, with the forecast replaced by the naive baseline it must beat: the previous minute's count.
HOLDOUT_MINUTES_SQL = f"""WITH {MINUTE_COUNTS_CTE}, {CATALOGUE_CTE}, grid AS (
    SELECT window_start, unnest((SELECT list(page_url) FROM catalogue WHERE is_critical)) AS page_url
    FROM (SELECT DISTINCT window_start FROM log)
)
SELECT page_url, window_start, coalesce(counts.click_count, 0) AS click_count,
       coalesce(lag(counts.click_count) OVER (PARTITION BY page_url ORDER BY window_start), 0) AS last_count
FROM grid LEFT JOIN counts USING (page_url, window_start)
QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY window_start DESC)
        <= count(*) OVER (PARTITION BY page_url) // 5"""


def navigation_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each session by the mean surprisal of its page type transitions, to detect bots or faults."""
    return score_session_surprisal(
        read_visits(spark, data_dir), read_catalogue(spark, data_dir)
    )


SESSION_SURPRISE_SQL = f"""WITH {VISITS_CTE}, {CATALOGUE_CTE}, typed AS (
    SELECT user_id, session_start, coalesce(page_type, 'other') AS from_type,
           lead(coalesce(page_type, 'other')) OVER (PARTITION BY user_id, session_start ORDER BY step) AS to_type
    FROM visits LEFT JOIN catalogue USING (page_url)
), chances AS (
    SELECT *, (count(*) OVER (PARTITION BY from_type, to_type) + 1)
              / (count(*) OVER (PARTITION BY from_type) + (SELECT count(DISTINCT from_type) FROM typed)) AS chance
    FROM typed WHERE to_type IS NOT NULL
)
SELECT user_id, session_start, count(*) AS moves, avg(-ln(chance)) AS surprise
FROM chances GROUP BY ALL HAVING moves >= 5"""
