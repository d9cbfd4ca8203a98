"""Bot detection reports."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import bots
from footfall.plans.inputs import (
    CATALOGUE_CTE,
    CLICKS_CTE,
    VISITS_CTE,
    read_catalogue,
    read_clicks,
    read_visits,
)

_CLICKS_WITH_IP_CTE = f"{CLICKS_CTE}, addressed AS (SELECT * FROM clicks WHERE ip_address NOT IN ('', 'unknown'))"


def peak_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP addresses with at least 30 clicks in any 60-second sliding window."""
    return bots.find_peak_rates(read_clicks(spark, data_dir))


PEAK_RATES_SQL = f"""WITH {_CLICKS_WITH_IP_CTE}, rates AS (
    SELECT ip_address, event_time, count(*) OVER (
        PARTITION BY ip_address ORDER BY epoch_us(event_time) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
    FROM addressed
)
SELECT ip_address, max(rate) AS peak_clicks, first(event_time ORDER BY rate DESC, event_time) AS peak_time,
       count(*) AS total_clicks
FROM rates GROUP BY ALL HAVING peak_clicks >= 30"""


def regular_cadence_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors whose click intervals are regular enough to suggest automation."""
    return bots.find_regular_interval_visitors(read_visits(spark, data_dir))


REGULAR_CADENCE_SQL = f"""WITH {VISITS_CTE}
SELECT user_id, count(stay) AS gaps, avg(stay) AS mean_gap_seconds, stddev_pop(stay) / nullif(avg(stay), 0) AS variation
FROM visits GROUP BY ALL HAVING gaps >= 10 AND variation < 0.25"""


def address_identity_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IP addresses with at least 10 distinct user IDs in an hour, a pattern typical of login attacks."""
    return bots.detect_identity_churn(
        read_clicks(spark, data_dir), read_catalogue(spark, data_dir)
    )


IDENTITY_CHURN_SQL = f"""WITH {_CLICKS_WITH_IP_CTE}, {CATALOGUE_CTE}
SELECT ip_address, date_trunc('hour', event_time) AS hour_start, count(DISTINCT user_id) AS users,
       count(DISTINCT nullif(user_agent, '')) AS user_agents, count(*) AS clicks,
       count(*) FILTER (page_type IN ('login', 'signup')) / count(*) AS login_share
FROM addressed LEFT JOIN catalogue USING (page_url) GROUP BY ALL HAVING users >= 10"""


def page_clicks_without_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily human and bot clicks per page, identifying bots by user agent or click rate."""
    clicks = read_clicks(spark, data_dir)
    return bots.count_clicks_by_bot_status(clicks, bots.detect_bots_by_rules(clicks))


HUMAN_AND_BOT_CLICKS_SQL = f"""WITH {CLICKS_CTE}, bots AS (
    SELECT user_id FROM clicks
    WHERE regexp_matches(user_agent, '[bB][oO][tT]|[cC][rR][aA][wW][lL][eE][rR]|[sS][pP][iI][dD][eE][rR]')
    UNION
    SELECT user_id FROM clicks GROUP BY user_id, date_trunc('minute', event_time) HAVING count(*) >= 30
)
SELECT event_time::DATE AS day, page_url, count(*) - count(bots.user_id) AS human_clicks,
       count(bots.user_id) AS bot_clicks
FROM clicks LEFT JOIN bots ON bots.user_id = clicks.user_id GROUP BY ALL"""


def user_address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster user IDs into connected components linked by shared IP addresses, to detect bot networks."""
    return bots.cluster_by_shared_address(read_clicks(spark, data_dir))


ADDRESS_CLUSTERS_SQL = f"""WITH RECURSIVE {_CLICKS_WITH_IP_CTE}, uses AS MATERIALIZED (
    SELECT DISTINCT user_id, ip_address FROM addressed
), labelled(user_id, cluster_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM clicks
    UNION ALL
    SELECT other.user_id, min(labelled.cluster_id)
    FROM labelled JOIN uses AS own USING (user_id) JOIN uses AS other USING (ip_address)
        JOIN recurring.labelled AS known ON known.user_id = other.user_id
    WHERE labelled.cluster_id < known.cluster_id GROUP BY ALL
), sizes AS (
    SELECT cluster_id, count(DISTINCT user_id) AS cluster_users, count(DISTINCT ip_address) AS cluster_addresses
    FROM labelled LEFT JOIN uses USING (user_id) GROUP BY ALL
)
SELECT * FROM labelled JOIN sizes USING (cluster_id)"""
