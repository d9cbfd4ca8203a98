"""Audience reports: browsers and devices, visitor counts and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, year

from footfall.operators import audience
from footfall.plans.inputs import CLICKS_CTE, CLIENTS_CTE, read_clicks
from footfall.sources.table import Partitioning, Table
from footfall.workspace import work_folder


def browser_device_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks and visitors per hour, browser and device, to detect client-specific failures."""
    return audience.aggregate_client_traffic(read_clicks(spark, data_dir))


CLIENT_TRAFFIC_SQL = f"""WITH {CLICKS_CTE}, {CLIENTS_CTE}
SELECT date_trunc('hour', event_time) AS hour_start, browser, device, count(*) AS clicks,
       count(DISTINCT user_id) AS users
FROM clients GROUP BY ALL"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-by-day retention for each daily cohort of new visitors."""
    return audience.retention(read_clicks(spark, data_dir))


RETENTION_SQL = f"""WITH {CLICKS_CTE}, cohorts AS (
    SELECT user_id, min(event_time)::DATE AS cohort_day FROM clicks GROUP BY ALL
), sizes AS (
    SELECT cohort_day, count(*) AS cohort_users FROM cohorts GROUP BY ALL
)
SELECT cohort_day, (event_time::DATE - cohort_day)::INT AS days_later, count(DISTINCT user_id) AS active_users,
       cohort_users, count(DISTINCT user_id) / cohort_users AS retention
FROM clicks JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, days_later, cohort_users"""


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a cardinality sketch per page and day, and use them to estimate daily and monthly unique visitors."""
    monthly_partitioning = Partitioning("month", 100 * year("day") + month("day"))
    schema = "day date, page_url string, clicks bigint, sketch binary"
    sketch_table = Table(
        spark,
        work_folder(spark, "visitor-sketches"),
        schema,
        monthly_partitioning,
        ["day"],
    ).create()
    sketch_table.append(
        audience.build_daily_visitor_sketches(read_clicks(spark, data_dir))
    )
    return audience.estimate_visitors_from_sketches(sketch_table.read().drop("month"))


# Exact counts for validating the estimates.
EXACT_VISITORS_SQL = f"""WITH {CLICKS_CTE}
SELECT grain, date_trunc(grain, event_time)::DATE, page_url, count(*), count(DISTINCT user_id)
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM clicks) GROUP BY ALL"""


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages, IP addresses and visitors with at least 0.5% of all clicks, using bounded memory."""
    return audience.find_heavy_hitters(read_clicks(spark, data_dir))


# Exact click counts for all values, including infrequent ones.
EXACT_FREQUENCIES_SQL = f"""WITH {CLICKS_CTE}
SELECT field, value, count(*), (SELECT count(*) FROM clicks)
FROM (UNPIVOT clicks ON page_url, ip_address, user_id INTO NAME field VALUE value) WHERE value <> ''
GROUP BY field, value"""
