"""Page transition graph metrics: PageRank, click depth and the probability of reaching checkout."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.catalogue import pages_of_type
from footfall.operators.page_graph import PageGraph
from footfall.plans.inputs import CATALOGUE_CTE, VISITS_CTE, read_catalogue, read_visits


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank over the observed transitions. The scores sum to 1."""
    return PageGraph(read_visits(spark, data_dir)).importance()


PAGE_IMPORTANCE_SQL = f"""WITH RECURSIVE {VISITS_CTE}, links AS MATERIALIZED (
    SELECT page_url, next_page, count(*) / sum(count(*)) OVER (PARTITION BY page_url) AS share
    FROM visits WHERE next_page <> page_url GROUP BY page_url, next_page
), scores AS (
    SELECT 0 AS iteration, page_url, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM (SELECT DISTINCT page_url FROM visits)
    UNION ALL
    SELECT iteration + 1, page_url, n, 0.15 / n + 0.85 * (coalesce(received, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN links USING (page_url)) / n)
    FROM scores LEFT JOIN (
        SELECT next_page AS page_url, sum(score * share) AS received
        FROM scores JOIN links USING (page_url) GROUP BY next_page
    ) USING (page_url)
    WHERE iteration < 20
)
SELECT page_url, score FROM scores WHERE iteration = 20"""


def click_depth_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's minimum click depth from the home page over observed transitions; null if unreachable."""
    return PageGraph(read_visits(spark, data_dir)).depth_from(
        pages_of_type(read_catalogue(spark, data_dir), "home")
    )


CLICK_DEPTH_SQL = f"""WITH RECURSIVE {VISITS_CTE}, {CATALOGUE_CTE}, links AS MATERIALIZED (
    SELECT DISTINCT page_url, next_page FROM visits WHERE next_page IS NOT NULL
), reached(page_url, depth) USING KEY (page_url) AS (
    SELECT page_url, 0 FROM catalogue WHERE page_type = 'home'
    UNION ALL
    SELECT DISTINCT next_page, depth + 1 FROM reached JOIN links USING (page_url)
    WHERE next_page NOT IN (SELECT page_url FROM recurring.reached)
)
SELECT page_url, depth FROM (SELECT DISTINCT page_url FROM visits) LEFT JOIN reached USING (page_url)"""


def checkout_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching checkout within 20 clicks of each page, using observed transition rates."""
    checkout_pages = pages_of_type(read_catalogue(spark, data_dir), "checkout")
    return PageGraph(read_visits(spark, data_dir)).reach_probability(checkout_pages)


REACH_PROBABILITY_SQL = f"""WITH RECURSIVE {VISITS_CTE}, {CATALOGUE_CTE}, steps AS MATERIALIZED (
    SELECT page_url, next_page, count(*) AS taken, page_type IS NOT DISTINCT FROM 'checkout' AS is_goal
    FROM visits LEFT JOIN catalogue USING (page_url) GROUP BY ALL
), chances AS (
    SELECT 0 AS iteration, page_url, sum(taken)::BIGINT AS clicks, is_goal::DOUBLE AS chance FROM steps GROUP BY ALL
    UNION ALL
    SELECT (SELECT max(iteration) + 1 FROM chances), steps.page_url, sum(taken)::BIGINT,
           CASE WHEN is_goal THEN 1 ELSE sum(taken * coalesce(chance, 0)) / sum(taken) END
    FROM steps LEFT JOIN chances ON chances.page_url = next_page
    WHERE (SELECT max(iteration) FROM chances) < 20
    GROUP BY steps.page_url, is_goal
)
SELECT page_url, clicks, chance AS reach_probability FROM chances WHERE iteration = 20"""
