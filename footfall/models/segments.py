"""Segment visitors by the page types they view."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit

from footfall.operators.catalogue import PAGE_TYPES, with_page_type
from footfall.workspace import cached, materialize


def build_visitor_profiles(clicks: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each visitor's total ``clicks`` and a ``profile`` array with the share of clicks per page type."""
    shares = [
        count_if(col("page_type") == page_type) / count("*") for page_type in PAGE_TYPES
    ]
    return (
        with_page_type(clicks, catalogue)
        .groupBy("user_id")
        .agg(count("*").alias("clicks"), array(*shares).alias("profile"))
    )


def segment_visitors(
    clicks: DataFrame,
    catalogue: DataFrame,
    num_segments: int = 5,
    min_clicks: int = 5,
    num_runs: int = 2,
) -> DataFrame:
    """Assign a ``segment`` to each visitor with at least ``min_clicks`` clicks by running k-means on the profiles.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` seeded runs is used.
    """
    profiles = materialize(
        build_visitor_profiles(clicks, catalogue).filter(col("clicks") >= min_clicks)
    )
    # Spark's k-means fails with fewer than two distinct points.
    if not profiles.agg(F.min("profile") < F.max("profile")).first()[0]:
        return profiles.select("user_id", "clicks", lit(0).alias("segment"))
    points = profiles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(k=num_segments, tol=0.01, predictionCol="segment")
    with cached(points.select("features")) as features:
        models = [k_means.setSeed(seed).fit(features) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).select("user_id", "clicks", "segment")
