"""Pipeline stages that turn raw documents into training sequences.

Each stage takes ``(spark, docs, data_dir)``. Classifiers are trained on the labelled documents in ``data_dir`` and then
score ``docs``. Every stage except packing preserves its input columns, regardless of their names. Handling of nulls,
duplicate rows and empty tables follows the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from footfall.llm import plans
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.quality_classifier import QualityModel
from footfall.llm.secret_scan import find_secrets, redact_secrets
from footfall.llm.toxicity import ToxicityModel


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents without words."""
    return _filter_by_prediction(1, plans.trained_quality_model(spark, data_dir), docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier. Null and empty texts are kept."""
    return _filter_by_prediction(0, plans.trained_toxicity_model(spark, data_dir), docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the first per cluster and all texts without words."""
    return drop_near_duplicates(docs)


def redact_credentials(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace each secret with its verdict's marker and update ``n_chars``. All rows and null texts are preserved."""
    return redact_secrets(docs, find_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences and return the manifest. A null or empty text yields one single-token segment."""
    return plans.packing_manifest(docs)


def _filter_by_prediction(
    keep_label: int, model: QualityModel | ToxicityModel, docs: DataFrame
) -> DataFrame:
    scored_docs = model.score(docs.select(struct("*").alias("row"), "text"))
    return scored_docs.filter(col("predicted") == keep_label).select("row.*")
