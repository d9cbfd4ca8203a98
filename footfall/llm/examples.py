"""Sampling and weighting of training examples for classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from footfall.operators import skew

_SAMPLE_HASH_RANGE = 2**53


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` belongs to ``fold``. Fold assignments are stable as the corpus grows."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def lot(*key_cols: str) -> Column:
    """Hash the key columns to a pseudorandom sampling key in [0, 1) that is deterministic across task runs."""
    return pmod(xxhash64(*key_cols), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE


def presample_fraction(sample_size: int, population_size: int) -> float:
    """Return a threshold that the ``sample_size`` smallest sampling keys fall below with very high probability.

    Rows above it don't need to be sorted or shuffled.
    """
    return (sample_size + 6 * sample_size**0.5 + 20) / population_size


def aggregate_labels_by_text(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the minimum ``doc_id`` and mean ``label`` per distinct labelled text. Shuffles hashes, not texts."""
    return (
        docs.select("doc_id", xxhash64("text").alias("text_hash"))
        .join(labels.select("doc_id", "label").dropna(), "doc_id")
        .groupBy("text_hash")
        .agg(
            F.min("doc_id").alias("doc_id"),
            avg(col("label").cast("double")).alias("label"),
        )
        .drop("text_hash")
    )


def weight_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each row's ``text`` and ``weight``, and the distinct text count. Weights sum to 1 per distinct text.

    Duplicates are counted by hash. Texts are only shuffled if the table of duplicate counts is too large to
    broadcast; the weights are the same either way.
    """
    hashed = docs.select("text", xxhash64("text").alias("text_hash"))
    dup_counts = skew.LookupTable(
        hashed.groupBy("text_hash").count().filter(col("count") > 1), "text_hash"
    )
    n_dups = dup_counts.table.agg(F.sum(col("count") - 1)).first()[0] or 0
    weight = coalesce(1 / col("count"), lit(1.0))
    return (
        dup_counts.join(hashed, "text_hash", "left").select(
            "text", weight.alias("weight")
        ),
        docs.count() - n_dups,
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Null labels are dropped, and multiple labels for a document are averaged. The sampled labels are broadcast to
    avoid shuffling the texts.
    """
    valid_labels = labels.dropna(subset=["doc_id", "label"])
    sample = valid_labels.groupBy("doc_id").agg(
        avg(col("label").cast("double")).alias("label")
    )
    n_labelled = sample.count()
    if n_labelled > max_examples:
        candidates = sample.filter(
            lot("doc_id") < presample_fraction(max_examples, n_labelled)
        )
        sample = candidates.orderBy(lot("doc_id")).limit(max_examples)
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
