"""A toxicity classifier trained without negative labels.

Moderation labels toxic documents and leaves the rest unlabelled. Non-negative positive-unlabelled (nnPU) learning
(Kiryo et al., 2017) estimates the loss on non-toxic text as the loss on unlabelled text minus the contribution of its
toxic fraction. The estimate is clamped at zero, since negative values would reward overfitting.

The classifier is linear in term densities, where terms are words and, for inflected languages, word prefixes. Spark
selects the terms that are significantly overrepresented in the positive examples. It then partitions all unlabelled
text into random shards, trains a classifier on each shard against the positives, and averages the models.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from footfall.llm.arrays import (
    Ragged,
    category_table,
    code_points,
    distinct,
    hash_spans,
    read_uint64_at,
    find_runs,
    iter_slices,
)
from footfall.llm.columns import sanitize_text, with_struct_fields
from footfall.llm.examples import (
    sample_labelled_texts,
    aggregate_labels_by_text,
    weight_texts,
)
from footfall.llm.tasks import (
    ARRAY_CHUNK_SCHEMA,
    to_array_chunks,
    apply_batched_udf,
    ship_library,
    sum_arrays,
    sum_array_chunks,
)
from footfall.workspace import materialize

_PREFIX_LENGTHS = range(3, 9)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20

# Density is a term's frequency within one text, scaled so that one occurrence per hundred words is about 1.
_HIT_DTYPE = np.dtype([("term", "<i4"), ("density", "<f4")])
_DENSITY_WORDS = 100
_SMOOTHING_WORDS = 30

# A term is discriminative if its count in toxic texts reaches this log-likelihood ratio against the expected count,
# and if the term alone raises the probability of toxicity by this fraction of the gap between the prior and 1.
_MIN_SURPRISE = 4.0
_MIN_EVIDENCE = 0.25

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1
# Adam's epsilon. It damps updates for rare terms, whose gradients are far below this value.
_GRADIENT_FLOOR = 3e-3


def _term_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hash keys for each word and its proper prefixes (0 if the word is too short), plus per-text offsets."""
    chars = code_points(pc.utf8_lower(texts))
    starts, lengths = find_runs(
        category_table(("L", "M", "N"))[chars.values] == 0, chars.offsets
    )
    char_bytes = (chars.values + (chars.values >> 8) * 131).astype(np.uint8)
    prefixes = read_uint64_at(char_bytes, starts)
    keys = np.empty((1 + len(_PREFIX_LENGTHS), len(starts)), np.uint64)
    keys[0] = hash_spans(char_bytes, starts, lengths)
    for row, length in enumerate(_PREFIX_LENGTHS, 1):
        keys[row] = (
            (prefixes & np.uint64(256**length - 1))
            * _ODD_MULTIPLIER
            * (lengths > length)
        )
    return keys.T, np.searchsorted(starts, chars.offsets)


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary of terms, stored as sorted hash keys."""

    keys: np.ndarray

    @cached_property
    def _may_hold(self) -> np.ndarray:
        """A membership prefilter indexed by a key's leading bits, which lets most words skip the binary search."""
        table = np.zeros(2**_FILTER_BITS, bool)
        table[self.keys >> np.uint64(64 - _FILTER_BITS)] = True
        return table

    def hits(self, texts: pa.Array) -> Ragged:
        """Return the lexicon terms found in each text, with their densities."""
        keys, offsets = _term_keys(texts)
        key_types, word_indices = np.nonzero(
            self._may_hold[(keys.T >> np.uint64(64 - _FILTER_BITS)).view(np.int64)]
        )
        lookup_keys = keys[word_indices, key_types]
        term_ids = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        rows = Ragged(keys, offsets).row_numbers()[word_indices]
        packed_ids, counts = np.unique(
            (rows << 32 | term_ids)[self.keys[term_ids] == lookup_keys],
            return_counts=True,
        )
        hits = np.empty(len(packed_ids), _HIT_DTYPE)
        hits["term"] = packed_ids & 0xFFFFFFFF
        hits["density"] = np.sqrt(
            _DENSITY_WORDS
            * counts
            / (np.diff(offsets)[packed_ids >> 32] + _SMOOTHING_WORDS)
        )
        return Ragged.of_rows(hits, packed_ids >> 32, len(texts))


class _DesignMatrix:
    """A sparse matrix of term densities with a trailing intercept column. ``texts`` holds each row's text count."""

    def __init__(self, hits: Ragged, texts: np.ndarray | None = None):
        self.n_rows = hits.n_rows
        self._rows = hits.row_numbers()
        self._texts = texts
        self._terms = hits.values["term"].astype(np.int64)
        self._values = hits.values["density"].astype(float)

    def chances(self, weights: np.ndarray) -> np.ndarray:
        margins = (
            np.bincount(self._rows, self._values * weights[self._terms], self.n_rows)
            + weights[-1]
        )
        return (1 + np.tanh(margins / 2)) / 2

    def mean_chance(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the weighted mean of :meth:`chances` (the sigmoid loss for all-negative labels) and its gradient."""
        probs = self.chances(weights)
        sample_weights = self._texts / self._texts.sum()
        margin_grads = probs * (1 - probs) * sample_weights
        term_grads = np.bincount(
            self._terms, self._values * margin_grads[self._rows], len(weights) - 1
        )
        return (probs * sample_weights).sum(), np.append(term_grads, margin_grads.sum())


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per lexicon term, followed by the intercept."""

    lexicon: Lexicon
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _DesignMatrix(self.lexicon.hits(texts)).chances(self.weights)

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add a toxicity ``score`` in [0, 1] for each ``text``, and ``predicted``, which is 1 at or above ``threshold``.

        Existing columns with those names are overwritten. Null and empty texts have no terms and get the lowest score.
        All rows are preserved, including duplicates, and no shuffle is needed.
        """
        score = apply_batched_udf(
            lambda texts: [self.probabilities(texts)],
            pa.schema({"score": pa.float64()}),
            sanitize_text(),
        )
        return with_struct_fields(docs, score).withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_examples: int = 5_000,
    max_terms: int = 4_000,
    shard_docs: int = 20_000,
    l2_penalty: float = 3e-5,
) -> ToxicityModel:
    """Fit a model on all ``docs``, using the ``doc_id`` values in ``confirmed`` as positive (toxic) labels.

    ``prior`` is the toxic fraction of *distinct* texts. Duplicates share their weight in both risk terms. Otherwise one
    heavily duplicated toxic text would look like many unlabelled positives to be found among the non-toxic texts.

    At most ``max_examples`` confirmed texts are used. Null, duplicate and unknown ids are ignored. If there are no
    confirmed documents or no discriminative terms, every text scores 0.

    Every term found in two or more of those examples is counted across all ``docs``. Of the terms that prove
    discriminative, the lexicon keeps the top ``max_terms`` by log-likelihood ratio.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior must lie between 0 and 1")
    docs = docs.select("doc_id", sanitize_text().alias("text"))
    text_labels = materialize(
        aggregate_labels_by_text(
            docs, confirmed.select("doc_id", lit(1).alias("label"))
        )
    )
    sample = sample_labelled_texts(docs, text_labels, max_examples)
    toxic = materialize(
        sample.groupBy("doc_id").agg(F.max("text").alias("text")).select("text")
    )
    unlabelled, n_unlabelled = weight_texts(docs)
    lexicon = _select_discriminative_terms(
        toxic, unlabelled, n_unlabelled, prior, max_terms
    )
    if not len(lexicon.keys):
        return ToxicityModel(lexicon, np.array([-np.inf]))

    hits_col = apply_batched_udf(
        lambda texts: [lexicon.hits(texts).to_binary()],
        pa.schema({"hits": pa.binary()}),
        col("text"),
    )
    positives = _build_design_matrix(
        with_struct_fields(toxic, hits_col).groupBy("hits").count().toArrow()
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = _train(
            positives, _build_design_matrix(shard), len(lexicon.keys), prior, l2_penalty
        )
        return pa.table(
            to_array_chunks(weights * pc.sum(shard["count"]).as_py() / n_unlabelled)
        )

    # Deduplicate on text hash and hits. Most texts match no term, so they collapse to a single count per shard.
    per_text = (
        with_struct_fields(docs, hits_col)
        .select(xxhash64("text").alias("text_hash"), "hits")
        .distinct()
    )
    shard = pmod("text_hash", lit(math.ceil(n_unlabelled / shard_docs))).alias("shard")
    hit_counts = per_text.groupBy(shard, "hits").count()
    weight_chunks = hit_counts.groupBy("shard").applyInArrow(
        train_shard, ARRAY_CHUNK_SCHEMA
    )
    return ToxicityModel(
        lexicon, sum_array_chunks(weight_chunks, len(lexicon.keys) + 1)
    )


def _train(
    positives: _DesignMatrix,
    unlabelled: _DesignMatrix,
    n_terms: int,
    prior: float,
    l2_penalty: float,
) -> np.ndarray:
    """Minimise the nnPU risk under the sigmoid loss with Adam. Term weights are constrained to be non-negative.

    The risk is divided by the prior, so the L2 penalty has the same strength for any prior.
    """
    weights, moment1, moment2 = np.zeros((3, n_terms + 1))
    weights[-1] = math.log(prior)
    for step in range(1, _TRAINING_STEPS + 1):
        (pos_mean, pos_grad), (unl_mean, unl_grad) = positives.mean_chance(
            weights
        ), unlabelled.mean_chance(weights)
        neg_risk = unl_mean / prior - pos_mean
        neg_risk_grad = unl_grad / prior - pos_grad
        gradient = (neg_risk_grad if neg_risk > 0 else 0) - pos_grad
        gradient[:-1] += l2_penalty * weights[:-1]
        moment1 += 0.1 * (gradient - moment1)
        moment2 += 0.01 * (gradient**2 - moment2)
        weights -= (
            _LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + _GRADIENT_FLOOR)
        )
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


def _build_design_matrix(hit_counts: pa.Table) -> _DesignMatrix:
    ordered = hit_counts.sort_by("hits")
    return _DesignMatrix(
        Ragged.of_arrow(ordered["hits"].combine_chunks(), _HIT_DTYPE),
        ordered["count"].to_numpy(),
    )


def _select_discriminative_terms(
    toxic: DataFrame,
    unlabelled: DataFrame,
    n_unlabelled: int,
    prior: float,
    max_terms: int,
) -> Lexicon:
    """Select the terms most overrepresented in toxic versus unlabelled texts. All are ranked before truncation."""
    ship_library(toxic.sparkSession)
    # Require at least two examples per term: in a large corpus, any name or typo in one text would look significant.
    doc_freqs = (
        toxic.mapInArrow(_count_terms, "key long, texts long")
        .groupBy("key")
        .agg(F.sum("texts").alias("texts"))
        .filter(col("texts") > 1)
        .toArrow()
    )
    keys, order = np.unique(
        doc_freqs["key"].to_numpy().view(np.uint64), return_index=True
    )
    candidates = Lexicon(keys)
    observed = doc_freqs["texts"].to_numpy()[order]
    if not len(keys):
        return candidates

    def count_candidates(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(len(keys))
        for rows in (batch[row_slice] for row_slice in iter_slices(batch["text"])):
            hits = candidates.hits(rows["text"])
            np.add.at(
                counts,
                hits.values["term"],
                rows["weight"].to_numpy()[hits.row_numbers()],
            )
        return counts

    # The weights sum to integer text counts. Round so that floating-point summation order can't break ties.
    expected = (
        np.rint(sum_arrays(unlabelled, count_candidates, len(keys)))
        * toxic.count()
        / n_unlabelled
    )
    llr = observed * np.log(observed / expected) - (observed - expected)
    posterior = prior * observed / expected
    eligible = np.flatnonzero(
        (llr >= _MIN_SURPRISE) & (posterior >= prior + (1 - prior) * _MIN_EVIDENCE)
    )
    return Lexicon(
        np.sort(keys[eligible[np.argsort(-llr[eligible], kind="stable")[:max_terms]]])
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], 2**21)
    ):
        keys, offsets = _term_keys(texts)
        keys_per_text = distinct(Ragged(keys.ravel(), offsets * keys.shape[1])).values
        unique_keys, counts = np.unique(
            keys_per_text[keys_per_text != 0], return_counts=True
        )
        yield pa.record_batch({"key": unique_keys.view(np.int64), "texts": counts})
