"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. For each bit, a binary classifier over character n-grams separates the languages with a
one from those with a zero. Any two codewords differ in half their bits, which tolerates some classifier errors.
Loss-weighted decoding (Escalera et al., 2008) selects the codeword with the lowest loss, weighting each bit by its
classifier's accuracy on that language.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    crc32,
    create_map,
    lit,
    pmod,
)

from footfall.llm.arrays import Ragged, category_table, code_points, iter_slices
from footfall.llm.columns import sanitize_text, with_struct_fields
from footfall.llm.examples import lot, presample_fraction
from footfall.llm.tasks import (
    ARRAY_CHUNK_SCHEMA,
    to_array_chunks,
    apply_batched_udf,
    ship_library,
    sum_array_chunks,
)
from footfall.operators.ordered import top_n_per_group
from footfall.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 14
_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_SLICE = 32

# Scale factor applied to classifier outputs before the logistic loss. The training targets are 1 and -1.
_SHARPNESS = 8.0


def build_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to seven languages, otherwise a Hadamard code."""
    bits = max(0, min(n_languages - 1, max(6, (n_languages - 1).bit_length())))
    rows = np.array(sorted(range(2**bits), key=int.bit_count)[:n_languages], int)
    return np.where(
        np.bitwise_count(rows[:, None] & np.arange(1, 2**bits)) % 2, -1.0, 1.0
    )


def compute_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Return square-rooted relative frequencies of each text's hashed letter n-grams, or zeros if it has no letters."""
    chars = code_points(pc.utf8_lower(texts))
    categories = category_table(("L",), ("M",))[chars.values]
    has_letter = (
        np.diff(np.searchsorted(np.flatnonzero(categories == 0), chars.offsets)) > 0
    )
    padding = _MAX_NGRAM_LENGTH - 1
    pad_idx = np.repeat(
        np.concatenate([chars.offsets[:-1], chars.offsets[1:]]), padding
    )
    letters = Ragged.of_lengths(
        np.insert(chars.values * (categories < 2), pad_idx, 0),
        chars.lengths() + 2 * padding,
    )

    row_offsets = letters.row_numbers() * _BUCKETS
    hashes = np.zeros(len(letters.values), np.uint32)
    flat_idx = np.empty((_MAX_NGRAM_LENGTH, len(hashes)), np.int64)
    for length in range(_MAX_NGRAM_LENGTH):
        hashes = (
            np.roll(hashes ^ (hashes >> 15), 1) + letters.values
        ) * _HASH_MULTIPLIER
        np.add(row_offsets, hashes >> (32 - _BUCKET_BITS), out=flat_idx[length])
    counts = (
        np.bincount(flat_idx.ravel(), minlength=len(texts) * _BUCKETS)
        .reshape(-1, _BUCKETS)
        .astype(np.float32)
    )
    # Ignore n-grams with no letters, which all hash to bucket 0.
    counts[:, 0] = 0
    counts *= (has_letter / np.maximum(counts.sum(axis=1), 1))[:, None]
    return np.sqrt(counts, out=counts)


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC classifier. ``weights`` and the per-language leave-one-out ``accuracy`` have one column per bit."""

    languages: tuple[str, ...]
    weights: np.ndarray
    accuracy: np.ndarray

    def decode(self, outputs: np.ndarray) -> np.ndarray:
        """Convert each text's classifier outputs to per-language probabilities."""
        bit_weights = self.accuracy + 1e-3
        bit_weights *= bit_weights.shape[1] / np.maximum(
            bit_weights.sum(axis=1, keepdims=True), 1e-3
        )
        losses = np.logaddexp(
            0, -_SHARPNESS * outputs[:, None, :] * build_codewords(len(self.languages))
        )
        distances = (bit_weights * losses).sum(axis=2)
        likelihoods = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        profiles = compute_ngram_profiles(texts)
        probs = self.decode(profiles @ self.weights)
        has_letter = profiles.any(axis=1)
        predictions = np.array(self.languages, object)[probs.argmax(axis=1)]
        return (
            np.where(has_letter, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letter,
        )

    def identify(self, docs: DataFrame, min_confidence: float = 0.9) -> DataFrame:
        """Predict the language of each full ``text``, adding or replacing ``lang_pred``, ``score`` and ``ambiguous``.

        Scores range from 0 to 1, and those below ``min_confidence`` are flagged as ambiguous. Null texts and texts with
        no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to the language that
        sorts first. Preserves all rows, including duplicates, and does not shuffle.
        """
        schema = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})
        prediction = apply_batched_udf(
            self.predict, schema, sanitize_text(), max_rows=_TEXTS_PER_SLICE
        )
        return with_struct_fields(docs, prediction).withColumn(
            "ambiguous", col("score") < min_confidence
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 1_000,
    shard_docs: int = 1_000,
    l2_penalty: float = 0.1,
) -> LanguageModel:
    """Train on the ``text`` of up to ``max_examples`` documents per ``lang``, sampled by text hash.

    Rows with no language or no letters are dropped and texts are deduplicated, so such rows can't dominate a
    language's sample. The examples are split into shards stratified by language, each shard fits all bits with ridge
    regression, and the per-shard models are averaged.
    """
    ship_library(docs.sparkSession)
    examples = _sample_examples(docs.filter(col("lang").isNotNull()), max_examples)
    counts = _count_by_language(examples, F.count("*"))
    languages = tuple(counts)
    codewords = build_codewords(len(counts))
    n_examples = sum(counts.values())

    def fit_shard(shard: pa.Table) -> pa.Table:
        texts = shard["text"].combine_chunks()
        profiles = np.empty((len(texts), _BUCKETS), np.float32)
        for batch in iter_slices(texts, max_rows=_TEXTS_PER_SLICE):
            profiles[batch] = compute_ngram_profiles(texts[batch])
        classes = pc.index_in(shard["lang"], pa.array(languages)).to_numpy()
        weights, held_out_outputs = _fit_ridge(profiles, codewords[classes], l2_penalty)
        n_correct = np.eye(len(languages))[classes].T @ (
            held_out_outputs * codewords[classes] > 0
        )
        partial = np.vstack(
            [
                weights * len(texts) / n_examples,
                n_correct / np.array(list(counts.values()))[:, None],
            ]
        )
        return pa.table(to_array_chunks(partial))

    shard = pmod(
        col("place") + crc32("lang"), lit(max(1, math.ceil(n_examples / shard_docs)))
    )
    partials = (
        examples.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(fit_shard, ARRAY_CHUNK_SCHEMA)
    )
    fitted = sum_array_chunks(partials, _BUCKETS + len(languages), codewords.shape[1])
    return LanguageModel(
        languages, fitted[:_BUCKETS].astype(np.float32), fitted[_BUCKETS:]
    )


def _sample_examples(docs: DataFrame, max_examples: int) -> DataFrame:
    hashed = docs.filter(col("text").rlike(r"\p{L}")).select(
        "lang", "text", lot("text").alias("lot")
    )
    counts = _count_by_language(hashed, approx_count_distinct("lot", rsd=0.02))
    fractions = {
        language: presample_fraction(max_examples, count)
        for language, count in counts.items()
    }
    fraction_map = create_map(
        *(lit(x) for entry in fractions.items() for x in entry)
    ).cast("map<string, double>")
    candidates = hashed.filter(col("lot") < fraction_map[col("lang")]).distinct()
    return materialize(top_n_per_group(candidates, ["lang"], ["lot"], max_examples))


def _count_by_language(docs: DataFrame, count_expr: Column) -> dict[str, int]:
    counts = dict(
        docs.groupBy("lang")
        .agg(count_expr)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    return counts


def _fit_ridge(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge regression in dual form, returning the weights and each row's leave-one-out predictions."""
    inverse = np.linalg.inv(features @ features.T + l2_penalty * np.eye(len(features)))
    dual_coefs = inverse @ targets
    return (
        features.T @ dual_coefs.astype(features.dtype),
        targets - dual_coefs / np.diag(inverse)[:, None],
    )
