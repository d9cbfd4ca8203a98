"""A quality classifier over document statistics: kernel ridge regression with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) turn a Gaussian kernel into a fixed-size linear model. Its normal
equations are sums over the examples, so each partition computes partial sums and only a small system has to be solved.
Accumulating the sums per fold yields out-of-fold scores, which are used to fit the calibration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from footfall.llm.columns import sanitize_text, with_struct_fields
from footfall.llm.examples import sample_labelled_texts
from footfall.llm.tasks import apply_batched_udf, sum_arrays
from footfall.llm.text_statistics import STATISTICS, compute_text_statistics
from footfall.workspace import materialize

_FOLDS = 3

# Clip each statistic to this many standard deviations from its mean, so outliers stay close to the training data.
_MAX_Z_SCORE = 5.0

_SCORE_BINS = np.linspace(-0.5, 1.5, 401)


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised statistics, plus a bias term."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        projections = (
            np.clip(
                (statistics - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
            )
            @ self.frequencies
        )
        features = np.hstack([np.cos(projections), np.sin(projections)]) / np.sqrt(
            projections.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: tuple[np.ndarray, np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        statistics = compute_text_statistics(texts)
        return np.interp(
            self.features(statistics) @ self.weights, *self.calibration
        ) * statistics.any(axis=1)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability that ``text`` is high quality, and ``predicted``, 1 if ``score >= threshold``.

        Existing columns with those names are overwritten. A text that is null or has no words scores 0. All rows are
        preserved, including duplicates, and no shuffle is needed.
        """
        score = apply_batched_udf(
            lambda texts: [self.probabilities(texts)],
            pa.schema({"score": pa.float64()}),
            sanitize_text(),
        )
        return with_struct_fields(docs, score).withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 192,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.03,
    max_examples: int = 100_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` documents whose ``label`` is 1 (high quality) or 0.

    ``bandwidth`` is the kernel width in standard deviations. Null labels and labels with no matching document are
    ignored. With no examples, every text with words scores 0.5; with examples of only one class, it scores that class.
    """
    examples = _build_examples(docs, labels, max_examples)
    n_features = 2 * n_frequencies + 1

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [(_to_feature_matrix(batch) ** power).sum(axis=0) for power in range(3)]
        )

    count, total, sum_squares = sum_arrays(
        examples, compute_moments, 3, len(STATISTICS)
    )
    mean = total / np.maximum(count, 1)
    std = np.sqrt(np.maximum(sum_squares / np.maximum(count, 1) - mean**2, 1e-4))
    random_frequencies = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), n_frequencies)
    )
    features = FourierFeatures(mean, std, random_frequencies)

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.column_stack([features(_to_feature_matrix(batch)), batch["label"]])
        folds = (rows[batch["fold"].to_numpy() == fold] for fold in range(_FOLDS))
        return np.array([fold[:, :-1].T @ fold for fold in folds])

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            equations[:, :-1] + l2_penalty * np.eye(n_features), equations[:, -1]
        )

    equations_by_fold = sum_arrays(
        examples, compute_normal_equations, _FOLDS, n_features, n_features + 1
    )
    out_of_fold_weights = np.array(
        [
            solve_ridge(equations_by_fold.sum(axis=0) - held_out)
            for held_out in equations_by_fold
        ]
    )

    def compute_score_histogram(batch: pa.RecordBatch) -> np.ndarray:
        out_of_fold_scores = (
            features(_to_feature_matrix(batch))
            * out_of_fold_weights[batch["fold"].to_numpy()]
        ).sum(axis=1)
        bins = np.searchsorted(_SCORE_BINS[:-1], out_of_fold_scores)
        return np.array(
            [
                np.bincount(bins, weights, len(_SCORE_BINS))
                for weights in (None, batch["label"])
            ]
        )

    calibration = fit_isotonic_curve(
        _SCORE_BINS, *sum_arrays(examples, compute_score_histogram, 2, len(_SCORE_BINS))
    )
    return QualityModel(
        features, solve_ridge(equations_by_fold.sum(axis=0)), calibration
    )


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to ``positives / counts`` at ascending ``scores`` by pooling adjacent violators."""
    non_empty = counts > 0
    if not non_empty.any():
        return np.array([0.0]), np.array([0.5])
    pools: list[np.ndarray] = []
    for pool in np.column_stack([positives, counts, non_empty])[non_empty]:
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_positives, pooled_counts, pool_sizes = np.array(pools).T
    return scores[non_empty], np.repeat(
        np.clip(pooled_positives / pooled_counts, 0, 1), pool_sizes.astype(int)
    )


def _build_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    schema = pa.schema(dict.fromkeys(STATISTICS, pa.float64()))
    statistics = apply_batched_udf(
        lambda texts: compute_text_statistics(texts).T, schema, sanitize_text()
    )
    fold = pmod(xxhash64("text"), lit(_FOLDS)).alias("fold")
    examples = with_struct_fields(
        sample_labelled_texts(docs, labels, max_examples), statistics
    )
    return materialize(examples.select(*STATISTICS, "label", fold).hint("rebalance"))


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name] for name in STATISTICS])
