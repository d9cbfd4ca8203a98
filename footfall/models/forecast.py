"""Forecast next-minute clicks per critical page with exponential smoothing that adapts immediately to level shifts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lit,
    min_by,
    sequence,
    struct,
    try_divide,
)

from footfall.functions.time import MINUTE, period_start_from_index
from footfall.operators.catalogue import critical_pages, filter_by_pages
from footfall.operators.incidents import (
    MINUTES_PER_DAY,
    day_of_minute,
    minute_counts,
    observed_minutes,
)
from footfall.operators.ordered import with_lookback, with_running_aggregate
from footfall.workspace import materialize

# Candidate smoothing factors: the fraction of the latest error applied to the forecast when it is within normal noise.
SMOOTHING_CANDIDATES = (0.1, 0.2, 0.4)

# Counts have a standard deviation of about sqrt(level). An error beyond this many deviations is a level shift.
NOISE_WIDTH = 3

# Number of observed minutes in the smoothing window.
LOOKBACK_STEPS = 30


def backtest(
    log: DataFrame, catalogue: DataFrame, alphas: Sequence[float] = SMOOTHING_CANDIDATES
) -> DataFrame:
    """Return one-step-ahead forecasts and actual counts per critical page for the last 20% of observed minutes.

    Each page uses the smoothing factor in ``alphas`` with the lowest absolute error on the first 80%. Minutes with no
    rows at all are skipped rather than treated as 0, and each forecast only uses counts from earlier minutes.
    """
    minutes = _index_observed_minutes(log)
    num_steps = minutes.count()
    is_train = col("step") < num_steps - num_steps // 5
    series = with_lookback(
        _build_dense_series(log, critical_pages(catalogue), minutes, num_steps),
        ["page_url"],
        "step",
        LOOKBACK_STEPS,
        MINUTES_PER_DAY,
        lambda window: {
            "past": collect_list("click_count").over(
                window.rowsBetween(-LOOKBACK_STEPS, -1)
            )
        },
    )
    forecast = _smooth_counts(col("past"), col("smoothing"))
    # The series is small but expensive to smooth, so repartition for more parallelism than its size would give it.
    best_alphas = (
        series.filter(is_train)
        .repartition(log.sparkSession.sparkContext.defaultParallelism, "step")
        .withColumn("smoothing", explode(lit(list(alphas))))
        .groupBy("page_url", "smoothing")
        .agg(F.sum(F.abs(col("click_count") - forecast)).alias("error"))
        .groupBy("page_url")
        .agg(min_by("smoothing", struct("error", "smoothing")).alias("smoothing"))
    )
    return (
        series.filter(~is_train)
        .join(best_alphas, "page_url")
        .select(
            "page_url",
            period_start_from_index(col("minute"), MINUTE).alias("window_start"),
            "click_count",
            forecast.alias("forecast"),
        )
    )


def _index_observed_minutes(log: DataFrame) -> DataFrame:
    """Return the observed minutes with a zero-based, chronological ``step`` index."""
    minutes = materialize(observed_minutes(log)).withColumn("one", lit(1))
    indexed = with_running_aggregate(
        minutes, F.sum, "one", "step", order="minute", blocks=[day_of_minute]
    )
    return materialize(indexed.select("minute", "step").fillna({"step": 0}))


def _build_dense_series(
    log: DataFrame, pages: DataFrame, minutes: DataFrame, num_steps: int
) -> DataFrame:
    """Return the click count for every page and step, filling gaps with 0. Steps are exploded in day-sized chunks."""
    first_step = col("first_step")
    return (
        pages.withColumn(
            "first_step",
            explode(sequence(lit(0), lit(num_steps), lit(MINUTES_PER_DAY))),
        )
        .withColumn(
            "step", explode(sequence(first_step, first_step + MINUTES_PER_DAY - 1))
        )
        .join(minutes, "step")
        .join(
            minute_counts(filter_by_pages(log, pages)), ["page_url", "minute"], "left"
        )
        .fillna({"click_count": 0})
    )


def _smooth_counts(counts: Column, alpha: Column) -> Column:
    """Return the smoothed level of an array of counts ordered oldest first, or 0 if the array is empty."""

    def update_level(level: Column, count: Column) -> Column:
        error = count - level
        adaptive_alpha = 1 - try_divide(NOISE_WIDTH**2 * (level + 1), error * error)
        return level + greatest(alpha, adaptive_alpha) * error

    return aggregate(
        counts, coalesce(get(counts, 0), lit(0)).cast("double"), update_level
    )
