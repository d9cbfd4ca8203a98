"""Detection of traffic spikes, drops and outages in a count log.

A minute is *observed* if any page has a count for it; otherwise the site or the counting job was down. A page's
*baseline* is its mean count over the observed minutes in a lookback window, so downtime is not reported as a drop
and recovery is not reported as a spike.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
)

from footfall.functions.numbers import floor_div, sum_if
from footfall.functions.time import DAY, MINUTE, period_start_from_index, period_index
from footfall.operators.catalogue import critical_pages, filter_by_pages
from footfall.operators.counts import get_latest_counts
from footfall.operators.ordered import with_running_aggregate, with_rolling_sum
from footfall.operators.skew import broadcast_if_small
from footfall.workspace import materialize

MINUTES_PER_DAY = DAY // MINUTE


@dataclass(frozen=True)
class Baseline:
    """Baseline settings: the lookback in wall-clock minutes and the minimum number that must be observed."""

    minutes: int = 30
    min_observed: int = 10


def minute_counts(count_log: DataFrame) -> DataFrame:
    """Return the ``click_count`` per page and ``minute`` index."""
    return get_latest_counts(count_log).select(
        "page_url", period_index("window_start", MINUTE).alias("minute"), "click_count"
    )


def observed_minutes(count_log: DataFrame) -> DataFrame:
    return count_log.select(
        period_index("window_start", MINUTE).alias("minute")
    ).distinct()


def day_of_minute(minute: Column) -> Column:
    return floor_div(minute, MINUTES_PER_DAY)


def detect_spikes(
    count_log: DataFrame,
    factor: int = 3,
    min_clicks: int = 20,
    baseline: Baseline = Baseline(),
) -> DataFrame:
    """Return the minutes where a page's count is at least ``min_clicks`` and ``factor`` times its baseline."""
    click_count = col("click_count")
    rolling_counts = with_rolling_sum(
        minute_counts(count_log),
        ["page_url"],
        "minute",
        "click_count",
        "recent_clicks",
        baseline.minutes,
        MINUTES_PER_DAY,
    )
    return (
        rolling_counts.filter(click_count >= min_clicks)
        .withColumn("clicks_before", col("recent_clicks") - click_count)
        .join(_minutes_with_baseline(count_log, baseline), "minute")
        .filter(click_count * col("observed_before") >= factor * col("clicks_before"))
        .select(
            "page_url",
            period_start_from_index(col("minute"), MINUTE).alias("window_start"),
            "click_count",
            (col("clicks_before") / col("observed_before")).alias("baseline"),
        )
    )


def detect_critical_drops(
    count_log: DataFrame,
    catalogue: DataFrame,
    factor: int = 4,
    min_baseline: int = 10,
    baseline: Baseline = Baseline(),
) -> DataFrame:
    """Return runs of consecutive minutes where a critical page's count is at most its baseline / ``factor``."""
    clicks_before = col("clicks_before")
    observed_before = col("observed_before")
    # Exploding each count into the minutes whose baseline includes it also creates rows for zero-click minutes.
    drops = (
        minute_counts(filter_by_pages(count_log, critical_pages(catalogue)))
        .withColumn("ahead", explode(sequence(lit(0), lit(baseline.minutes))))
        .groupBy("page_url", (col("minute") + col("ahead")).alias("minute"))
        .agg(
            sum_if(col("ahead") == 0, "click_count").alias("clicks"),
            sum_if(col("ahead") > 0, "click_count").alias("clicks_before"),
        )
        .join(_minutes_with_baseline(count_log, baseline), "minute")
        .filter(
            (clicks_before >= min_baseline * observed_before)
            & (factor * col("clicks") * observed_before <= clicks_before)
        )
    )
    run_id = col("minute") - row_number().over(
        Window.partitionBy("page_url").orderBy("minute")
    )
    return (
        drops.withColumn("run", run_id)
        .groupBy("page_url", "run")
        .agg(
            period_start_from_index(F.min("minute"), MINUTE).alias("drop_start"),
            period_start_from_index(F.max("minute") + 1, MINUTE).alias("drop_end"),
            F.sum("clicks").alias("clicks"),
            min_by(clicks_before / observed_before, "minute").alias("baseline"),
        )
        .drop("run")
    )


def detect_outages(count_log: DataFrame) -> DataFrame:
    """Return runs of consecutive unobserved minutes, with site-wide clicks for the minutes just before and after."""
    minute_totals = (
        minute_counts(count_log)
        .groupBy("minute")
        .agg(F.sum("click_count").alias("clicks"))
    )
    traffic = minute_totals.withColumn("traffic", struct("minute", "clicks"))
    with_previous = with_running_aggregate(
        traffic, F.max, "traffic", "before", order="minute", blocks=[day_of_minute]
    )
    gap_start = col("before.minute") + 1
    return with_previous.filter(col("minute") > gap_start).select(
        period_start_from_index(gap_start, MINUTE).alias("outage_start"),
        period_start_from_index(col("minute"), MINUTE).alias("outage_end"),
        (col("minute") - gap_start).alias("minutes"),
        col("before.clicks").alias("clicks_before"),
        col("clicks").alias("clicks_after"),
    )


def _minutes_with_baseline(count_log: DataFrame, baseline: Baseline) -> DataFrame:
    """Return the observed minutes that have enough history for a baseline, with their ``observed_before`` count."""
    minutes = observed_minutes(count_log).withColumn("one", lit(1))
    eligible_minutes = materialize(
        with_rolling_sum(
            minutes, [], "minute", "one", "observed", baseline.minutes, MINUTES_PER_DAY
        )
        .select("minute", (col("observed") - 1).alias("observed_before"))
        .filter(col("observed_before") >= baseline.min_observed)
    )
    return broadcast_if_small(eligible_minutes)
