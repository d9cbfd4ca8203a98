"""Click counts per event-time window, and queries over the running totals that the streaming job writes.

The streaming job appends a window's total every time it is updated, so a *count log* contains multiple rows per
window and page. Totals are cumulative: the maximum is the current count, and summing the rows would overcount.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    window,
)

from footfall.functions.time import (
    MINUTE,
    in_range,
    timestamp_literal,
    format_interval,
    shift_for_watermark,
    period_start,
    shift_timestamp,
    utc_day,
)

# Allowed lateness: how long a streaming window stays open, measured from its end to the maximum event time seen.
LATENESS = 2 * MINUTE


def aggregate_windows(
    clicks: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    length: timedelta = MINUTE,
    slide: timedelta | None = None,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Aggregate a batch or streaming DataFrame by ``keys`` and half-open, epoch-aligned ``event_time`` windows.

    The first output columns are ``window_start`` and ``window_end``. In streaming mode, once a window is past the
    ``lateness`` threshold, its state is evicted and late clicks are dropped. Lateness has no effect in batch mode.
    Pass ``slide`` for sliding windows; it must evenly divide ``length``.
    """
    slide = slide or length
    if length % slide:
        raise ValueError(f"windows of {length} can't start every {slide}")
    # Replicate each click into the last slide of every window containing it. The watermark delay offsets this shift.
    shifted_times = [
        shift_timestamp("event_time", i * slide) for i in range(length // slide)
    ]
    windowed = clicks.withColumn(
        "_clock",
        explode(array(*shifted_times)) if len(shifted_times) > 1 else shifted_times[0],
    ).withColumn("window_end", shift_timestamp(period_start("_clock", slide), slide))
    totals = (
        windowed.filter(col("event_time").isNotNull())
        .withColumn("_clock", shift_for_watermark("_clock", slide))
        .withWatermark("_clock", format_interval(lateness + length - slide))
        .groupBy(window("_clock", format_interval(slide)), "window_end", *keys)
        .agg(*aggregates)
    )
    return totals.select(
        shift_timestamp("window_end", -length).alias("window_start"), "*"
    ).drop("window")


def count_by_window(
    clicks: DataFrame,
    keys: Sequence[str] = ("page_url",),
    length: timedelta = MINUTE,
    slide: timedelta | None = None,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Return the ``click_count`` for each window and key with at least one click. Events are not deduplicated."""
    return aggregate_windows(
        clicks, keys, [count("*").alias("click_count")], length, slide, lateness
    )


def get_latest_counts(
    count_log: DataFrame,
    keys: Sequence[str] = ("page_url",),
    length: timedelta = MINUTE,
) -> DataFrame:
    """Deduplicate a count log to the latest count per window and key. ``length`` is the log's window duration."""
    return (
        count_log.groupBy("window_start", *keys)
        .agg(F.max("click_count").alias("click_count"))
        .select(
            "window_start",
            shift_timestamp("window_start", length).alias("window_end"),
            *keys,
            "click_count",
        )
    )


def clicks_per_page(
    count_log: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return ``total_clicks``, ``active_minutes`` and ``last_window`` per page, optionally within a time range."""
    return (
        get_latest_counts(count_log.filter(in_range("window_start", start, end)))
        .groupBy("page_url")
        .agg(
            F.sum("click_count").alias("total_clicks"),
            count("*").alias("active_minutes"),
            F.max("window_start").alias("last_window"),
        )
    )


def max_window_start(count_log: DataFrame) -> Column:
    """Return the maximum ``window_start`` of a count log as a scalar subquery."""
    return count_log.agg(F.max("window_start")).scalar()


def get_latest_window(
    count_log: DataFrame, as_of: datetime | None = None, length: timedelta = MINUTE
) -> DataFrame:
    """Return the page counts of the latest stored window, or the latest one starting at or before ``as_of``."""
    if as_of is not None:
        count_log = count_log.filter(col("window_start") <= timestamp_literal(as_of))
    return get_latest_counts(
        count_log.filter(col("window_start") == max_window_start(count_log)),
        length=length,
    )


def compute_stored_totals(count_log: DataFrame) -> DataFrame:
    """Return ``stored_rows``, ``stored_sum`` and the latest ``click_count`` per window and page of a count log."""
    return count_log.groupBy("window_start", "page_url").agg(
        count("*").alias("stored_rows"),
        F.sum("click_count").alias("stored_sum"),
        F.max("click_count").alias("click_count"),
    )


def audit_overcounts(count_log: DataFrame) -> DataFrame:
    """Report, per day, how much summing a count log overcounts clicks and how many rows are exact duplicates."""
    page_minutes = count_log.groupBy("window_start", "page_url").agg(
        count("*").alias("stored_rows"),
        count_distinct("window_end", "click_count").alias("distinct_rows"),
        F.sum("click_count").alias("plain_sum"),
        F.max("click_count").alias("click_count"),
    )
    return page_minutes.groupBy(utc_day("window_start").alias("day")).agg(
        F.sum("stored_rows").alias("stored_rows"),
        (F.sum("stored_rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        count("*").alias("page_minutes"),
        F.sum("plain_sum").alias("plain_sum"),
        F.sum("click_count").alias("true_clicks"),
        (F.sum("plain_sum") / F.sum("click_count")).alias("overcount_ratio"),
    )


def dropped_clicks(clicks: DataFrame, count_log: DataFrame) -> DataFrame:
    """Return the minutes and pages where the count log has fewer clicks than a full recount."""
    recount = count_by_window(clicks).select(
        "window_start", "page_url", col("click_count").alias("all_clicks")
    )
    logged_count = coalesce("click_count", lit(0))
    return (
        recount.join(get_latest_counts(count_log), ["window_start", "page_url"], "left")
        .select(*recount.columns, logged_count.alias("counted_clicks"))
        .withColumn("dropped_clicks", col("all_clicks") - col("counted_clicks"))
        .filter(col("dropped_clicks") > 0)
    )
