"""Dashboard aggregations over a count log: rollups, rankings, time series and traffic shares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from footfall.functions.text import canonical_url
from footfall.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    month_start,
    period_start_from_index,
    period_index,
    period_start,
    shift_timestamp,
    utc_day,
)
from footfall.operators.catalogue import (
    UNLISTED,
    UNTYPED,
    critical_pages,
    filter_by_pages,
    with_page_type,
)
from footfall.operators.counts import (
    clicks_per_page,
    get_latest_counts,
    max_window_start,
)
from footfall.operators.ordered import top_n_per_group
from footfall.operators.skew import broadcast_if_small
from footfall.workspace import materialize


def aggregate_hourly_clicks(count_log: DataFrame) -> DataFrame:
    """Compute ``clicks``, ``active_minutes`` and ``peak_minute_clicks`` per page and hour."""
    return (
        get_latest_counts(count_log)
        .groupBy(period_start("window_start", HOUR).alias("hour_start"), "page_url")
        .agg(
            F.sum("click_count").alias("clicks"),
            count("*").alias("active_minutes"),
            F.max("click_count").alias("peak_minute_clicks"),
        )
    )


def rollup_clicks(count_log: DataFrame) -> DataFrame:
    """Roll up each page's clicks, peak clicks per minute and traffic share by hour, day and month."""
    hourly_clicks = materialize(aggregate_hourly_clicks(count_log))
    start_by_grain = {
        "hour": col("hour_start"),
        "day": period_start("hour_start", DAY),
        "month": month_start("hour_start"),
    }
    period_keys = ["grain", "period_start"]

    def explode_by_grain(*grains: str) -> DataFrame:
        periods = [
            struct(
                lit(grain).alias("grain"), start_by_grain[grain].alias("period_start")
            )
            for grain in grains
        ]
        return hourly_clicks.select(
            inline(array(*periods)), "page_url", "clicks", "peak_minute_clicks"
        )

    daily_and_monthly = (
        explode_by_grain("day", "month")
        .groupBy(*period_keys, "page_url")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.max("peak_minute_clicks").alias("peak_minute_clicks"),
        )
    )
    site_totals = (
        explode_by_grain(*start_by_grain)
        .groupBy(*period_keys)
        .agg(F.sum("clicks").alias("site_clicks"))
    )
    return (
        explode_by_grain("hour")
        .union(daily_and_monthly)
        .join(broadcast_if_small(site_totals), period_keys)
        .select(
            *daily_and_monthly.columns,
            (col("clicks") / col("site_clicks")).alias("share")
        )
    )


def top_pages(count_log: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most clicked pages per hour, breaking ties by URL."""
    ranked = top_n_per_group(
        aggregate_hourly_clicks(count_log),
        ["hour_start"],
        [desc("clicks"), "page_url"],
        top_n,
    )
    return ranked.select("hour_start", "place", "page_url", "clicks")


def find_trending_pages(count_log: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hour's ``top_n`` pages by hour-over-hour click gain, skipping hours whose previous hour has no data."""
    previous_hour_window = (
        Window.partitionBy("page_url")
        .orderBy(period_index("hour_start", HOUR))
        .rangeBetween(-1, -1)
    )
    gains = (
        aggregate_hourly_clicks(count_log)
        .withColumn(
            "previous_clicks",
            coalesce(F.sum("clicks").over(previous_hour_window), lit(0)),
        )
        .withColumn("gain", col("clicks") - col("previous_clicks"))
        .filter(col("gain") > 0)
    )
    eligible_hours = count_log.select(
        shift_timestamp(period_start("window_start", HOUR), HOUR).alias("hour_start")
    ).distinct()
    return (
        top_n_per_group(gains, ["hour_start"], [desc("gain"), "page_url"], top_n)
        .join(eligible_hours, "hour_start")
        .select("hour_start", "place", "page_url", "clicks", "previous_clicks", "gain")
    )


def build_critical_page_series(
    count_log: DataFrame,
    catalogue: DataFrame,
    minutes: int = 1440,
    smoothing_minutes: int = 15,
) -> DataFrame:
    """Build a zero-filled, per-minute time series for each critical page over the last ``minutes`` of the log.

    Includes a moving average over ``smoothing_minutes``, which also uses data from just before the series starts.
    """
    lookback_minutes = minutes + smoothing_minutes - 2
    latest_start = max_window_start(count_log)
    pages = critical_pages(catalogue)
    counts = get_latest_counts(
        filter_by_pages(
            count_log.filter(
                col("window_start")
                >= shift_timestamp(latest_start, -lookback_minutes * MINUTE)
            ),
            pages,
        )
    )
    time_spine = (
        pages.withColumn("newest_minute", period_index(latest_start, MINUTE))
        .dropna()
        .withColumn("age", explode(sequence(lit(0), lit(lookback_minutes))))
        .withColumn(
            "window_start",
            period_start_from_index(col("newest_minute") - col("age"), MINUTE),
        )
    )
    rolling_window = (
        Window.partitionBy("page_url")
        .orderBy("window_start")
        .rowsBetween(1 - smoothing_minutes, 0)
    )
    return (
        time_spine.join(counts, ["page_url", "window_start"], "left")
        .fillna({"click_count": 0})
        .withColumn(
            "moving_average",
            F.sum("click_count").over(rolling_window) / smoothing_minutes,
        )
        .filter(col("age") < minutes)
        .select("page_url", "window_start", "click_count", "moving_average")
    )


def compute_page_type_shares(count_log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each page type's ``share`` of daily clicks and its ``planned_share`` based on catalogue weights."""
    planned_shares = (
        catalogue.groupBy(coalesce("page_type", lit(UNTYPED)).alias("page_type"))
        .agg(F.sum("weight").alias("weight"))
        .select(
            "page_type",
            try_divide("weight", catalogue.agg(F.sum("weight")).scalar()).alias(
                "planned_share"
            ),
        )
    )
    return (
        with_page_type(get_latest_counts(count_log), catalogue)
        .groupBy(utc_day("window_start").alias("day"), "page_type")
        .agg(F.sum("click_count").alias("clicks"))
        .withColumn(
            "share", col("clicks") / F.sum("clicks").over(Window.partitionBy("day"))
        )
        .join(planned_shares, "page_type", "left")
        .fillna({"planned_share": 0.0})
        .select("day", "page_type", "clicks", "share", "planned_share")
    )


def sum_clicks_by_canonical_url(count_log: DataFrame) -> DataFrame:
    """Return total clicks and the number of URL variants per canonical URL."""
    return (
        clicks_per_page(count_log)
        .groupBy(canonical_url("page_url").alias("canonical_url"))
        .agg(
            count("*").alias("url_variants"),
            F.sum("total_clicks").alias("total_clicks"),
        )
    )


def find_catalogue_mismatches(
    count_log: DataFrame, catalogue: DataFrame, site_url: str
) -> DataFrame:
    """Reconcile the site's traffic with the catalogue by canonical URL and return the mismatches.

    ``finding`` is 'unlisted' for a clicked page missing from the catalogue, 'retired' for a clicked page with a
    non-positive weight, and 'unvisited' for a page with a positive weight but no clicks.
    """
    url = col("canonical_url")
    root_url = canonical_url(lit(site_url))
    is_on_site = (url == root_url) | url.startswith(concat(root_url, lit("/")))
    catalogue_weights = catalogue.groupBy(
        canonical_url("page_url").alias("canonical_url")
    ).agg(F.max("weight").alias("weight"))
    clicks = col("total_clicks")
    weight = col("weight")
    finding = (
        when(weight.isNull() & is_on_site, UNLISTED)
        .when((weight <= 0) & (clicks > 0), "retired")
        .when((weight > 0) & (clicks == 0), "unvisited")
    )
    return (
        sum_clicks_by_canonical_url(count_log)
        .join(catalogue_weights, "canonical_url", "full")
        .fillna({"total_clicks": 0})
        .select(url, finding.alias("finding"), clicks)
        .dropna()
    )
