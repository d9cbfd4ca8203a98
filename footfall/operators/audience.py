"""Audience metrics: client breakdown, unique visitors, retention and heavy hitters."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    trunc,
    when,
)

from footfall.functions.text import browser, device, is_present
from footfall.functions.time import HOUR, period_start, utc_day

# HyperLogLog sketches have 2 ** 13 registers: at most 8 kB, with a standard error of about 1.2%.
SKETCH_BITS = 13

# Per-task frequent-items sketches are pre-aggregated into this many groups before the final single-task merge.
_MERGE_GROUPS = 512


def aggregate_client_traffic(clicks: DataFrame) -> DataFrame:
    """Count clicks and distinct visitors per hour, browser and device."""
    return clicks.groupBy(
        period_start("event_time", HOUR).alias("hour_start"),
        browser("user_agent").alias("browser"),
        device("user_agent").alias("device"),
    ).agg(count("*").alias("clicks"), count_distinct("user_id").alias("users"))


def retention(clicks: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of visitors grouped by the day they were first seen."""
    return (
        clicks.select("user_id", utc_day("event_time").alias("day"))
        .distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_later"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def visitor_sketch() -> Column:
    """Aggregate distinct visitors into a mergeable HyperLogLog sketch of bounded size."""
    return hll_sketch_agg("user_id", SKETCH_BITS)


def build_daily_visitor_sketches(clicks: DataFrame) -> DataFrame:
    """Return the ``clicks`` and visitor ``sketch`` per page and day."""
    return clicks.groupBy(utc_day("event_time").alias("day"), "page_url").agg(
        count("*").alias("clicks"), visitor_sketch().alias("sketch")
    )


def estimate_visitors_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate daily and monthly visitors per page using only the output of :func:`build_daily_visitor_sketches`."""
    daily = sketches.select(
        lit("day").alias("grain"), col("day").alias("period_start"), "*"
    ).drop("day")
    monthly = sketches.groupBy(
        lit("month").alias("grain"),
        trunc("day", "month").alias("period_start"),
        "page_url",
    ).agg(F.sum("clicks").alias("clicks"), hll_union_agg("sketch").alias("sketch"))
    return (
        daily.unionByName(monthly)
        .withColumn("visitors", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def find_heavy_hitters(
    clicks: DataFrame,
    fields: Sequence[str] = ("page_url", "ip_address", "user_id"),
    min_share: float = 0.005,
    max_error: float = 0.0005,
) -> DataFrame:
    """Find each field's non-empty values that account for at least ``min_share`` of all clicks, in bounded memory.

    Counts are never underestimated, and are overestimated by at most ``max_error`` of all clicks, so values within
    that margin below the threshold may also be returned.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its input size.
    sketch_size = lit(math.ceil(3.5 / max_error))
    top_k = lit(math.ceil(1 / (min_share - max_error)) + 1)
    value = when(is_present("value"), col("value"))
    return (
        clicks.unpivot([], list(fields), "field", "value")
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", value, sketch_size).alias(
                "sketch"
            ),
            count("*").alias("clicks"),
        )
        .groupBy("field")
        .agg(
            call_function("approx_top_k_combine", "sketch", sketch_size).alias(
                "sketch"
            ),
            F.sum("clicks").alias("total_clicks"),
        )
        .select(
            "field",
            inline(call_function("approx_top_k_estimate", "sketch", top_k)),
            "total_clicks",
        )
        .filter(
            col("item").isNotNull() & (col("count") / col("total_clicks") >= min_share)
        )
        .withColumnsRenamed({"item": "field_value", "count": "estimated_clicks"})
    )
