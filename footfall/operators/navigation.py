"""Site navigation metrics. All functions take the visits DataFrame returned by ``sessionize``."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from footfall.functions.text import extract_query_parameter
from footfall.functions.time import SECOND, to_micros, utc_day
from footfall.operators.catalogue import with_page_type
from footfall.operators.ordered import exact_quantiles, top_n_per_group
from footfall.operators.sessions import (
    CLICK_ORDER,
    SESSION_KEYS,
    get_page_transitions,
    session_slice_window,
)
from footfall.operators.skew import LookupTable
from footfall.workspace import materialize


def transitions(visits: DataFrame) -> DataFrame:
    """Return each page transition's count, distinct users and share of the source page's outgoing transitions."""
    transition_counts = materialize(
        get_page_transitions(visits)
        .groupBy("from_page", "to_page")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("users"))
    )
    outgoing_totals = LookupTable(
        transition_counts.groupBy("from_page").agg(F.sum("moves").alias("departures")),
        "from_page",
    )
    return outgoing_totals.join(transition_counts, "from_page").select(
        *transition_counts.columns, (col("moves") / col("departures")).alias("share")
    )


def find_top_paths(visits: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` three-page paths by session count, ignoring consecutive repeats of the same page."""
    path_cols = ["first_page", "second_page", "third_page"]
    slice_window = session_slice_window().orderBy(*CLICK_ORDER)
    # Each slice's first and last transitions share a session-wide partition; interior rows stay partitioned by slice.
    boundary_window = Window.partitionBy(
        *SESSION_KEYS, when(col("is_inside"), col("slice"))
    ).orderBy(*CLICK_ORDER)
    path_counts = (
        visits.filter(col("page_url") != col("previous_page"))
        .withColumn("first_page", lag("previous_page").over(slice_window))
        .withColumn(
            "is_inside",
            col("first_page").isNotNull()
            & lead("page_url").over(slice_window).isNotNull(),
        )
        .withColumn(
            "first_page",
            coalesce("first_page", lag("previous_page").over(boundary_window)),
        )
        .filter(col("first_page").isNotNull())
        .withColumnsRenamed({"previous_page": "second_page", "page_url": "third_page"})
        .groupBy(*path_cols)
        .agg(
            count_distinct(*SESSION_KEYS).alias("sessions"),
            count("*").alias("occurrences"),
        )
    )
    return top_n_per_group(path_counts, [], [desc("sessions"), *path_cols], n).select(
        "place", *path_counts.columns
    )


def compute_funnel(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count the sessions that reached a product, then the cart, then checkout, by session start date."""
    product, cart, checkout = (
        when(col("page_type") == page_type, struct(*CLICK_ORDER))
        for page_type in ("product", "cart", "checkout")
    )
    # The first cart view after a session's first product view is either the first in its slice or the first after
    # that slice's first product view. Four clicks per slice are therefore enough to compute the funnel.
    slices = (
        with_page_type(visits, catalogue)
        .withColumn("product", F.min(product).over(session_slice_window()))
        .groupBy(*SESSION_KEYS, "slice")
        .agg(
            F.min("product").alias("product"),
            F.min(cart).alias("any_cart"),
            F.min(when(cart > col("product"), cart)).alias("cart"),
            F.max(checkout).alias("checkout"),
        )
    )
    first_cart = when(col("any_cart") > col("product"), col("any_cart")).otherwise(
        col("cart")
    )
    sessions = (
        slices.withColumn(
            "product", F.min("product").over(Window.partitionBy(*SESSION_KEYS))
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("product").alias("product"),
            F.min(first_cart).alias("cart"),
            F.max("checkout").alias("checkout"),
        )
    )
    return (
        sessions.groupBy(utc_day("session_start").alias("day"))
        .agg(
            count("*").alias("sessions"),
            count("product").alias("reached_product"),
            count("cart").alias("reached_cart"),
            count_if(col("checkout") > col("cart")).alias("reached_checkout"),
        )
        .withColumn("conversion", col("reached_checkout") / col("sessions"))
    )


def compute_source_conversions(
    visits: DataFrame, catalogue: DataFrame, source_param: str = "from"
) -> DataFrame:
    """Compute sessions, bounces, checkouts and conversion rate by session start date and traffic source.

    The source is the ``source_param`` query parameter of the session's landing URL, or 'direct' if it is missing.
    """
    source = when(
        col("previous_page").isNull(), extract_query_parameter("page_url", source_param)
    )
    return (
        with_page_type(visits, catalogue)
        .groupBy(*SESSION_KEYS)
        .agg(
            coalesce(F.max(source), lit("direct")).alias("source"),
            (count("*") == 1).alias("bounced"),
            bool_or(col("page_type") == "checkout").alias("converted"),
        )
        .groupBy(utc_day("session_start").alias("day"), "source")
        .agg(
            count("*").alias("sessions"),
            count_if("bounced").alias("bounces"),
            count_if("converted").alias("checkouts"),
        )
        .withColumn("conversion", col("checkouts") / col("sessions"))
    )


def count_entries_and_exits(visits: DataFrame) -> DataFrame:
    """Count session entries, exits and bounces (single-click sessions) per page."""
    is_entry = col("previous_page").isNull()
    is_exit = col("next_page").isNull()
    return (
        visits.groupBy("page_url")
        .agg(
            count("*").alias("clicks"),
            count_if(is_entry).alias("entries"),
            count_if(is_exit).alias("exits"),
            count_if(is_entry & is_exit).alias("bounces"),
        )
        .withColumns(
            {
                "exit_rate": col("exits") / col("clicks"),
                "bounce_rate": try_divide("bounces", "entries"),
            }
        )
    )


def compute_dwell_times(visits: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 dwell time (time until the session's next click) per page."""
    dwell_counts = materialize(
        get_page_transitions(visits)
        .groupBy(col("from_page").alias("page_url"), "stay")
        .count()
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    means = dwell_counts.groupBy("page_url").agg(
        F.sum("count").alias("stays"),
        (F.sum(col("stay") / to_micros(SECOND) * col("count")) / F.sum("count")).alias(
            "mean_seconds"
        ),
    )
    # Dwell time is bounded by the session gap, so there are at most about 110,000 buckets of 16 ms.
    return means.join(
        exact_quantiles(dwell_counts, "page_url", "stay", "count", quantiles, (14,)),
        "page_url",
    ).withColumns({name: col(name) / to_micros(SECOND) for name in quantiles})
