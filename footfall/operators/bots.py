"""Rule-based bot detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from footfall.functions.numbers import sum_if
from footfall.functions.text import is_known_address, is_present, names_a_bot
from footfall.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    period_index,
    period_start,
    shift_timestamp,
    utc_day,
)
from footfall.operators.catalogue import with_page_type
from footfall.operators.graph import connected_components
from footfall.operators.sessions import get_page_transitions
from footfall.operators.skew import HEAVY_ROWS, LookupTable, split_hot_keys, with_slice
from footfall.workspace import materialize

# Click rates at or above this threshold are too high to be human.
BOT_CLICKS_PER_MINUTE = 30

ACCOUNT_PAGE_TYPES = ("login", "signup")


def find_peak_rates(
    clicks: DataFrame,
    window: timedelta = MINUTE,
    min_peak: int = BOT_CLICKS_PER_MINUTE,
    busy_clicks: int = HEAVY_ROWS,
) -> DataFrame:
    """Find IP addresses with at least ``min_peak`` clicks in a sliding ``window``, and when each first hit its peak.

    Each click emits +1 at its event time and -1 one window later, so the rate is a running sum. For hot IP addresses,
    the sum is computed per time slice and then offset by the total of the preceding slices.
    """
    deltas = array(
        struct(
            col("event_time").alias("time"),
            lit(1).alias("change"),
            lit(1).alias("clicks"),
        ),
        struct(
            shift_timestamp("event_time", window).alias("time"),
            lit(-1).alias("change"),
            lit(0).alias("clicks"),
        ),
    )
    normal_clicks, hot_clicks = split_hot_keys(
        clicks.filter(is_known_address()), "ip_address", busy_clicks
    )
    sum_aggs = [F.sum("change").alias("change"), F.sum("clicks").alias("clicks")]
    changes = normal_clicks.select(
        "ip_address", inline(deltas), lit(None).cast("long").alias("slice")
    )
    if hot_clicks is not None:
        hot_changes = (
            hot_clicks.select("ip_address", inline(deltas))
            .groupBy("ip_address", "time")
            .agg(*sum_aggs)
        )
        changes = changes.unionByName(
            with_slice(hot_changes, "ip_address", ["time"], DAY, busy_clicks)
        )
    peak_aggs = [
        F.max("rate").alias("rate"),
        min_by("time", struct(-col("rate"), "time")).alias("time"),
    ]
    slice_stats = (
        changes.withColumn(
            "rate",
            F.sum("change").over(
                Window.partitionBy("ip_address", "slice").orderBy("time")
            ),
        )
        .groupBy("ip_address", "slice")
        .agg(*sum_aggs, *peak_aggs)
    )
    rate_at_start = F.sum("change").over(
        Window.partitionBy("ip_address").orderBy("slice")
    ) - col("change")
    return (
        slice_stats.withColumn("rate", rate_at_start + col("rate"))
        .groupBy("ip_address")
        .agg(*peak_aggs, F.sum("clicks"))
        .toDF("ip_address", "peak_clicks", "peak_time", "total_clicks")
        .filter(col("peak_clicks") >= min_peak)
    )


def compute_click_gap_stats(visits: DataFrame) -> DataFrame:
    """Compute the count, mean and coefficient of ``variation`` of each visitor's within-session click gaps."""
    gap_seconds = col("stay") / to_micros(SECOND)
    return (
        get_page_transitions(visits)
        .groupBy("user_id")
        .agg(
            count("*").alias("gaps"),
            avg(gap_seconds).alias("mean_gap_seconds"),
            try_divide(stddev_pop(gap_seconds), avg(gap_seconds)).alias("variation"),
        )
    )


def find_regular_interval_visitors(
    visits: DataFrame, min_gaps: int = 10, max_variation: float = 0.25
) -> DataFrame:
    """Find visitors whose click gaps are too regular to be human, regardless of gap length."""
    return compute_click_gap_stats(visits).filter(
        (col("gaps") >= min_gaps) & (col("variation") < max_variation)
    )


def detect_identity_churn(
    clicks: DataFrame, catalogue: DataFrame, min_users: int = 10
) -> DataFrame:
    """Find hours in which an IP address used at least ``min_users`` user ids, with its share of account page clicks."""
    # Multiple distinct counts make Spark expand every input row, so pre-aggregate duplicate identities first.
    identity_counts = (
        with_page_type(clicks.filter(is_known_address()), catalogue)
        .groupBy(
            "ip_address",
            period_start("event_time", HOUR).alias("hour_start"),
            "user_id",
            when(is_present("user_agent"), col("user_agent")).alias("user_agent"),
            col("page_type").isin(*ACCOUNT_PAGE_TYPES).alias("on_account_page"),
        )
        .count()
    )
    return (
        identity_counts.groupBy("ip_address", "hour_start")
        .agg(
            count_distinct("user_id").alias("users"),
            count_distinct("user_agent").alias("user_agents"),
            F.sum("count").alias("clicks"),
            (sum_if(col("on_account_page"), "count") / F.sum("count")).alias(
                "login_share"
            ),
        )
        .filter(col("users") >= min_users)
    )


def detect_bots_by_rules(
    clicks: DataFrame, min_rate: int = BOT_CLICKS_PER_MINUTE
) -> DataFrame:
    """Return user ids that ever sent a bot user agent or made at least ``min_rate`` clicks in one clock minute."""
    return (
        clicks.groupBy("user_id", period_index("event_time", MINUTE))
        .agg((bool_or(names_a_bot()) | (count("*") >= min_rate)).alias("is_bot"))
        .filter("is_bot")
        .select("user_id")
        .distinct()
    )


def count_clicks_by_bot_status(clicks: DataFrame, bots: DataFrame) -> DataFrame:
    """Count daily human and bot clicks per page. ``bots`` must contain distinct user ids."""
    return (
        LookupTable(bots.withColumn("is_bot", lit(True)), "user_id")
        .join(clicks, "user_id", "left")
        .groupBy(utc_day("event_time").alias("day"), "page_url")
        .agg(
            count_if(col("is_bot").isNull()).alias("human_clicks"),
            count("is_bot").alias("bot_clicks"),
        )
    )


def cluster_by_shared_address(clicks: DataFrame) -> DataFrame:
    """Cluster visitors transitively connected by shared IP addresses, using the minimum user id as the cluster id.

    Each visitor is linked only to the minimum user id at each of its addresses, so a shared gateway produces one edge
    per visitor rather than one per pair.
    """
    user_ips = materialize(
        clicks.select(
            "user_id", when(is_known_address(), col("ip_address")).alias("ip_address")
        ).distinct()
    )
    ip_owners = LookupTable(
        user_ips.dropna().groupBy("ip_address").agg(F.min("user_id").alias("owner")),
        "ip_address",
    )
    edges = (
        ip_owners.join(user_ips, "ip_address")
        .select("user_id", "owner")
        .toDF("source", "target")
    )
    visitors = (
        user_ips.select("user_id", lit(0).alias("addresses"))
        .union(ip_owners.table.select("owner", lit(1)))
        .groupBy("user_id")
        .agg(F.sum("addresses").alias("addresses"))
    )
    members = materialize(
        visitors.join(
            connected_components(edges), col("user_id") == col("node"), "left"
        ).select(
            "user_id", "addresses", coalesce("component", "user_id").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        count("*").alias("cluster_users"),
        F.sum("addresses").alias("cluster_addresses"),
    )
    return (
        LookupTable(clusters, "component")
        .join(members, "component")
        .drop("component", "addresses")
    )
