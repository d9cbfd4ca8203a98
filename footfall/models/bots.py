"""Score visitors by how closely their behaviour matches labelled bots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    log1p,
    stddev_samp,
    when,
)

from footfall.functions.text import is_known_address, is_present, names_a_bot
from footfall.functions.time import seconds_between
from footfall.models.classifier import fit_probability, is_held_out
from footfall.operators.sessions import sessionize
from footfall.operators.skew import LookupTable
from footfall.workspace import materialize


def build_visitor_features(clicks: DataFrame) -> DataFrame:
    """Build one feature row per visitor. Every column except ``user_id`` is a feature.

    Click timing and a low page repeat rate indicate scrapers; many user ids per IP address indicate login attacks.
    """
    log_gap = log1p(seconds_between("previous_time", "event_time"))
    activity_features = (
        sessionize(clicks)
        .groupBy("user_id")
        .agg(
            log(count("*")).alias("log_clicks"),
            log(count("*") - count(log_gap)).alias("log_sessions"),
            (count_distinct("page_url") / count("*")).alias("page_variety"),
            (count_if(col("page_url") == col("previous_page")) / count("*")).alias(
                "repeat_share"
            ),
            (count(log_gap) > 0).alias("has_pace"),
            coalesce(avg(log_gap), lit(0.0)).alias("mean_log_pause"),
            (count(log_gap) > 2).alias("has_rhythm"),
            when(count(log_gap) > 2, stddev_samp(log_gap))
            .otherwise(0.0)
            .alias("log_pause_spread"),
        )
    )
    user_ips = materialize(
        clicks.withColumn("ip_address", when(is_known_address(), col("ip_address")))
        .groupBy("user_id", "ip_address")
        .agg(
            bool_or(names_a_bot()).alias("names_a_bot"),
            bool_or(is_present("user_agent")).alias("has_agent"),
        )
    )
    users_per_ip = LookupTable(
        user_ips.groupBy("ip_address").agg(count("*").alias("crowd")), "ip_address"
    )
    client_features = (
        users_per_ip.join(user_ips, "ip_address", "left")
        .fillna({"crowd": 0})
        .groupBy("user_id")
        .agg(
            log1p(count("ip_address")).alias("log_addresses"),
            log1p(F.max("crowd")).alias("log_users_at_address"),
            bool_or("names_a_bot").alias("names_a_bot"),
            bool_or("has_agent").alias("has_agent"),
        )
    )
    return activity_features.join(client_features, "user_id")


def score_visitors(clicks: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each visitor's label, ``split`` and ``bot_score`` (0 to 1), fitting on the 'train' split only."""
    visitors = materialize(build_visitor_features(clicks))
    features = [col(name) for name in visitors.columns if name != "user_id"]
    score = fit_probability(
        visitors.join(labels.filter(~is_held_out()), "user_id"), "is_bot", features
    )
    split = (
        when(col("is_bot").isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    return visitors.join(labels, "user_id", "left").select(
        "user_id", "is_bot", split.alias("split"), score.alias("bot_score")
    )
