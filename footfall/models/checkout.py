"""Predict whether a session will reach checkout from its first clicks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, log2, row_number, when

from footfall.functions.time import seconds_between
from footfall.models.classifier import fit_probability, is_held_out
from footfall.operators.catalogue import PAGE_TYPES, UNLISTED, with_page_type
from footfall.operators.sessions import CLICK_ORDER, SESSION_KEYS, session_slice_window
from footfall.workspace import materialize

OPENING_CLICKS = 3

_OPENING_POSITIONS = range(1, OPENING_CLICKS + 1)


def build_session_features(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the page types and ``pace`` of each session's first ``OPENING_CLICKS`` clicks, plus its checkout label.

    Sessions that have fewer clicks, or that reach checkout within those clicks, are excluded.
    """
    is_checkout = col("page_type") == "checkout"
    position = col("place")
    # Reduce each session slice to its first clicks, flagged with whether the slice contains a checkout.
    first_clicks = (
        with_page_type(visits, catalogue)
        .withColumn(
            "place", row_number().over(session_slice_window().orderBy(*CLICK_ORDER))
        )
        .withColumn(
            "reached_checkout", bool_or(is_checkout).over(session_slice_window())
        )
        .filter(position <= OPENING_CLICKS)
    )
    duration = F.max(
        when(position == OPENING_CLICKS, seconds_between("session_start", "event_time"))
    )
    return (
        first_clicks.withColumn(
            "place",
            row_number().over(Window.partitionBy(*SESSION_KEYS).orderBy(*CLICK_ORDER)),
        )
        .groupBy(*SESSION_KEYS)
        .agg(
            *(
                F.max(when(position == i, col("page_type"))).alias(f"type_{i}")
                for i in _OPENING_POSITIONS
            ),
            F.round(log2(1 + duration)).alias("pace"),
            bool_or("reached_checkout").alias("reached_checkout"),
            bool_or(is_checkout & (position <= OPENING_CLICKS)).alias("decided"),
        )
        .filter(col("pace").isNotNull() & ~col("decided"))
        .drop("decided")
    )


def score_sessions(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Score each eligible session's checkout ``propensity``, excluding held-out visitors from training."""
    sessions = materialize(build_session_features(visits, catalogue)).withColumn(
        "held_out", is_held_out()
    )
    type_cols = [f"type_{i}" for i in _OPENING_POSITIONS]
    features = [
        col(name) == page_type
        for name in type_cols
        for page_type in (*PAGE_TYPES, UNLISTED)
    ]
    features += [col("pace"), col("pace") ** 2]
    # The features have low cardinality, so train on distinct combinations weighted by count instead of every session.
    train_df = (
        sessions.filter(~col("held_out"))
        .groupBy(*type_cols, "pace", "reached_checkout")
        .count()
    )
    propensity = fit_probability(train_df, "reached_checkout", features, col("count"))
    return sessions.select(
        *SESSION_KEYS, "reached_checkout", "held_out", propensity.alias("propensity")
    )
