"""Skew-aware sessionization that splits high-volume visitors across multiple tasks."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from footfall.functions.time import MINUTE, SECOND, to_micros, micros_between
from footfall.operators.skew import HEAVY_ROWS, split_hot_keys, with_slice

SESSION_GAP = 30 * MINUTE
SESSION_KEYS = ("user_id", "session_start")
CLICK_ORDER = ("event_time", "page_url")


def sessionize(
    clicks: DataFrame, gap: timedelta = SESSION_GAP, busy_clicks: int = HEAVY_ROWS
) -> DataFrame:
    """Deduplicate clicks and assign each one to a session. The resulting rows are called *visits*.

    Each visitor's clicks are ordered by time, then page, and inactivity longer than ``gap`` starts a new session.
    In addition to ``user_id``, ``event_time`` and ``page_url``, a visit has:

    * ``session_start``: the timestamp of the session's first click;
    * ``previous_page`` and ``previous_time``: null for the session's first click;
    * ``next_page``: null for the session's last click;
    * ``slice``: the ID of the slice of the visitor's timeline that contains the click.

    A single crawler session can make up a large part of the table. To limit skew, visitors with at least
    ``busy_clicks`` clicks are split into slices of at most that size; all others have a single null slice. The result
    is partitioned by visitor and slice, so order-dependent operations should aggregate per slice first
    (:func:`session_slice_window`) and then combine the results per session.
    """
    regular_clicks, hot_clicks = split_hot_keys(
        clicks.select("user_id", *CLICK_ORDER), "user_id", busy_clicks
    )
    df = regular_clicks.withColumns(
        {"slice": lit(None).cast("long"), "borrowed_start": lit(None).cast("timestamp")}
    )
    if hot_clicks is not None:
        sliced_clicks = with_slice(
            hot_clicks.distinct(), "user_id", CLICK_ORDER, gap, busy_clicks
        )
        df = df.unionByName(sliced_clicks, allowMissingColumns=True).unionByName(
            _get_boundary_clicks(sliced_clicks, gap)
        )
        # Hash partitioning can put several full slices in one task; range partitioning roughly balances row counts.
        df = df.repartitionByRange("user_id", "slice")

    slice_window = Window.partitionBy("user_id", "slice").orderBy(*CLICK_ORDER)
    cumulative_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    is_duplicate = col("last_time").eqNullSafe(col("event_time")) & col(
        "last_page"
    ).eqNullSafe(col("page_url"))
    continues_session = _is_within_interval(col("last_time"), col("event_time"), gap)
    has_next_in_session = _is_within_interval(
        col("event_time"), lead("event_time").over(slice_window), gap
    )
    known_start = coalesce(
        "borrowed_start", when(~continues_session, col("event_time"))
    )
    return (
        df.withColumns(
            {
                "last_time": lag("event_time").over(slice_window),
                "last_page": lag("page_url").over(slice_window),
            }
        )
        .filter(~is_duplicate)
        .withColumns(
            {
                "session_start": F.max(known_start).over(cumulative_window),
                "previous_page": when(continues_session, col("last_page")),
                "previous_time": when(continues_session, col("last_time")),
                "next_page": when(
                    has_next_in_session, lead("page_url").over(slice_window)
                ),
            }
        )
        .filter(col("borrowed_start").isNull())
        .drop("last_time", "last_page", "borrowed_start")
    )


def session_slice_window() -> WindowSpec:
    """Return a window over one session's visits within one slice. Using it requires no additional shuffle."""
    return Window.partitionBy("user_id", "slice", "session_start")


def get_page_transitions(visits: DataFrame) -> DataFrame:
    """Return consecutive click pairs per session: ``from_page``, ``to_page`` and ``stay`` (dwell time, microseconds)."""
    return visits.filter(col("previous_page").isNotNull()).select(
        *SESSION_KEYS,
        "event_time",
        col("previous_page").alias("from_page"),
        col("page_url").alias("to_page"),
        micros_between("previous_time", "event_time").alias("stay"),
    )


def summarize_sessions(visits: DataFrame) -> DataFrame:
    """Return one row per session with its start and end times, click and page counts, and entry and exit pages."""
    page_stats = visits.groupBy(*SESSION_KEYS, "page_url").agg(
        F.max("event_time").alias("last_seen"),
        count("*").alias("clicks"),
        bool_or(isnull("previous_page")).alias("is_entry"),
        bool_or(isnull("next_page")).alias("is_exit"),
    )
    return page_stats.groupBy(*SESSION_KEYS).agg(
        F.max("last_seen").alias("session_end"),
        F.sum("clicks").alias("clicks"),
        count("*").alias("pages"),
        F.max(when(col("is_entry"), col("page_url"))).alias("entry_page"),
        F.max(when(col("is_exit"), col("page_url"))).alias("exit_page"),
    )


def find_stuck_sessions(
    visits: DataFrame, reload_within: timedelta = 10 * SECOND, min_signals: int = 3
) -> DataFrame:
    """Return sessions whose reloads and backtracks total at least ``min_signals`` and a third of their clicks.

    A reload repeats the same page within ``reload_within``; a backtrack returns to the previous page.
    """
    page = col("page_url")
    previous_page = col("previous_page")
    is_reload = (page == previous_page) & _is_within_interval(
        col("previous_time"), col("event_time"), reload_within
    )
    is_backtrack = (page != previous_page) & (col("next_page") == previous_page)
    signal_count = col("reloads") + col("backtracks")
    return (
        visits.groupBy(*SESSION_KEYS)
        .agg(
            count("*").alias("clicks"),
            count_if(is_reload).alias("reloads"),
            count_if(is_backtrack).alias("backtracks"),
        )
        .filter((signal_count >= min_signals) & (3 * signal_count >= col("clicks")))
    )


def _is_within_interval(earlier: Column, later: Column, interval: timedelta) -> Column:
    """Check that both timestamps are non-null and at most ``interval`` apart."""
    return coalesce(micros_between(earlier, later) <= to_micros(interval), lit(False))


def _get_boundary_clicks(sliced_clicks: DataFrame, gap: timedelta) -> DataFrame:
    """Return copies of the clicks immediately before and after each slice, with their session start times.

    A slice spans at most ``gap``, so it belongs to one session and adjacent slices need only its first and last
    clicks. The per-visitor window processes one row per slice, regardless of the number of clicks.
    """
    click = struct(*CLICK_ORDER)
    user_window = Window.partitionBy("user_id").orderBy("slice")
    continues_session = _is_within_interval(
        lag("last.event_time").over(user_window), col("first.event_time"), gap
    )
    boundary_clicks = array(
        struct(col("slice_before").alias("slice"), "first.*"),
        struct(col("slice_after").alias("slice"), "last.*"),
    )
    return (
        sliced_clicks.groupBy("user_id", "slice")
        .agg(F.min(click).alias("first"), F.max(click).alias("last"))
        .withColumns(
            {
                "opens_at": when(~continues_session, col("first.event_time")),
                "slice_before": lag("slice").over(user_window),
                "slice_after": lead("slice").over(user_window),
            }
        )
        .withColumn("borrowed_start", F.max("opens_at").over(user_window))
        .select("user_id", "borrowed_start", inline(boundary_clicks))
        .filter(col("slice").isNotNull())
    )
