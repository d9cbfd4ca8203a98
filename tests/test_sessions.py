"""Sessionization gives the same results whether or not a user's clicks are split into slices."""

import pytest
from pyspark.sql.functions import (
    col,
    lit,
    spark_partition_id,
    timestamp_micros,
    timestamp_millis,
)

from footfall.functions.time import SECOND
from footfall.models.checkout import build_session_features
from footfall.operators import navigation
from footfall.operators.affinity import find_co_viewed_pages
from footfall.operators.bots import find_peak_rates
from footfall.operators.sessions import summarize_sessions, sessionize
from footfall.plans import navigation as plans
from footfall.plans.bots import PEAK_RATES_SQL
from footfall.plans.inputs import read_clicks
from footfall.session import session_settings
from tests.building import at, make_event, make_df
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def sliced_visits(spark, awkward_dir):
    return sessionize(read_clicks(spark, awkward_dir), busy_clicks=1)


@pytest.mark.parametrize("busy_clicks", [1, 1000], ids=["sliced", "whole"])
def test_new_session_starts_only_when_inactivity_exceeds_gap(spark, busy_clicks):
    clicks = [
        ("/b", "10:00:00"),
        ("/a", "10:00:00"),
        ("/a", "10:00:00"),
        ("/a", "10:30:00"),
        ("/c", "11:00:00.000001"),
    ]
    visits = sessionize(
        make_df(spark, "click_events", [make_event("u", *click) for click in clicks]),
        busy_clicks=busy_clicks,
    )
    assert collect_rows(summarize_sessions(visits)) == [
        ("u", at("10:00:00"), at("10:30:00"), 3, 2, "/a", "/a"),
        ("u", at("11:00:00.000001"), at("11:00:00.000001"), 1, 1, "/c", "/c"),
    ]


@pytest.mark.parametrize(
    ("data", "gap_seconds"),
    [("awkward_dir", 1800), ("awkward_dir", 10), ("shop_dir", 1800)],
)
def test_sliced_sessionization_matches_unsliced(spark, request, data, gap_seconds):
    clicks = read_clicks(spark, request.getfixturevalue(data))
    gap = gap_seconds * SECOND
    sliced = sessionize(clicks, gap, busy_clicks=5).toArrow()
    assert 0 < sliced["slice"].null_count < sliced.num_rows
    assert_same_rows(
        sliced.drop_columns("slice"),
        sessionize(clicks, gap, busy_clicks=10**9).drop("slice"),
    )


def test_top_paths_span_slice_boundaries(sliced_visits, awkward_dir):
    assert_matches_sql(
        navigation.find_top_paths(sliced_visits), plans.TOP_PATHS_SQL, awkward_dir
    )


def test_funnel_spans_slice_boundaries(sliced_visits, catalogue, awkward_dir):
    assert_matches_sql(
        navigation.compute_funnel(sliced_visits, catalogue),
        plans.FUNNEL_SQL,
        awkward_dir,
    )


def test_session_features_span_slice_boundaries(
    spark, sliced_visits, catalogue, awkward_dir
):
    unsliced = sessionize(read_clicks(spark, awkward_dir))
    assert_same_rows(
        build_session_features(sliced_visits, catalogue),
        build_session_features(unsliced, catalogue),
    )


def test_co_view_counts_are_summed_across_chunks_and_arrow_batches(
    spark, sliced_visits, catalogue, awkward_dir
):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        co_viewed = find_co_viewed_pages(sliced_visits, catalogue, entries_per_chunk=7)
        assert_matches_sql(co_viewed, plans.VIEWED_TOGETHER_SQL, awkward_dir)


def test_peak_rates_span_slice_boundaries(spark, awkward_dir):
    assert_matches_sql(
        find_peak_rates(read_clicks(spark, awkward_dir), busy_clicks=3),
        PEAK_RATES_SQL,
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("micros_apart", "pages"),
    [(1_000_000, 50), (1000, 50), (0, 60_000)],
    ids=["over hours", "within a minute", "with a frozen clock"],
)
def test_single_large_session_is_distributed_across_partitions(
    spark, micros_apart, pages
):
    bot_df = spark.range(60_000).select(
        lit("crawler").alias("user_id"),
        timestamp_micros(col("id") * micros_apart).alias("event_time"),
        (col("id") % pages).cast("string").alias("page_url"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = collect_rows(
            sessionize(bot_df, busy_clicks=500)
            .groupBy(spark_partition_id(), "session_start")
            .count()
        )
    assert {start for _, start, _ in partition_counts} == {at("1970-01-01")}
    assert sum(clicks for *_, clicks in partition_counts) == 60_000
    assert max(clicks for *_, clicks in partition_counts) < 60_000 / 5
    assert (
        max(
            clicks
            for _, clicks in collect_rows(
                sessionize(bot_df, busy_clicks=50).groupBy("slice").count()
            )
        )
        <= 50
    )


def test_few_large_slices_are_balanced_across_partitions(spark):
    bot_df = spark.range(16_000).select(
        lit("crawler").alias("user_id"),
        timestamp_millis("id").alias("event_time"),
        lit("/a").alias("page_url"),
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = collect_rows(
            sessionize(bot_df, busy_clicks=800).groupBy(spark_partition_id()).count()
        )
    assert len(partition_counts) == 8
    assert sum(clicks for _, clicks in partition_counts) == 16_000
    assert max(clicks for _, clicks in partition_counts) < 16_000 / 5
