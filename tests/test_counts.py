"""Tests for windowed counts, count log queries and weighted page assignment."""

from collections import Counter

from footfall.functions.time import MINUTE
from footfall.operators.catalogue import assign_weighted, build_catalogue
from footfall.operators.counts import (
    clicks_per_page,
    get_latest_counts,
    get_latest_window,
    count_by_window,
)
from footfall.plans.ingest import page_clicks_per_minute
from tests.building import at, make_event, make_df, total
from tests.comparing import assert_same_rows, executed_plan, collect_rows

LOG = [
    total("10:00", "/a", 2),
    total("10:00", "/a", 3),
    total("10:00", "/b", 1),
    total("10:01", "/a", 1),
] * 2


def test_windows_are_half_open_and_old_clicks_are_counted(spark):
    times = ["1969-12-31 23:58:30", "10:00:00", "10:00:59.999999", "10:01:00"]
    counts_df = count_by_window(
        make_df(spark, "click_events", [make_event("u", "/a", time) for time in times])
    )
    assert collect_rows(counts_df) == [
        total("1969-12-31 23:58", "/a", 1),
        total("10:00", "/a", 2),
        total("10:01", "/a", 1),
    ]


def test_window_duration_and_grouping_keys_are_configurable(spark):
    clicks_df = make_df(
        spark,
        "click_events",
        [make_event("u", "/a", "10:01:00"), make_event("u", "/b", "10:04:59")],
    )
    assert collect_rows(count_by_window(clicks_df, ["user_id"], 5 * MINUTE)) == [
        (at("10:00"), at("10:05"), "u", 2)
    ]


def test_latest_counts_use_max_running_total(spark):
    counts_df = get_latest_counts(make_df(spark, "page_count_log", LOG))
    assert collect_rows(counts_df) == [
        total("10:00", "/a", 3),
        total("10:00", "/b", 1),
        total("10:01", "/a", 1),
    ]
    assert_same_rows(get_latest_counts(counts_df), counts_df)


def test_dashboard_queries_support_time_range_and_as_of(spark):
    log_df = make_df(spark, "page_count_log", LOG)
    assert collect_rows(clicks_per_page(log_df)) == [
        ("/a", 4, 2, at("10:01")),
        ("/b", 1, 1, at("10:00")),
    ]
    assert collect_rows(clicks_per_page(log_df, start=at("10:01"))) == [
        ("/a", 1, 1, at("10:01"))
    ]
    assert collect_rows(clicks_per_page(log_df, end=at("10:01"))) == [
        ("/a", 3, 1, at("10:00")),
        ("/b", 1, 1, at("10:00")),
    ]
    assert collect_rows(get_latest_window(log_df)) == [total("10:01", "/a", 1)]
    assert collect_rows(get_latest_window(log_df, as_of=at("10:00:30"))) == [
        total("10:00", "/a", 3),
        total("10:00", "/b", 1),
    ]


def test_count_plan_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, shop_dir
):
    plan = executed_plan(page_clicks_per_minute(spark, shop_dir))
    assert (
        "ReadSchema: struct<user_id:string,page_url:string,event_time:timestamp>"
        in plan
    )
    assert "PushedFilters: [IsNotNull" in plan
    assert "partial_count" in plan
    assert plan.count("Exchange") == 1


def count_weighted_assignments(spark, weights, keys_df):
    pages_df = make_df(
        spark,
        "site_pages",
        [(path, weight, None, False) for path, weight in weights.items()],
    )
    return Counter(
        row.page_url
        for row in assign_weighted(
            keys_df, "id", build_catalogue(pages_df, "site")
        ).collect()
    )


def test_assignment_counts_match_weights_for_consecutive_keys(spark):
    weights = {"/a": 1, "/b": 40, "/c": 0, "/d": 2, "/e": -1}
    assert count_weighted_assignments(spark, weights, spark.range(-20, 23)) == {
        "site/a": 1,
        "site/b": 40,
        "site/d": 2,
    }


def test_no_page_is_assigned_without_a_positive_weight(spark):
    assert not count_weighted_assignments(spark, {"/a": 0}, spark.range(5))
