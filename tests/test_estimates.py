"""Tests that approximate aggregations stay within their documented error bounds."""

import math

import pytest

from footfall.plans import audience, live_views, quality
from tests.comparing import collect_rows, collect_sql_rows


@pytest.fixture(params=["large_shop_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("plan", "exact_sql"),
    [
        (audience.approx_unique_visitors, audience.EXACT_VISITORS_SQL),
        (live_views.stream_approx_active_users, live_views.EXACT_ACTIVE_USERS_SQL),
    ],
    ids=["per page", "live"],
)
def test_approx_distinct_visitors_are_within_error_bounds(
    spark, data_dir, plan, exact_sql
):
    approx_rows = collect_rows(plan(spark, data_dir))
    exact_rows = collect_sql_rows(exact_sql, data_dir)
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    errors = [
        (abs(approx[-1] - exact[-1]), exact[-1])
        for approx, exact in zip(approx_rows, exact_rows, strict=True)
    ]
    assert all(error <= max(5, 0.15 * exact_count) for error, exact_count in errors)
    assert sum(
        error > max(2, 0.05 * exact_count) for error, exact_count in errors
    ) <= 0.01 * len(errors)


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    approx_rows = collect_rows(quality.approx_delay_percentiles(spark, data_dir))
    for (period, clicks, *estimates), (exact_period, delays) in zip(
        approx_rows, collect_sql_rows(quality.SORTED_DELAYS_SQL, data_dir), strict=True
    ):
        assert (period, clicks) == (exact_period, len(delays))
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * clicks), 1)
            max_rank = math.ceil((quantile + 0.005) * clicks)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_ones(
    spark, data_dir
):
    reported = {
        (field, value): counts
        for field, value, *counts in collect_rows(
            audience.approx_heavy_hitters(spark, data_dir)
        )
    }
    for field, value, clicks, total in collect_sql_rows(
        audience.EXACT_FREQUENCIES_SQL, data_dir
    ):
        if (field, value) in reported:
            estimate, reported_total = reported.pop((field, value))
            assert reported_total == total
            assert 0.0045 * total <= clicks <= estimate <= clicks + 0.0005 * total
        else:
            assert clicks < 0.005 * total
    assert not reported
