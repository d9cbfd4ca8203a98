"""Tests for live views across multiple micro-batches and restarts."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException

from footfall.functions.time import MINUTE
from footfall.plans import live_views as plans
from footfall.plans.inputs import read_catalogue
from footfall.streaming.alerts import CriticalPageAlerts
from footfall.streaming.incremental import EventHistory
from footfall.streaming.jobs import ZERO_INTERVAL, StreamJob, running, await_queries
from footfall.streaming.journeys import AbandonedCarts, PageFlow
from footfall.streaming.retries import UniqueClickCounts
from footfall.streaming.rollups import HourlyTotals
from footfall.streaming.windows import (
    ActiveUsers,
    AddressRateAlerts,
    LiveSessions,
    PageTypeCounts,
    TopPages,
)
from tests.building import at, make_event, total, url
from tests.comparing import collect_rows
from tests.streams import MessageFileSource

# EXACT_VIEWS are exact for any arrival order; WINDOWED_VIEWS are exact if no click arrives behind the watermark.
EXACT_VIEWS = {
    PageFlow: plans.PAGE_FLOW_SQL,
    AbandonedCarts: plans.ABANDONED_CARTS_SQL,
    CriticalPageAlerts: plans.CRITICAL_PAGE_ALERTS_SQL,
    UniqueClickCounts: plans.UNIQUE_CLICK_COUNTS_SQL,
    HourlyTotals: plans.HOURLY_TOTALS_SQL,
}
WINDOWED_VIEWS = {
    TopPages: plans.SLIDING_TOP_PAGES_SQL,
    PageTypeCounts: plans.PAGE_TYPE_COUNTS_SQL,
    AddressRateAlerts: plans.ADDRESS_RATE_ALERTS_SQL,
}
TIMED_VIEWS = [PageFlow, AbandonedCarts, CriticalPageAlerts, *WINDOWED_VIEWS]


@pytest.fixture(scope="module", autouse=True)
def fold_early():
    """Compact tables after two batches so that these short runs exercise compaction."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("footfall.sources.table.FOLD_WIDTH", 2)
        yield


@pytest.fixture
def history_reads(monkeypatch):
    """Record the row count and input file count of each ``EventHistory.read`` call."""
    read_metrics = []
    original_read = EventHistory.read

    def read_with_metrics(history, periods):
        df = original_read(history, periods)
        read_metrics.append((df.count(), len(df.inputFiles())))
        return df

    monkeypatch.setattr(EventHistory, "read", read_with_metrics)
    return read_metrics


@pytest.fixture
def job(tmp_path):
    return StreamJob("view under test", str(tmp_path / "checkpoint"))


@pytest.fixture(scope="module")
def new_view(spark, awkward_dir, tmp_path_factory):
    views_dir = tmp_path_factory.mktemp("views")

    def build_view(view_cls, data_dir=awkward_dir, **view_kwargs):
        if view_cls in (AbandonedCarts, CriticalPageAlerts, PageTypeCounts):
            view_kwargs["catalogue"] = read_catalogue(spark, data_dir)
        return view_cls(spark, tempfile.mkdtemp(dir=views_dir), **view_kwargs)

    return build_view


@pytest.fixture
def deliver(spark, job, tmp_path):
    """Return a function that sends one batch to a view in a separate query run and returns the query."""
    source = MessageFileSource(spark, tmp_path)

    def run_batch(view, *events, **send_kwargs):
        source.send(*events, **send_kwargs)
        query = view.start(source.stream(), job)
        await_queries(query)
        return query

    return run_batch


@pytest.mark.parametrize("kind", [*WINDOWED_VIEWS, ActiveUsers])
def test_windows_behind_watermark_are_evicted_from_state(new_view, deliver, kind):
    view = new_view(kind)
    older_event, newer_event = (
        make_event("u", "/a", time, address="192.0.2.1")
        for time in ("10:00:00", "10:30:00")
    )
    num_state_rows = (
        deliver(view, older_event, newer_event)
        .lastProgress.stateOperators[0]
        .numRowsTotal
    )
    assert (
        deliver(view, newer_event).lastProgress.stateOperators[0].numRowsTotal
        == num_state_rows / 2
        > 0
    )


def test_active_users_are_deduplicated_across_batches(new_view, deliver):
    view = new_view(ActiveUsers)
    deliver(view, make_event("u", "/a", "10:00:00"))
    deliver(view, make_event("u", "/a", "10:00:30"), make_event("v", "/a", "10:00:30"))
    assert collect_rows(view.read().select("clicks", "active_users")) == [(3, 2)] * 5


def test_address_rate_alert_fires_in_batch_that_reaches_threshold(new_view, deliver):
    view = new_view(AddressRateAlerts, threshold=2)
    deliver(view, make_event("u", "/a", "10:00:30", address="192.0.2.1"))
    assert collect_rows(view.read()) == []
    deliver(view, make_event("v", "/a", "10:00:10", address="192.0.2.1"))
    assert collect_rows(view.read()) == [
        (at("10:00"), "192.0.2.1", 2, at("10:00:10"), at("10:00:30"))
    ]


def test_late_click_merges_open_sessions_and_closed_session_is_evicted(
    new_view, deliver, job
):
    view = new_view(LiveSessions)
    deliver(view, make_event("u", "/a", "10:00:00"), make_event("u", "/a", "10:31:00"))
    assert view.still_open(job).count() == 2
    deliver(view, make_event("u", "/a", "10:30:00"))
    merged = [("u", at("10:00:00"), at("10:31:00"), 3)]
    assert (collect_rows(view.read()), collect_rows(view.still_open(job))) == (
        [],
        merged,
    )
    deliver(view, make_event("v", "/a", "11:04:00"))
    assert (collect_rows(view.read()), collect_rows(view.still_open(job))) == (
        merged,
        [("v", at("11:04"), at("11:04"), 1)],
    )


def test_late_click_splits_page_transition(new_view, deliver):
    view = new_view(PageFlow)
    deliver(view, make_event("u", "/a", "10:29:00"), make_event("u", "/c", "10:31:00"))
    assert collect_rows(view.read()) == [(at("10:30"), "/a", "/c", 1)]
    deliver(view, make_event("u", "/b", "10:29:30"), make_event("u", "/a", "10:29:00"))
    assert collect_rows(view.read()) == [
        (at("10:25"), "/a", "/b", 1),
        (at("10:30"), "/b", "/c", 1),
    ]


def test_abandoned_cart_is_reported_after_deadline_and_retracted_by_late_checkout(
    new_view, deliver
):
    view = new_view(AbandonedCarts)
    deliver(view, make_event("u", url("/basket"), "10:00:00"), arrival="10:17:00")
    assert collect_rows(view.read()) == []
    deliver(view, b"any message moves the clock", arrival="10:17:00.000001")
    assert collect_rows(view.read()) == [("u", at("10:00"), at("10:15"))]
    deliver(view, make_event("u", url("/pay"), "10:15:00"), arrival="14:00:00")
    assert collect_rows(view.read()) == []


def test_traffic_drop_alerts_fire_as_broker_time_advances(new_view, deliver):
    view = new_view(CriticalPageAlerts)
    deliver(view, *[make_event("u", url("/pay"), "10:59:00")] * 10, arrival="10:50:00")
    assert collect_rows(view.read()) == []
    deliver(view, b"any message moves the clock", arrival="11:02:30")
    assert collect_rows(view.read()) == [
        (url("/pay"), at(minute), "drop", 0, 10) for minute in ("11:00", "11:01")
    ]
    deliver(view, make_event("u", url("/pay"), "11:00:00"), arrival="11:02:40")
    assert collect_rows(view.read()) == [(url("/pay"), at("11:01"), "drop", 0, 11)]


def test_deduplicates_retries_across_restarts_but_keeps_clicks_without_id(
    new_view, deliver
):
    view = new_view(UniqueClickCounts)
    no_id_event = make_event("u", "/anonymous", "10:00:00")
    deliver(
        view,
        make_event("u", "/first", "10:00:30", "id"),
        make_event("u", "/retry", "10:00:00", "id"),
        no_id_event,
        no_id_event,
    )
    deliver(view, make_event("u", "/retry", "15:00:00", "id"), no_id_event)
    assert collect_rows(view.read().select("page_url", "click_count")) == [
        ("/anonymous", 3),
        ("/first", 1),
    ]


def test_job_with_new_checkpoint_cannot_write_to_existing_view(
    spark, new_view, job, tmp_path
):
    view = new_view(UniqueClickCounts)
    source = MessageFileSource(spark, tmp_path)
    source.send(make_event("u", "/a", "10:00:00", "id"))
    await_queries(view.start(source.stream(), job))
    with pytest.raises(StreamingQueryException, match="holds a table with writer"):
        await_queries(view.start(source.stream(), job.companion("fresh")))
    assert view.read().first().click_count == 1


@pytest.mark.parametrize("kind", [PageFlow, AbandonedCarts, CriticalPageAlerts])
def test_history_read_per_batch_stays_bounded(
    spark, new_view, history_reads, tmp_path, kind
):
    view = new_view(kind)
    source = MessageFileSource(spark, tmp_path)
    job = StreamJob("long run", str(tmp_path / "checkpoint"), ZERO_INTERVAL)
    with running(view.start(source.stream(), job)) as (query,):
        for batch in range(10):
            now = at("10:00") + batch * 30 * MINUTE
            source.send(
                *(make_event(f"u{user}", url("/basket"), now) for user in range(12)),
                arrival=str(now),
            )
            query.processAllAvailable()
    for metric_values in zip(*history_reads, strict=True):
        assert max(metric_values[6:]) <= max(metric_values[:6])
    assert 0 < len(view.read().inputFiles()) <= 4
    assert len(list((tmp_path / "checkpoint").glob("arrivals/[0-9]*"))) <= 2
