"""Tests for the main streaming job: per-batch output and recovery after a stop or crash."""

from dataclasses import replace

import pyarrow.compute as pc
import pytest

from footfall.files import Location
from footfall.functions.time import MINUTE
from footfall.plans import replays
from footfall.plans.inputs import MESSAGES_CTE
from footfall.sources.count_table import CountTable
from footfall.sources.quarantine import QuarantineTable
from footfall.sources.topics import FolderTopic
from footfall.streaming.jobs import StreamJob
from tests.building import at, make_event, serialize_event, total, write_tables
from tests.comparing import assert_matches_sql, collect_rows
from tests.streams import MessageFileSource

# Four micro-batches of clicks, each paired with its expected output totals.
TRACE = [
    (
        [
            ("/a", "10:00:05"),
            ("/a", "10:00:40"),
            ("/b", "10:00:59.999999"),
            ("/a", "10:01:00"),
        ],
        [total("10:00", "/a", 2), total("10:00", "/b", 1), total("10:01", "/a", 1)],
    ),
    (
        [("/a", "10:00:50"), ("/a", "10:03:30")],
        [total("10:00", "/a", 3), total("10:03", "/a", 1)],
    ),
    # The 10:03:30 click advanced the watermark past the 10:00 window, but this takes effect one batch later.
    (
        [("/a", "10:00:10"), ("/b", "10:03:40")],
        [total("10:00", "/a", 4), total("10:03", "/b", 1)],
    ),
    ([("/a", "10:00:20"), ("/a", "10:01:10")], [total("10:01", "/a", 2)]),
]
BATCHES = [[make_event("u", *click) for click in clicks] for clicks, _ in TRACE]
ALL_TOTALS = sorted(row for _, totals in TRACE for row in totals)


@pytest.fixture
def inbox(spark, tmp_path):
    return MessageFileSource(spark, tmp_path)


@pytest.fixture
def job(tmp_path):
    return StreamJob("page counts under test", str(tmp_path / "checkpoint"))


@pytest.fixture
def table(spark, tmp_path):
    return CountTable(spark, str(tmp_path / "counts"))


@pytest.fixture
def plan_folder(spark, monkeypatch, tmp_path):
    """Redirect replay tables to ``tmp_path`` and return a function that resolves a table's directory by label."""

    def make_work_dir(label):
        return str(Location(spark, str(tmp_path / label)).make_folder())

    monkeypatch.setattr(
        replays, "work_folder", lambda session, label: make_work_dir(label)
    )
    return make_work_dir


def failing_sink(batch_df, batch_id):
    raise OSError("the sink is down")


@pytest.mark.parametrize("data", ["shop_dir", "awkward_dir", "empty_dir"])
def test_progress_report_accounts_for_all_messages(spark, request, data):
    data_dir = request.getfixturevalue(data)
    report = replays.stream_progress_report(spark, data_dir).toArrow()
    assert_matches_sql(
        report.drop_columns(["duration_ms", "messages_per_second"]),
        replays.BATCH_VOLUMES_SQL,
        data_dir,
    )
    scaled_counts = pc.multiply(
        report["messages_per_second"], report["duration_ms"]
    ).to_pylist()
    assert scaled_counts == pytest.approx(
        [1000 * count for count in report["input_messages"].to_pylist()]
    )


def test_object_store_replay_produces_same_output_with_job_restarts(
    spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(Location, "renames_in_one_step", lambda location: False)
    updates_df = replays.stream_update_log(spark, awkward_dir, show_batches=True)
    assert_matches_sql(updates_df, replays.UPDATE_LOG_SQL, awkward_dir)
    assert "Batch 3: 0 rows" in capsys.readouterr().out


def test_future_time_guard_quarantines_exactly_the_future_dated_messages(
    spark, awkward_dir, plan_folder
):
    replays.stream_future_time_guard(spark, awkward_dir)
    quarantined_df = (
        QuarantineTable(spark, plan_folder("quarantine"))
        .read()
        .select("message_offset", "payload", "reason")
    )
    expected_sql = f"""WITH {MESSAGES_CTE} SELECT message_offset, payload, 'future_timestamp' AS reason
        FROM messages WHERE event_time > broker_time + INTERVAL 2 MINUTE"""
    assert quarantined_df.count() > 0
    assert_matches_sql(quarantined_df, expected_sql, awkward_dir)


def test_live_job_without_lag_counts_clicks_with_clock_skew(
    spark, tmp_path, monkeypatch
):
    original_forward = FolderTopic.forward

    def forward_and_wait(topic, messages):
        original_forward(topic, messages)
        for query in spark.streams.active:
            query.processAllAvailable()

    monkeypatch.setattr(FolderTopic, "forward", forward_and_wait)
    clicks = [
        make_event("u", "/a", time) for time in ("11:00:00", "10:01:00", "09:00:00")
    ]
    messages = [
        (offset, at("10:00:00") + offset * MINUTE, serialize_event(click))
        for offset, click in enumerate(clicks)
    ]
    counts_df = replays.stream_live_topic_counts(
        spark, write_tables(tmp_path, click_messages=messages)
    )
    assert collect_rows(counts_df.drop("max_seconds_behind")) == [
        total(time, "/a", 1) for time in ("09:00", "10:01", "11:00")
    ]


def test_empty_live_topic_produces_no_counts(spark, empty_dir):
    assert replays.stream_live_topic_counts(spark, empty_dir).count() == 0
