"""Tests for offset gaps, redeliveries and recovery, using hand-computed results and synthetic malformed payloads."""

import json

import pytest

from footfall.operators.mending import repair_messages
from footfall.operators.offsets import find_offset_gaps
from footfall.operators.validation import strict_rules
from footfall.sources.quarantine import QuarantineTable
from footfall.sources.recovery import RecoverableCounts
from footfall.sources.table import Table
from tests.building import at, make_df, total
from tests.comparing import collect_rows

ARRIVAL_TIME = at("10:05:30")
VALID_PAYLOAD = {"user_id": "u", "page_url": "/a", "timestamp": "2025-01-31T10:00:00"}


def make_messages_df(spark, bodies):
    return make_df(
        spark,
        "click_messages",
        [
            (offset, ARRIVAL_TIME, json.dumps(body).encode())
            for offset, body in enumerate(bodies)
        ],
    )


def test_finds_gaps_between_observed_offsets_per_partition(spark):
    observed = [
        (0, 3, "10:02"),
        (0, 3, "10:01"),
        (0, 5, "10:00"),
        (0, 6, "10:03"),
        (0, 10**12, "10:04"),
    ]
    observed.append((1, 4, "10:00"))
    log_df = make_df(
        spark,
        "partitioned_messages",
        [
            (0, partition, offset, at(time), None)
            for partition, offset, time in observed
        ],
    )
    assert collect_rows(find_offset_gaps(log_df)) == [
        (0, 4, 4, 1, at("10:01"), at("10:00")),
        (0, 7, 10**12 - 1, 10**12 - 7, at("10:03"), at("10:04")),
    ]


def test_repairs_only_recoverable_payloads(spark):
    event_time = at("10:00")
    cases = [
        ([VALID_PAYLOAD], ("u", "/a", event_time)),
        ([{"UserID": 7, "_page__URL": "/b"}], ("7", "/b", ARRIVAL_TIME)),
        (
            {**VALID_PAYLOAD, "timestamp": "2025-01-31T10:07:30"},
            ("u", "/a", at("10:07:30")),
        ),
        (
            {**VALID_PAYLOAD, "timestamp": "2025-01-31T10:07:30.000001"},
            ("u", "/a", ARRIVAL_TIME),
        ),
        ({**VALID_PAYLOAD, "timestamp": 1738317600}, ("u", "/a", ARRIVAL_TIME)),
        ({**VALID_PAYLOAD, "user_id": None, "userId": "v"}, (None, "/a", event_time)),
        (
            {"uſerid": "u", "user-id": "u", "context": {"page_url": "/a"}},
            (None, None, ARRIVAL_TIME),
        ),
        *(
            (body, (None, None, ARRIVAL_TIME))
            for body in (
                [VALID_PAYLOAD, VALID_PAYLOAD],
                [[VALID_PAYLOAD]],
                [json.dumps(VALID_PAYLOAD)],
                None,
            )
        ),
    ]
    repaired_df = repair_messages(make_messages_df(spark, [body for body, _ in cases]))
    actual = collect_rows(
        repaired_df.select("message_offset", "user_id", "page_url", "event_time")
    )
    assert [row[1:] for row in actual] == [expected for _, expected in cases]


@pytest.mark.parametrize("stop_before", ["append", "upsert", "rewrite"])
def test_retrying_interrupted_recovery_counts_each_click_once(
    spark, tmp_path, monkeypatch, stop_before
):
    counts = RecoverableCounts(spark, str(tmp_path / "counts"))
    quarantine = QuarantineTable(spark, str(tmp_path / "bad"))
    quarantine.screen(
        make_messages_df(
            spark,
            [
                [VALID_PAYLOAD],
                [VALID_PAYLOAD],
                {**VALID_PAYLOAD, "timestamp": None},
                "junk",
            ],
        ),
        strict_rules(),
    )
    counts.merge(make_df(spark, "page_count_log", [total("10:00", "/a", 5)]))

    def simulate_failure(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            quarantine if stop_before == "rewrite" else Table,
            stop_before,
            simulate_failure,
        )
        counts.recover(quarantine)
    for _ in range(2):
        counts.recover(quarantine)
        assert collect_rows(counts.read()) == [
            (at("10:00"), "/a", 7, 2),
            (at("10:05"), "/a", 1, 1),
        ]
        assert collect_rows(
            quarantine.read().select("message_offset", "payload", "reason")
        ) == [(3, b'"junk"', "malformed")]
    counts.merge(make_df(spark, "page_count_log", [total("10:00", "/a", 6)]))
    assert collect_rows(counts.read())[0] == (at("10:00"), "/a", 8, 2)
