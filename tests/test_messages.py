"""Tests for message encoding, parsing and validation."""

import json
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.operators.messages import (
    EVENT_COLUMNS,
    MESSAGE_FIELDS,
    encode_events,
    parse_messages,
)
from footfall.operators.quality import detect_schema_drift
from footfall.operators.validation import (
    CLOCK_TOLERANCE,
    filter_clicks,
    deduplicate_events,
    is_valid,
    quarantine,
    rejection_reason,
    required_field_rules,
    strict_rules,
    filter_valid_events,
)
from footfall.plans.ingest import recount_message_log
from footfall.sources.datasets import read_table
from footfall.sources.quarantine import QuarantineTable
from tests.building import at, make_event, make_df, serialize_event
from tests.comparing import assert_same_rows, executed_plan, collect_rows

ARRIVAL_TIME = at("2024-01-01 10:00:05")

# Synthetic cases, some deliberately corrupt: (payload, is_valid, event_time, rejection reason under strict rules).
CASES = [
    (
        b'{"user_id":"u","page_url":"/a","timestamp":"2024-01-01T10:00:05"}',
        True,
        ARRIVAL_TIME,
        None,
    ),
    (
        b'{"user_id":"u","page_url":"/a","timestamp":"2024-01-01T10:00:05","extra":1}',
        True,
        ARRIVAL_TIME,
        None,
    ),
    (
        b'{"user_id":"u","page_url":"/a","timestamp":"2024-01-01T07:00:05-03:00"}',
        True,
        ARRIVAL_TIME,
        None,
    ),
    (
        b'{"user_id":42,"page_url":"/a","timestamp":"2024-01-01T10:00:05"}',
        True,
        ARRIVAL_TIME,
        None,
    ),
    (
        b'{"user_id":" ","page_url":"/a","timestamp":"2024-01-01T10:00:05","_unparsed":"x"}',
        True,
        ARRIVAL_TIME,
        None,
    ),
    (
        b'{"user_id":"u","page_url":"/a","timestamp":"2024-01-01T10:02:05"}',
        True,
        at("2024-01-01 10:02:05"),
        None,
    ),
    (
        b'{"user_id":"u","page_url":"/a","timestamp":"2024-01-01T10:02:05.000001"}',
        True,
        at("2024-01-01 10:02:05.000001"),
        "future_timestamp",
    ),
    (
        b'{"user_id":"u","page_url":"/a","timestamp":"junk"}',
        True,
        None,
        "bad_timestamp",
    ),
    (b'{"user_id":"u","page_url":"/a"}', True, None, "bad_timestamp"),
    (b'{"user_id":"","page_url":"/a"}', False, None, "missing_user_id"),
    (b'{"USER_ID":"u","page_url":"/a"}', False, None, "missing_user_id"),
    (b"{}", False, None, "missing_user_id"),
    (b'{"user_id":"u","page_url":null}', False, None, "missing_page_url"),
    (b'{"user_id":"u","page_url":"/a"', False, None, "malformed"),
    (b'[{"user_id":"u","page_url":"/a"}]', False, None, "malformed"),
    (b"\xff\xfe", False, None, "malformed"),
    (b"null", False, None, "malformed"),
    (b"", False, None, "malformed"),
    (None, False, None, "malformed"),
]


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        "click_messages",
        [(offset, ARRIVAL_TIME, payload) for offset, payload in enumerate(payloads)],
    )


def test_each_payload_has_expected_validation_result(spark):
    parsed_df = parse_messages(
        make_messages_df(spark, [payload for payload, *_ in CASES])
    )
    result_df = parsed_df.select(
        "message_offset", is_valid(), "event_time", rejection_reason(strict_rules())
    )
    assert collect_rows(result_df) == [
        (offset, *expected) for offset, (_, *expected) in enumerate(CASES)
    ]


TEXTS = st.none() | st.text()
TIMES = st.none() | st.datetimes(datetime(1, 1, 1), datetime(9999, 12, 31))


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.tuples(TEXTS, TEXTS, TEXTS, TEXTS, TEXTS, TIMES), min_size=10, max_size=40
    )
)
def test_encode_parse_round_trip(spark, records):
    events_df = make_df(spark, "click_events", records)
    assert_same_rows(
        parse_messages(encode_events(events_df)).select(*EVENT_COLUMNS), events_df
    )


def test_encoded_message_has_all_fields_in_order_including_nulls(spark):
    record = make_event('say "hi"\n', "/é", "10:00:00")
    message = json.loads(
        encode_events(make_df(spark, "click_events", [record])).first().payload
    )
    assert tuple(message) == MESSAGE_FIELDS
    assert message == json.loads(serialize_event(record))


def test_payload_is_parsed_once_regardless_of_downstream_filters(spark, shop_dir):
    plan = executed_plan(recount_message_log(spark, shop_dir))
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") == 1


def test_union_of_valid_and_quarantined_events_equals_input(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, "click_events")
    for required_fields in (["user_id", "page_url"], ["ip_address"]):
        rejected_df = quarantine(events_df, required_field_rules(required_fields)).drop(
            "reason"
        )
        assert_same_rows(
            filter_valid_events(events_df, required_fields).union(rejected_df),
            events_df,
        )


def test_quarantine_stores_only_rejected_messages_and_counts_each_message_once(
    spark, awkward_dir, tmp_path
):
    messages_df = read_table(spark, awkward_dir, "click_messages")
    quarantine_table = QuarantineTable(spark, str(tmp_path))
    validation_counts = quarantine_table.screen(messages_df, strict_rules())
    accepted_df = filter_clicks(parse_messages(messages_df), CLOCK_TOLERANCE).select(
        *messages_df.columns
    )
    assert_same_rows(
        accepted_df.union(quarantine_table.read().select(*messages_df.columns)),
        messages_df,
    )
    assert validation_counts == (
        messages_df.count(),
        accepted_df.count(),
        quarantine_table.read().count(),
    )
    assert min(validation_counts) > 0


def test_parsing_field_subset_matches_full_parse(spark, awkward_dir):
    messages_df = read_table(spark, awkward_dir, "click_messages")
    subset_df = parse_messages(messages_df, ["page_url"])
    assert "user_agent" not in subset_df.columns
    assert_same_rows(subset_df, parse_messages(messages_df).select(*subset_df.columns))


def test_deduplication_keeps_earliest_record_with_nulls_last(spark):
    earliest = make_event("a", "/z", "10:00:00", "id")
    duplicates = [
        make_event("a", "/a", None, "id"),
        make_event(None, "/a", "10:00:00", "id"),
        make_event("a", "/a", "10:00:01", "id"),
    ]
    no_id_event = make_event("a", "/a", "10:00:00", "")
    result_df = deduplicate_events(
        make_df(
            spark, "click_events", [*duplicates, earliest, no_id_event, no_id_event]
        )
    )
    assert collect_rows(result_df) == [
        (*no_id_event, 1),
        (*no_id_event, 1),
        (*earliest, 4),
    ]


def test_schema_drift_counts_only_payloads_that_are_a_single_valid_json_object(spark):
    # All payloads except the first are deliberately malformed.
    payloads = [
        b' {"a": "1"}\n',
        b'{"b": 1} junk',
        b'{"b": 1},{"b": 2}',
        b'{"b": 1}]',
        b'{"b": "\xff"}',
        b'[{"b": 1}]',
    ]
    assert collect_rows(detect_schema_drift(make_messages_df(spark, payloads))) == [
        ("a", "string", 1, ARRIVAL_TIME, ARRIVAL_TIME, False)
    ]
