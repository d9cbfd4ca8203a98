"""Report tests with hand-computed expected results on both sides of each threshold."""

from footfall.functions.time import MINUTE, SECOND
from footfall.operators import incidents, navigation, quality, traffic
from footfall.operators.catalogue import build_catalogue
from footfall.operators.sessions import sessionize, find_stuck_sessions
from footfall.plans.inputs import DEFAULT_SITE_URL
from tests.building import at, make_event, make_df, serialize_event, total, url
from tests.comparing import collect_rows


def minute(offset):
    return at("10:00") + offset * MINUTE


def make_count_log(spark, series):
    """Build a count log from each page's per-minute counts, starting at 10:00 and omitting zeros."""
    rows = [
        total(minute(n), page, count)
        for page, counts in series.items()
        for n, count in enumerate(counts)
        if count
    ]
    return make_df(spark, "page_count_log", rows)


def make_message_log(spark, arrival_time, events):
    return make_df(
        spark,
        "click_messages",
        [
            (n, at(arrival_time), serialize_event(event))
            for n, event in enumerate(events)
        ],
    )


def test_spike_requires_triple_baseline_twenty_clicks_and_ten_observed_minutes(spark):
    series = {
        "/three times": [10] * 10 + [30],
        "/just under three times": [10] * 10 + [29],
        "/twenty": [0] * 10 + [20],
        "/nineteen": [0] * 10 + [19],
        "/too early": [1] * 9 + [100],
        "/after an outage": [10] * 11 + [0] * 10 + [29],
    }
    assert collect_rows(incidents.detect_spikes(make_count_log(spark, series))) == [
        ("/three times", minute(10), 30, 10.0),
        ("/twenty", minute(10), 20, 0.0),
    ]


def test_drop_requires_critical_page_at_quarter_of_baseline_and_min_baseline_of_ten(
    spark, catalogue
):
    series = {
        url("/start"): [12] * 10 + [3, 0, 12],
        url("/basket"): [12] * 10 + [4, 12, 12],
        url("/pay"): [10] * 10 + [0, 0, 0],
        url("/pay/retired"): [10] * 9 + [9, 0, 0, 0],
        url("/plain"): [50] * 10 + [1, 1, 1],
    }
    assert collect_rows(
        incidents.detect_critical_drops(make_count_log(spark, series), catalogue)
    ) == [
        (url("/pay"), minute(10), minute(11), 0, 10.0),
        (url("/start"), minute(10), minute(12), 3, 12.0),
    ]


def test_outage_spans_consecutive_minutes_without_any_traffic(spark):
    series = {"/a": [2, 0, 3, 0, 4, 0, 0, 0, 5], "/b": [1, 7, 1]}
    assert collect_rows(incidents.detect_outages(make_count_log(spark, series))) == [
        (minute(3), minute(4), 1, 4, 4),
        (minute(5), minute(8), 3, 4, 5),
    ]


def test_stuck_session_requires_three_reloads_or_backtracks_making_up_a_third_of_clicks(
    spark,
):
    sessions = {
        "three reloads": ("aaaa", 10),
        "two reloads": ("aaa", 10),
        "slow reloads": ("aaaa", 11),
        "three backtracks in nine": ("ababacdef", 60),
        "three backtracks in ten": ("ababacdefg", 60),
    }
    clicks = [
        make_event(user, page, at("10:00") + step * gap_seconds * SECOND)
        for user, (pages, gap_seconds) in sessions.items()
        for step, page in enumerate(pages)
    ]
    assert collect_rows(
        find_stuck_sessions(sessionize(make_df(spark, "click_events", clicks)))
    ) == [
        ("three backtracks in nine", at("10:00"), 9, 0, 3),
        ("three reloads", at("10:00"), 4, 3, 0),
    ]


def test_clicks_are_dropped_once_time_since_window_end_reaches_lateness_threshold(
    spark,
):
    times = [
        "10:03:00",
        "10:02:59",
        "10:03:00",
        "10:01:30",
        "10:00:30",
        "11:00:00",
        "10:02:00",
    ]
    messages = make_message_log(
        spark, "10:05:00", [make_event("u", "/a", time) for time in times]
    )
    drops = quality.count_late_drops_by_threshold(messages, [0, 1, 60, 61, 120, 121])
    assert collect_rows(drops) == [
        (s, 6, n, n / 6) for s, n in {0: 4, 1: 2, 60: 2, 61: 1, 120: 1, 121: 0}.items()
    ]


def test_clock_skew_is_flagged_beyond_two_minutes_ahead_or_one_day_behind(spark):
    clicks = [
        make_event("u", "/a", "10:02:00", agent="Sound/1 (Desk; OS)"),
        make_event("u", "/a", "2025-01-30 10:00:00", agent="Sound/1 (Desk; OS)"),
        make_event("v", "/a", "10:02:00.000001", agent="Faulty/1 (Phone; OS)"),
        make_event(
            "v", "/a", "2025-01-30 09:59:59.999999", agent="Faulty/2 (Phone; OS)"
        ),
        make_event("w", "/a", "10:00:00", agent="Faulty/1 (Phone; OS)"),
    ]
    skew_report = quality.detect_clock_skew(make_message_log(spark, "10:00:00", clicks))
    assert collect_rows(skew_report) == [("Faulty", "Phone", 3, 1, 1, 1, at("10:00"))]


def test_catalogue_mismatches_include_unlisted_unvisited_and_retired_pages(spark):
    weights = {"/busy": 1, "/quiet": 1, "/retired": 0, "/forgotten": 0}
    catalogue = build_catalogue(
        make_df(
            spark, "site_pages", [(*page, "info", False) for page in weights.items()]
        ),
        DEFAULT_SITE_URL,
    )
    series = {
        url("/busy?x=1"): [5],
        url("/retired"): [2, 3],
        url("/new/"): [4],
        f"{DEFAULT_SITE_URL}.other/new": [9],
    }
    assert collect_rows(
        traffic.find_catalogue_mismatches(
            make_count_log(spark, series), catalogue, DEFAULT_SITE_URL
        )
    ) == [
        ("shop.example/new", "unlisted", 4),
        ("shop.example/quiet", "unvisited", 0),
        ("shop.example/retired", "retired", 5),
    ]


def test_session_is_attributed_to_landing_page_source(spark, catalogue):
    clicks = [
        make_event("buyer", url("/start?from=mail"), "10:00:00"),
        make_event("buyer", url("/pay"), "10:30:00"),
        make_event("slow buyer", url("/start?from=mail"), "10:00:00"),
        make_event("slow buyer", url("/pay"), "10:30:01"),
        make_event("browser", url("/start"), "10:00:00"),
        make_event("browser", url("/start?from=advert"), "10:01:00"),
    ]
    report = navigation.compute_source_conversions(
        sessionize(make_df(spark, "click_events", clicks)), catalogue
    )
    assert collect_rows(report.drop("day")) == [
        ("direct", 2, 1, 1, 0.5),
        ("mail", 2, 1, 1, 0.5),
    ]
