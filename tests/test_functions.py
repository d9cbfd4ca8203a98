"""Tests for column expressions, run with a non-UTC session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql.functions import col, concat_ws, explode, lit

from footfall.functions import numbers, text, time
from tests.building import at, make_event, make_df
from tests.comparing import collect_rows


def apply_to_cases(spark, column_fn, cases) -> dict:
    """Apply a column function to each input string and return a mapping from input to result."""
    input_df = spark.range(1).select(explode(lit(list(cases))).alias("text"))
    return dict(
        collect_rows(input_df.select("text", column_fn(col("text")).alias("result")))
    )


def test_integer_division_is_exact_for_negative_and_large_values(spark):
    values = [-8, -7, -1, 0, 1, 7, 2**62 + 1]
    input_df = spark.range(1).select(explode(lit(values)).alias("n"))
    result_df = input_df.select(
        "n", numbers.floor_div(col("n"), 7), numbers.ceil_div(col("n"), 7)
    )
    assert collect_rows(result_df) == [(n, n // 7, -(-n // 7)) for n in values]


def test_period_boundaries_use_utc(spark):
    timestamps = [
        "1969-12-31 23:59:59.5",
        "2025-01-31 23:59:59.999999",
        "2025-02-01 00:00:00",
    ]
    result_df = make_df(
        spark, "click_events", [make_event("u", "/", ts) for ts in timestamps]
    ).select(
        time.period_start("event_time", time.HOUR),
        time.utc_day("event_time"),
        time.month_start("event_time"),
        time.month_key("event_time"),
    )
    assert collect_rows(result_df) == [
        (at("1969-12-31 23:00"), date(1969, 12, 31), at("1969-12-01"), 196912),
        (at("2025-01-31 23:00"), date(2025, 1, 31), at("2025-01-01"), 202501),
        (at("2025-02-01 00:00"), date(2025, 2, 1), at("2025-02-01"), 202502),
    ]


def test_month_key_treats_naive_datetimes_as_utc_and_converts_aware_ones():
    assert time.month_key_from_datetime(datetime(2025, 2, 1)) == 202502
    assert (
        time.month_key_from_datetime(
            datetime(2025, 2, 1, tzinfo=timezone(timedelta(hours=1)))
        )
        == 202501
    )


def test_format_iso_timestamp_matches_python_isoformat(spark):
    # The middle two timestamps fall in the session time zone's DST gap and overlap.
    timestamps = [
        "1969-12-31 23:59:59.5",
        "2024-03-10 02:30:00",
        "2024-11-03 04:00:00.000001",
        "2025-01-31 23:00:00.12",
    ]
    events_df = make_df(
        spark, "click_events", [make_event("u", "/", ts) for ts in [None, *timestamps]]
    )
    assert collect_rows(events_df.select(time.format_iso_timestamp("event_time"))) == [
        (None,),
        *((at(ts).isoformat(),) for ts in timestamps),
    ]


def test_parses_only_complete_valid_iso_timestamps(spark):
    cases = {
        "2024-01-01T10:00:05": at("2024-01-01 10:00:05"),
        "2024-01-01 10:00:05.5": at("2024-01-01 10:00:05.5"),
        "2024-01-01T10:00:05.1234569Z": at("2024-01-01 10:00:05.123456"),
        "2024-01-01T07:00:05-03:00": at("2024-01-01 10:00:05"),
        "2024-03-10T02:30:00": at("2024-03-10 02:30:00"),
        **dict.fromkeys(
            [
                "",
                "junk",
                "2024",
                "10:00:05",
                "epoch",
                "1704103205",
                " 2024-01-01T10:00:05",
            ]
        ),
        **dict.fromkeys(
            [
                "2023-02-29T10:00:00",
                "2024-01-01T24:00:00",
                "2024-01-01T10:00:60",
                "0000-01-01T00:00:00",
            ]
        ),
    }
    assert apply_to_cases(spark, time.parse_iso_time, cases) == cases


def test_canonical_url(spark):
    cases = {
        " \tHTTPS://Shop.Example/Cart//?a=/#b\r\n": "shop.example/Cart",
        "http://SHOP.example": "shop.example",
        "https://ÄB.example/%2F": "Äb.example/%2F",
        "ftp://Host/A/": "ftp://Host/A",
        "/go/https://Host": "/go/https://Host",
        "https://host/a ?b": "host/a ",
        "#top": "",
    }
    assert apply_to_cases(spark, text.canonical_url, cases) == cases


def test_extract_query_parameter(spark):
    cases = {
        "/a?from=app%20push": "app push",
        "/a b?q=|&from=mail&from=second#top": "mail",
        "/a?from=100%": "100%",
        **dict.fromkeys(
            ["/a", "/a?from=", "/a?notfrom=x", "/a#b?from=x", "/from=x", None]
        ),
    }
    assert (
        apply_to_cases(
            spark, lambda url: text.extract_query_parameter(url, "from"), cases
        )
        == cases
    )


def test_browser_and_device(spark):
    cases = {
        "Fox Lite/1.0 (Phone; OS 1) Engine/2": "Fox Lite|Phone",
        "Fox/1 ( TV ) (Other; OS)": "Fox| TV ",
        "Fox/1 (unclosed": "Fox|unknown",
        "/1 (; OS) (Other)": "unknown|unknown",
        "no marks": "unknown|unknown",
        None: "unknown|unknown",
    }
    assert (
        apply_to_cases(
            spark,
            lambda user_agent: concat_ws(
                "|", text.browser(user_agent), text.device(user_agent)
            ),
            cases,
        )
        == cases
    )
