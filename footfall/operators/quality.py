"""Ingestion health and data quality reports for the message log and its events."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    length,
    lit,
    percentile_approx,
    schema_of_variant,
    shiftright,
    size,
    struct,
    substring_index,
    trim,
    try_divide,
    try_parse_json,
    try_validate_utf8,
    when,
)

from footfall.functions.numbers import sum_if
from footfall.functions.text import browser, device, is_present
from footfall.functions.time import (
    DAY,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_start,
    seconds_between,
    shift_timestamp,
)
from footfall.operators.counts import LATENESS
from footfall.operators.messages import (
    MESSAGE_FIELDS,
    TEXT_FIELDS,
    decode_payload,
    parse_messages,
)
from footfall.operators.ordered import exact_quantiles, with_running_aggregate
from footfall.operators.validation import (
    CLOCK_TOLERANCE,
    filter_clicks,
    is_click,
    has_future_timestamp,
)
from footfall.workspace import materialize

LATENESS_THRESHOLDS_SECONDS = (0, 30, 60, 120, 300, 900, 3600)

# Maps Spark variant type names to JSON types. Any type not listed is numeric.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def compute_ingest_health(
    messages: DataFrame, late_after: timedelta = LATENESS
) -> DataFrame:
    """Compute volume, error rate, late clicks and the exact median delivery delay per arrival minute."""
    delay = col("delay")
    delay_counts = materialize(
        parse_messages(messages)
        .groupBy(
            period_start("broker_time", MINUTE).alias("arrival_minute"),
            when(is_click(), micros_between("event_time", "broker_time")).alias(
                "delay"
            ),
        )
        .agg(
            count("*").alias("copies"),
            F.sum(coalesce(length("payload"), lit(0))).alias("bytes"),
        )
    )
    volumes = delay_counts.groupBy("arrival_minute").agg(
        F.sum("copies").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        sum_if(delay.isNotNull(), "copies").alias("clicks"),
        (sum_if(delay.isNull(), "copies") / F.sum("copies")).alias("error_rate"),
        sum_if(delay > to_micros(late_after), "copies").alias("late_clicks"),
    )
    # Clock skew can spread delays over years, so start with 19-hour buckets before refining to 4 ms.
    medians = exact_quantiles(
        delay_counts.filter(delay.isNotNull()),
        "arrival_minute",
        "delay",
        "copies",
        {"median": Fraction(1, 2)},
        (36, 12),
    )
    return volumes.join(medians, "arrival_minute", "left").select(
        *volumes.columns,
        (col("median") / to_micros(SECOND)).alias("median_delay_seconds")
    )


def estimate_delay_percentiles(
    messages: DataFrame, interval: timedelta = 10 * MINUTE, accuracy: int = 2000
) -> DataFrame:
    """Estimate delivery delay percentiles per arrival interval, with relative rank error at most 1 / ``accuracy``."""
    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    estimates = percentile_approx(
        seconds_between("event_time", "broker_time"),
        list(percentiles.values()),
        accuracy,
    )
    return (
        filter_clicks(parse_messages(messages))
        .groupBy(period_start("broker_time", interval).alias("slot_start"))
        .agg(
            count("*").alias("clicks"),
            *(estimates[i].alias(name) for i, name in enumerate(percentiles))
        )
    )


def detect_clock_skew(
    messages: DataFrame,
    max_ahead: timedelta = CLOCK_TOLERANCE,
    max_behind: timedelta = DAY,
) -> DataFrame:
    """Return the browsers and devices with event times implausibly far ahead of or behind broker time."""
    is_ahead = has_future_timestamp(max_ahead)
    is_behind = col("event_time") < shift_timestamp("broker_time", -max_behind)
    is_skewed = is_ahead | is_behind
    return (
        filter_clicks(parse_messages(messages))
        .groupBy(
            browser("user_agent").alias("browser"), device("user_agent").alias("device")
        )
        .agg(
            count("*").alias("clicks"),
            count_if(is_ahead).alias("ahead_clicks"),
            count_if(is_behind).alias("behind_clicks"),
            count_distinct(when(is_skewed, col("user_id"))).alias("faulty_users"),
            F.min(when(is_skewed, col("broker_time"))).alias("first_fault"),
        )
        .filter(col("faulty_users") > 0)
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each top-level payload key and JSON type, when it was seen, and whether it matches the fixed schema."""
    # The parser stops after the first JSON value. Wrap the payload as the first of exactly two array elements so that
    # trailing text is rejected too.
    items = try_parse_json(
        concat(lit("["), try_validate_utf8(decode_payload()), lit(",0]"))
    )
    is_single_value = size("items") == 2
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    json_type = coalesce(
        type_map[substring_index(schema_of_variant("value"), "<", 1)], lit("number")
    )
    return (
        messages.select(
            "broker_time", items.try_cast("array<map<string, variant>>").alias("items")
        )
        .select(
            "broker_time",
            explode(when(is_single_value, col("items")[0])).alias("json_key", "value"),
        )
        .groupBy("json_key", json_type.alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn(
            "expected",
            col("json_key").isin(*MESSAGE_FIELDS)
            & col("json_type").isin("string", "null"),
        )
    )


def profile_fields(events: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Compute exact missing-value counts, cardinality, maximum length and skew for each text field in one pass.

    Empty input produces a row of zeros for each field.
    """
    value = col("value")
    has_value = is_present("value")
    value_counts = (
        events.unpivot([], list(fields), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    zero_counts = events.sparkSession.range(1).select(
        explode(lit(list(fields))).alias("field"), lit(0).alias("count")
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            F.sum("count").alias("total_rows"),
            sum_if(value.isNull(), "count").alias("null_rows"),
            sum_if(value == "", "count").alias("empty_rows"),
            sum_if(has_value & (trim(value) == ""), "count").alias("blank_rows"),
            count_if(has_value).alias("distinct_values"),
            F.max(when(has_value, length(value)).otherwise(0))
            .cast("long")
            .alias("max_length"),
            F.max(when(has_value, col("count")).otherwise(0)).alias("top_value_rows"),
        )
    )


def count_late_drops_by_threshold(
    messages: DataFrame, thresholds_seconds: Sequence[int] = LATENESS_THRESHOLDS_SECONDS
) -> DataFrame:
    """Count the clicks each lateness threshold would drop in the worst case of one message per micro-batch.

    A click is dropped if the maximum event time at earlier offsets is past the end of its one-minute window by at
    least the threshold. Future-dated clicks are excluded, as in a counting job that guards against clock skew.
    """
    clicks = materialize(
        filter_clicks(parse_messages(messages), CLOCK_TOLERANCE).select(
            "message_offset", "event_time"
        )
    )
    blocks = [
        lambda offset: shiftright(offset, 16),
        lambda block: shiftright(block, 24),
    ]
    click_lateness = with_running_aggregate(
        clicks, F.max, "event_time", "front", "message_offset", blocks
    ).select(
        micros_between(
            shift_timestamp(period_start("event_time", MINUTE), MINUTE), "front"
        ).alias("overdue")
    )
    drop_stats = [
        struct(
            lit(seconds).alias("allowance_seconds"),
            count("*").alias("clicks"),
            count_if(col("overdue") >= to_micros(seconds * SECOND)).alias(
                "lost_clicks"
            ),
        )
        for seconds in thresholds_seconds
    ]
    return (
        click_lateness.agg(array(*drop_stats).alias("losses"))
        .select(inline("losses"))
        .withColumn("lost_share", try_divide("lost_clicks", "clicks"))
    )
