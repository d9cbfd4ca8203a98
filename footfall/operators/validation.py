"""Event validation rules and rejection reasons.

A *valid event* has all required fields. A *click* is a valid event that also has a timestamp.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from footfall.functions.text import is_present
from footfall.functions.time import MINUTE, shift_timestamp
from footfall.operators.messages import EVENT_COLUMNS

REQUIRED_FIELDS = ("user_id", "page_url")

# Allowed client clock skew. Event times further ahead of the broker time are treated as future timestamps.
CLOCK_TOLERANCE = 2 * MINUTE

# Maps each rejection reason to the condition that triggers it, in order of precedence.
Rules = Mapping[str, Column]


def is_valid(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    return reduce(and_, map(is_present, required), lit(True))


def is_click(max_clock_skew: timedelta | None = None) -> Column:
    """Check that an event is valid and has a timestamp. If ``max_clock_skew`` is set, reject future timestamps."""
    is_countable = is_valid() & col("event_time").isNotNull()
    return (
        is_countable
        if max_clock_skew is None
        else is_countable & ~has_future_timestamp(max_clock_skew)
    )


def has_future_timestamp(max_clock_skew: timedelta = CLOCK_TOLERANCE) -> Column:
    return col("event_time") > shift_timestamp("broker_time", max_clock_skew)


def filter_valid_events(
    events: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    return events.filter(is_valid(required))


def filter_clicks(
    events: DataFrame, max_clock_skew: timedelta | None = None
) -> DataFrame:
    return events.filter(is_click(max_clock_skew))


def required_field_rules(required: Sequence[str] = REQUIRED_FIELDS) -> Rules:
    """Return rules that reject exactly the events dropped by :func:`filter_valid_events`."""
    return {f"missing_{name}": ~is_present(name) for name in required}


def future_time_rules(max_clock_skew: timedelta = CLOCK_TOLERANCE) -> Rules:
    return {"future_timestamp": has_future_timestamp(max_clock_skew)}


def click_rules() -> Rules:
    """Return rules that accept a parsed message if and only if it is a click."""
    return {
        "malformed": col("is_malformed"),
        **required_field_rules(),
        "bad_timestamp": col("event_time").isNull(),
    }


def strict_rules(max_clock_skew: timedelta = CLOCK_TOLERANCE) -> Rules:
    """Return rules for parsed messages that accept only clicks without future timestamps."""
    return {**click_rules(), **future_time_rules(max_clock_skew)}


def rejection_reason(rules: Rules) -> Column:
    """Return the first matching rejection reason, or null for an accepted event."""
    return coalesce(*(when(condition, reason) for reason, condition in rules.items()))


def quarantine(events: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return events that fail validation, each with its ``reason``. Defaults to the required field rules."""
    reason = rejection_reason(required_field_rules() if rules is None else rules)
    return events.withColumn("reason", reason).filter(col("reason").isNotNull())


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest record per ``event_id``, with its occurrence count in ``copies``.

    Ties are broken by the remaining fields, nulls last, so the result is independent of row order. Events without
    an ID cannot be distinguished from their retries, so they are all kept and never shuffled.
    """
    fields = ("event_time", "user_id", "page_url", "ip_address", "user_agent")
    sortable_record = struct(
        *(
            column
            for name in fields
            for column in (isnull(name).alias(f"no_{name}"), col(name))
        )
    )
    has_id = is_present("event_id")
    deduplicated = (
        events.filter(has_id)
        .groupBy("event_id")
        .agg(F.min(sortable_record).alias("first"), count("*").alias("copies"))
        .select("event_id", *(f"first.{name}" for name in fields), "copies")
    )
    return (
        events.filter(~has_id)
        .select(*EVENT_COLUMNS, lit(1).cast("long").alias("copies"))
        .unionByName(deduplicated)
    )
