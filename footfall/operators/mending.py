"""Recovery of clicks from messages that were rejected for repairable errors."""

import string
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    json_array_length,
    map_contains_key,
    map_entries,
    regexp_extract,
    translate,
    when,
)

from footfall.functions.time import parse_iso_time, shift_timestamp
from footfall.operators.messages import TIME_FIELD, decode_payload, evaluate_once
from footfall.operators.validation import CLOCK_TOLERANCE, REQUIRED_FIELDS

_SINGLETON_ARRAY_PATTERN = r"(?s)\A\s*\[\s*(\{.*\})\s*\]\s*\z"


def repair_messages(
    messages: DataFrame, max_ahead: timedelta = CLOCK_TOLERANCE
) -> DataFrame:
    """Add ``user_id``, ``page_url`` and ``event_time``, parsed from each ``payload`` with three repairs applied.

    An array containing a single object is unwrapped. A missing required key falls back to a key that differs only in
    ASCII case and underscores. A missing, unparseable or future timestamp falls back to ``broker_time``.
    Fields that are still missing are null, so standard validation determines which messages were recovered.
    """
    payload_text = decode_payload()
    unwrapped = when(
        json_array_length(payload_text) == 1,
        regexp_extract(payload_text, _SINGLETON_ARRAY_PATTERN, 1),
    ).otherwise(payload_text)
    body = col("_body")
    parsed_time = parse_iso_time(body[TIME_FIELD])
    event_time = when(
        parsed_time <= shift_timestamp("broker_time", max_ahead), parsed_time
    ).otherwise(col("broker_time"))
    return (
        messages.withColumn(
            "_body", evaluate_once(from_json(unwrapped, "map<string, string>"))
        )
        .withColumns(
            {
                **{name: _resolve_field(body, name) for name in REQUIRED_FIELDS},
                "event_time": event_time,
            }
        )
        .drop("_body")
    )


def _resolve_field(body: Column, key: str) -> Column:
    def matches_normalized_key(entry: Column) -> Column:
        return translate(
            entry["key"], string.ascii_uppercase + "_", string.ascii_lowercase
        ) == key.replace("_", "")

    fallback_value = get(F.filter(map_entries(body), matches_normalized_key), 0)[
        "value"
    ]
    return when(map_contains_key(body, key), body[key]).otherwise(fallback_value)
