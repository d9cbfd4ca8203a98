"""The wire format of a click event: one UTF-8 JSON object with six string fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, lit, struct, to_json

from footfall.functions.time import format_iso_timestamp, parse_iso_time

# JSON keys of a message, in serialization order.
TEXT_FIELDS = ("event_id", "user_id", "page_url", "ip_address", "user_agent")
TIME_FIELD = "timestamp"
MESSAGE_FIELDS = (*TEXT_FIELDS, TIME_FIELD)

EVENT_COLUMNS = (*TEXT_FIELDS, "event_time")

_CORRUPT_RECORD_COLUMN = "_unparsed"


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a binary ``payload`` without validating it. Null fields are written as JSON nulls."""
    message = struct(*TEXT_FIELDS, format_iso_timestamp("event_time").alias(TIME_FIELD))
    return events.select(
        to_json(message, {"ignoreNullFields": "false"}).cast("binary").alias("payload")
    )


def decode_payload(payload_col: str = "payload") -> Column:
    """Cast a payload to a string. Unlike ``decode``, the cast doesn't fail on invalid UTF-8."""
    return col(payload_col).cast("string")


def with_default_partition_id(messages: DataFrame) -> DataFrame:
    """Add a ``partition_id`` of 0 if the column is missing, treating the log as a single partition."""
    if "partition_id" in messages.columns:
        return messages
    return messages.withColumn("partition_id", lit(0).cast("long"))


def parse_messages(
    messages: DataFrame, text_fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Parse only the requested ``text_fields`` of each ``payload`` into columns, in batch or streaming mode.

    Also adds ``event_time``, ``timestamp_text`` and ``is_malformed``. A payload that is not a JSON object is flagged
    as malformed and has null fields; parsing never raises an error. Unknown keys are ignored.
    """
    schema = ", ".join(
        f"`{name}` string"
        for name in (*text_fields, TIME_FIELD, _CORRUPT_RECORD_COLUMN)
    )
    message = from_json(
        decode_payload(), schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
    )
    parsed = messages.withColumn("_message", evaluate_once(message)).select(
        *messages.columns,
        *(f"_message.{name}" for name in text_fields),
        col(f"_message.{TIME_FIELD}").alias("timestamp_text"),
        (
            col("_message").isNull()
            | col(f"_message.{_CORRUPT_RECORD_COLUMN}").isNotNull()
        ).alias("is_malformed"),
    )
    return parsed.withColumn(
        "event_time", evaluate_once(parse_iso_time(col("timestamp_text")))
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so that Catalyst doesn't inline it into every filter that references it."""
    return explode(array(expr))
