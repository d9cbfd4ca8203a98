"""Helpers that build small input tables. All events, IP addresses and user agents in the tests are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.plans.inputs import DEFAULT_SITE_URL

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_STRING_TYPE = pa.string()

ARROW_SCHEMAS = {
    "click_messages": pa.schema(
        {
            "message_offset": pa.int64(),
            "broker_time": _TIMESTAMP_TYPE,
            "payload": pa.binary(),
        }
    ),
    "partitioned_messages": pa.schema(
        dict.fromkeys(("record_id", "partition_id", "message_offset"), pa.int64())
        | {"broker_time": _TIMESTAMP_TYPE, "payload": pa.binary()}
    ),
    "click_events": pa.schema(
        {
            **dict.fromkeys(
                ("event_id", "user_id", "page_url", "ip_address", "user_agent"),
                _STRING_TYPE,
            ),
            "event_time": _TIMESTAMP_TYPE,
        }
    ),
    "page_count_log": pa.schema(
        {
            "window_start": _TIMESTAMP_TYPE,
            "window_end": _TIMESTAMP_TYPE,
            "page_url": _STRING_TYPE,
            "click_count": pa.int64(),
        }
    ),
    "site_pages": pa.schema(
        {
            "page_path": _STRING_TYPE,
            "weight": pa.int32(),
            "page_type": _STRING_TYPE,
            "is_critical": pa.bool_(),
        }
    ),
    "bot_labels": pa.schema({"user_id": _STRING_TYPE, "is_bot": pa.bool_()}),
    "events": pa.schema({"event_id": pa.int64()}),
}


def at(text: str) -> datetime:
    """Parse a timestamp as a naive UTC datetime. The date defaults to 2025-01-31."""
    return datetime.fromisoformat(text if "-" in text else f"2025-01-31 {text}")


def url(path: str) -> str:
    return DEFAULT_SITE_URL + path


def make_event(
    user_id, page_url, event_time, event_id=None, address=None, agent=None
) -> tuple:
    return (
        event_id,
        user_id,
        page_url,
        address,
        agent,
        at(event_time) if isinstance(event_time, str) else event_time,
    )


def total(timestamp: str | datetime, page_url: str, click_count: int) -> tuple:
    window_start = at(timestamp) if isinstance(timestamp, str) else timestamp
    return window_start, window_start + timedelta(minutes=1), page_url, click_count


def serialize_event(event: tuple) -> bytes:
    """Serialize an event to the tracker's JSON payload format."""
    *string_fields, event_time = event
    keys = ("event_id", "user_id", "page_url", "ip_address", "user_agent", "timestamp")
    return json.dumps(
        dict(
            zip(
                keys,
                [*string_fields, event_time and event_time.isoformat()],
                strict=True,
            )
        )
    ).encode()


def make_arrow_table(table_name: str, rows) -> pa.Table:
    schema = ARROW_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables) -> str:
    """Write each table under ``folder`` as up to three Parquet part files. Omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        rows = list(tables.get(table_name, ()))
        (folder / f"{table_name}.parquet").mkdir(parents=True)
        for part in range(3 if rows else 1):
            pq.write_table(
                make_arrow_table(table_name, rows[part::3]),
                folder / f"{table_name}.parquet" / f"part-{part}.parquet",
            )
    return str(folder)
