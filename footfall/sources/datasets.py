"""The input tables of a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from footfall.files import Location

# The columns that are read from each table. Explicit schemas avoid a schema inference pass over the file footers.
SCHEMAS = {
    "click_messages": "message_offset bigint, broker_time timestamp, payload binary",
    "partitioned_messages": (
        "record_id bigint, partition_id bigint, message_offset bigint, broker_time timestamp, payload binary"
    ),
    "click_events": (
        "event_id string, user_id string, page_url string, ip_address string, user_agent string, event_time timestamp"
    ),
    "page_count_log": "window_start timestamp, window_end timestamp, page_url string, click_count bigint",
    "site_pages": "page_path string, weight int, page_type string, is_critical boolean",
    "bot_labels": "user_id string, is_bot boolean",
    "events": "event_id bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name])


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder as a stream. Each micro-batch reads all unprocessed files."""
    reader = spark.readStream.schema(schema)
    source = Location(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"there is no table at {path}")
    if source.is_folder():
        return reader.parquet(path)
    # The streaming file source rejects a single file path, but accepts a glob that matches only that file.
    folder, separator, name = path.rpartition("/")
    return reader.parquet(f"{folder}{separator}{{{name}}}")
