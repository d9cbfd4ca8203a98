"""Scratch space for intermediate results, on shared storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.files import Location
from footfall.session import is_local_mode, session_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet has no statistics for Spark's default INT96 timestamps, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory. Only local mode falls back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return spark.sparkContext.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty subdirectory of the shared directory that lasts for the lifetime of the application."""
    return str(
        Location(spark, shared_folder(spark)).make_temporary_folder(
            f"footfall-{label}-{uuid.uuid4().hex}"
        )
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates its lineage in a way that survives executor loss. It also gives Spark accurate size statistics
    for choosing between a broadcast join and a shuffle join.
    """
    spark = rows.sparkSession
    path = f"{work_folder(spark, 'step')}/rows"
    with session_settings(spark, PARQUET_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in a ``with`` block. If already cached, it stays cached."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
