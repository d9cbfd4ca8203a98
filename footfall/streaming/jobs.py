"""Utilities for starting streaming jobs and awaiting their termination."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.files import Location
from footfall.functions.time import format_interval
from footfall.operators.counts import LATENESS
from footfall.operators.messages import parse_messages
from footfall.operators.validation import REQUIRED_FIELDS, filter_clicks
from footfall.session import is_local_mode, session_settings
from footfall.streaming.sinks import Sink, fan_out
from footfall.workspace import PARQUET_SETTINGS, work_folder

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Defaults that the Spark session can override. State is stored on disk rather than on the heap, and a high-volume
# visitor's clicks are merged into session windows before the shuffle.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Trigger interval that starts each batch as soon as messages are available.
ZERO_INTERVAL = timedelta(0)

# A query copies the session's settings when it starts, so two threads must not change them concurrently.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Configuration for running a streaming job.

    ``checkpoint`` is the folder that stores offsets and state; a job restarted from it resumes where it stopped.
    ``interval`` is the trigger interval of a job that runs indefinitely; without it, the job processes the available
    messages and stops. ``lateness`` is the watermark delay. ``max_ahead``, if set, drops clicks whose event time is
    further ahead of their arrival time, since a single one would advance the watermark and close all open windows.
    """

    name: str
    checkpoint: str
    interval: timedelta | None = None
    lateness: timedelta = LATENESS
    max_ahead: timedelta | None = None

    def companion(self, suffix: str) -> StreamJob:
        """Return a job to run alongside this one, with the same settings but its own name and checkpoint."""
        return replace(
            self, name=f"{self.name}-{suffix}", checkpoint=f"{self.checkpoint}/{suffix}"
        )

    def has_run(self, spark: SparkSession) -> bool:
        """Return whether the checkpoint contains offsets to resume from."""
        return bool(Location(spark, f"{self.checkpoint}/offsets").names())

    def clicks(self, messages: DataFrame, *extra_fields: str) -> DataFrame:
        """Parse messages and return the valid clicks with their event time, required fields and ``extra_fields``."""
        fields = list(dict.fromkeys((*REQUIRED_FIELDS, *extra_fields)))
        return filter_clicks(parse_messages(messages, fields), self.max_ahead)

    def write_updates(self, stream: DataFrame, *sinks: Sink) -> StreamingQuery:
        """Pass each batch's new or updated rows and its id to every sink. A sink failure terminates the job."""
        return self.start(
            stream.sparkSession,
            stream.writeStream.outputMode("update").foreachBatch(fan_out(*sinks)),
        )

    def write_final(self, stream: DataFrame, *sinks: Sink) -> StreamingQuery:
        """Emit each aggregation window to every sink once, as soon as the watermark passes it."""
        writer = stream.writeStream.outputMode("append").foreachBatch(fan_out(*sinks))
        return self.start(stream.sparkSession, writer, idle_batches=True)

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, idle_batches: bool = False
    ) -> StreamingQuery:
        """Start a stream writer with this job's configuration.

        ``idle_batches`` enables no-data micro-batches. Without them, windows close only in batches that contain
        messages, so which clicks are late depends only on the messages and their batching, not on idle time.
        """
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": format_interval(self.interval)}
        )
        with _QUERY_START_LOCK, session_settings(
            spark, self._settings(spark, idle_batches)
        ):
            return (
                writer.queryName(self.name)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _settings(self, spark: SparkSession, idle_batches: bool) -> dict[str, str]:
        defaults = dict(STATE_SETTINGS)
        if is_local_mode(spark):
            # Every batch commits every state partition, and the partition count is fixed by the first run.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
            if Location(spark, self.checkpoint).is_local():
                # The default checkpoint file manager spawns several shell commands for each local file it commits.
                defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
                    f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
                )
        return {
            **{
                key: value
                for key, value in defaults.items()
                if spark.conf.get(key, None) is None
            },
            **PARQUET_SETTINGS,
            "spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches).lower(),
        }


class LiveView(Protocol):
    """A materialised view that a streaming job keeps up to date."""

    def start(self, messages: DataFrame, job: StreamJob, /) -> StreamingQuery:
        """Start the streaming query that maintains the view."""

    def read(self) -> DataFrame:
        """Return the result as of the job's last completed batch."""


def create_temporary_job(
    spark: SparkSession,
    purpose: str,
    interval: timedelta | None = None,
    max_ahead: timedelta | None = None,
) -> StreamJob:
    """Create a single-run job with a unique name and a checkpoint that lasts only as long as the application."""
    checkpoint = work_folder(spark, purpose)
    return StreamJob(
        checkpoint.rpartition("/")[2], checkpoint, interval, max_ahead=max_ahead
    )


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[tuple[StreamingQuery, ...]]:
    """Stop the queries when the block exits, even on error."""
    try:
        yield queries
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    with running(*queries):
        active = list(queries)
        while active:
            active = [
                query for query in active if not query.awaitTermination(1 / len(active))
            ]
