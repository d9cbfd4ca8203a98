"""Message logs: a Kafka topic, or a folder that stands in for one.

Every log is read with the columns ``partition_id``, ``message_offset``, ``broker_time`` and ``payload``, so all jobs
run on any of them.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from footfall.operators.messages import decode_payload, encode_events

Reader = DataFrameReader | DataStreamReader
Writer = DataFrameWriter | DataStreamWriter

# Producers wait up to 10 ms to fill a 16 KiB batch and require acknowledgement from all in-sync replicas.
PRODUCER_OPTIONS = {
    "kafka.linger.ms": "10",
    "kafka.batch.size": "16384",
    "kafka.acks": "all",
}


class Topic(ABC):
    """A log of keyless messages that supports batch and streaming reads."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        return self._messages(spark, spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream retained and new messages. A job with a checkpoint resumes where it stopped."""
        return self._messages(spark, spark.readStream)

    def publish(self, events: DataFrame) -> None:
        """Publish one message per event and block until all are delivered."""
        self.forward(encode_events(events))

    def forward(self, messages: DataFrame) -> None:
        """Publish each row's raw ``payload`` without validating it."""
        self._addressed(
            self._records(messages.select("payload")).write.mode("append")
        ).save()

    def publisher(self, events: DataFrame) -> DataStreamWriter:
        """Return an unstarted stream writer that publishes the events."""
        return self._addressed(self._records(encode_events(events)).writeStream)

    @abstractmethod
    def _messages(self, spark: SparkSession, reader: Reader) -> DataFrame: ...

    @abstractmethod
    def _records(self, payloads: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _addressed(self, writer: Writer) -> Writer: ...


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``max_batch`` limits the messages per micro-batch, so the job keeps producing output while it processes a backlog.
    ``options`` are passed to the connector, for example for authentication. Offsets are unique only within a
    partition.
    """

    servers: str
    name: str
    starting: str = "earliest"
    max_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, min_partitions: int) -> dict[str, str]:
        """Return connector options that split reads over ``min_partitions`` tasks, even for a single-partition topic."""
        rate_limit = (
            {}
            if self.max_batch is None
            else {"maxOffsetsPerTrigger": str(self.max_batch)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting,
            "minPartitions": str(min_partitions),
            **rate_limit,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **PRODUCER_OPTIONS,
            **self.options,
        }

    def _messages(self, spark: SparkSession, reader: Reader) -> DataFrame:
        options = self.read_options(spark.sparkContext.defaultParallelism)
        records = reader.format("kafka").options(**options).load()
        projected = records.select(
            col("partition").cast("long"), "offset", "timestamp", "value"
        )
        return projected.toDF(
            "partition_id", "message_offset", "broker_time", "payload"
        )

    def _records(self, payloads: DataFrame) -> DataFrame:
        return payloads.toDF("value")

    def _addressed(self, writer: Writer) -> Writer:
        return writer.format("kafka").options(**self.write_options())


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A folder of text files with one message per line.

    Messages have no partition or offset, and ``broker_time`` is the file's modification time. Line breaks in a payload
    are replaced with tabs, which JSON allows and forbids in the same places. Use either batch writes or a single
    streaming writer per folder: once a stream has written to it, Spark reads only that stream's files.
    """

    path: str

    def _messages(self, spark: SparkSession, reader: Reader) -> DataFrame:
        return reader.text(self.path).select(
            *(
                lit(None).cast("long").alias(name)
                for name in ("partition_id", "message_offset")
            ),
            col("_metadata.file_modification_time").alias("broker_time"),
            col("value").cast("binary").alias("payload"),
        )

    def _records(self, payloads: DataFrame) -> DataFrame:
        single_line = replace(
            replace(decode_payload(), lit("\n"), lit("\t")), lit("\r"), lit("\t")
        )
        return payloads.select(single_line.alias("value"))

    def _addressed(self, writer: Writer) -> Writer:
        return writer.format("text").option("path", self.path)
