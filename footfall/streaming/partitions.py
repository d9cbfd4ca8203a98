"""Exactly-once consumption of a multi-partition topic, with tracking of every offset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    instr,
    length,
    lit,
    min_by,
    pmod,
    reverse,
    shiftleft,
    shiftright,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.time import DAY
from footfall.operators.messages import parse_messages
from footfall.operators.validation import click_rules, rejection_reason
from footfall.sources.datasets import SCHEMAS
from footfall.sources.quarantine import QuarantineTable
from footfall.sources.table import Partitioning, Table, partition_by_period
from footfall.streaming.incremental import is_from_earlier_batch
from footfall.streaming.jobs import StreamJob
from footfall.streaming.sinks import TableSink
from footfall.workspace import cached

# A receipt is a bitmap word covering 2 ** 6 offsets, one bit each. A receipts table partition covers 2 ** 20 words.
_WORD_BITS = 6
_FOLDER_BITS = 20
_BITMAP_KEYS = ("partition_id", "word")
_RECEIPT_SCHEMA = "partition_id bigint, word bigint, received bigint, deliveries bigint, batch_id bigint"


class ExactlyOnceArchiver:
    """Writes each message exactly once: valid clicks to ``archive`` and all others to ``quarantine``.

    Messages are deduplicated by ``partition_id`` and ``message_offset``. The first delivery is kept, which within a
    batch is the one with the lowest ``record_id``. Received offsets are stored in bitmaps partitioned by offset range,
    so redeliveries are detected however late they arrive, and a batch reads only the ranges that cover its offsets.
    """

    def __init__(self, spark: SparkSession, path: str):
        archive_schema = (
            f"partition_id bigint, message_offset bigint, {SCHEMAS['click_events']}"
        )
        receipt_partitioning = Partitioning(
            "stretch", pmod(shiftright("word", _FOLDER_BITS), lit(2**31))
        )
        self.archive = Table(
            spark,
            f"{path}/archive",
            archive_schema,
            partition_by_period("day", "event_time", DAY),
            ["event_time"],
        )
        self.quarantine = QuarantineTable(spark, f"{path}/quarantine")
        self._receipts = Table(
            spark, f"{path}/receipts", _RECEIPT_SCHEMA, receipt_partitioning, ["word"]
        )

    def start(self, records: DataFrame, job: StreamJob) -> StreamingQuery:
        archive_sink = TableSink(self.archive, exclusive=True)
        quarantine_sink = TableSink(self.quarantine)
        receipt_sink = TableSink(self._receipts, fold=_merge_receipts)

        def process_batch(deliveries: DataFrame, batch_id: int) -> None:
            with cached(_deduplicate_deliveries(deliveries, batch_id)) as messages:
                receipt_partitions = self._receipts.partitions_of(messages)
                previous_receipts = self._receipts.read(receipt_partitions).filter(
                    is_from_earlier_batch(batch_id)
                )
                seen_bitmaps = previous_receipts.groupBy(*_BITMAP_KEYS).agg(
                    bit_or("received").alias("known")
                )
                is_new = coalesce("known", lit(0)).bitwiseAND(col("received")) == 0
                new_events = parse_messages(
                    messages.join(seen_bitmaps, list(_BITMAP_KEYS), "left").filter(
                        is_new
                    )
                )
                with cached(
                    new_events.withColumn("reason", rejection_reason(click_rules()))
                ) as validated:
                    archive_sink(validated.filter(col("reason").isNull()), batch_id)
                    quarantine_sink(
                        validated.filter(col("reason").isNotNull()), batch_id
                    )
                receipt_sink(_merge_receipts(messages), batch_id, receipt_partitions)

        return job.write_updates(records, process_batch)

    def read(self) -> DataFrame:
        """Return each topic partition's offset range and its archived, quarantined, redelivered and missing counts."""
        bitmap = col("received")
        base_offset = shiftleft("word", _WORD_BITS)
        bit_string = F.bin(bitmap)
        partition_stats = (
            _merge_receipts(self._receipts.read())
            .groupBy("partition_id")
            .agg(
                F.min(base_offset + (instr(reverse(bit_string), "1") - 1)).alias(
                    "first_offset"
                ),
                F.max(base_offset + (length(bit_string) - 1)).alias("last_offset"),
                F.sum(bit_count(bitmap)).alias("messages"),
                F.sum("deliveries").alias("deliveries"),
            )
        )
        for name, table in ("archived", self.archive), ("quarantined", self.quarantine):
            row_counts = (
                table.read().groupBy("partition_id").agg(count("*").alias(name))
            )
            partition_stats = partition_stats.join(
                row_counts, "partition_id", "left"
            ).fillna({name: 0})
        return partition_stats.select(
            *("partition_id", "first_offset", "last_offset", "archived", "quarantined"),
            (col("deliveries") - col("messages")).alias("redelivered"),
            (col("last_offset") - col("first_offset") + 1 - col("messages")).alias(
                "missing"
            ),
        )


def _deduplicate_deliveries(deliveries: DataFrame, batch_id: int) -> DataFrame:
    """Return the first delivery of each message in a batch, with its receipt columns added."""
    first_delivery = min_by(struct("broker_time", "payload"), "record_id").alias(
        "first"
    )
    return (
        deliveries.groupBy("partition_id", "message_offset")
        .agg(first_delivery, count("*").alias("deliveries"))
        .select(
            *("partition_id", "message_offset", "first.*", "deliveries"),
            shiftright("message_offset", _WORD_BITS).alias("word"),
            _offset_bitmask(col("message_offset")).alias("received"),
            lit(batch_id).cast("long").alias("batch_id"),
        )
    )


def _offset_bitmask(offset: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(offset, lit(2**_WORD_BITS)).cast("int")
    )


def _merge_receipts(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(*_BITMAP_KEYS).agg(
        bit_or("received").alias("received"),
        F.sum("deliveries").alias("deliveries"),
        F.max("batch_id").alias("batch_id"),
    )
