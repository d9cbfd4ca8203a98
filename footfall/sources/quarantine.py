"""Quarantine (dead-letter) storage that keeps rejected messages and their raw payloads for review."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from footfall.operators.messages import parse_messages, with_default_partition_id
from footfall.operators.validation import REQUIRED_FIELDS, Rules, rejection_reason
from footfall.sources.datasets import SCHEMAS
from footfall.sources.table import Table, partition_by_month

QUARANTINE_SCHEMA = f"partition_id bigint, {SCHEMAS['click_messages']}, reason string"
QUARANTINE_COLUMNS = (
    "partition_id",
    "message_offset",
    "broker_time",
    "payload",
    "reason",
)


class ValidationStats(NamedTuple):
    """Counts of messages read, accepted and rejected."""

    messages: int
    accepted: int
    rejected: int


def with_rejection_reason(messages: DataFrame, rules: Rules) -> DataFrame:
    """Add each message's rejection ``reason``, or null if valid. Rules can reference its time and required fields."""
    parsed = parse_messages(with_default_partition_id(messages), REQUIRED_FIELDS)
    return parsed.withColumn("reason", rejection_reason(rules)).select(
        *QUARANTINE_COLUMNS
    )


def filter_rejected_messages(messages: DataFrame, rules: Rules) -> DataFrame:
    return with_rejection_reason(messages, rules).filter(col("reason").isNotNull())


class QuarantineTable(Table):
    """Rejected messages with their ``reason``, partitioned by arrival ``month``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, QUARANTINE_SCHEMA, partition_by_month("broker_time")
        )

    def screen(self, messages: DataFrame, rules: Rules) -> ValidationStats:
        """Quarantine messages that fail validation, and count accepted and rejected messages in the same pass."""
        observation = Observation()
        is_rejected = col("reason").isNotNull()
        counts = F.count("*"), count_if(~is_rejected), count_if(is_rejected)
        metrics = (
            count.alias(name)
            for count, name in zip(counts, ValidationStats._fields, strict=True)
        )
        self.create().append(
            with_rejection_reason(messages, rules)
            .observe(observation, *metrics)
            .filter(is_rejected)
        )
        return ValidationStats(**observation.get)
