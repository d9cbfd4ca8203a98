"""Quarantine reprocessing: remove repairable messages from quarantine and add their clicks to the stored counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from footfall.functions.time import HOUR, MINUTE, period_start
from footfall.operators.mending import repair_messages
from footfall.operators.validation import filter_clicks, is_click
from footfall.sources.count_table import COUNT_SORT_COLUMNS
from footfall.sources.quarantine import (
    QUARANTINE_COLUMNS,
    QUARANTINE_SCHEMA,
    QuarantineTable,
)
from footfall.sources.table import Table, partition_by_period
from footfall.workspace import cached, materialize

_COUNTS_SCHEMA = "window_start timestamp, page_url string, click_count bigint, recovered_clicks bigint"


class RecoverableCounts:
    """A count table with one row per minute and page, where ``click_count`` includes ``recovered_clicks``.

    Accepted and recovered clicks are both merged as running totals, so a counting job can keep updating a minute
    after a recovery. The recovered messages are stored in a separate table alongside the counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        partitioning = partition_by_period("hour", "window_start", HOUR)
        recovered_schema = (
            f"{QUARANTINE_SCHEMA}, window_start timestamp, page_url string"
        )
        self._counts = Table(
            spark, f"{path}/counts", _COUNTS_SCHEMA, partitioning, COUNT_SORT_COLUMNS
        ).create()
        self._recovered = Table(
            spark, f"{path}/recovered", recovered_schema, partitioning
        ).create()

    def read(self) -> DataFrame:
        return self._counts.read().drop("hour")

    def merge(self, totals: DataFrame) -> None:
        """Upsert running totals of accepted clicks."""
        self._merge(totals.withColumn("recovered_clicks", lit(0).cast("long")))

    def recover(self, quarantine: QuarantineTable) -> None:
        """Move repairable messages out of ``quarantine`` and add them to the counts.

        Messages are appended to the recovered table, counted from it, and only then deleted from the quarantine.
        Every step is idempotent, so an interrupted recovery can be rerun.
        """
        files = quarantine.files_holding(lambda df: filter_clicks(repair_messages(df)))
        if not files:
            return
        clicks = filter_clicks(repair_messages(quarantine.read_files(files)))
        window_start = period_start("event_time", MINUTE).alias("window_start")
        repaired_df = materialize(
            clicks.select(*QUARANTINE_COLUMNS, window_start, "page_url")
        )
        hours = self._recovered.partitions_of(repaired_df)
        self._recovered.append(
            repaired_df.exceptAll(
                self._recovered.read(hours).select(*repaired_df.columns)
            )
        )

        totals = (
            self._recovered.read(hours)
            .groupBy(*COUNT_SORT_COLUMNS)
            .agg(count("*").alias("click_count"))
        )
        self._merge(totals.withColumn("recovered_clicks", col("click_count")))
        quarantine.rewrite(files, lambda df: repair_messages(df).filter(~is_click()))

    def _merge(self, totals: DataFrame) -> None:
        max_accepted = F.max(col("click_count") - col("recovered_clicks"))
        max_recovered = F.max("recovered_clicks")
        aggregates = (max_accepted + max_recovered).alias(
            "click_count"
        ), max_recovered.alias("recovered_clicks")
        with cached(totals):
            self._counts.upsert(
                totals,
                ["window_start"],
                lambda df: df.groupBy(*COUNT_SORT_COLUMNS).agg(*aggregates),
            )
