"""Page count tables and their maintenance operations."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from itertools import chain
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.time import DAY, HOUR, MINUTE, in_range, month_key_from_datetime
from footfall.operators.counts import get_latest_counts, count_by_window
from footfall.sources.data_files import DataFile
from footfall.sources.datasets import SCHEMAS
from footfall.sources.table import (
    Partitioning,
    Table,
    TableMismatchError,
    partition_by_month,
    partition_by_period,
)

COUNT_SCHEMA = SCHEMAS["page_count_log"]
COUNT_COLUMNS = ("window_start", "window_end", "page_url", "click_count")
COUNT_SORT_COLUMNS = ("window_start", "page_url")

_COMPACTION_LABEL = "compact"
_MONTH_UPPER_BOUND = 2**31


class _WindowCounts(Table):
    """A count table with a fixed window duration. Counts for another duration would be mistaken for larger totals."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning,
        window: timedelta,
    ):
        super().__init__(spark, path, COUNT_SCHEMA, partitioning, COUNT_SORT_COLUMNS)
        self.window = window

    def create(self) -> Self:
        super().create().pin("window", str(self.window))
        return self

    def _latest(self, count_log: DataFrame) -> DataFrame:
        return get_latest_counts(count_log, length=self.window)


class CountTable(_WindowCounts):
    """The count log that the streaming job appends to: partitioned by ``month``, sorted by time and page."""

    def __init__(self, spark: SparkSession, path: str, window: timedelta = MINUTE):
        super().__init__(spark, path, partition_by_month("window_start"), window)

    def between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the rows whose window starts in ``[start, end)``, pruning month partitions outside that range."""
        last_month = (
            month_key_from_datetime(end - timedelta.resolution)
            if end
            else _MONTH_UPPER_BOUND
        )
        months = range(
            month_key_from_datetime(start) if start else -_MONTH_UPPER_BOUND,
            last_month + 1,
        )
        return (
            self.read(months)
            .filter(in_range("window_start", start, end))
            .select(*COUNT_COLUMNS)
        )

    def counts(self, months: Collection[int] | None = None) -> DataFrame:
        """Return one row per window and page, with its largest stored total."""
        return self._latest(self.read(months))

    def compact(self, before: int | None = None, since: int = 0) -> list[int]:
        """Compact closed months to one row per window and page, and return the months that were rewritten.

        Months are closed if they precede the latest stored one. If clock skew has created future partitions, pass
        the current month, as YYYYMM, in ``before``. Months before ``since`` are skipped.
        """
        self._files.finish()
        months = self.partitions()
        closed_months = [
            month
            for month in months
            if since <= month < (months[-1] if before is None else before)
        ]
        uncompacted = {
            month: files
            for month in closed_months
            if not _is_compacted(files := self.files([month]))
        }
        if uncompacted:
            self.rewrite(
                list(chain(*uncompacted.values())), self._latest, _COMPACTION_LABEL
            )
        return list(uncompacted)

    def backfill(self, day: date, clicks: DataFrame) -> None:
        """Replace all rows of one UTC day with a recount of its clicks, rewriting only the affected files."""
        start = datetime.combine(day, time(), UTC)
        end = start + DAY
        day_filter = in_range("window_start", start, end)
        recount = count_by_window(
            clicks.filter(in_range("event_time", start, end + self.window)),
            length=self.window,
        )
        files = self.files_holding(
            lambda df: df.filter(day_filter), [month_key_from_datetime(start)]
        )
        self.rewrite(
            files,
            lambda df: df.filter(~day_filter).unionByName(recount.filter(day_filter)),
        )


class CurrentCountTable(_WindowCounts):
    """A count table with exactly one row per window and page, so counts can be summed without deduplication.

    It is partitioned by ``hour`` since the Unix epoch. A merge rewrites only the files containing the incoming windows.
    """

    def __init__(self, spark: SparkSession, path: str, window: timedelta = MINUTE):
        super().__init__(
            spark, path, partition_by_period("hour", "window_start", HOUR), window
        )

    def merge(self, totals: DataFrame) -> None:
        """Upsert totals by window and page, keeping the larger count on a match. The merge is idempotent."""
        self.upsert(totals, ["window_start"], self._latest)

    def seed(self, count_log: DataFrame) -> None:
        """Initialize an empty table from a count log of any size. Spark writes the files directly to the table."""
        if self.partitions():
            raise TableMismatchError(f"{self.path} already holds counts")
        self.append_load(self._latest(count_log), "seed", may_be_stored=False)


def _is_compacted(files: Collection[DataFile]) -> bool:
    """Return whether all of a month's files were written by a single compaction."""
    return len({file.write() for file in files}) <= 1 and all(
        file.label() == _COMPACTION_LABEL for file in files
    )
