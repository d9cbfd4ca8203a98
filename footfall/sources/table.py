"""A folder-based Parquet table with idempotent loads and atomic rewrites for restartable jobs."""

import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from footfall.files import Location
from footfall.functions.time import month_key, period_index
from footfall.session import session_settings
from footfall.sources.data_files import DataFile, DataFiles, make_file_prefix
from footfall.workspace import PARQUET_SETTINGS, cached

# Set this to true to keep every replaced file in the table's ``_replaced/`` folder, including those from this run.
KEEP_REPLACED_SETTING = "spark.footfall.keepReplaced"

# Merges write files of at most this many rows, which bounds the cost of updating a single row. They also compact
# files below this size, which would otherwise accumulate.
MERGED_FILE_ROWS = 200_000
SMALL_FILE_BYTES = 128 * 1024

# Tiered compaction merges the writes at one level into a single write at the next once there are this many.
FOLD_WIDTH = 8
_COMPACTION_LEVELS = ("load", "fold1", "fold2", "fold3", "fold4")

# Up to this many partitions are looked up individually, at a cost independent of the table's partition count.
_PARTITION_COUNT_THRESHOLD = 16

_LOAD_ID_COLUMN = "load_id"

CombineFn = Callable[[DataFrame], DataFrame]


class TableMismatchError(ValueError):
    """The existing table is incompatible with the current job, which would corrupt it."""


class Partitioning(NamedTuple):
    """An integer partition column, and the expression that derives it from a row."""

    name: str
    value: Column


def partition_by_month(time_column: str) -> Partitioning:
    """Partition by the ``month`` of a time column, as YYYYMM."""
    return Partitioning("month", month_key(time_column))


def partition_by_period(name: str, time_column: str, length: timedelta) -> Partitioning:
    """Partition by the period index of a time column, counted from the Unix epoch."""
    return Partitioning(name, period_index(time_column, length))


def create_empty_df(spark: SparkSession, columns: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema. Unlike ``createDataFrame``, this needs no Python worker."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(columns)
    )
    return spark.range(0).select(*null_columns)


class Table:
    """An optionally partitioned Parquet table with the DDL schema ``columns`` and each file sorted by ``order``.

    Any Parquet reader can read the folder. Updates are copy-on-write and replace only the affected files (see
    :mod:`~footfall.sources.data_files`), so other jobs may append at any time. Only one job should rewrite files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        partitioning: Partitioning | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._declaration = columns
        self._columns = StructType.fromDDL(columns).fieldNames()
        self._partitioning = partitioning
        self._partition_columns = [partitioning.name] if partitioning else []
        self._file_order = [*self._partition_columns, *order]
        self._clustering = [*self._partition_columns, *order[:1]]
        self._root = Location(spark, path)
        self._files = DataFiles(
            self._root, spark.conf.get(KEEP_REPLACED_SETTING, "false").lower() == "true"
        )

    def exists(self) -> bool:
        return self._root.exists()

    def create(self) -> Self:
        """Create the table if it doesn't exist. An existing table keeps its rows, but must have the same schema."""
        self.pin("columns", self._declaration)
        return self

    def pin(self, name: str, value: str) -> None:
        """Set a write-once table property, raising :class:`TableMismatchError` if it already has another value."""
        property_file = self._root / f"_{name}"
        stored_value = property_file.read_text() if property_file.exists() else ""
        if not stored_value:
            property_file.write_text(value)
        elif stored_value != value:
            raise TableMismatchError(
                f"{self.path} holds a table with {name} {stored_value}, not {value}"
            )

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog as ``name``, for SQL and BI tools."""
        partition_clause = (
            f"PARTITIONED BY ({self._partitioning.name} int)"
            if self._partitioning
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self._declaration}) USING parquet {partition_clause} "
            "LOCATION :path",
            {"name": name, "path": self.path},
        )
        if self._partitioning:
            self.spark.sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name}
            )
        self.spark.catalog.refreshTable(name)

    def partitions(self, candidates: Collection[int] | None = None) -> list[int]:
        """Return the partitions that contain files, optionally restricted to ``candidates``."""
        return sorted(
            {int(file.folder.partition("=")[2]) for file in self.files(candidates)}
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            partition
            for (partition,) in df.select(self._partitioning.value).distinct().collect()
        }

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table with its partition column. If ``partitions`` is given, only their folders are listed."""
        return self._scan(partitions).drop(_LOAD_ID_COLUMN)

    def append(self, df: DataFrame) -> Self:
        """Append rows without a shuffle: each task sorts and writes its own partition."""
        self._write(self._as_stored(df), self.path, make_file_prefix("append"))
        return self

    def append_load(
        self, df: DataFrame, load_id: str, may_be_stored: bool = True
    ) -> None:
        """Append a load idempotently, skipping any rows that an earlier attempt already wrote.

        Each row is stored with ``load_id``, in a column that :meth:`read` drops. On a known first attempt, pass
        ``may_be_stored=False`` to skip the check for existing rows.
        """
        load_df = self._as_stored(df).withColumn(_LOAD_ID_COLUMN, lit(load_id))
        prefix = make_file_prefix(_COMPACTION_LEVELS[0], load_id)
        if not (may_be_stored and self._has_data()):
            self._write_evenly(load_df, self.path, prefix)
            return
        with cached(load_df):
            target_df = self._scan(
                self.partitions_of(load_df) if self._partitioning else None
            )
            existing_df = target_df.filter(col(_LOAD_ID_COLUMN) == load_id).select(
                *load_df.columns
            )
            self._write_evenly(load_df.exceptAll(existing_df), self.path, prefix)

    def files(self, partitions: Collection[int] | None = None) -> list[DataFile]:
        return list(self._files.current(self._folders(partitions)))

    def files_holding(
        self, filter_fn: CombineFn, partitions: Collection[int] | None = None
    ) -> list[DataFile]:
        """Return the files containing rows selected by ``filter_fn``, which can also reference ``file_size``."""
        if not self._folders(partitions):
            return []
        df = self._scan(partitions, "_metadata.file_name", "_metadata.file_size")
        folder_expr = concat_ws(
            "=",
            *(part for name in self._partition_columns for part in (lit(name), name)),
        )
        matched_files = (
            filter_fn(df).select(folder_expr, "file_name").distinct().collect()
        )
        return [DataFile(folder or ".", name) for folder, name in matched_files]

    def read_files(self, files: Collection[DataFile]) -> DataFrame:
        self._files.finish()
        return self._read_paths([f"{self.path}/{file}" for file in files]).select(
            *self._columns
        )

    def rewrite(
        self,
        files: Collection[DataFile],
        transform_fn: CombineFn,
        label: str = "rewrite",
        max_file_rows: int = 0,
    ) -> None:
        """Atomically replace ``files`` with the result of applying ``transform_fn`` to their rows."""
        df = self._as_stored(transform_fn(self.read_files(files)))
        self._files.exchange(
            files,
            label,
            lambda path, prefix: self._write_evenly(df, path, prefix, max_file_rows),
        )

    def upsert(self, df: DataFrame, keys: Sequence[str], combine_fn: CombineFn) -> None:
        """Upsert ``df``, which should be cached, using ``combine_fn`` to merge it with rows matching on ``keys``.

        Only files with matching rows, and small files in the affected partitions, are rewritten. ``combine_fn``
        receives all their rows and must preserve the unmatched ones.
        """

        def filter_affected_rows(target_df: DataFrame) -> DataFrame:
            is_small_file = col("file_size") < SMALL_FILE_BYTES
            matched_df = target_df.filter(~is_small_file).join(
                df.select(*keys).distinct(), list(keys), "semi"
            )
            return matched_df.unionByName(target_df.filter(is_small_file))

        if partitions := self.partitions_of(df):
            source_df = df.select(*self._columns)
            files = self.files_holding(filter_affected_rows, partitions)
            self.rewrite(
                files,
                lambda target_df: combine_fn(source_df.union(target_df)),
                "merge",
                MERGED_FILE_ROWS,
            )

    def fold(
        self,
        combine_fn: CombineFn,
        active_load_id: str,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Run tiered compaction, so each partition's file count grows at most logarithmically with its load count.

        Compacted rows lose their load IDs, so ``active_load_id``, the only load that may be retried, is excluded.
        """
        for folder in self._folders(partitions):
            for level, next_level in pairwise(_COMPACTION_LEVELS):
                eligible_files = (
                    file
                    for file in self._files.current([folder])
                    if not file.is_of(active_load_id)
                )
                files = [file for file in eligible_files if file.label() == level]
                if len({file.write() for file in files}) < FOLD_WIDTH:
                    break
                self.rewrite(files, combine_fn, next_level)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        projected_df = df.select(*self._columns)
        if not self._partitioning:
            return projected_df
        return projected_df.withColumn(
            self._partitioning.name, self._partitioning.value.cast("int")
        )

    def _write_evenly(
        self, df: DataFrame, path: str, prefix: str, max_file_rows: int = 0
    ) -> None:
        # Rebalancing coalesces small writes into few tasks. It needs adaptive execution, which streaming disables.
        with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self._write(
                df.hint("rebalance", *self._clustering), path, prefix, max_file_rows
            )

    def _write(
        self, df: DataFrame, path: str, prefix: str, max_file_rows: int = 0
    ) -> None:
        sorted_df = (
            df.sortWithinPartitions(*self._file_order) if self._file_order else df
        )
        options = {
            "mapreduce.output.basename": prefix,
            "maxRecordsPerFile": max_file_rows,
            # With the default attempt ID, a commit would also publish leftover output from a killed write.
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31,
        }
        with session_settings(df.sparkSession, PARQUET_SETTINGS):
            sorted_df.write.options(**options).mode("append").partitionBy(
                self._partition_columns
            ).parquet(path)

    def _scan(
        self, partitions: Collection[int] | None = None, *metadata: str
    ) -> DataFrame:
        folders = self._folders(partitions)
        if self._files.are_in_place():
            return self._read_paths(
                [f"{self.path}/{folder}" for folder in folders], *metadata
            )
        paths = self._files.current(folders)
        base_paths = {
            path.removesuffix(f"/{file}") for file, path in paths.items()
        } or {self.path}
        scans = (
            self._read_paths(
                [path for file, path in paths.items() if path == f"{base}/{file}"],
                *metadata,
                base=base,
            )
            for base in base_paths
        )
        return reduce(DataFrame.union, scans)

    def _read_paths(
        self, paths: Sequence[str], *metadata: str, base: str | None = None
    ) -> DataFrame:
        schema = ", ".join(
            [
                self._declaration,
                f"{_LOAD_ID_COLUMN} string",
                *(f"{name} int" for name in self._partition_columns),
            ]
        )
        if not (paths or metadata):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", base or self.path)
        return reader.parquet(*paths).select("*", *metadata)

    def _has_data(self) -> bool:
        return bool(self._files.folders())

    def _partition_values(self) -> list[int]:
        entries = (folder.partition("=") for folder in self._files.folders())
        return sorted(
            int(value)
            for column, _, value in entries
            if column in self._partition_columns
        )

    def _folders(self, partitions: Collection[int] | None) -> list[str]:
        """Return the folders of the requested partitions, skipping any that don't exist."""
        if not self._partitioning:
            return ["."]
        if (
            partitions is None
            or len(partitions) > _PARTITION_COUNT_THRESHOLD
            or not self._files.are_in_place()
        ):
            selected_values = (
                value
                for value in self._partition_values()
                if partitions is None or value in partitions
            )
            return [f"{self._partitioning.name}={value}" for value in selected_values]
        folders = (
            f"{self._partitioning.name}={partition}" for partition in sorted(partitions)
        )
        return [folder for folder in folders if (self._root / folder).exists()]
