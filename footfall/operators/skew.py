"""Hot key detection and skew-aware joins."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from footfall.functions.numbers import ceil_div, floor_div
from footfall.functions.time import period_index
from footfall.workspace import materialize

BROADCAST_BYTES = 32 * 1024 * 1024

# Minimum row count for a hot key, and the maximum number of keys treated as hot.
HEAVY_ROWS = 20_000
HEAVY_KEYS = 100_000

_FIELD_OVERHEAD_BYTES = 16


def estimate_size_in_bytes(table: DataFrame) -> int:
    """Estimate a table's in-memory size with a full scan. Return 0 only if the table is empty."""
    row_bytes = sum(
        coalesce(octet_length(col(name).cast("string")), lit(0)) + _FIELD_OVERHEAD_BYTES
        for name in table.columns
    )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table that is expected to be small, if its estimated size is within the threshold.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skew. The table is recomputed
    on each use, so materialize it first if it is expensive.
    """
    return (
        broadcast(table) if estimate_size_in_bytes(table) <= BROADCAST_BYTES else table
    )


def find_hot_keys(rows: DataFrame, key: Column | str, min_rows: int) -> DataFrame:
    """Return ``key_hash`` and ``key_rows`` for keys with at least ``min_rows`` rows.

    The result is limited to the top :data:`HEAVY_KEYS` keys so that it can be broadcast. The rest are treated as
    regular keys, which does not affect correctness; each accounts for at most ``1 / HEAVY_KEYS`` of the rows.
    """
    return (
        rows.groupBy(xxhash64(key).alias("key_hash"))
        .agg(count("*").alias("key_rows"))
        .filter(col("key_rows") >= min_rows)
        .orderBy(desc("key_rows"), "key_hash")
        .limit(HEAVY_KEYS)
    )


def split_hot_keys(
    rows: DataFrame, key: str, min_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular-key and hot-key rows without shuffling them.

    The second result is None if :func:`find_hot_keys` finds no keys. The input is scanned eagerly to count keys and
    again for each output, so it should be read directly from a table.
    """
    hot_keys = find_hot_keys(rows, key, min_rows).toArrow()
    return (
        _split_by_key_hash(rows, key, rows.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else (rows, None)
    )


def with_slice(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    period: timedelta,
    max_slice_rows: int,
) -> DataFrame:
    """Add a ``slice`` column that splits each key's rows into contiguous ranges with increasing IDs.

    Rows must be distinct, and ``order`` must start with a timestamp column. Each slice falls within one ``period``
    and has at most ``max_slice_rows`` rows, even if all timestamps are equal. Slice IDs depend on row positions in a
    distributed sort, so the result is materialized to keep them stable.
    """
    row_bucket = floor_div(col("slice"), max_slice_rows)
    indexed_rows = rows.orderBy(key, *order).withColumn(
        "slice", monotonically_increasing_id()
    )
    # Both terms are non-decreasing within a key, so their sum increases whenever either one does.
    return materialize(
        indexed_rows.withColumn("slice", period_index(order[0], period) + row_bucket)
    )


class LookupTable:
    """A lookup table of any size with one row per ``key``, materialized and sized once for reuse in joins."""

    def __init__(self, table: DataFrame, key: str):
        self.table = materialize(table)
        self._key = key
        self._bytes = estimate_size_in_bytes(self.table)

    def is_empty(self) -> bool:
        return self._bytes == 0

    def join(self, rows: DataFrame, on: str, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table, matching ``on`` to its key. Supports inner, left, semi and anti joins.

        A small table is broadcast in full. For a large table, only the entries matching hot keys in ``rows`` are
        broadcast, which avoids shuffling the hot rows and keeps the remaining shuffle balanced.
        """
        table = _align_join_key_type(
            rows, self.table.withColumnRenamed(self._key, on), on
        )
        if self._bytes <= BROADCAST_BYTES:
            return rows.join(broadcast(table), on, how)
        hot_keys = materialize(find_hot_keys(rows, on, HEAVY_ROWS))
        if hot_keys.isEmpty():
            return rows.join(table, on, how)
        regular_rows, hot_rows = _split_by_key_hash(rows, on, hot_keys)
        _, hot_entries = _split_by_key_hash(table, on, hot_keys)
        return regular_rows.join(table, on, how).union(
            hot_rows.join(broadcast_if_small(hot_entries), on, how)
        )


def prepare_salted_join(
    rows: DataFrame, key: str, spread_by: str
) -> Callable[[DataFrame], DataFrame]:
    """Salt the hot keys in ``rows`` and return a reusable function that inner-joins a table to them on ``key``.

    Each hot key gets salt buckets in proportion to its row count. Rows are assigned to buckets by hashing
    ``spread_by``, and the table's matching row is replicated to each bucket. Unlike a :class:`LookupTable`, the
    table is read once and does not need to be materialized.
    """
    hot_keys = find_hot_keys(rows, key, HEAVY_ROWS)
    if hot_keys.isEmpty():
        return lambda table: rows.join(table, key)
    hot_keys = broadcast(materialize(hot_keys))
    num_salts = coalesce(ceil_div(col("key_rows"), HEAVY_ROWS), lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_key_counts = df.join(hot_keys, xxhash64(key) == col("key_hash"), "left")
        return with_key_counts.select(*df.columns, salt.alias("_salt"))

    salted_rows = with_salt(rows, pmod(xxhash64(spread_by), num_salts))
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return lambda table: salted_rows.join(
        with_salt(_align_join_key_type(rows, table, key), all_salts), [key, "_salt"]
    ).drop("_salt")


def _align_join_key_type(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Cast the table's join key to its type in ``rows``, since equal numbers of different types hash differently."""
    return table.withColumn(key, col(key).try_cast(rows.schema[key].dataType))


def _split_by_key_hash(
    rows: DataFrame, key: str, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    hot_hashes = broadcast(hot_keys.select("key_hash"))
    is_hot_key = xxhash64(key) == col("key_hash")
    return rows.join(hot_hashes, is_hot_key, "anti"), rows.join(
        hot_hashes, is_hot_key, "semi"
    )
