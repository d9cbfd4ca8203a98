"""Micro-batch writers. A sink is any callable that takes a batch DataFrame and its batch id."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame

from footfall.sources.count_table import CurrentCountTable
from footfall.sources.database import DatabaseTable
from footfall.sources.table import CombineFn, Table
from footfall.workspace import cached

Sink = Callable[[DataFrame, int], None]


def current_query_id(batch_df: DataFrame) -> str:
    """Return the id of the query that is calling the sink. It is stable across restarts from the same checkpoint."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


class TableSink:
    """Appends each batch to a table exactly once, even if it is replayed after a restart.

    Each load is identified by the batch id and the query id, which is stored in the checkpoint. If a job loses its
    checkpoint and restarts from batch 0, its batches are therefore appended rather than mistaken for replays. Where
    that would double-count, set ``exclusive`` so that the table rejects writes from any other query.

    If ``fold`` is given, it is used to compact earlier batches as they accumulate. Only one query may then write.
    """

    def __init__(
        self, table: Table, exclusive: bool = False, fold: CombineFn | None = None
    ):
        self._table = table.create()
        self._exclusive = exclusive
        self._fold = fold
        self._unattempted: tuple[str, int] | None = None

    def __call__(
        self, rows: DataFrame, batch_id: int, partitions: Collection[int] | None = None
    ) -> None:
        """Append a batch. Pass the rows' ``partitions``, if known, so that compaction can skip the others."""
        query_id = current_query_id(rows)
        may_be_replay = self._unattempted != (query_id, batch_id)
        if may_be_replay and self._exclusive:
            self._table.pin("writer", f"query {query_id}")
        self._unattempted, load_id = None, f"{query_id}/{batch_id}"
        if self._fold and batch_id:
            self._table.fold(self._fold, load_id, partitions)
        self._table.append_load(rows, load_id, may_be_replay)
        self._unattempted = (query_id, batch_id + 1)


def database_sink(table: DatabaseTable) -> Sink:
    """Return a sink that appends each batch to a database table with at-least-once semantics."""
    table.create()
    return lambda rows, batch_id: table.append(rows)


def upsert_sink(table: CurrentCountTable) -> Sink:
    """Return an idempotent sink that upserts each batch of totals into a table keyed by window and page."""
    table.create()

    def upsert_batch(totals: DataFrame, batch_id: int) -> None:
        with cached(totals):
            table.merge(totals)

    return upsert_batch


def console_sink(title: str = "Batch", num_rows: int = 20) -> Sink:
    """Return a sink that prints each batch's id, row count and first ``num_rows`` rows, untruncated."""

    def show_batch(rows: DataFrame, batch_id: int) -> None:
        # count() also forces every task to run, which a stateful batch needs in order to commit.
        with cached(rows):
            print(f"{title} {batch_id}: {rows.count()} rows")
            rows.show(num_rows, truncate=False)

    return show_batch


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that writes to all the given sinks, computing each batch only once."""
    if len(sinks) == 1:
        return sinks[0]

    def write_to_sinks(rows: DataFrame, batch_id: int) -> None:
        with cached(rows):
            for sink in sinks:
                sink(rows, batch_id)

    return write_to_sinks
