"""Count page co-occurrences within sessions.

A crawler can view the whole catalogue in one session, so a self-join on session would explode the row count. Instead,
the counts are computed as the product of the session-by-page matrix with its transpose: each task multiplies its own
sessions, and the partial rows are then shuffled by page and summed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, size

from footfall.operators.catalogue import with_first_slot
from footfall.operators.sessions import SESSION_KEYS
from footfall.operators.skew import broadcast_if_small
from footfall.workspace import materialize

# Number of (session, page) entries a task processes per chunk.
ENTRIES_PER_CHUNK = 4_000_000


def find_co_viewed_pages(
    visits: DataFrame,
    catalogue: DataFrame,
    page_type: str = "product",
    top_n: int = 5,
    entries_per_chunk: int = ENTRIES_PER_CHUNK,
) -> DataFrame:
    """Return each page's ``top_n`` co-viewed pages within ``page_type``, ranked by shared sessions and then by URL."""
    pages_df = catalogue.filter(col("page_type") == page_type).withColumn(
        "weight", lit(1)
    )
    page_ids = materialize(
        with_first_slot(pages_df).select(
            "page_url", col("first_slot").cast("int").alias("page")
        )
    )
    page_ids = broadcast_if_small(page_ids)
    # Baskets are deduplicated, so their size is bounded by the catalogue regardless of session length.
    baskets = (
        visits.join(page_ids, "page_url")
        .groupBy(*SESSION_KEYS)
        .agg(collect_set("page").alias("basket"))
        .filter(size("basket") > 1)
        .select("basket")
    )
    return (
        _top_cooccurrences(
            _count_partial_cooccurrences(baskets, entries_per_chunk), top_n
        )
        .join(page_ids, "page")
        .join(page_ids.toDF("other_page", "partner"), "partner")
        .select("page_url", "place", "other_page", "shared_sessions")
    )


def _count_partial_cooccurrences(
    baskets: DataFrame, entries_per_chunk: int
) -> DataFrame:
    """Return one sparse row per chunk and page: co-occurring pages (``partners``) and basket counts (``shared``)."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
        buffer, num_entries = [], 0
        for batch in batches:
            buffer.append(batch["basket"])
            num_entries += len(buffer[-1].flatten())
            if num_entries >= entries_per_chunk:
                yield pa.concat_arrays(buffer)
                buffer, num_entries = [], 0
        if num_entries:
            yield pa.concat_arrays(buffer)

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            entries = chunk.flatten().to_numpy()
            sort_order = np.argsort(entries)
            pages, starts = np.unique(entries[sort_order], return_index=True)
            baskets_by_page = np.split(
                chunk.value_parent_indices().to_numpy()[sort_order], starts[1:]
            )
            for page, basket_indices in zip(pages, baskets_by_page, strict=True):
                co_pages, counts = np.unique(
                    chunk.take(basket_indices).flatten().to_numpy(), return_counts=True
                )
                is_other = co_pages != page
                yield pa.record_batch(
                    {
                        "page": [page],
                        "partners": [co_pages[is_other]],
                        "shared": [counts[is_other]],
                    }
                )

    return baskets.mapInArrow(
        count_cooccurrences, "page int, partners array<int>, shared array<bigint>"
    )


def _top_cooccurrences(partial_rows: DataFrame, top_n: int) -> DataFrame:
    """Sum each page's partial counts batch by batch and keep the ``top_n`` largest."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        co_pages = np.empty(0, np.int32)
        counts = np.empty(0, np.int64)
        for batch in batches:
            page = batch["page"][0]
            co_pages, inverse = np.unique(
                np.append(co_pages, batch["partners"].flatten()), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.append(counts, batch["shared"].flatten())
            ).astype(np.int64)
        top_indices = np.argsort(-counts, kind="stable")[:top_n]
        yield pa.record_batch(
            {
                "page": pa.repeat(page, len(top_indices)),
                "place": np.arange(1, len(top_indices) + 1, dtype=np.int32),
                "partner": co_pages[top_indices],
                "shared_sessions": counts[top_indices],
            }
        )

    return partial_rows.groupBy("page").applyInArrow(
        merge, "page int, place int, partner int, shared_sessions bigint"
    )
