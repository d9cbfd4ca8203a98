"""Utilities for running NumPy code inside Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

import footfall
from footfall.files import Location
from footfall.llm.arrays import iter_slices
from footfall.workspace import work_folder

# Partial sums are shuffled as contiguous array chunks, each keyed by its start offset.
ARRAY_CHUNK_SCHEMA = "first long, cells binary"
_CELLS_PER_CHUNK = 1024

_CONTEXTS_WITH_LIBRARY: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, unless it was imported from an archive they already have."""
    package_dir = Path(footfall.__file__).parent
    if spark.sparkContext in _CONTEXTS_WITH_LIBRARY or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    code_dir = work_folder(spark, "code")
    zip_path = Location(spark, code_dir) / f"{code_dir.rpartition('/')[2]}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(zip_path))
    _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def apply_batched_udf(
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    schema: pa.Schema,
    input_col: Column,
    **limits: int,
) -> Column:
    """Apply ``func`` to a string or binary column as an Arrow UDF and return a struct column.

    ``func`` is called on slices from :func:`~footfall.llm.arrays.iter_slices` bounded by ``limits``, so its memory use
    depends on the longest value rather than on Spark's batch size.
    """
    ship_library(SparkSession.active())

    @arrow_udf(from_arrow_schema(schema))
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, **limits):
                yield pa.record_batch(
                    list(func(batch[row_slice])), schema=schema
                ).to_struct_array()

    return apply_to_slices(input_col)


def sum_arrays(
    df: DataFrame, batch_to_array: Callable[[pa.RecordBatch], np.ndarray], *shape: int
) -> np.ndarray:
    """Map each record batch to an array of a fixed ``shape`` and return the element-wise sum.

    Each partition sums its own batches, then :func:`sum_array_chunks` merges the partial sums.
    """
    ship_library(df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_array_chunks(
            sum(
                (batch_to_array(batch) for batch in batches if batch.num_rows),
                np.zeros(shape),
            )
        )

    return sum_array_chunks(df.mapInArrow(sum_partition, ARRAY_CHUNK_SCHEMA), *shape)


def to_array_chunks(array: np.ndarray) -> pa.RecordBatch:
    """Flatten an array and split it into rows matching :data:`ARRAY_CHUNK_SCHEMA`."""
    flat = array.astype(float).ravel()
    return _chunks_to_batch(
        {
            offset: flat[offset : offset + _CELLS_PER_CHUNK]
            for offset in range(0, len(flat), _CELLS_PER_CHUNK)
        }
    )


def sum_array_chunks(chunks: DataFrame, *shape: int) -> np.ndarray:
    """Sum chunked arrays of a fixed ``shape``. Chunks are reduced on the executors; only the total is collected."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _chunks_to_batch(_sum_chunks_by_offset(batches))

    total = np.zeros(shape)
    for offset, chunk in _sum_chunks_by_offset(
        [
            chunks.repartition("first")
            .mapInArrow(sum_partition, ARRAY_CHUNK_SCHEMA)
            .toArrow()
        ]
    ).items():
        total.flat[offset : offset + len(chunk)] = chunk
    return total


def _sum_chunks_by_offset(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> dict[int, np.ndarray]:
    sums = {}
    for batch in batches:
        for offset, chunk in zip(
            batch["first"].to_pylist(), batch["cells"], strict=True
        ):
            sums[offset] = sums.get(offset, 0) + np.frombuffer(chunk.as_py())
    return sums


def _chunks_to_batch(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero = {
        offset: chunk.tobytes() for offset, chunk in chunks.items() if chunk.any()
    }
    return pa.record_batch(
        {
            "first": pa.array(list(nonzero), pa.int64()),
            "cells": pa.array(nonzero.values(), pa.binary()),
        }
    )
