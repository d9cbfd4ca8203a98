"""Harmonic bin packing (Lee and Lee, 1985) of tokenized documents into training sequences.

A chunk is in size class k if a sequence fits k chunks of its length but not k + 1, and a sequence of that class holds
exactly k chunks. This needs no sorting by length and no coordination between tasks, so each task tokenizes and packs
its own partition in a single pass without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, substring
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import iter_slices
from footfall.llm.bpe import (
    ENCODE_BATCH_BYTES,
    TOKEN_ID,
    BpeTokenizer,
    token_id_to_bytes,
)
from footfall.llm.columns import sanitize_text
from footfall.llm.tasks import ship_library

_PIECE = pa.struct(
    dict.fromkeys(("doc_id", "start", "length", "doc_tokens", "offset"), pa.int64())
)
_SEQUENCE = pa.schema(
    {"n_tokens": pa.int64(), "token_ids": pa.binary(), "pieces": pa.list_(_PIECE)}
)
_SEQUENCES_PER_BATCH = 512


class DocumentChunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs document chunks into sequences of at most ``capacity`` tokens.

    A chunk in size class k gets a slot of ``capacity // k`` tokens. If it would leave more than ``max_slack`` of its
    slot empty, it is split to fill a slot of the next class. ``max_slack`` therefore trades padding against splits: at
    0.5, only documents longer than the capacity are split. Chunks too small for the first ``classes`` size classes are
    packed together using next-fit.
    """

    capacity: int = 2048
    classes: int = 24
    max_slack: float = 0.08

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1 or self.max_slack < 0:
            raise ValueError(
                "capacity and classes must be at least 1, and max_slack at least 0"
            )

    def cut(self, n_tokens: int) -> Iterator[tuple[int, int]]:
        """Yield the start and length of each chunk of a document."""
        start = 0
        while start < n_tokens:
            length = min(n_tokens - start, self.capacity)
            size_class = self.capacity // length
            if size_class <= self.classes and length < (1 - self.max_slack) * (
                self.capacity // size_class
            ):
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length

    def fill(self, chunks: Iterable[DocumentChunk]) -> Iterator[list[DocumentChunk]]:
        """Yield each sequence's chunks, keeping one sequence open per size class and repacking leftovers at the end."""
        open_sequences: dict[int, list[DocumentChunk]] = defaultdict(list)
        small_class = self.classes + 1
        remaining_capacity = self.capacity
        for chunk in chunks:
            size_class = min(self.capacity // chunk.length, small_class)
            if size_class == small_class:
                if chunk.length > remaining_capacity:
                    yield open_sequences.pop(small_class)
                    remaining_capacity = self.capacity
                remaining_capacity -= chunk.length
            open_sequences[size_class].append(chunk)
            if (
                size_class < small_class
                and len(open_sequences[size_class]) == size_class
            ):
                yield open_sequences.pop(size_class)
        yield from self._first_fit(
            chunk for sequence in open_sequences.values() for chunk in sequence
        )

    def padded_length(self, n_tokens: int) -> int:
        """Return the length after padding: ``n_tokens`` if it is a power of two, otherwise the capacity."""
        return n_tokens if n_tokens.bit_count() == 1 else self.capacity

    def _first_fit(
        self, chunks: Iterable[DocumentChunk]
    ) -> Iterator[list[DocumentChunk]]:
        pending = sorted(chunks, key=lambda chunk: -chunk.length)
        while pending:
            sequence = []
            deferred = []
            remaining_capacity = self.capacity
            for chunk in pending:
                if chunk.length <= remaining_capacity:
                    sequence.append(chunk)
                    remaining_capacity -= chunk.length
                else:
                    deferred.append(chunk)
            yield sequence
            pending = deferred


def pack_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    end_id: int,
    pad_id: int = 0,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and pack the token ids into sequences.

    Each sequence has a unique ``sequence_id``, its padded ``token_ids``, the unpadded length ``n_tokens``, and chunk
    metadata in ``pieces`` (see :func:`explode_chunks`). A null or empty text produces only ``end_id``. Every row is
    packed, including duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input returns no
    sequences.

    Each partition is packed in a deterministic order, so a retried task produces the same sequences.
    """
    ship_library(docs.sparkSession)
    end_bytes = token_id_to_bytes(end_id)
    pad_bytes = token_id_to_bytes(pad_id)
    bytes_per_token = TOKEN_ID.itemsize

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentChunk]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], ENCODE_BATCH_BYTES)
        ):
            for doc_id, encoded in zip(
                rows["doc_id"].to_pylist(), tokenizer.encode(rows["text"]), strict=True
            ):
                ids = encoded.as_py() + end_bytes
                for start, length in packer.cut(len(ids) // bytes_per_token):
                    yield DocumentChunk(
                        doc_id,
                        start,
                        length,
                        len(ids) // bytes_per_token,
                        ids[
                            start * bytes_per_token : (start + length) * bytes_per_token
                        ],
                    )

    def build_sequence(chunks: list[DocumentChunk]) -> tuple:
        *offsets, n_tokens = accumulate((chunk.length for chunk in chunks), initial=0)
        ids = b"".join(chunk.token_ids for chunk in chunks) + pad_bytes * (
            packer.padded_length(n_tokens) - n_tokens
        )
        return (
            n_tokens,
            ids,
            [
                (*chunk[:-1], offset)
                for chunk, offset in zip(chunks, offsets, strict=True)
            ],
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = map(build_sequence, packer.fill(iter_chunks(batches)))
        while sequence_batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(sequence_batch, pa.struct(_SEQUENCE))
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    packed = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE)
    )
    return packed.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk with its ``token_ids``, ``length``, and positions in its document and sequence.

    ``start`` is the token offset in document ``doc_id``, which has ``doc_tokens`` tokens. ``offset`` is the token
    offset in sequence ``sequence_id``.
    """
    bytes_per_token = TOKEN_ID.itemsize
    chunk_token_ids = substring(
        "token_ids",
        (col("offset") * bytes_per_token + 1).cast("int"),
        (col("length") * bytes_per_token).cast("int"),
    )
    return sequences.select("sequence_id", "token_ids", inline("pieces")).withColumn(
        "token_ids", chunk_token_ids
    )
