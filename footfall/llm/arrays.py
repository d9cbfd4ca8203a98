"""Vectorized text operations on flat arrays, so tasks can process whole batches without a Python loop over words."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A slice's working set is tens of times its size, and processing is fastest when that fits in the CPU cache.
SLICE_BYTES = 256 * 1024

# SplitMix64 constants.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Ragged(NamedTuple):
    """An array of variable-length rows. Row i is ``values[offsets[i]:offsets[i + 1]]``, and ``offsets[0]`` is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: np.ndarray | list[int]
    ) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> "Ragged":
        """Build from values and their row indices, which must be in ascending order."""
        return cls(values, np.searchsorted(row_indices, np.arange(n_rows + 1)))

    @classmethod
    def of_arrow(cls, column: pa.Array, dtype: np.dtype | type = np.uint8) -> "Ragged":
        """Build from an Arrow string or binary column, viewing its bytes as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(self.n_rows), self.lengths())

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one element per row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), self.n_rows, buffers).cast(
            pa.binary()
        )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def iter_slices(
    column: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield row slices of a string or binary column within both size limits. An oversized value gets its own slice."""
    offsets = np.concatenate(
        [
            [0],
            np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(), dtype=np.int64),
        ]
    )
    start = 0
    while start < len(column):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    joined = Ragged.of_arrow(texts).values.tobytes().decode()
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    return Ragged.of_lengths(np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths)


@cache
def category_table(*groups: tuple[str, ...]) -> np.ndarray:
    """Build a lookup table from each code point to the index of the first group matching its Unicode category.

    A group lists categories or their first letters. Unmatched code points map to ``len(groups)``.
    """

    @cache
    def get_group_index(category: str) -> int:
        return next(
            (index for index, group in enumerate(groups) if category.startswith(group)),
            len(groups),
        )

    return np.fromiter(
        map(
            get_group_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )


def is_ascii_space(values: np.ndarray) -> np.ndarray:
    return (values == 32) | ((values >= 9) & (values <= 13))


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of consecutive true values. Runs are split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return starts, np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _HASH_INCREMENT
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def read_uint64_at(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset in ``starts``."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )[starts]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in 8-byte blocks."""
    block_counts = (lengths + 7) // 8
    block_offsets = concat_ranges(0, block_counts) * 8
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = (
        read_uint64_at(data, np.repeat(starts, block_counts) + block_offsets)
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining.astype(np.uint64)),
        np.cumsum(block_counts) - block_counts,
    )


def hash_runs(texts: Ragged, mask: np.ndarray) -> Ragged:
    """Hash the byte runs that :func:`find_runs` finds in each text, such as words or lines."""
    starts, lengths = find_runs(mask, texts.offsets)
    return Ragged(
        hash_spans(texts.values, starts, lengths),
        np.searchsorted(starts, texts.offsets),
    )


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash each row's shingles of ``width`` word hashes. A shorter row yields one shingle, and an empty row none."""
    lengths = word_hashes.lengths()
    padded_starts = word_hashes.offsets[:-1] + np.arange(word_hashes.n_rows) * width
    padded = np.zeros(
        len(word_hashes.values) + (word_hashes.n_rows + 1) * width, np.uint64
    )
    padded[concat_ranges(padded_starts, lengths)] = word_hashes.values
    shingle_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingle_hashes = mix64(
            shingle_hashes + padded[offset : offset + len(shingle_hashes)]
        )
    shingle_counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return Ragged.of_lengths(
        shingle_hashes[concat_ranges(padded_starts, shingle_counts)], shingle_counts
    )


def distinct(rows: Ragged) -> Ragged:
    """Return each row's distinct values in ascending order."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for index in range(rows.n_rows):
        sorted_rows.row(index).sort()
    is_first = np.ones(len(rows.values) + 1, bool)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[rows.offsets] = True
    distinct_indices = np.flatnonzero(is_first[:-1])
    return Ragged(
        sorted_rows.values[distinct_indices],
        np.searchsorted(distinct_indices, rows.offsets),
    )
