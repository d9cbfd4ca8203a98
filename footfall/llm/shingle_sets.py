"""Word shingle sets: MinHash signatures and exact Jaccard comparison within a bounded block of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    Ragged,
    distinct,
    hash_runs,
    is_ascii_space,
    mix64,
    hash_shingles,
)

SIGNATURE = pa.schema(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "half_keys": pa.list_(pa.int64())}
)

_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Similarity:
    """Texts are near-duplicates if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``width`` words is a single shingle,
    and a text without words has no shingles and matches nothing. Shingles are compared by 64-bit hashes.

    A signature has ``half_keys`` keys of ``hashes_per_half`` minhashes each, and every pair of them forms the key of
    one LSH table. With the defaults, 60 minhashes give 190 tables, for which standard banding would need 1,140.
    """

    width: int = 5
    percent: int = 80
    half_keys: int = 20
    hashes_per_half: int = 3

    def __post_init__(self) -> None:
        if (
            min(self.width, self.hashes_per_half, self.half_keys - 1) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "width and hashes_per_half must be at least 1, half_keys 2, and percent from 1 to 100"
            )

    def miss_chance(self) -> float:
        """Return the LSH false negative probability for a pair exactly at the threshold: 13 in a million by default."""
        p_match = (self.percent / 100) ** self.hashes_per_half
        return (1 - p_match) ** self.half_keys + self.half_keys * p_match * (
            1 - p_match
        ) ** (self.half_keys - 1)

    def sets(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of_arrow(pc.ascii_lower(texts))
        return distinct(
            hash_shingles(
                hash_runs(text_bytes, ~is_ascii_space(text_bytes.values)), self.width
            )
        )

    def signatures(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Compute the :data:`SIGNATURE` columns. Identical shingle sets have the same 128-bit digest."""
        sets = self.sets(texts)
        has_words = sets.lengths() > 0
        starts = sets.offsets[:-1][has_words]
        multipliers = mix64(
            np.arange(self.half_keys * self.hashes_per_half, dtype=np.uint64)
        ) | np.uint64(1)
        minhashes = np.column_stack(
            [
                np.minimum.reduceat(sets.values * factor, starts)
                for factor in multipliers
            ]
        )
        keys = (
            mix64(minhashes + multipliers).reshape(-1, self.hashes_per_half).sum(axis=1)
        )
        digests = np.column_stack(
            [
                np.add.reduceat(values, starts)
                for values in (sets.values, mix64(sets.values))
            ]
        )
        offsets = Ragged.of_lengths(keys, has_words * self.half_keys).offsets
        return [
            sets.lengths(),
            Ragged.of_lengths(digests.ravel(), has_words * 2).to_binary(),
            pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
        ]

    def groups(self, sets: Ragged) -> np.ndarray:
        """Label each set with the lowest index in its connected component, using exact Jaccard similarity."""
        sizes = sets.lengths()
        overlaps = _compute_overlaps(sets)
        is_similar = (overlaps > 0) & (
            100 * overlaps >= self.percent * (sizes[:, None] + sizes - overlaps)
        )
        labels = np.full(sets.n_rows, -1)
        for root in range(sets.n_rows):
            frontier = [root] if labels[root] < 0 else []
            while len(frontier):
                labels[frontier] = root
                frontier = np.flatnonzero(
                    is_similar[frontier].any(axis=0) & (labels < 0)
                )
        return labels


def _compute_overlaps(sets: Ragged) -> np.ndarray:
    """Compute intersection sizes between different rows as a matrix product over values found in two or more rows.

    Values are ordered by their first row, so each chunk of values touches few rows unless many rows are similar.
    """
    _, first_indices, value_ids, counts = np.unique(
        sets.values, return_index=True, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(counts[value_ids] > 1)
    shared = shared[np.argsort(first_indices[value_ids[shared]])]
    rows = sets.row_numbers()[shared]
    columns = np.cumsum(np.diff(value_ids[shared], prepend=-1) != 0) - 1
    boundaries = np.flatnonzero(np.diff(columns // _SHINGLES_PER_PRODUCT)) + 1
    overlaps = np.zeros((sets.n_rows, sets.n_rows), np.int64)
    for chunk_rows, chunk_columns in np.split(
        np.array([rows, columns % _SHINGLES_PER_PRODUCT]), boundaries, axis=1
    ):
        active_rows, local_rows = np.unique(chunk_rows, return_inverse=True)
        incidence = np.zeros(
            (len(active_rows), chunk_columns.max(initial=0) + 1), np.float32
        )
        incidence[local_rows, chunk_columns] = 1
        overlaps[np.ix_(active_rows, active_rows)] += (incidence @ incidence.T).astype(
            np.int64
        )
    return overlaps
