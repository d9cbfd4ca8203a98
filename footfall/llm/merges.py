"""Vectorized BPE merges over a batch of words.

The symbols of all words are stored in one flat array. Each round merges the lowest-ranked pairs in every word, then
looks up the ranks of the new pairs by binary search over the merge table's sorted keys.
"""

import numpy as np

from footfall.llm.arrays import Ragged, concat_ranges

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """A lookup table of BPE merge rules. ``merges`` has one (left, right, result) row per rule, ordered by rank.

    ``longest_token`` is an upper bound on the number of initial symbols in a token.
    """

    def __init__(self, merges: np.ndarray, longest_token: int):
        left, right, result = merges.reshape(-1, 3).T
        ranks = np.arange(len(result), dtype=np.int32)
        creation_ranks = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(creation_ranks, result, ranks)
        if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
            raise ValueError(
                "every merge must rank after the merges that make its two parts"
            )
        keys = _pair_keys(left, right)
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_MERGE))
        self._results = result.astype(np.int32)
        self._reach = longest_token

    def apply(self, words: Ragged) -> Ragged:
        """Apply merges until none remain and return each word's symbols. Words must be non-empty."""
        merged = np.empty(len(words.values), "<u4")
        merged_lengths = np.empty(words.n_rows, np.int64)
        symbols = words.values.astype(np.int32)
        lengths = words.lengths()
        word_idx = np.arange(words.n_rows)
        ranks = self._ranks_of(symbols, np.roll(symbols, -1))
        ranks[words.offsets[1:] - 1] = _NO_MERGE
        while len(word_idx):
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            done = min_ranks == _NO_MERGE
            done_idx = concat_ranges(starts[done], lengths[done])
            merged[concat_ranges(words.offsets[word_idx[done]], lengths[done])] = (
                symbols[done_idx]
            )
            merged_lengths[word_idx[done]] = lengths[done]

            merge_idx = self._pairs_to_merge(ranks, starts, lengths, min_ranks)
            symbols[merge_idx] = self._results[ranks[merge_idx]]
            ranks[merge_idx] = -1
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[done_idx] = keep_mask[merge_idx + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[~done]
            word_idx = word_idx[~done]
            self._rank_neighbours(
                symbols, ranks, np.flatnonzero(ranks < 0), np.cumsum(lengths) - 1
            )
        return Ragged.of_lengths(
            merged[concat_ranges(words.offsets[:-1], merged_lengths)], merged_lengths
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pair_keys(left, right)
        idx = np.searchsorted(self._keys, keys)
        return np.where(self._keys[idx] == keys, self._ranks[idx], _NO_MERGE)

    def _rank_neighbours(
        self,
        symbols: np.ndarray,
        ranks: np.ndarray,
        new_idx: np.ndarray,
        word_ends: np.ndarray,
    ) -> None:
        """Update the ranks of the pairs on both sides of each new symbol, in place."""
        ranks[new_idx - 1] = -1
        ranks[word_ends] = _NO_MERGE
        stale_idx = np.flatnonzero(ranks < 0)
        ranks[stale_idx] = self._ranks_of(symbols[stale_idx], symbols[stale_idx + 1])

    def _pairs_to_merge(
        self,
        ranks: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        min_ranks: np.ndarray,
    ) -> np.ndarray:
        """Return the start indices of this round's merges. Where pairs overlap, as in "aaaa", every other one merges."""
        if lengths.max() > 2 * self._reach:
            min_ranks, lengths = self._lowest_nearby(ranks, starts, lengths)
        candidates = np.flatnonzero(
            ranks == np.repeat(np.where(min_ranks == _NO_MERGE, -1, min_ranks), lengths)
        )
        run_starts = np.maximum.accumulate(
            np.where(np.diff(candidates, prepend=-2) > 1, candidates, 0)
        )
        is_full_run = ranks[run_starts - 1] != ranks[run_starts]
        return candidates[((candidates - run_starts) % 2 == 0) & is_full_run]

    def _lowest_nearby(
        self, ranks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split words into segments and return the minimum rank over each segment and its neighbours, and its length.

        A pair's symbols can only be consumed by a lower-ranked pair within the maximum token length. Distant segments
        of a very long word can therefore merge independently, taking hundreds of rounds instead of one per rank.
        """
        segment_counts = -(-lengths // self._reach)
        segment_idx = concat_ranges(0, segment_counts)
        segment_starts = np.repeat(starts, segment_counts) + segment_idx * self._reach
        segment_min = np.minimum.reduceat(ranks, segment_starts)
        prev_min = np.where(segment_idx > 0, np.roll(segment_min, 1), _NO_MERGE)
        next_min = np.roll(np.where(segment_idx > 0, segment_min, _NO_MERGE), -1)
        return np.minimum.reduce([prev_min, segment_min, next_min]), np.diff(
            segment_starts, append=len(ranks)
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
