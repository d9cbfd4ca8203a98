"""Statistical features that separate prose from low-quality text in any language with space-delimited words."""

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    Ragged,
    category_table,
    code_points,
    distinct,
    hash_runs,
    is_ascii_space,
    find_runs,
    hash_shingles,
)

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "words_without_letters",
    "words_ending_in_marks",
    "words_like_the_last",
    "vocabulary_growth",
    "repeated_trigrams",
    "repeated_lines",
)

_CATEGORIES = (("Lu",), ("L", "M"), ("N",), ("P",), ("S",))
_CAPITAL, _LETTER, _DIGIT, _PUNCTUATION, _SYMBOL, _OTHER = range(len(_CATEGORIES) + 1)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` over each full text. Null texts and texts without words yield all zeros."""
    chars = code_points(texts)
    utf8 = Ragged.of_arrow(texts)
    categories = category_table(*_CATEGORIES)[chars.values]
    word_starts, word_lengths = find_runs(~is_ascii_space(chars.values), chars.offsets)
    words = hash_runs(utf8, ~is_ascii_space(utf8.values))
    lines = hash_runs(utf8, utf8.values != ord("\n"))

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def duplicate_ratio(items: Ragged) -> np.ndarray:
        return safe_divide(items.lengths() - distinct(items).lengths(), items.lengths())

    n_words = words.lengths()
    n_word_chars = np.bincount(words.row_numbers(), word_lengths, len(texts))
    repeats_previous = np.append(words.values == np.roll(words.values, 1), False)
    repeats_previous[words.offsets] = False
    word_masks = (
        word_lengths <= 3,
        np.minimum.reduceat(categories, word_starts) > _LETTER,
        categories[word_starts + word_lengths - 1] > _DIGIT,
        repeats_previous,
    )
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(safe_divide(n_word_chars, n_words)),
            np.log1p(safe_divide(n_words, lines.lengths())),
            *(
                safe_divide(
                    count_per_text(categories == category, chars.offsets), n_word_chars
                )
                for category in (_CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL)
            ),
            *(
                safe_divide(count_per_text(mask, words.offsets), n_words)
                for mask in word_masks
            ),
            np.log1p(distinct(words).lengths()) / np.log1p(np.maximum(n_words, 1)),
            duplicate_ratio(hash_shingles(words, 3)),
            duplicate_ratio(lines),
        ]
    )
