"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit distance, using only Spark built-ins.

Standard MinHash treats a text as a set, so it ignores both order and repetition. Here each k-mer is labelled with its
occurrence number, so repeats are distinct. For each of several random permutations, the smallest few k-mers are
selected, sorted by their position in the text, and hashed as a tuple. Two texts match on a tuple only if they have
the same k-mers in the same order.

The permutations are rotations of a single hash ordering, each starting at a different point on the hash ring. A text
is therefore sorted once rather than once per permutation, and each additional permutation costs one binary search.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.columns import (
    count_below,
    binary_search_steps,
    hash_of,
    let,
    null_to_empty,
    unpack_position,
    tagged,
    windows,
    with_struct_fields,
    split_words,
)

_DIGITS_PER_TUPLE = 8


@dataclass(frozen=True)
class OrderMinHash:
    """Builds fingerprints of ``tuples`` hashes, each covering ``tuple_size`` k-mers of ``k`` words or characters."""

    k: int = 2
    tuple_size: int = 2
    tuples: int = 64
    by_character: bool = False

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.tuples) < 1:
            raise ValueError("k, tuple_size and tuples must be at least 1")

    def fingerprint(self, text: Column) -> Column:
        """Return the fingerprint of the full text as a hex string.

        A text with fewer than ``k`` tokens is a single k-mer, so null and tokenless texts share one fingerprint.
        """
        tokens = (
            regexp_extract_all(null_to_empty(text), lit("(?s)."), 0)
            if self.by_character
            else split_words(text)
        )
        k_mers = sort_array(let(tokens, self._k_mers))
        return let(sort_array(let(k_mers, _rehash_repeats)), self._signature)

    def likeness(self, left: Column, right: Column) -> Column:
        """Return the similarity of two fingerprints as the fraction of matching tuples, from 0 to 1."""

        def count_matches(pair: Column) -> Column:
            starts = sequence(
                lit(1), lit(self.tuples * _DIGITS_PER_TUPLE), lit(_DIGITS_PER_TUPLE)
            )
            width = lit(_DIGITS_PER_TUPLE)
            return size(
                F.filter(
                    starts,
                    lambda pos: pair[0].substr(pos, width)
                    == pair[1].substr(pos, width),
                )
            )

        return let(array(left, right), count_matches) / self.tuples

    def _k_mers(self, tokens: Column) -> Column:
        single_k_mer = array(tagged(xxhash64(tokens), lit(0)))
        k_mers = windows(
            tokens, self.k, lambda window, pos: tagged(xxhash64(*window), pos)
        )
        return when(size(tokens) < self.k, single_k_mer).otherwise(k_mers)

    def _signature(self, hash_ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            tags = (
                hash_ring[(start + offset) % size(hash_ring)]
                for offset in range(self.tuple_size)
            )
            entries = (
                struct(
                    unpack_position(tag).alias("position"), hash_of(tag).alias("k_mer")
                )
                for tag in tags
            )
            return lpad(
                F.hex(xxhash64(sort_array(array(*entries))["k_mer"])),
                _DIGITS_PER_TUPLE,
                "0",
            )

        def hash_all_tuples(steps: Column) -> Column:
            points = array(
                *(lit(i * 2**64 // self.tuples - 2**63) for i in range(self.tuples))
            )
            return transform(
                transform(points, lambda point: count_below(hash_ring, steps, point)),
                hash_tuple,
            )

        return lower(
            array_join(let(binary_search_steps(hash_ring), hash_all_tuples), "")
        )


def with_fingerprint(
    docs: DataFrame, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Fingerprint each row's ``text``, adding or replacing the ``fingerprint`` column.

    Rows are processed independently, so duplicates are preserved, other columns are unrestricted, and no shuffle occurs.
    """
    return with_struct_fields(
        docs, struct(sketch.fingerprint(col("text")).alias("fingerprint"))
    )


def _rehash_repeats(ordered: Column) -> Column:
    """Rehash each repeated k-mer with its occurrence number. The input is sorted, so occurrences are consecutive."""

    def rehash(tag: Column, i: Column, steps: Column) -> Column:
        occurrence = i - count_below(ordered, steps, hash_of(tag))
        rehashed = tagged(xxhash64(hash_of(tag), occurrence), unpack_position(tag))
        return when(get(ordered, i - 1) >= hash_of(tag), rehashed).otherwise(tag)

    return let(
        binary_search_steps(ordered),
        lambda steps: transform(ordered, lambda tag, i: rehash(tag, i, steps)),
    )
