"""Helpers for working with array columns using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_POSITION_BITS = 31
_POSITION_MASK = 2**_POSITION_BITS - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns with the same names.

    The struct is evaluated once per row, even if a downstream filter uses the new columns.
    """
    fields = inline(array(struct_col))
    other_cols = df.drop(*df.select(fields).columns).columns
    return df.select(
        *(col(f"`{name.replace('`', '``')}`") for name in other_cols), fields
    )


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def sanitize_text() -> Column:
    """Replace invalid UTF-8 in ``text`` with U+FFFD. Spark tolerates invalid bytes, but Python doesn't."""
    return make_valid_utf8("text")


def split_words(text: Column) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(WORD), 0)


def windows(
    items: Column, width: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(window, position)`` to each sliding window of size ``width`` in an array bound by :func:`let`."""
    heads = F.slice(items, 1, greatest(size(items) - (width - 1), lit(0)))
    return transform(
        heads,
        lambda head, i: func(
            [head, *(items[i + offset] for offset in range(1, width))], i
        ),
    )


def tagged(hashed: Column, position: Column) -> Column:
    """Pack a hash's upper 33 bits and an array position into a long, which sorts several times faster than a struct."""
    return hash_of(hashed).bitwiseOR(position.cast("long"))


def hash_of(tag: Column) -> Column:
    return tag.bitwiseAND(lit(~_POSITION_MASK).cast("long"))


def unpack_position(tag: Column) -> Column:
    return tag.bitwiseAND(lit(_POSITION_MASK).cast("long")).cast("int")


def binary_search_steps(items: Column) -> Column:
    """Return the powers of two up to the array's size, in descending order."""
    max_power = length(F.bin(size(items))) - 1
    return transform(
        sequence(max_power, lit(0), lit(-1)), lambda power: F.pow(2, power).cast("int")
    )


def count_below(sorted_arr: Column, steps: Column, value: Column) -> Column:
    """Count the elements less than ``value`` in a sorted array, by binary search using :func:`binary_search_steps`."""
    return aggregate(
        steps,
        lit(0),
        lambda low, step: when(
            get(sorted_arr, low + step - 1) < value, low + step
        ).otherwise(low),
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - step), lit(0)))
        )

    return let(
        numbers.cast("array<int>"),
        lambda values: aggregate(binary_search_steps(values), values, scan_step),
    )
