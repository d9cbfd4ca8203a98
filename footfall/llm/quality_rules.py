"""Rule-based quality filtering using only built-in Spark functions.

Texts are scanned once to build a rule results table with each document's metrics and one failure bit per rule. Policies
(versioned sets of rules) and ablations are then bitwise operations on that table and never re-read the text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bitwise_not,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.llm.columns import (
    WORD,
    hash_of,
    let,
    null_to_empty,
    unpack_position,
    tagged,
    windows,
    with_struct_fields,
    split_words,
)

REPEAT_WINDOW = 5

_SYMBOLS = r"[#*$%&|<>]+"
_BULLET_START = r"^\s*[-*•‣◦]"
_ELLIPSES = ("...", "…")


def _exceeds_percent(
    numerator_col: str, percent: int, denominator_col: str
) -> Callable[[], Column]:
    return lambda: 100 * col(numerator_col) > percent * col(denominator_col)


# Failure condition for each rule. A rule's position sets its bit and stored results rely on it, so append new rules.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: col("n_words") < 10,
    "repeated_passages": _exceeds_percent("n_repeat_words", 20, "n_words"),
    "many_symbols": _exceeds_percent("n_symbols", 25, "n_words"),
    "duplicate_lines": _exceeds_percent("n_dup_lines", 50, "n_lines"),
    "odd_word_length": lambda: ~col("word_chars").between(
        2 * col("n_words"), 20 * col("n_words")
    ),
    "few_letters": lambda: 2 * col("n_letters") < col("word_chars"),
    "mostly_capitals": _exceeds_percent("n_capitals", 60, "n_letters"),
    "bullet_list": _exceeds_percent("n_bullet_lines", 90, "n_lines"),
    "trailing_off": _exceeds_percent("n_ellipsis_lines", 50, "n_lines"),
    "short": lambda: col("n_words") < 50,
    "overlong": lambda: col("n_words") > 100_000,
}


def bit_of(rule: str) -> int:
    return 1 << list(RULES).index(rule)


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass to be kept. Published versions are immutable."""

    version: int
    rules: tuple[str, ...]

    def extended(self, *rules: str) -> "Policy":
        return Policy(self.version + 1, self.rules + rules)

    def failures(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(sum(map(bit_of, set(self.rules))))

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
STANDARD_POLICY = BASE_POLICY.extended(
    "many_symbols",
    "duplicate_lines",
    "odd_word_length",
    "few_letters",
    "mostly_capitals",
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "bullet_list", "trailing_off", "short", "overlong"
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the metrics from :func:`compute_text_metrics` and ``failure_bits`` for each row of ``docs``.

    A null text is treated as empty and fails ``too_few_words``. Other columns are ignored, duplicate rows are
    preserved, and empty input returns no rows. No shuffle is needed.
    """
    metrics = with_struct_fields(
        docs.select("doc_id", "text"), compute_text_metrics(col("text"))
    ).drop("text")
    failure_bits = sum(
        when(condition(), bit_of(rule)).otherwise(0).cast("long")
        for rule, condition in RULES.items()
    )
    return metrics.withColumn("failure_bits", failure_bits)


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it, overwriting any existing values."""
    return rule_results.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def compute_ablations(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """For each ``rule``, count the documents that fail it, and the documents and words that it alone rejects.

    The latter would be recovered by removing a rule that is ``in_policy``, or lost by adding one that isn't.
    ``implied_bits`` is the bitmask of rules that fail whenever this one does. Empty input returns no rows.
    """
    failure_patterns = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = (
        struct(lit(rule).alias("rule"), lit(bit_of(rule)).cast("long").alias("bit"))
        for rule in RULES
    )
    fails_rule = col("failure_bits").bitwiseAND(col("bit")) != 0
    is_only_failure = fails_rule & (
        policy.failures().bitwiseAND(bitwise_not("bit")) == 0
    )
    return (
        failure_patterns.select("*", inline(array(*rules)))
        .groupBy("rule", col("rule").isin(*policy.rules).alias("in_policy"))
        .agg(
            F.sum(when(fails_rule, col("docs")).otherwise(0)).alias("failing_docs"),
            F.sum(when(is_only_failure, col("docs")).otherwise(0)).alias(
                "decided_docs"
            ),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "decided_words"
            ),
            bit_and(when(fails_rule, col("failure_bits"))).alias("implied_bits"),
        )
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of all metrics the rules use. Characters are code points, and lines without words are ignored."""

    def build_metrics(words: Column, lines: Column, joined_words: Column) -> Column:
        def count_matching_chars(pattern: str) -> Column:
            return length(
                array_join(regexp_extract_all(joined_words, lit(pattern), 0), "")
            )

        counts = {
            "n_words": size(words),
            "word_chars": length(joined_words),
            "n_symbols": count_matching_chars(_SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words),
            "n_letters": length(joined_words) - count_matching_chars(r"[^\p{L}\p{M}]+"),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_START))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: greatest(*map(line.endswith, _ELLIPSES)))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(
        split(null_to_empty(text), "\n"), lambda line: line.rlike(WORD)
    )
    return let(
        split_words(text),
        lambda words: let(
            non_blank_lines,
            lambda lines: let(
                array_join(words, ""),
                lambda joined_words: build_metrics(words, lines, joined_words),
            ),
        ),
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by comparing words."""

    def resolve_ngram(tagged_hash: Column) -> Column:
        start = unpack_position(tagged_hash)
        ngram = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        candidates = _filter_duplicates_by_key(transform(hashes, tagged), hash_of)
        repeats = _filter_duplicates_by_key(
            transform(candidates, resolve_ngram), lambda ngram: ngram["words"]
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(sort_array(repeats["start"]), count_covered_words)
        )

    return let(
        windows(words, REPEAT_WINDOW, lambda ngram, _: xxhash64(*ngram)),
        count_repeated_words,
    )


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. The key must be the elements' leading sort key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            ),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
