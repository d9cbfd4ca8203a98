"""Detect and redact credentials using only built-in Spark functions.

Regex patterns find candidates, which are then classified by their frequency across the corpus: a value published by
many owners is an example copied from documentation, while a high-entropy value with one or two owners is probably live.
Only hashes of the values are stored or shuffled.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    create_map,
    decode,
    element_at,
    encode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from footfall.llm.columns import let, null_to_empty, prefix_scan, sanitize_text
from footfall.llm.groups import GroupAggregates
from footfall.operators.skew import LookupTable
from footfall.workspace import materialize


@dataclass(frozen=True)
class Detector:
    """A detection rule whose candidates are the leftmost non-overlapping matches of ``pattern``.

    Capture group ``value_group`` holds the value and must end where the match ends. A match is dropped unless its value
    matches the ``shape`` regex. A ``tentative`` detector's matches are reported only if they are classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    shape: str = ""
    tentative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        shape=".{6}",
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector(
        "opaque",
        r"[\w+-]{24,}",
        shape=r"^(?=.*[a-z])(?=.*[A-Z])(?:\D*\d){2}",
        tentative=True,
    ),
)

# A value is classified as an example if it has this many owners, or at least two owners and this many repositories.
EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 100

# A value looks live if it has at least this many bits of entropy per character and contains no placeholder keyword.
LIVE_ENTROPY_THRESHOLD = 2.5
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|your|passw|secret|xxxx|123456"
)

REDACTION_MARKERS = {
    "live": "<SECRET>",
    "example": "<EXAMPLE>",
    "placeholder": "<PLACEHOLDER>",
}


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return one row per secret found in each document's ``text``.

    Columns include ``doc_id``, the detector's ``kind`` and ``rank`` (its index in ``detectors``), the zero-based code
    point offsets ``start``, ``value_start`` and ``end`` (exclusive), ``value_hash``, the value's ``n_owners`` and
    ``n_repositories`` across all ``docs``, and the ``verdict``: ``example``, ``live`` or ``placeholder``.

    Null and empty texts produce no rows. Null owners and repositories aren't counted. Duplicate rows produce duplicate
    secrets but don't affect the owner or repository counts. Invalid UTF-8 bytes are treated as U+FFFD.
    """
    matches = flatten(
        array(
            *(
                _find_matches(null_to_empty("text"), *entry)
                for entry in enumerate(detectors)
            )
        )
    )
    origin_cols = col(owner).alias("owner"), col(repository).alias("repository")
    candidates = materialize(
        docs.select(
            "doc_id",
            sanitize_text().alias("text"),
            _text_key().alias("text_key"),
            *origin_cols
        )
        .select("doc_id", "text_key", "owner", "repository", inline(matches))
        .withColumns(
            {
                "value_start": col("end") - length("value"),
                "value_hash": sha2("value", 256),
                "looks_live": (_entropy(col("value")) >= LIVE_ENTROPY_THRESHOLD)
                & ~col("value").rlike(_PLACEHOLDER),
            }
        )
        .drop("value")
    )
    count_exprs = count_distinct("owner").alias("n_owners"), count_distinct(
        "repository"
    ).alias("n_repositories")
    n_owners = col("n_owners")
    n_repos = col("n_repositories")
    is_example = (n_owners >= EXAMPLE_OWNER_THRESHOLD) | (
        (n_owners > 1) & (n_repos >= EXAMPLE_REPOSITORY_THRESHOLD)
    )
    is_high_confidence = col("kind").isin(
        [detector.kind for detector in detectors if not detector.tentative]
    )
    return (
        GroupAggregates(candidates, "value_hash", *count_exprs)
        .beside_rows("text_key", "start")
        .withColumn(
            "verdict",
            when(is_example, "example")
            .when(col("looks_live"), "live")
            .otherwise("placeholder"),
        )
        .filter(is_high_confidence | (col("verdict") == "live"))
        .drop("owner", "repository", "looks_live")
    )


def collect_spans_per_row(
    docs: DataFrame, secrets: DataFrame, *fields: str
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, a sorted array of structs with the given fields of its ``secrets``.

    Secrets are matched to the row's own text, even if its id is null or duplicated. Rows with none get an empty array.
    """
    keyed_docs = materialize(docs.select("doc_id", _text_key().alias("text_key")))
    return _with_spans(keyed_docs, secrets, *fields).select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, secrets: DataFrame, length_column: str = "n_chars"
) -> DataFrame:
    """Replace each secret value in ``text`` with the marker for its verdict. Overlapping secrets share one marker.

    All rows and columns are preserved. ``length_column``, if present, is recomputed for redacted rows. Rows without
    secrets, including null texts, are unchanged. To skip some ``secrets``, such as examples, filter them out first.
    """

    def with_text(text: Column) -> Column:
        row = col("row").withField("text", text)
        if length_column not in docs.columns:
            return row
        return row.withField(
            length_column, length(text).cast(docs.schema[length_column].dataType)
        )

    keyed_docs = docs.select(struct("*").alias("row"), _text_key().alias("text_key"))
    redacted = let(_redact_spans(make_valid_utf8("row.text"), col("spans")), with_text)
    row = when(col("spans").isNull(), col("row")).otherwise(redacted)
    return _with_spans(keyed_docs, secrets, "value_start", "end", "verdict").select(
        inline(array(row))
    )


def _with_spans(keyed_docs: DataFrame, secrets: DataFrame, *fields: str) -> DataFrame:
    spans = secrets.groupBy("text_key").agg(
        sort_array(collect_set(struct(*fields))).alias("spans")
    )
    return LookupTable(spans, "text_key").join(keyed_docs, "text_key", "left")


def _text_key() -> Column:
    """Build a join key that distinguishes texts even when ids are null or duplicated."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def _find_matches(text: Column, rank: int, detector: Detector) -> Column:
    """Find a detector's matches. Spark exposes no match offsets, so use a prefix sum of the gap and match lengths."""

    def build_match_struct(match: Column, end: Column) -> Column:
        return struct(
            lit(detector.kind).alias("kind"),
            lit(rank).alias("rank"),
            (end - length(match)).alias("start"),
            end.alias("end"),
            regexp_extract(match, detector.pattern, detector.value_group).alias(
                "value"
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        spans = F.filter(
            zip_with(matches, ends, build_match_struct),
            lambda span: span["value"].rlike(detector.shape),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(detector.pattern), 0), locate_matches)


def _entropy(value: Column) -> Column:
    def char_probability(char: Column) -> Column:
        return 1 - length(replace(value, char)) / length(value)

    chars = array_distinct(regexp_extract_all(value, lit("(?s)."), 0))
    return aggregate(
        transform(chars, char_probability), lit(0.0), lambda acc, p: acc - p * log2(p)
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with redaction markers. The text is sliced as UTF-32 for constant-time code point indexing."""
    markers = create_map(
        *(lit(item) for pair in REDACTION_MARKERS.items() for item in pair)
    )
    bom = lit("\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be"))

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(bom, utf32.substr(4 * start + 1, 4 * (end - start))), "UTF-32"
            )

        def build_segment(span: Column, index: Column) -> Column:
            start = coalesce(get(max_ends, index - 1), lit(0))
            end = span["value_start"]
            return when(
                start <= end, concat(slice_text(start, end), markers[span["verdict"]])
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, build_segment), tail)

    ends = prefix_scan(spans["end"], greatest)
    return let(
        encode(text, "UTF-32"),
        lambda utf32: let(ends, lambda max_ends: rebuild_text(utf32, max_ends)),
    )
