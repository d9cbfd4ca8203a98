"""Store crawled pages as WARC archives with payload deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha1,
    substr,
    when,
)

from footfall.llm.columns import null_to_empty
from footfall.llm.warc import read_warc, write_warc
from footfall.operators.skew import LookupTable

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha1:"
_PAGE_FIELD = "Page-ID"
_ORIGINAL_PAGE_FIELD = "Refers-To-Page-ID"


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one WARC record per row of ``page_id``, ``url`` and ``html``, using the UTF-8 encoded HTML as the payload.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the largest id becomes a
    ``response``. The others become ``revisit`` records, which reference it and have no payload. A null ``html`` is
    treated as empty, a missing URL defaults to ``about:blank``, and a page with a null id is always a response.
    Duplicate rows produce duplicate records, and other columns are ignored.
    """
    payload = null_to_empty("html").cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    duplicate_digests = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("first"))
        .filter(col("first") < col("original"))
    )
    is_revisit = col("page_id") < col("original")
    return (
        LookupTable(duplicate_digests.drop("first"), "digest")
        .join(pages, "digest", "left")
        .select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page_id").alias("record_id"),
            coalesce(nullif("url", lit("")), lit("about:blank")).alias("target_uri"),
            when(is_revisit, _record_id("original")).alias("refers_to"),
            concat(lit(_DIGEST_LABEL), "digest").alias("payload_digest"),
            _fields(
                {
                    _PAGE_FIELD: col("page_id"),
                    _ORIGINAL_PAGE_FIELD: when(is_revisit, col("original")),
                    "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
                }
            ).alias("headers"),
            lit(200).alias("http_status"),
            _fields(
                {
                    "Content-Type": lit("text/html; charset=utf-8"),
                    "Content-Length": length("payload"),
                }
            ).alias("http_headers"),
            when(is_revisit, None).otherwise(col("payload")).alias("payload"),
        )
    )


def archive_pages(
    pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Append the records from :func:`build_page_records` to an archive directory. Empty input writes no files."""
    write_warc(build_page_records(pages, min_revisit_bytes), path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages from an archive directory, with ``page_id``, ``url``, ``record_type`` and the stored ``payload``.

    ``payload_bytes`` and the SHA-1 ``payload_digest`` describe the full payload. They are computed from the stored
    payload for a response, and read from the headers for a revisit, whose ``refers_to`` is the original's ``page_id``.
    """
    records = read_warc(
        spark, path, where=col("record_type").isin("response", "revisit")
    )
    is_revisit = col("record_type") == "revisit"
    declared_length = col("http_headers")["content-length"].try_cast("long")
    declared_digest = substr("payload_digest", lit(len(_DIGEST_LABEL) + 1))
    return records.select(
        col("headers")[_PAGE_FIELD.lower()].try_cast("long").alias("page_id"),
        when(is_revisit, declared_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        col("headers")[_ORIGINAL_PAGE_FIELD.lower()]
        .try_cast("long")
        .alias("refers_to"),
        col("target_uri").alias("url"),
        "payload",
    )


def _record_id(page_id_col: str) -> Column:
    """Derive a deterministic UUID from the page id and digest, so a revisit can reference another task's record."""
    md5_hex = md5(concat_ws(":", page_id_col, "digest"))
    return regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _fields(headers: dict[str, Column]) -> Column:
    return create_map(
        *(
            part
            for name, value in headers.items()
            for part in (lit(name), value.cast("string"))
        )
    )
