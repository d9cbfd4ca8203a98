"""Tests for WARC round trips, third-party archives, filter pushdown and corrupt files."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit

from footfall.llm import plans
from footfall.llm.page_archive import archive_pages, read_archived_pages
from footfall.llm.warc import (
    RECORD_SCHEMA,
    WarcReader,
    WarcWriter,
    read_warc,
    write_warc,
)
from footfall.llm.warc_format import WarcError, encode_record, read_records
from tests.comparing import executed_plan, collect_rows
from tests.llm.corpora import ODD_TEXTS, make_df, collect_records, stored, write_corpus

# Synthetic records that mimic the output of a third-party crawler.
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 5\r\n"
    b"Note: folded\r\n\tline\r\nNote: again\r\n\r\nhello\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: https://a.example/\r\nContent-Type: application/http\r\n"
    b"Content-Length: 49\r\n\r\nHTTP/1.1 404 Gone\r\nServer: x\r\n\r\nWARC/1.0\r\n\r\nbody!\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://b.example/\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]
LAYOUTS = {
    "plain.warc": b"".join(EXTERNAL_RECORDS),
    "members.warc.gz": b"".join(map(gzip.compress, EXTERNAL_RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(EXTERNAL_RECORDS)),
}


@pytest.fixture(scope="module")
def foreign_dir(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("foreign")
    for name, content in {
        **LAYOUTS,
        "empty.warc": b"",
        "_hidden.warc": b"junk",
        "notes.txt": b"junk",
    }.items():
        (archive_dir / name).write_bytes(content)
    return str(archive_dir)


def read_blocks(content, header_filter=lambda headers: True):
    return [
        record.block
        for record in read_records(io.BytesIO(content), header_filter, with_blocks=True)
    ]


def test_archived_pages_lists_all_pages_and_stores_large_duplicates_as_revisits(
    spark, corpus_dir, tmp_path
):
    htmls = [
        *ODD_TEXTS,
        *["é" * 500] * 3,
        *["x" * 999] * 2,
        *["\r\n\r\nWARC/1.1\r\n" * 100] * 200,
        "y" * 5_000_000,
    ]
    htmls += [page["html"] for page in stored(corpus_dir, "pages")]
    random.Random(18).shuffle(htmls)
    urls = [None, "", "https://a.example/é x\r\nWARC-Type: fake"]
    data_dir = write_corpus(
        tmp_path,
        pages=[
            (page_id, urls[page_id % 3], html) for page_id, html in enumerate(htmls)
        ],
    )
    payloads = [(html or "").encode() for html in htmls]
    last_page_ids = {
        payload: page_id
        for page_id, payload in enumerate(payloads)
        if len(payload) >= 1000
    }
    assert collect_rows(plans.archived_pages(spark, data_dir)) == [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("revisit", last_page_ids[payload])
            if last_page_ids.get(payload, page_id) > page_id
            else ("response", None)
        )
        for page_id, payload in enumerate(payloads)
    ]


def test_revisit_references_response_and_stores_no_payload(spark, tmp_path):
    html = "z" * 1000
    pages_df = make_df(
        spark,
        [(1, "a:1", html), (2, "a:2", html), (2, "a:2", html), (None, None, html)],
        "pages",
    )
    archive_pages(
        pages_df.withColumns({"payload": lit(1), "original": lit(1)}), str(tmp_path)
    )
    actual = collect_rows(
        read_archived_pages(spark, str(tmp_path)).select(
            "page_id", "url", length("payload")
        )
    )
    assert actual == [
        (None, "about:blank", 1000),
        (1, "a:1", 0),
        (2, "a:2", 1000),
        (2, "a:2", 1000),
    ]
    revisit, response, *_ = collect_records(
        read_warc(spark, str(tmp_path)), "target_uri"
    )
    assert revisit["refers_to"] == response["record_id"] != revisit["record_id"]
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
            for file in tmp_path.iterdir()
        )
        == 4
    )


def test_empty_corpus_produces_no_records(spark, tmp_path):
    assert plans.archived_pages(spark, write_corpus(tmp_path)).count() == 0


@pytest.mark.parametrize("compressed", [True, False])
def test_binary_payloads_round_trip_with_file_rollover(spark, tmp_path, compressed):
    payloads = [
        random.Random(size).randbytes(size) for size in range(0, 200_000, 9_999)
    ]
    df = spark.createDataFrame(pa.table({"payload": payloads})).coalesce(1)
    write_warc(df, f"file://{tmp_path}", compressed, file_bytes=500_000)
    assert len(list(tmp_path.iterdir())) == 4
    assert collect_rows(
        read_warc(spark, str(tmp_path)).select("payload")
    ) == collect_rows(df)


def test_reads_third_party_archives_in_all_layouts(spark, foreign_dir):
    records = collect_records(read_warc(spark, foreign_dir), "path", "content_length")
    assert [
        (row["record_type"], row["http_status"], row["payload"]) for row in records
    ] == 3 * [
        ("request", None, b""),
        ("warcinfo", None, b"hello"),
        ("response", 404, b"WARC/1.0\r\n\r\nbody!"),
    ]
    assert dict(records[1]["headers"])["note"] == "folded line, again"
    assert [records[2]["offset"], records[5]["offset"]] == [
        len(gzip.compress(EXTERNAL_RECORDS[0])),
        len(EXTERNAL_RECORDS[0]),
    ]


@pytest.mark.parametrize(
    ("condition", "types", "is_pushed"),
    [
        (
            "record_type IN ('request', 'warcinfo') AND content_length > 0",
            {"warcinfo"},
            True,
        ),
        ("target_uri NOT LIKE 'https:%'", {"request"}, True),
        ("target_uri IS NULL", {"warcinfo"}, True),
        ("target_uri LIKE '%example%' AND http_status = 404", {"response"}, False),
    ],
)
def test_header_filters_are_pushed_down(
    spark, foreign_dir, condition, types, is_pushed
):
    result_df = read_warc(spark, foreign_dir, where=condition).select("record_type")
    assert ("Filter (" not in executed_plan(result_df)) == is_pushed
    assert {row.record_type for row in result_df.collect()} == types


def test_filters_do_not_leak_between_scans_of_same_dataframe(spark, foreign_dir):
    records_df = read_warc(spark, foreign_dir)
    requests_df, responses_df = (
        records_df.filter(col("record_type") == kind)
        for kind in ("request", "response")
    )
    assert collect_rows(
        requests_df.union(responses_df).groupBy("record_type").count()
    ) == [("request", 3), ("response", 3)]
    assert records_df.count() == 9


def read_blocks_by_split(content, split_bytes):
    splits = (
        (io.BytesIO(content), start) for start in range(0, len(content), split_bytes)
    )
    return [
        record.block
        for file, start in splits
        for record in read_records(file, bool, True, start, start + split_bytes)
    ]


@pytest.mark.parametrize("name", LAYOUTS)
def test_each_record_is_read_once_for_any_split_size(name):
    content = LAYOUTS[name]
    assert all(
        read_blocks_by_split(content, size) == read_blocks(content)
        for size in range(1, len(content) + 1)
    )


@pytest.mark.parametrize("level", [None, 0, 3])
def test_split_reads_ignore_false_record_markers_in_payloads(level):
    rng = random.Random(32)
    false_markers = [
        b"\r\n\r\nWARC/1.1\r\n" * 50,
        b"\x1f\x8b\x08" * 50,
        EXTERNAL_RECORDS[0] + b"x",
        gzip.compress(EXTERNAL_RECORDS[0]),
        b"",
    ]
    blocks = [
        rng.choice([*false_markers, rng.randbytes(rng.randrange(150_000))])
        for _ in range(60)
    ]
    content = b"".join(
        encode_record({"Note": "WARC/1.1"}, block, level) for block in blocks
    )
    assert all(
        read_blocks_by_split(content, size) == blocks
        for size in (97, 4096, 65_536, 200_000)
    )


def test_split_inside_nested_archive_raises():
    content = encode_record({"WARC-Type": "resource"}, LAYOUTS["plain.warc"] * 10, None)
    assert len(read_blocks(content)) == 1
    with pytest.raises(WarcError, match="unsplit"):
        read_blocks_by_split(content, 500)


@pytest.mark.parametrize("compressed", [True, False])
def test_large_file_is_split_across_partitions(spark, tmp_path, compressed):
    payloads = [random.Random(seed).randbytes(10_000) for seed in range(100)]
    df = spark.createDataFrame(pa.table({"payload": payloads})).coalesce(1)
    write_warc(df, str(tmp_path), compressed)
    assert collect_rows(
        read_warc(spark, str(tmp_path), split_bytes=100_000).select("payload")
    ) == collect_rows(df)
    for split_bytes, expected_partitions in (100_000, 4), (0, 1):
        reader = WarcReader(
            str(tmp_path),
            RECORD_SCHEMA.names,
            min_partitions=4,
            split_bytes=split_bytes,
        )
        assert len(reader.partitions()) == expected_partitions


def test_filtered_out_payload_is_not_decompressed():
    skipped_record = bytearray(
        encode_record({"WARC-Type": "unwanted"}, random.Random(19).randbytes(50_000), 1)
    )
    # Corrupt one byte; this is only detected if the payload is decompressed.
    skipped_record[30_000] ^= 0xFF
    content = bytes(skipped_record) + encode_record({"WARC-Type": "wanted"}, b"kept", 1)
    assert read_blocks(content, lambda headers: headers["warc-type"] == "wanted") == [
        b"kept"
    ]
    with pytest.raises(WarcError, match="damaged"):
        read_blocks(content)


@pytest.mark.parametrize("name", LAYOUTS)
@pytest.mark.parametrize("is_wanted", [True, False])
def test_truncated_file_raises(name, is_wanted):
    with pytest.raises(WarcError, match="cut off"):
        read_blocks(LAYOUTS[name][:-30], lambda headers: is_wanted)


def test_skip_damaged_returns_records_before_corruption(tmp_path):
    (tmp_path / "damaged.warc").write_bytes(
        EXTERNAL_RECORDS[0] + b"made-up damage\r\n\r\n"
    )
    reader = WarcReader(
        str(tmp_path), RECORD_SCHEMA.names, payloads=False, skip_damaged=True
    )
    (batch,) = reader.read(*reader.partitions())
    assert batch.select(["record_type", "payload"]).to_pylist() == [
        {"record_type": "warcinfo", "payload": None}
    ]


def test_only_files_from_committed_task_attempts_are_visible(tmp_path):
    writer = WarcWriter(str(tmp_path), True, 1000, "job")
    batch = pa.record_batch({"payload": [b"once"]})
    _, second_attempt = (writer.write(iter([batch])) for _ in range(2))
    assert WarcReader(str(tmp_path), RECORD_SCHEMA.names).partitions()[0].value == []
    writer.commit([second_attempt])
    assert [file.name for file in Path(tmp_path).iterdir()] == second_attempt.names
