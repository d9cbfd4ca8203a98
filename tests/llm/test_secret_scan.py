"""Test secret scanning against a pure Python reference. All credentials here are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import concat, lit

from footfall.llm import plans
from footfall.llm.secret_scan import find_secrets, redact_secrets
from footfall.operators import skew
from tests.comparing import collect_rows
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_column,
    make_documents_df,
    make_document,
    make_df,
    collect_records,
    stored,
    write_corpus,
)

HEX_SECRET = "9f3b07c2d1e84a65b0c7f2e19d48"
ACCESS_KEY = "AKIA" + "Q7ZP2MX9TT4KDW3B"
OPAQUE_TOKEN = "tq_Zx81LmWq07RvKpYs4NbHuGe2"

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def expected_spans(text):
    return sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def scan_and_redact(docs_df):
    return redact_secrets(docs_df, find_secrets(docs_df))


def test_secret_spans_plan_matches_python_reference(spark, corpus_dir, tmp_path):
    rng = random.Random(4)
    parts = [
        "token",
        "Api_Key",
        "PASSWD",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abcde",
        "😀é\n",
    ]
    parts += [HEX_SECRET[:23], "f", ACCESS_KEY[:19]]
    texts = [
        *ODD_TEXTS,
        "token=token =abcdefg",
        *("".join(rng.choices(parts, k=25)) for _ in range(1500)),
    ]
    texts += [
        f"😀 {HEX_SECRET} secret={ACCESS_KEY} " * 5000,
        *(doc["text"] for doc in stored(corpus_dir)),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[make_document(*indexed_text) for indexed_text in enumerate(texts)],
    )
    for text, row in zip(
        texts, collect_records(plans.secret_spans(spark, data_dir)), strict=True
    ):
        spans = [
            f"{kind}:{start}:{end}" for start, _, kind, end in expected_spans(text)
        ]
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("opaque")
        ] == spans
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in PATTERNS
        )


def test_owner_count_distinguishes_examples_from_live_credentials(spark, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_ROWS", 10)
    multi_owner_rows = [
        (f"{ACCESS_KEY} {OPAQUE_TOKEN[::-1]}", None, f"owner {i % 3}")
        for i in range(60)
    ]
    single_owner_rows = [
        (f"{HEX_SECRET} {OPAQUE_TOKEN}", None, owner)
        for owner in ["one owner"] * 40 + [None]
    ]
    rows = [
        *multi_owner_rows,
        *single_owner_rows,
        ("password=changeme token=aaaaaaaa", None, "one owner"),
    ]
    secrets_df = find_secrets(
        make_df(spark, [make_document(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    assert collect_rows(
        secrets_df.groupBy("kind", "verdict", "n_owners", "n_repositories").count()
    ) == [
        ("access", "example", 3, 60, 60),
        ("assign", "placeholder", 1, 1, 2),
        ("hex", "live", 1, 41, 41),
        ("opaque", "live", 1, 41, 41),
    ]
    assert HEX_SECRET not in str(secrets_df.collect())


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark):
    cases = {
        f'😀 token = "{HEX_SECRET}" é': '😀 token = "<SECRET>" é',
        f"{ACCESS_KEY}﻿ password: changeme": "<SECRET>﻿ password: <PLACEHOLDER>",
        f"﻿passwd=x.{HEX_SECRET}.{ACCESS_KEY}.y z": "﻿passwd=<SECRET> z",
        f"é {HEX_SECRET}\n" * 20_000: "é <SECRET>\n" * 20_000,
        **{text: text for text in ODD_TEXTS},
    }
    assert collect_column(
        scan_and_redact(make_documents_df(spark, cases)), "text"
    ) == list(cases.values())


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    rows = [
        make_document(*row)
        for row in (
            (1, HEX_SECRET),
            (1, HEX_SECRET),
            (1, f"a {HEX_SECRET}"),
            (None, ACCESS_KEY),
            (None, "clean"),
        )
    ]
    conflicting_cols = {
        name: lit(7) for name in ("spans", "row", "text_key", "start", "owner", "value")
    }
    docs_df = make_df(spark, rows).withColumns(conflicting_cols)
    result_df = scan_and_redact(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted(collect_column(result_df, "text")) == ["<SECRET>"] * 3 + [
        "a <SECRET>",
        "clean",
    ]
    assert scan_and_redact(make_documents_df(spark, [])).count() == 0


def test_plan_reports_spans_per_row_for_null_or_duplicate_ids(spark, tmp_path):
    rows = [
        (1, HEX_SECRET),
        (1, HEX_SECRET),
        (1, f"a {HEX_SECRET}"),
        (1, "clean"),
        (None, ACCESS_KEY),
        (None, None),
    ]
    report_df = plans.secret_spans(
        spark, write_corpus(tmp_path, documents=[make_document(*row) for row in rows])
    )
    assert collect_rows(report_df.select("doc_id", "spans")) == [
        (None, ""),
        (None, "access:0:20"),
        (1, ""),
        (1, "hex:0:28"),
        (1, "hex:0:28"),
        (1, "hex:2:30"),
    ]


def test_redaction_does_not_truncate_text_with_invalid_utf8(spark):
    # Deliberately invalid UTF-8: the text starts with the lead byte of an incomplete four-byte sequence.
    docs_df = make_documents_df(spark, [f" is {HEX_SECRET} to the end"])
    docs_df = docs_df.withColumn("text", concat(lit(b"\xf0").cast("string"), "text"))
    assert collect_column(scan_and_redact(docs_df), "text") == [
        "\N{REPLACEMENT CHARACTER} is <SECRET> to the end"
    ]
