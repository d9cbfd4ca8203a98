"""Test that each pipeline stage removes or modifies exactly the records seeded for it."""

import random

import pytest
from pyspark.sql.functions import coalesce, col, concat, lit, when

import corpus_pipeline
from footfall.llm.columns import sanitize_text
from footfall.llm.plans import read_corpus_table
from footfall.workspace import materialize
from tests.llm.corpora import (
    make_document,
    perturb_text,
    inject_insults,
    junk,
    prose,
    collect_records,
    write_corpus,
)

# Fake credential for testing.
SECRET = "4c1d9e07b2a85f36d0e19c7b42"

JUNK = range(0, 600, 6)
TOXIC = range(1, 600, 6)
COPIES = range(600, 640)
LEAK = 2
CLEAN_DOC_IDS = set(range(600)) - {*JUNK, *TOXIC}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    rng = random.Random(20)
    texts = [
        (junk if doc_id in JUNK else prose)(rng, rng.randrange(150, 400))
        for doc_id in range(600)
    ]
    for doc_id in TOXIC:
        texts[doc_id] = inject_insults(rng, texts[doc_id])
    texts[LEAK] += f' token = "{SECRET}"'
    texts += [
        perturb_text(rng, texts[3 + 6 * (doc_id % 5)], doc_id % 2) for doc_id in COPIES
    ] + [None, ""]
    rows = [
        make_document(doc_id, text, None, "hot" if doc_id % 2 else None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC)) for doc_id in range(400)
    ] + [(400, None, None)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=[*rows, rows[4]], labels=labels
    )


def test_each_stage_applies_changes_and_preserves_other_columns(spark, planted_dir):
    conflicting_names = ("score", "predicted", "row", "kept", "spans", "hits", "label")
    docs_df = read_corpus_table(spark, planted_dir).withColumns(
        {name: lit("clash") for name in conflicting_names}
    )
    # Deliberately corrupt two texts with an invalid UTF-8 byte.
    corrupted_text = when(
        col("doc_id").isin(5, 7), concat("text", lit(b"\xff").cast("string"))
    )
    docs_df = docs_df.withColumn("text", coalesce(corrupted_text, "text"))
    expected_dtypes = docs_df.dtypes
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        rows_by_stage[name] = collect_records(
            docs_df.withColumn("text", sanitize_text())
            if "text" in docs_df.columns
            else docs_df
        )
    ids_by_stage = {
        name: [row["doc_id"] for row in rows] for name, rows in rows_by_stage.items()
    }

    assert set(ids_by_stage["quality"]) == {*CLEAN_DOC_IDS, *TOXIC, *COPIES}
    assert set(ids_by_stage["toxicity"]) == {*CLEAN_DOC_IDS, *COPIES}
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["secrets"]
        == sorted(CLEAN_DOC_IDS)
    )
    (redacted_row,) = (
        row
        for row in rows_by_stage["secrets"]
        if row not in rows_by_stage["near_duplicates"]
    )
    assert redacted_row["text"].endswith('token = "<SECRET>"') and redacted_row[
        "n_chars"
    ] == len(redacted_row["text"])
    assert set(ids_by_stage["packing"]) == CLEAN_DOC_IDS


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    chunks_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert chunks_df.count() == 0 and "sequence_id" in chunks_df.columns
