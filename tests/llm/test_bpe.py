"""Test BPE encoding and decoding against the ``tokenizers`` reference implementation."""

import hashlib
import json
import random
import string
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footfall.llm import plans
from footfall.llm.arrays import Ragged
from footfall.llm.bpe import TOKEN_ID, BpeTokenizer, decode_ids, encode_texts
from footfall.llm.merges import MergeTable
from tests.llm.corpora import (
    ODD_TEXTS,
    make_documents_df,
    make_document,
    make_df,
    collect_records,
    stored,
)

TEXT_FRAGMENTS = [
    *"ab sAB'tre.,!<|>  \n\t\r1éΣİЯß中😀́  \x85\x1c\x00",
    "<|endoftext|>",
    "<|startoftext|>",
    "'ll",
]

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [plans.WORD_VOCABULARY, plans.BYTE_VOCABULARY]
)
load_tokenizer = cache(BpeTokenizer.from_file)


def packed(ids):
    return np.array(ids, TOKEN_ID).tobytes()


def assert_matches_reference_tokenizer(name, reference, texts):
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = load_tokenizer(name).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(packed, expected))
    assert load_tokenizer(name).decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@parametrize_vocabularies
def test_edge_case_texts_match_reference(name, library_tokenizer):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(15))) for _ in range(10_000)
    ]
    assert_matches_reference_tokenizer(
        name, library_tokenizer(name), [*ODD_TEXTS[1:], *texts]
    )
    assert_matches_reference_tokenizer(name, library_tokenizer(name), [])


@parametrize_vocabularies
def test_unicode_characters_match_reference(name, library_tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x20000, 7),
    ]
    assert_matches_reference_tokenizer(
        name,
        library_tokenizer(name),
        [f"{char} a{char}  {char}." for char in map(chr, code_points)],
    )


@parametrize_vocabularies
def test_very_long_words_match_reference(name, library_tokenizer):
    rng = random.Random(6)
    fragment_sets = (
        string.ascii_lowercase,
        ["a", "a" * 50, "b", "ha" * 40],
        ["-" * 170, "=", "*" * 33, "." * 7],
    )
    texts = [
        "a" * 100_001,
        " " * 5000 + "x",
        *("".join(rng.choices(fragments, k=5000)) for fragments in fragment_sets),
    ]
    assert_matches_reference_tokenizer(name, library_tokenizer(name), texts)


@parametrize_vocabularies
def test_decode_handles_unknown_ids_and_partial_characters(name, library_tokenizer):
    rng = random.Random(7)
    id_sequences = [
        [rng.randrange(rng.choice((300, 60_000))) for _ in range(rng.randrange(8))]
        for _ in range(2000)
    ]
    decoded = load_tokenizer(name).decode(pa.array(map(packed, id_sequences)))
    assert decoded.to_pylist() == library_tokenizer(name).decode_batch(
        id_sequences, skip_special_tokens=False
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), min_size=1, max_size=80), max_size=6))
def test_batched_merges_match_sequential_merges(words):
    merges = [(0, 1, 2), (0, 0, 3), (1, 1, 4), (3, 2, 5), (2, 2, 6), (4, 0, 7)]

    def merge_sequentially(word):
        for left, right, merged_id in merges:
            for i in range(len(word) - 1):
                if word[i : i + 2] == [left, right]:
                    return merge_sequentially([*word[:i], merged_id, *word[i + 2 :]])
        return word

    ragged_words = Ragged.of_lengths(
        np.array([symbol for word in words for symbol in word], int),
        list(map(len, words)),
    )
    merged = MergeTable(np.array(merges), longest_token=4).apply(ragged_words)
    assert [merged.row(index).tolist() for index in range(len(words))] == list(
        map(merge_sequentially, words)
    )


def test_token_digests_match_reference_for_every_document(
    spark, corpus_dir, library_tokenizer
):
    reference = library_tokenizer(plans.WORD_VOCABULARY)
    for doc, row in zip(
        stored(corpus_dir),
        collect_records(plans.token_digests(spark, corpus_dir)),
        strict=True,
    ):
        ids = reference.encode(doc["text"] or "", add_special_tokens=False).ids
        assert row == {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(packed(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        }


def test_round_trip_preserves_edge_case_duplicate_and_long_rows(spark):
    tokenizer = load_tokenizer(plans.BYTE_VOCABULARY)
    docs_df = make_df(
        spark,
        [
            make_document(None, text)
            for text in [*ODD_TEXTS, *ODD_TEXTS, "word, wörd\n" * 900_000]
        ],
    )
    conflicting_df = docs_df.withColumns(
        {col_name: lit("clash") for col_name in ("token_ids", "n_tokens", "decoded")}
    )
    rows = collect_records(
        decode_ids(encode_texts(conflicting_df, tokenizer), tokenizer)
    )
    assert len(rows) == docs_df.count()
    assert all(
        row["decoded"] == (row["text"] or "")
        and 4 * row["n_tokens"] == len(row["token_ids"])
        for row in rows
    )
    assert (
        decode_ids(
            encode_texts(make_documents_df(spark, []), tokenizer), tokenizer
        ).count()
        == 0
    )


def test_rejects_unsupported_vocabularies(library_tokenizer):
    spec = json.loads(library_tokenizer(plans.BYTE_VOCABULARY).to_str())
    with pytest.raises(ValueError, match="known normalisers"):
        BpeTokenizer(json.dumps({**spec, "normalizer": {"type": "NFKC"}}))
    with pytest.raises(ValueError, match="rank after"):
        MergeTable(np.array([(2, 0, 3), (0, 1, 2)]), longest_token=3)
