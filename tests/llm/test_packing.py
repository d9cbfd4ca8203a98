"""Test that packed sequences contain every input token exactly once."""

import random
import zlib
from collections import Counter
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footfall.llm import plans
from footfall.llm.bpe import TOKEN_ID, BpeTokenizer
from footfall.llm.packing import (
    HarmonicPacker,
    DocumentChunk,
    pack_documents,
    explode_chunks,
)
from tests.comparing import assert_same_rows, executed_plan
from tests.llm.corpora import (
    ODD_TEXTS,
    make_documents_df,
    make_document,
    make_df,
    prose,
    collect_records,
    stored,
)


@pytest.fixture(scope="module")
def tokenizer():
    return BpeTokenizer.from_file(plans.BYTE_VOCABULARY)


def get_packed_lengths(packer, lengths):
    sequences = packer.fill(
        DocumentChunk(None, 0, length, length, b"") for length in lengths
    )
    return [[chunk.length for chunk in chunks] for chunks in sequences]


def test_size_class_k_packs_k_chunks_per_sequence_and_pools_remainder():
    lengths = [60, 40, 30, 34, 26, 33, 25, 20, 20, 20, 20, 50, 30]
    expected = [[60], [40, 34], [30, 26, 33], [25, 20, 20, 20], [50, 30, 20]]
    assert get_packed_lengths(HarmonicPacker(100, classes=3), lengths) == expected


def test_chunk_is_split_only_when_slack_exceeds_limit():
    assert list(HarmonicPacker(100, max_slack=0.1).cut(290)) == [
        (0, 100),
        (100, 100),
        (200, 90),
    ]
    assert list(HarmonicPacker(100, max_slack=0.1).cut(75)) == [(0, 50), (50, 25)]
    assert list(HarmonicPacker(100, max_slack=0.5).cut(151)) == [(0, 100), (100, 51)]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 300)),
    st.integers(1, 70),
    st.integers(1, 80),
    st.floats(0, 0.5),
)
def test_packing_preserves_token_count_and_respects_capacity(
    doc_lengths, capacity, n_classes, max_slack
):
    packer = HarmonicPacker(capacity, n_classes, max_slack)
    totals = list(
        map(
            sum,
            get_packed_lengths(
                packer,
                [
                    length
                    for doc_length in doc_lengths
                    for _, length in packer.cut(doc_length)
                ],
            ),
        )
    )
    assert sum(totals) == sum(doc_lengths)
    assert all(0 < total <= capacity for total in totals)


def test_plan_packs_each_token_once_with_little_padding(
    spark, corpus_dir, library_tokenizer
):
    result_df = plans.packed_pieces(spark, corpus_dir)
    assert "Exchange" not in executed_plan(result_df)
    chunks = collect_records(result_df, "doc_id", "start")
    for doc, (_, doc_chunks) in zip(
        stored(corpus_dir), groupby(chunks, itemgetter("doc_id")), strict=True
    ):
        token_ids = [
            *library_tokenizer(plans.BYTE_VOCABULARY)
            .encode(doc["text"] or "", add_special_tokens=False)
            .ids,
            1,
        ]
        end = 0
        for chunk in doc_chunks:
            assert (chunk["doc_id"], chunk["start"], chunk["doc_tokens"]) == (
                doc["doc_id"],
                end,
                len(token_ids),
            )
            end += chunk["length"]
            assert chunk["ids_crc32"] == zlib.crc32(
                np.array(token_ids[chunk["start"] : end], TOKEN_ID)
            )
        assert end == len(token_ids)
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=itemgetter("offset")):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= 2048
    assert sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_edge_case_and_long_texts_round_trip(spark, tokenizer, library_tokenizer):
    texts = [*ODD_TEXTS, "<|endoftext|>", prose(random.Random(8), 100_000)]
    sequences_df = pack_documents(
        make_documents_df(spark, texts),
        tokenizer,
        end_id=50256,
        packer=HarmonicPacker(64),
    )
    chunks = collect_records(explode_chunks(sequences_df), "doc_id", "start")
    for text, (_, doc_chunks) in zip(
        texts, groupby(chunks, itemgetter("doc_id")), strict=True
    ):
        token_ids = np.frombuffer(
            b"".join(chunk["token_ids"] for chunk in doc_chunks), TOKEN_ID
        ).tolist()
        assert (
            library_tokenizer(plans.BYTE_VOCABULARY).decode(token_ids, False)
            == f"{text or ''}<|endoftext|>"
        )


@pytest.mark.parametrize(
    ("text", "ids"), [("! !", [0, 5145, 1] + [9] * 13), ("! ! !", [0, 5145, 5145, 1])]
)
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, tokenizer, text, ids
):
    (sequence,) = pack_documents(
        make_documents_df(spark, [text]),
        tokenizer,
        1,
        pad_id=9,
        packer=HarmonicPacker(16),
    ).collect()
    assert np.frombuffer(sequence.token_ids, TOKEN_ID).tolist() == ids


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer):
    rng = random.Random(9)
    rows = [
        make_document(doc_id, prose(rng, rng.randrange(1, 900))) for doc_id in range(60)
    ]
    assert_same_rows(
        *(
            pack_documents(make_df(spark, ordered_rows).coalesce(1), tokenizer, 1)
            for ordered_rows in (rows, rows[::-1])
        )
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = make_df(
        spark, [make_document(1, "a"), make_document(1, "a"), make_document(None, None)]
    )
    chunks = collect_records(
        plans.packing_manifest(
            docs_df.withColumns({"offset": lit("x"), "token_ids": lit(1)})
        )
    )
    assert [(chunk["doc_id"], chunk["length"]) for chunk in chunks] == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]
    assert plans.packing_manifest(make_documents_df(spark, [])).count() == 0
