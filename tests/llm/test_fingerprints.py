"""Test Order MinHash against a pure Python reference and check its sensitivity to text changes."""

import random
from collections import Counter
from functools import reduce

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from footfall.llm import plans
from footfall.llm.fingerprints import OrderMinHash, with_fingerprint
from tests.comparing import executed_plan
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_column,
    make_documents_df,
    make_document,
    perturb_text,
    make_df,
    generate_words,
    prose,
    split_words,
)


def spark_hash(*parts):
    unsigned = reduce(lambda seed, part: xxhash.xxh64_intdigest(part, seed), parts, 42)
    return unsigned - (unsigned >> 63 << 64)


def encode_long(value):
    return value.to_bytes(8, "little", signed=True)


def expected_fingerprint(text, sketch):
    tokens = list(text or "") if sketch.by_character else split_words(text)
    k_mer_counts, indexed_hashes = Counter(), []
    for position in range(max(1, len(tokens) - sketch.k + 1)):
        k_mer = (
            spark_hash(*map(str.encode, tokens[position : position + sketch.k]))
            >> 31
            << 31
        )
        occurrence_hash = (
            spark_hash(encode_long(k_mer), k_mer_counts[k_mer].to_bytes(4, "little"))
            >> 31
            << 31
        )
        indexed_hashes.append(
            (position, occurrence_hash if k_mer_counts[k_mer] else k_mer)
        )
        k_mer_counts[k_mer] += 1
    fingerprint = ""
    for tuple_index in range(sketch.tuples):
        origin = tuple_index * 2**64 // sketch.tuples - 2**63
        ranked_hashes = sorted(
            indexed_hashes, key=lambda item, origin=origin: (item[1] - origin) % 2**64
        )
        min_hashes = sorted((ranked_hashes * sketch.tuple_size)[: sketch.tuple_size])
        fingerprint += f"{spark_hash(*(encode_long(k_mer) for _, k_mer in min_hashes)) % 2**64:08x}"[
            :8
        ]
    return fingerprint


def compute_similarities(spark, pairs, sketch=OrderMinHash()):
    fingerprint_cols = (sketch.fingerprint(col(name)) for name in "ab")
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    return [
        row[0] for row in pairs_df.select(sketch.likeness(*fingerprint_cols)).collect()
    ]


@pytest.mark.parametrize(
    "sketch",
    [OrderMinHash(), OrderMinHash(3, 4, 7, by_character=True)],
    ids=["words", "chars"],
)
def test_fingerprints_match_full_sort_reference(spark, sketch):
    rng = random.Random(2)
    texts = [
        *ODD_TEXTS,
        *(prose(rng, 3 * size) for size in range(1, 40)),
        "ha ho " * 3000,
        prose(rng, 10_000),
    ]
    actual = collect_column(
        with_fingerprint(make_documents_df(spark, texts), sketch), "fingerprint"
    )
    assert actual == [expected_fingerprint(text, sketch) for text in texts]


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(3)
    text = " ".join(generate_words(rng, 1000))
    identical, few_edits, many_edits, unrelated = compute_similarities(
        spark,
        [(text, perturb_text(rng, text, n_edits)) for n_edits in (0, 30, 200, 1000)],
    )
    assert 1 == identical > few_edits > 0.6 > many_edits > unrelated == 0


def test_similarity_is_sensitive_to_word_order_and_repetition(spark):
    words = [f"w{i}" for i in range(500)]
    swapped_words = words[250:] + words[:250]
    reversed_words = words[::-1]
    tripled_words = words * 3
    pairs = [
        (" ".join(words), " ".join(variant))
        for variant in (swapped_words, reversed_words, tripled_words)
    ]
    actual = compute_similarities(spark, pairs, OrderMinHash(k=1, tuples=256))
    assert actual == pytest.approx([1 / 2, 0, 1 / 9], abs=0.1)


def test_preserves_other_columns_for_null_empty_duplicate_and_long_texts(spark):
    long_text = "again and " * 300_000
    docs_df = make_df(
        spark,
        [
            make_document(1, None),
            make_document(2, ""),
            make_document(None, long_text),
            make_document(None, long_text),
        ],
    )
    result_df = with_fingerprint(
        docs_df.withColumns({"Fingerprint": lit(0), "odd.`name": lit(1)})
    )
    assert result_df.columns == [*docs_df.columns, "odd.`name", "fingerprint"]
    first, second, third, fourth = collect_column(result_df, "fingerprint")
    assert first == second != third == fourth
    assert with_fingerprint(make_documents_df(spark, [])).count() == 0


def test_fingerprint_plan_has_no_shuffle_or_python_udf(spark, corpus_dir):
    plan = executed_plan(
        with_fingerprint(plans.read_corpus_table(spark, corpus_dir)).select(
            "fingerprint"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
