"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from footfall.llm import near_duplicates, plans
from footfall.llm.groups import GroupAggregates
from footfall.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from footfall.llm.shingle_sets import Similarity
from footfall.operators import skew
from footfall.session import session_settings
from tests.comparing import collect_rows
from tests.llm.corpora import (
    ODD_TEXTS,
    make_documents_df,
    make_document,
    perturb_text,
    make_df,
    generate_words,
    stored,
    split_words,
)

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, width):
    words = split_words((text or "").translate(LOWER_ASCII))
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def expected_groups(texts, width):
    shingle_sets, group_ids = [shingle_set(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right) if group_ids[i] != group_ids[j] else 0
        if n_shared and 100 * n_shared >= 80 * (len(left) + len(right) - n_shared):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def generate_sentence(rng, n_words):
    return " ".join(generate_words(rng, n_words))


@pytest.fixture(scope="module")
def tangled_texts():
    rng = random.Random(10)
    original = generate_sentence(rng, 120)
    passage = generate_sentence(rng, 70)
    chain_words = generate_words(rng, 700)
    cluster = [
        original,
        *(perturb_text(rng, original, rng.randrange(6)) for _ in range(120)),
    ]
    cluster += [perturb_text(rng, rng.choice(cluster), 1) for _ in range(60)]
    shared_passage_texts = [
        f"{generate_sentence(rng, rng.randrange(3, 40))} {passage}" for _ in range(90)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 10)]
    threshold_texts = [
        " ".join(f"w{i}" for i in range(length)) for length in (104, 84, 67)
    ]
    long_text = generate_sentence(rng, 60_000)
    texts = [
        *ODD_TEXTS,
        *ODD_TEXTS,
        "TWO\nWORDS",
        "É",
        "é",
        *cluster,
        *shared_passage_texts,
        *chain,
        *threshold_texts,
    ]
    texts += [
        long_text,
        perturb_text(rng, long_text, 500),
        *[shared_passage_texts[0]] * 150,
    ]
    rng.shuffle(texts)
    return texts


def test_duplicate_groups_plan_matches_brute_force(spark, corpus_dir):
    texts = [doc["text"] for doc in stored(corpus_dir)]
    assert collect_rows(plans.duplicate_groups(spark, corpus_dir)) == expected_groups(
        texts, width=4
    )


def test_handles_clusters_chains_and_shared_passages_across_blocks(
    spark, tangled_texts, monkeypatch
):
    monkeypatch.setattr(skew, "HEAVY_ROWS", 40)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, tangled_texts), block_docs=12
    )
    assert collect_rows(groups_df) == expected_groups(tangled_texts, width=5)


def test_single_block_grouping_matches_brute_force(tangled_texts):
    expected = [
        group_id for _, _, group_id, _ in expected_groups(tangled_texts, width=5)
    ]
    assert (
        Similarity().groups(Similarity().sets(pa.array(tangled_texts))).tolist()
        == expected
    )


def test_large_clusters_and_shared_passages_need_few_cross_block_comparisons(
    spark, monkeypatch
):
    rng, cross_block_counts = random.Random(11), []
    original = generate_sentence(rng, 150)
    passage = generate_sentence(rng, 80)
    originals = [original, perturb_text(rng, original, 6)]
    cluster_texts = [
        *originals,
        *(perturb_text(rng, text, rng.choice((1, 2, 8))) for text in originals * 300),
    ]
    texts = cluster_texts + [
        f"{passage} {generate_sentence(rng, 30)}" for _ in range(600)
    ]
    original_compare = near_duplicates._compare_across_blocks

    def compare_spy(members_df, *args):
        cross_block_counts.append(
            members_df.filter(~col("with_leader")).select("doc_id").distinct().count()
        )
        return original_compare(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare_across_blocks", compare_spy)
    assert collect_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts), block_docs=64)
    ) == expected_groups(texts, width=5)
    assert sum(cross_block_counts) < len(texts) / 20


def test_lsh_miss_rate_matches_theoretical_probability():
    similarity = Similarity(width=1, half_keys=5)
    texts = [
        " ".join(f"{pair_id}-{offset + i}" for i in range(45))
        for pair_id in range(3000)
        for offset in (0, 5)
    ]
    keys = np.array(similarity.signatures(pa.array(texts))[2].to_pylist())
    is_missed = (keys[::2] == keys[1::2]).sum(axis=1) < 2
    assert is_missed.mean() == pytest.approx(similarity.miss_chance(), abs=0.025)
    assert Similarity().miss_chance() < 2e-5


def test_deduplication_keeps_one_row_per_group_with_conflicting_columns(spark):
    rows = [
        (5, "a b"),
        (3, "A B"),
        (3, "A B"),
        (None, "a b"),
        (7, None),
        (8, None),
        (9, "version"),
        (9, "another"),
    ]
    conflicting_cols = {
        name: lit("clash")
        for name in ("kept", "component_id", "row", "place", "digest")
    }
    docs_df = make_df(spark, [make_document(*row) for row in rows]).withColumns(
        conflicting_cols
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df.select("doc_id", "text")) == [
        (None, "a b"),
        (3, "A B"),
        (7, None),
        (8, None),
        (9, "version"),
    ]


def test_skewed_group_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "HEAVY_ROWS", 10)
    skewed_df = spark.range(3000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        partition_counts = collect_rows(
            GroupAggregates(skewed_df, "key")
            .beside_rows("id")
            .groupBy(spark_partition_id(), "n_rows")
            .count()
        )
    hot_key_counts = [
        count for _, group_size, count in partition_counts if group_size == 1000
    ]
    assert sum(hot_key_counts) == 1000 and max(hot_key_counts) < 250
