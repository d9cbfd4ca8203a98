"""Test quality rule evaluation against a pure Python reference."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from footfall.llm import plans
from footfall.llm.quality_rules import (
    RULES,
    STRICT_POLICY,
    Policy,
    compute_ablations,
    apply_policy,
    bit_of,
    evaluate_rules,
)
from tests.comparing import executed_plan
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_column,
    make_documents_df,
    make_document,
    make_df,
    prose,
    collect_records,
    stored,
    split_words,
)


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def generate_distinct_words(stop, start=0):
    return [
        f"word{i}".translate(str.maketrans("0123456789", "abcdefghij"))
        for i in range(start, stop)
    ]


def get_failed_rules(spark, texts):
    bitmasks = collect_column(
        evaluate_rules(make_documents_df(spark, texts)), "failure_bits"
    )
    return [
        {rule for rule in RULES if bitmask & bit_of(rule)} - {"short"}
        for bitmask in bitmasks
    ]


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "ab\n", "\n"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts = [
        *ODD_TEXTS,
        *repetitive_texts,
        prose(rng, 200_000),
        "same " * 100_000,
        "x" * 1_000_000,
    ]
    for text, row in zip(
        texts,
        collect_records(evaluate_rules(make_documents_df(spark, texts))),
        strict=True,
    ):
        assert expected_metrics(text).items() <= row.items()


def test_plan_computes_metrics_and_verdicts_for_every_document(spark, corpus_dir):
    quality_by_id = {
        label["doc_id"]: label["quality"] == 1 for label in stored(corpus_dir, "labels")
    }
    for doc, row in zip(
        stored(corpus_dir),
        collect_records(plans.rule_verdicts(spark, corpus_dir)),
        strict=True,
    ):
        assert expected_metrics(doc["text"]).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        assert row["kept"] == (
            not row["base_failed"] and quality_by_id.get(doc["doc_id"], row["kept"])
        )


def test_rules_fail_only_beyond_their_thresholds(spark):
    passage = generate_distinct_words(5)
    line = " ".join(generate_distinct_words(40))
    cases = {
        " ".join(generate_distinct_words(9)): {"too_few_words"},
        " ".join(generate_distinct_words(10)): set(),
        " ".join(passage + generate_distinct_words(45, 5) + passage): set(),
        " ".join(passage + generate_distinct_words(44, 5) + passage): {
            "repeated_passages"
        },
        line + "#" * 10: set(),
        line + "#" * 11: {"many_symbols"},
        line + "\nagain" * 3: set(),
        line + "\nagain" * 4: {"duplicate_lines"},
        line + "x" * 1000: {"odd_word_length"},
        line + "7" * 300: {"few_letters"},
        line.upper(): {"mostly_capitals"},
        "- " + line: {"bullet_list"},
        line + "…": {"trailing_off"},
    }
    assert get_failed_rules(spark, list(cases)) == list(cases.values())


def test_policies_and_ablations_require_only_rule_results(spark):
    few_words_bit, symbols_bit, short_bit = map(
        bit_of, ("too_few_words", "many_symbols", "short")
    )
    rows = [
        (0, 100),
        (short_bit, 20),
        (few_words_bit | short_bit, 5),
        (symbols_bit, 70),
        (symbols_bit, 80),
        (few_words_bit | short_bit | symbols_bit, 3),
    ]
    rule_results_df = spark.createDataFrame(rows, "failure_bits long, n_words long")
    assert [row.kept for row in apply_policy(rule_results_df).collect()] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert (
        apply_policy(apply_policy(rule_results_df), STRICT_POLICY)
        .filter("kept AND policy_version = 3")
        .count()
        == 1
    )

    ablations = {
        rule: stats
        for rule, *stats in compute_ablations(
            rule_results_df, Policy(9, ("too_few_words", "many_symbols"))
        ).collect()
    }
    assert ablations["too_few_words"] == [True, 2, 1, 5, few_words_bit | short_bit]
    assert ablations["many_symbols"] == [True, 3, 2, 150, symbols_bit]
    assert ablations["short"] == [False, 3, 1, 20, short_bit]
    assert ablations["overlong"] == [False, 0, 0, 0, None]


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = make_df(
        spark,
        [make_document(1, "a b"), make_document(1, "a b"), make_document(None, None)],
    )
    rule_results_df = evaluate_rules(
        docs_df.withColumns({"n_words": lit("clash"), "failure_bits": lit(0)})
    )
    assert [
        (row["doc_id"], row["n_words"]) for row in collect_records(rule_results_df)
    ] == [(1, 2), (1, 2), (None, 0)]
    assert compute_ablations(evaluate_rules(make_documents_df(spark, []))).count() == 0


def test_rule_evaluation_is_single_pass_without_python_udf(spark, corpus_dir):
    plan = executed_plan(
        evaluate_rules(plans.read_corpus_table(spark, corpus_dir)).filter(
            "failure_bits = 0"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("Generate") == 1
