"""Tests for the quality, toxicity and language classifiers on held-out documents."""

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from footfall.llm import plans
from footfall.llm.examples import sample_labelled_texts
from footfall.llm.language_id import LanguageModel, build_codewords, fit_language_model
from footfall.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_curve,
)
from footfall.llm.text_statistics import STATISTICS, compute_text_statistics
from footfall.llm.toxicity import fit_toxicity_model
from footfall.operators import skew
from tests.llm import corpora
from tests.llm.corpora import (
    ODD_TEXTS,
    collect_column,
    make_documents_df,
    make_document,
    make_df,
    inject_insults,
    junk,
    prose,
    collect_records,
    stored,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def compute_holdout_recalls(scores_df, data_dir, label_col, threshold):
    """Return the recall for labels 0 and 1 on the held-out documents."""
    rows = collect_records(scores_df)
    true_labels = {row["doc_id"]: row[label_col] for row in stored(data_dir, "labels")}
    assert [row["doc_id"] for row in rows] == [
        doc["doc_id"] for doc in stored(data_dir)
    ]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
        for row in rows
    )
    holdout_pairs = [
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in rows
        if row["held_out"]
    ]
    return [
        np.mean(
            [
                predicted == label
                for actual, predicted in holdout_pairs
                if actual == label
            ]
        )
        for label in (0, 1)
    ]


@pytest.fixture(scope="module")
def quality_texts():
    rng = random.Random(12)
    return [
        (prose if doc_id % 4 else junk)(rng, rng.randrange(20, 400))
        for doc_id in range(400)
    ]


@pytest.fixture(scope="module")
def quality_model(spark, quality_texts):
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (999, 0),
    ]
    return fit_quality_model(
        make_documents_df(spark, quality_texts), make_labels_df(spark, labels)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Fit a model on texts where 20% are toxic and only a third of those are labelled positive."""
    rng = random.Random(13)
    texts = [prose(rng, rng.randrange(20, 300)) for _ in range(1500)]
    texts[::5] = [inject_insults(rng, text) for text in texts[::5]]
    positives_df = make_labels_df(
        spark, [(doc_id, 1) for doc_id in [*range(0, 1500, 15), 0, None, 9999]]
    )
    return fit_toxicity_model(
        make_documents_df(spark, texts + ODD_TEXTS),
        positives_df,
        prior=0.2,
        shard_docs=600,
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(14)
    rows = [
        (prose(rng, rng.randrange(5, 200), lang), lang)
        for lang in [*corpora.SYLLABLES] * 40 + ["aa"] * 300
    ]
    rows += [(None, "xx"), ("123", "yy"), ("no language", None)]
    docs_df = make_df(
        spark, [make_document(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    return fit_language_model(docs_df, max_examples=60, shard_docs=100)


def test_quality_holdout_recall(spark, corpus_dir):
    assert (
        min(
            compute_holdout_recalls(
                plans.quality_scores(spark, corpus_dir), corpus_dir, "quality", 0.5
            )
        )
        > 0.97
    )


def test_toxicity_holdout_recall(spark, large_corpus_dir):
    clean_recall, toxic_recall = compute_holdout_recalls(
        plans.toxicity_scores(spark, large_corpus_dir), large_corpus_dir, "toxic", 0.7
    )
    assert clean_recall > 0.99 and toxic_recall > 0.9


def test_language_id_holdout_accuracy(spark, corpus_dir):
    rows = list(
        zip(
            stored(corpus_dir),
            collect_records(plans.document_languages(spark, corpus_dir)),
            strict=True,
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2)
        for doc, row in rows
    )
    assert (
        np.mean(
            [doc["lang"] == row["lang_pred"] for doc, row in rows if row["held_out"]]
        )
        > 0.99
    )


def test_text_statistics_match_hand_computed_values():
    null_stats, (row,), blank_stats = np.split(
        compute_text_statistics(pa.array([None, "Élan 42 42 go!\n$\n$", " "])), [1, 2]
    )
    assert not null_stats.any() and not blank_stats.any()
    assert dict(zip(STATISTICS, row, strict=True)) == pytest.approx(
        {
            "log_words": np.log(7),
            "log_word_length": np.log(1 + 13 / 6),
            "log_line_words": np.log(3),
            "capitals": 1 / 13,
            "digits": 4 / 13,
            "punctuation": 1 / 13,
            "symbols": 2 / 13,
            "short_words": 5 / 6,
            "words_without_letters": 4 / 6,
            "words_ending_in_marks": 3 / 6,
            "words_like_the_last": 2 / 6,
            "vocabulary_growth": np.log(5) / np.log(7),
            "repeated_trigrams": 0,
            "repeated_lines": 1 / 3,
        }
    )


def test_fourier_features_approximate_a_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(0, 1 / 2, (3, 20_000))
    )(points)[:, :-1]
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.03
    )


def test_distributed_normal_equations_match_local_ridge_fit(
    quality_model, quality_texts
):
    features = quality_model.features(compute_text_statistics(pa.array(quality_texts)))
    labels = np.arange(400) % 4 > 0
    weights = np.linalg.solve(
        features.T @ features + 0.03 * np.eye(features.shape[1]), features.T @ labels
    )
    assert quality_model.weights == pytest.approx(weights, abs=1e-6)


def test_isotonic_calibration_pools_decreasing_bins():
    scores, probabilities = fit_isotonic_curve(
        np.arange(5.0), np.array([2.0, 1, 0, 3, 2]), np.array([0.0, 1, 0, 1, 2])
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 1, 3, 4], [0, 0.5, 0.5, 1])


def test_quality_model_scores_full_text_at_any_length(spark, quality_model):
    rng = random.Random(15)
    texts = [
        prose(rng, 100),
        prose(rng, 200_000),
        junk(rng, 100),
        prose(rng, 100) + junk(rng, 50_000),
        None,
        " ",
    ]
    assert collect_column(
        quality_model.score(make_documents_df(spark, texts)), "predicted"
    ) == [1, 1, 0, 0, 0, 0]


def test_detects_unlabelled_toxic_texts_and_unseen_inflections(toxicity_model):
    rng = random.Random(16)
    clean_texts = [prose(rng, rng.randrange(5, 500)) for _ in range(300)] + [
        prose(rng, 200_000)
    ]
    assert np.mean(toxicity_model.probabilities(pa.array(clean_texts)) < 0.7) > 0.98
    assert (
        np.mean(
            toxicity_model.probabilities(
                pa.array([inject_insults(rng, text) for text in clean_texts])
            )
            >= 0.7
        )
        > 0.98
    )
    assert toxicity_model.probabilities(pa.array(ODD_TEXTS)).max() < 0.3


@pytest.mark.parametrize("n_languages", [2, 3, 4, 7, 8, 100])
def test_codeword_hamming_distance_exceeds_half_the_length(n_languages):
    codewords = build_codewords(n_languages)
    assert len(codewords) == n_languages and np.ptp(codewords, axis=0).all()
    assert all(
        np.mean(first != second) > 0.5 for first, second in combinations(codewords, 2)
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    corrupted_codewords = codewords[2] * np.where(np.eye(7), -1, 1)
    assert (
        LanguageModel(tuple("abcd"), None, np.ones((4, 7)))
        .decode(corrupted_codewords)
        .argmax(axis=1)
        .tolist()
        == [2] * 7
    )
    ambiguous_codeword = codewords[2].copy()
    accuracy = np.ones((4, 7))
    unreliable_bits = np.flatnonzero(codewords[2] != codewords[0])[:2]
    ambiguous_codeword[unreliable_bits], accuracy[2, unreliable_bits] = (
        codewords[0, unreliable_bits],
        0.5,
    )
    assert (
        LanguageModel(tuple("abcd"), None, accuracy)
        .decode(ambiguous_codeword[None])
        .argmax()
        == 2
    )


def test_language_id_handles_short_long_mixed_and_non_alphabetic_texts(
    spark, language_model
):
    rng = random.Random(17)
    known_lang_texts = [prose(rng, 4, lang) for lang in corpora.SYLLABLES] + [
        prose(rng, 300, "aa") + prose(rng, 200_000, "cc")
    ]
    rows = collect_records(
        language_model.identify(
            make_documents_df(spark, [*known_lang_texts, None, "", "12 + 3 ́", "中文"])
        )
    )
    assert language_model.languages == tuple(corpora.SYLLABLES)
    assert [row["lang_pred"] for row in rows[:-1]] == [
        *corpora.SYLLABLES,
        "cc",
        "und",
        "und",
        "und",
    ]
    assert rows[-1]["lang_pred"] in corpora.SYLLABLES
    assert [row["ambiguous"] for row in rows] == [False] * 5 + [True] * 4


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model", "language_model"])
def test_score_depends_only_on_document_text(spark, request, name):
    model = request.getfixturevalue(name)
    predict = model.identify if name == "language_model" else model.score
    texts = [*ODD_TEXTS, "ta ri grumbox", "mo ne"]
    rows = [make_document(None, text, "zz", "hot") for text in texts[::-1] * 2]
    conflicting_df = make_df(spark, rows).withColumns(
        {"score": lit("x"), "predicted": lit("x"), "lang_pred": lit(1)}
    )
    expected = dict(
        zip(
            texts,
            collect_column(predict(make_documents_df(spark, texts)), "score"),
            strict=True,
        )
    )
    actual = collect_records(predict(conflicting_df))
    assert len(actual) == len(rows)
    assert all(
        0 <= row["score"] == pytest.approx(expected[row["text"]], abs=1e-5)
        for row in actual
    )
    assert predict(make_documents_df(spark, [])).count() == 0


def test_models_handle_empty_or_single_class_training_data(spark):
    docs_df = make_df(
        spark,
        [
            make_document(0, "some words", "aa"),
            make_document(1, "other words here", "aa"),
        ],
    )
    empty_labels_df = make_labels_df(spark, [])
    positives_df = make_labels_df(spark, [(0, 1), (1, 1)])
    assert collect_column(
        fit_quality_model(docs_df, empty_labels_df).score(docs_df), "score"
    ) == [0.5, 0.5]
    assert collect_column(
        fit_quality_model(docs_df, positives_df).score(docs_df), "score"
    ) == [1, 1]
    assert collect_column(
        fit_toxicity_model(docs_df, empty_labels_df, prior=0.1).score(docs_df), "score"
    ) == [0, 0]
    assert collect_column(
        fit_language_model(make_documents_df(spark, [])).identify(docs_df), "lang_pred"
    ) == ["und", "und"]
    assert collect_column(
        fit_language_model(docs_df).identify(docs_df), "lang_pred"
    ) == ["aa", "aa"]


def test_training_sample_is_capped_at_max_examples(spark):
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(500)])
    assert (
        sample_labelled_texts(
            make_documents_df(spark, ["text"] * 500), labels_df, max_examples=40
        ).count()
        == 40
    )


def test_duplicates_do_not_dominate_language_training_sample(spark):
    rng = random.Random(31)
    examples = [
        (prose(rng, 60, lang), lang) for lang in ("aa", "bb", "cc") for _ in range(20)
    ]
    examples += [("Wwxx", "aa"), ("404", "bb"), (None, "cc")] * 5000
    docs_df = make_df(
        spark, [make_document(doc_id, *row) for doc_id, row in enumerate(examples)]
    )
    expected = ["aa", "bb", "cc"] * 10
    holdout_df = make_documents_df(spark, [prose(rng, 60, lang) for lang in expected])
    assert (
        collect_column(
            fit_language_model(docs_df, max_examples=20).identify(holdout_df),
            "lang_pred",
        )
        == expected
    )


@pytest.mark.parametrize("copied_is_toxic", [0, 1])
def test_heavily_duplicated_text_does_not_change_toxicity_predictions(
    spark, tmp_path, copied_is_toxic
):
    rng = random.Random(33)
    examples = [(prose(rng, 200), 0) for _ in range(900)] + [
        (inject_insults(rng, prose(rng, 200)), 1) for _ in range(150)
    ]
    examples += [examples[-copied_is_toxic]] * 525
    documents = [
        make_document(doc_id, text) for doc_id, (text, _) in enumerate(examples)
    ]
    labels = [(doc_id, 1, is_toxic) for doc_id, (_, is_toxic) in enumerate(examples)]
    scores_df = plans.toxicity_scores(
        spark, corpora.write_corpus(tmp_path, documents=documents, labels=labels)
    )
    assert collect_column(scores_df, "predicted") == [
        is_toxic for _, is_toxic in examples
    ]


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_many_toxic_duplicate_groups_do_not_change_model(
    spark, monkeypatch, broadcast_bytes
):
    # The texts and insults are synthetic test data.
    rng = random.Random(34)
    toxic_texts = [inject_insults(rng, prose(rng, 60)) for _ in range(60)]
    clean_texts = [prose(rng, 60) for _ in range(540)]
    texts = [*toxic_texts, *clean_texts, None]
    positives_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(40)])
    expected = fit_toxicity_model(
        make_documents_df(spark, texts), positives_df, prior=0.1, shard_docs=400
    )
    monkeypatch.setattr(skew, "HEAVY_KEYS", 10)
    monkeypatch.setattr(skew, "HEAVY_ROWS", 15)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    duplicated_df = make_documents_df(spark, texts + [*toxic_texts, None] * 18).union(
        make_documents_df(spark, toxic_texts)
    )
    model = fit_toxicity_model(duplicated_df, positives_df, prior=0.1, shard_docs=400)
    assert model.lexicon.keys.tolist() == expected.lexicon.keys.tolist()
    assert model.weights == pytest.approx(expected.weights)
    recall, false_positive_rate = (
        np.mean(model.probabilities(pa.array(subset)) >= 0.7)
        for subset in (toxic_texts, clean_texts)
    )
    assert recall > 0.9 and false_positive_rate == 0


@pytest.mark.parametrize(
    ("max_terms", "expected"), [(4_000, [1, 1, 0]), (1, [1, 0, 0])]
)
def test_lexicon_ranks_rare_insults_despite_many_frequent_terms(
    spark, max_terms, expected
):
    # The insults are synthetic, as is the passage of over 100,000 terms shared by all texts.
    rng = random.Random(35)
    passage = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxy", k=9)) for _ in range(20_000)
    )
    insults = ["zug zib"] * 3 + ["zug"] + [""] * 46
    docs_df = make_documents_df(
        spark, [f"{passage} {doc_id} {insult}" for doc_id, insult in enumerate(insults)]
    )
    positives_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(5)])
    model = fit_toxicity_model(docs_df, positives_df, prior=0.1, max_terms=max_terms)
    assert (
        model.lexicon.hits(pa.array(["zug", "zib", passage])).lengths().tolist()
        == expected
    )
