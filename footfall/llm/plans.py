"""Predefined jobs that run on a data directory containing these Parquet tables:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality``, ``toxic``, for a subset of the documents
- ``pages``: ``page_id``, ``url``, ``html``

Each job is a function of ``(spark, data_dir)`` that runs one operator over a whole table. Large outputs, such as token
ids, are reported as digests so that results can be compared across runs or tools.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from footfall.llm.bpe import BpeTokenizer, decode_ids, encode_texts
from footfall.llm.examples import in_fold, aggregate_labels_by_text
from footfall.llm.language_id import fit_language_model
from footfall.llm.near_duplicates import find_near_duplicate_groups
from footfall.llm.packing import pack_documents, explode_chunks
from footfall.llm.page_archive import archive_pages, read_archived_pages
from footfall.llm.quality_classifier import QualityModel, fit_quality_model
from footfall.llm.quality_rules import BASE_POLICY, apply_policy, evaluate_rules
from footfall.llm.secret_scan import DETECTORS, find_secrets, collect_spans_per_row
from footfall.llm.shingle_sets import Similarity
from footfall.llm.toxicity import ToxicityModel, fit_toxicity_model
from footfall.workspace import materialize, work_folder

# Vocabulary files in $TOKENIZER_DIR.
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

# The fold held out for classifier evaluation, as (fold index, number of folds).
LABEL_TEST_FOLD = 1, 3
LANGUAGE_TEST_FOLD = 2, 4


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def trained_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = _read_training_split(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    return fit_quality_model(_read_training_split(spark, data_dir, "documents"), labels)


def trained_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model. Non-toxic labels only inform the class prior; their documents count as unlabelled."""
    docs = _read_training_split(spark, data_dir, "documents")
    labels = _read_training_split(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("label")
    )
    prior = aggregate_labels_by_text(docs, labels).agg(avg("label")).first()[0] or 0.0
    return fit_toxicity_model(docs, labels.filter(col("label") == 1), prior)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on labelled documents and score every document."""
    return _build_score_report(
        trained_quality_model(spark, data_dir).score(read_corpus_table(spark, data_dir))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity classifier on positive and unlabelled examples and score every document."""
    return _build_score_report(
        trained_toxicity_model(spark, data_dir).score(
            read_corpus_table(spark, data_dir)
        )
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the results of all quality rules and apply the base and standard policies to every document."""
    rule_results = materialize(evaluate_rules(read_corpus_table(spark, data_dir)))
    return apply_policy(rule_results).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of both results."""
    tokenizer = BpeTokenizer.from_file(WORD_VOCABULARY)
    return decode_ids(
        encode_texts(read_corpus_table(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back the record metadata."""
    archive_dir = work_folder(spark, "archives")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir).drop("url", "payload")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document, treating sources as owners and documents as repositories."""
    docs = read_corpus_table(spark, data_dir)
    findings = collect_spans_per_row(
        docs, find_secrets(docs), "start", "rank", "kind", "end"
    )
    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if not detector.tentative
    ]
    spans = col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on documents with a language label and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(*LANGUAGE_TEST_FOLD)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), Similarity(width=4)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences and return the position of every chunk."""
    return packing_manifest(read_corpus_table(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the documents and return one row per chunk, with a checksum of its token ids."""
    sequences = pack_documents(
        docs, BpeTokenizer.from_file(BYTE_VOCABULARY), END_OF_DOCUMENT_ID
    )
    return explode_chunks(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _read_training_split(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return read_corpus_table(spark, data_dir, table_name).filter(
        ~in_fold(*LABEL_TEST_FOLD)
    )


def _build_score_report(scored: DataFrame) -> DataFrame:
    return scored.select(
        "doc_id", in_fold(*LABEL_TEST_FOLD).alias("held_out"), "score", "predicted"
    )
