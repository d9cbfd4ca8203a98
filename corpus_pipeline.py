"""Pipeline that turns raw documents into packed training sequences.

Each stage's output is materialized as Parquet in the shared directory and read back as the next stage's input, so
losing an executor never requires recomputing more than part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import stages
from footfall.llm.plans import read_corpus_table
from footfall.workspace import materialize

STAGES = [
    ("quality", stages.keep_good_quality),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_copy),
    ("secrets", stages.redact_credentials),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the segments of the packed sequences."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
