"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. The four filter stages preserve the input schema and values.
Null text is treated as empty, text length is unlimited, and empty input produces empty output.
"""

from __future__ import annotations

from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    queries,
)
from wardflow.llm.corpus import read_table, workspace
from wardflow.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Classification depends only on the text, so duplicate rows are all kept or all dropped.
    """
    return quality.filter_by_quality(docs, queries.quality_classifier(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, breaking ties by lowest ID.

    At most one row is kept per ID. Rows with a null ID pass through.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, linked by 75% five-word shingle overlap.

    At most one row is kept per ID. Rows with a null ID or no words pass through.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item, regardless of its ID."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a packed sequence."""
    tokenizer = queries.default_tokenizer_file()
    return packing.pack_documents(
        docs, tokenizer, queries.SEQUENCE_TOKENS, queries.END_OF_DOCUMENT
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    outer_context = copy_context()
    for _, stage in PIPELINE_STAGES:
        with workspace(spark):
            docs = outer_context.run(materialize, stage(spark, docs, sf_dir))
    return docs
