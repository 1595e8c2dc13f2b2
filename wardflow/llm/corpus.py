"""Corpus schema conventions, and helpers for managing the operators' intermediate results.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. A null text counts as empty.
Reports ignore other columns, and filters pass them through unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from wardflow.llm.id_filter import might_contain
from wardflow.operators.joins import skew_join
from wardflow.session import configure_planner
from wardflow.sources.scratch import materialize, scratch_scope

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def coalesce_to_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(col("doc_id").cast("long"), coalesce_to_empty("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per id, for operators whose results refer to other documents by id.

    Rows with a null id are dropped. Rows with the same id count as one document, and the row with
    the greatest text is kept. Texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    if (
        docs_with_id.select("doc_id")
        .groupBy("doc_id")
        .count()
        .where(col("count") > 1)
        .isEmpty()
    ):
        return docs_with_id
    max_text_row = max_by(struct("*"), coalesce_to_empty("text"))
    return docs_with_id.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def semi_join_by_id(texts: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return the texts whose id is in ``ids_to_keep``, pruning most others before the shuffle."""
    ids = materialize(ids_to_keep.select("doc_id").distinct())
    return skew_join(
        texts.where(might_contain(col("doc_id"), ids)), ids, "doc_id", "left_semi"
    )


def anti_join_by_id(docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Return the rows whose id is not among the distinct ``ids_to_drop``. Most skip the shuffle."""
    temp_names = [f"column_{i}" for i in range(len(docs.columns))]
    renamed = docs.toDF(*temp_names)
    join_key = temp_names[docs.columns.index("doc_id")]
    excluded_ids = ids_to_drop.select(col("doc_id").alias(join_key))
    might_match = might_contain(col(join_key), excluded_ids)
    false_positives = skew_join(
        renamed.where(might_match), excluded_ids, join_key, "left_anti"
    ).select(temp_names)
    return renamed.where(~might_match).union(false_positives).toDF(*docs.columns)


def drop_documents(docs: DataFrame, ids_to_drop: DataFrame) -> DataFrame:
    """Deduplicate by id and remove the documents in ``ids_to_drop``, keeping all null-id rows."""
    return anti_join_by_id(deduplicate_by_id(docs), ids_to_drop).union(
        docs.where(col("doc_id").isNull())
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each step, and all scratch tables when the context exits."""
    configure_planner(spark)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with scratch_scope():
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a multi-step operator to run in a ``workspace`` and keep only its materialized result.

    Steps and result are written to shared storage, so a lost executor costs at most one step.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with workspace(df.sparkSession):
            return outer_context.run(materialize, operator(df, *args, **kwargs))

    return wrapper
