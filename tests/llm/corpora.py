"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import product
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ba ce di fo gu ka lé mi no pu ra sü".split()
_WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_FREQUENCIES = [1 / rank**0.7 for rank in range(1, len(_WORDS) + 1)]
# Column names the operators use internally, added to inputs to test for name collisions.
_CLASHING = (
    "count key row size score predicted label ticket shard slot keep_id kept group_size class_id "
    "component_id item_id text_hash piece start length ids offset sequence_id host content payload "
    "record_id license verdict column_0 column_1 metadata value"
).split()


def prose(seed: int, words: int) -> str:
    return " ".join(Random(seed).choices(_WORDS, _FREQUENCIES, k=words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with unique tokens."""
    words = text.split()
    for position in Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_clashing_columns(
        create_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def create_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit(name).alias(name) for name in _CLASHING]
    return df.select(lit("extra").alias("odd.name"), "*", *extra_columns)


def collect_sorted_ids(df: DataFrame) -> list[int | None]:
    doc_ids = [row.doc_id for row in df.select("doc_id").collect()]
    return sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "labels", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).fetchall()
