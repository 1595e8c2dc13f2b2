from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, collect_sorted_ids
from wardflow.llm import id_filter
from wardflow.llm.corpus import semi_join_by_id, drop_documents


def test_might_contain_has_no_false_negatives_and_few_false_positives(spark):
    id_col = col("id")
    all_ids_df = spark.range(-50_000, 50_000)
    member_ids_df = all_ids_df.where(id_col % 10 == 0).select(id_col.cast("int"))
    candidates_df = all_ids_df.where(id_filter.might_contain(id_col, member_ids_df))
    counts = dict(candidates_df.groupBy(id_col % 10 == 0).count().collect())
    assert counts[True] == 10_000 and counts[False] < 0.04 * 90_000


@pytest.mark.parametrize("listed", [0, 60_000])
def test_joins_are_exact_with_empty_or_saturated_filter(spark, monkeypatch, listed):
    monkeypatch.setattr(id_filter, "_MAX_CHUNKS", 1)
    docs_df = documents(spark, [(n, "text") for n in [*range(100), None]])
    even_ids_df = spark.range(0, listed, 2).toDF("doc_id")
    expected = [*range(0, min(listed, 100), 2)]
    assert (
        collect_sorted_ids(
            semi_join_by_id(docs_df.select("doc_id", "text"), even_ids_df)
        )
        == expected
    )
    assert collect_sorted_ids(drop_documents(docs_df, even_ids_df)) == [
        *sorted(set(range(100)) - set(expected)),
        None,
    ]
