from __future__ import annotations

from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.llm.corpora import prose, fetch_sql_rows, with_clashing_columns
from tests.support import assert_same_rows, create_df, rows_of
from wardflow.llm import filter_audit, queries
from wardflow.llm.survival import positional_popcounts
from wardflow.llm.words import RaggedArray


def get_failed_filters(doc_id, text, docs):
    text = text or ""
    words = text.encode().split()
    earlier_texts = [
        other or ""
        for key, other, _ in docs
        if None not in (key, doc_id) and key < doc_id
    ]
    failure_flags = (
        len(words) < 50,
        100 * len(set(words)) < 65 * len(words),
        100 * sum("A" <= char <= "Z" for char in text) > 5 * len(text),
        any(symbol in text for symbol in "#$%&*|"),
        text in earlier_texts,
    )
    return {
        filter_id
        for filter_id, failed in zip("ABCDE", failure_flags, strict=True)
        if failed
    }


def brute_force_filter_orders(docs, labels):
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    evaluated = [
        (source or "", doc_id, get_failed_filters(doc_id, text, docs))
        for doc_id, text, source in docs
    ]
    rows, removal_totals = [], Counter()
    for group, order in product({row[0] for row in evaluated}, permutations("ABCDE")):
        remaining = group_docs = [
            (doc_id, failures)
            for source, doc_id, failures in evaluated
            if source == group
        ]
        for step, filter_id in enumerate(order, 1):
            removed_ids = [
                doc_id for doc_id, failures in remaining if filter_id in failures
            ]
            remaining = [
                (doc_id, failures)
                for doc_id, failures in remaining
                if filter_id not in failures
            ]
            redundant_count = sum(
                filter_id in failures for _, failures in group_docs
            ) - len(removed_ids)
            unique_count = sum(failures == {filter_id} for _, failures in group_docs)
            removed_by_label = [
                sum(doc_id in ids for doc_id in removed_ids)
                for ids in (good_ids, toxic_ids)
            ]
            counts = (
                len(remaining),
                len(removed_ids),
                redundant_count,
                unique_count,
                *removed_by_label,
            )
            rows.append((group, "".join(order), step, *counts))
            removal_totals[group, filter_id] += len(removed_ids)
    return [(*row, removal_totals[row[0], row[1][row[2] - 1]]) for row in rows]


def write_corpus(spark, output_dir, docs, labels):
    tables = {
        "documents": create_df(spark, "doc_id long, text string, source string", docs),
        "labels": create_df(spark, "doc_id long, quality int, toxic int", labels),
    }
    for name, df in tables.items():
        extra_columns = dict.fromkeys(
            ("words", "digest", "part", "good", "is_copy"), lit("extra")
        )
        output_df = with_clashing_columns(df.withColumns(extra_columns)).repartition(3)
        output_df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_filter_interactions_matches_reference_sql(spark, sample_dir):
    result_df = queries.filter_interactions(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]
    assert_same_rows(
        result_df, fetch_sql_rows(sample_dir, queries.FILTER_INTERACTIONS_SQL)
    )


def test_edge_cases_and_boundary_values_match_brute_force(
    spark, as_on_a_cluster, tmp_path
):
    def make_text(num_words: int, num_distinct: int) -> str:
        return " ".join(f"w{i % num_distinct}" for i in range(num_words))

    texts = [None, "", " \t", make_text(49, 49), make_text(50, 50), prose(1, 30_000)]
    texts += [
        make_text(100, 65),
        make_text(100, 64),
        "A" + "😀" * 19,
        "A" + "😀" * 18,
        "É" * 9,
    ]
    texts += [
        "a\xa0b\x0bc " * 30,
        make_text(60, 60).upper(),
        make_text(60, 3).upper() + " |",
        "5%",
    ]
    sources = ["web", "web", "books", None, "", "web", "web"]
    docs = [(n, texts[n % len(texts)], sources[n % len(sources)]) for n in range(40)]
    docs += [docs[4], docs[20], (None, texts[4], "web"), (None, "alone", None)]
    labels = [(n, n % 2, [1, 0, None][n % 3]) for n in range(30)] + [
        (1, 1, 1),
        (None, 1, 1),
    ]
    result_df = queries.filter_interactions(
        spark, write_corpus(spark, tmp_path, docs, labels)
    )
    assert_same_rows(result_df, brute_force_filter_orders(docs, labels))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        rows_of(
            queries.filter_interactions(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )


def test_audits_custom_filters_and_rejects_more_than_five(spark):
    id_col = col("id")
    failures = {"even": id_col % 2 == 0, "low": when(id_col > 0, id_col < 4)}
    audit_df = filter_audit.audit_filter_orders(
        spark.range(10), lit("all"), failures, separator=">"
    )
    assert rows_of(audit_df.drop("part")) == [
        ("even>low", 1, 5, 5, 0, 4, 9, "even"),
        ("even>low", 2, 3, 2, 1, 2, 5, "low"),
        ("low>even", 1, 7, 3, 0, 2, 5, "low"),
        ("low>even", 2, 3, 4, 1, 4, 9, "even"),
    ]
    with pytest.raises(ValueError, match="1 to 5 filters"):
        filter_audit.audit_filter_orders(
            spark.range(1), id_col, dict.fromkeys("ABCDEF", id_col > 0)
        )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 2**32 - 1]) | st.integers(0, 2**32 - 1), max_size=99
        )
    )
)
def test_carry_save_popcounts_match_naive_counts(rows):
    values = np.array([word for row in rows for word in row], np.uint32)
    words = RaggedArray.of_sizes(values, np.array([len(row) for row in rows], np.int64))
    expected = [
        [sum(word >> bit & 1 for word in row) for bit in range(32)] for row in rows
    ]
    assert positional_popcounts(words).tolist() == expected
