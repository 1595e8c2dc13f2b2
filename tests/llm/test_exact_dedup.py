from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpora import documents, collect_sorted_ids, prose, fetch_sql_rows
from tests.support import assert_same_rows
from wardflow.llm import exact_dedup, queries


def brute_force_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return [
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string>"
    )
    assert_same_rows(
        result_df, fetch_sql_rows(sample_dir, queries.EXACT_DUPLICATES_SQL)
    )


def test_handles_blank_large_and_heavily_duplicated_texts(spark, as_on_a_cluster):
    large_text = prose(1, 300_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "\xa0",
        "a b",
        "ab",
        " ab",
        "Ab",
        "😀 é",
        "😀é",
    ]
    texts += [
        large_text,
        large_text.replace(" ", "\n\n"),
        large_text[:-1] + "!",
        *["hot copy"] * 300,
    ]
    rows = list(enumerate(texts, start=-3))
    assert_same_rows(
        exact_dedup.exact_duplicates(documents(spark, rows)), brute_force_groups(rows)
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    text = prose(2, 60)
    content = text.replace(" ", "").encode()
    expected_hashes = [
        sum(byte * base**position for position, byte in enumerate(content)) % modulus
        for base, modulus in exact_dedup.POLYNOMIALS
    ]
    result_df = exact_dedup.fingerprints(
        documents(spark, [(1, text)]), chunk_bytes=chunk_bytes
    )
    assert tuple(result_df.first().fingerprint) == (len(content), *expected_hashes)


def test_fingerprint_collisions_are_resolved_by_text_comparison(spark):
    rng = Random(3)
    rows = [(doc_id, "abc" + "".join(rng.choices("xy", k=3))) for doc_id in range(40)]
    docs = documents(spark, rows)
    result_df = exact_dedup.exact_duplicates(docs, chunk_bytes=2, polynomials=((2, 3),))
    assert_same_rows(result_df, brute_force_groups(rows))


def test_deduplication_preserves_schema_and_handles_null_and_duplicate_ids(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, "a"), (3, "b"), (None, "a")]
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_ids(deduplicated_df) == [1, 3, None]


def test_handles_empty_table(spark):
    assert exact_dedup.exact_duplicates(documents(spark, [])).isEmpty()
