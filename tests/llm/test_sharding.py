from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import prose, fetch_sql_rows, with_clashing_columns
from tests.support import assert_same_rows, create_df, rows_of
from wardflow.llm import queries, sharding

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def create_corpus_df(spark, rows):
    return with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, rows))


def validate_shard_sizes(plan):
    """Assert that each shard's slots are contiguous and return the bytes per shard."""
    slots, sizes = defaultdict(list), Counter()
    for row in plan:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(indices) == list(range(len(indices))) for indices in slots.values()
    )
    return sizes


def test_shard_plan_balances_shards_and_colocates_duplicates(spark, sample_dir):
    result = queries.shard_plan(spark, sample_dir)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int>"
    )
    plan = result.collect()
    texts = fetch_sql_rows(sample_dir, "SELECT doc_id, encode(text) FROM documents")
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in plan], expected)
    sizes = validate_shard_sizes(plan)
    max_doc_size = max(row.size for row in plan)
    assert sorted(sizes) == list(range(24))
    assert all(
        abs(size - sizes.total() / 24) <= max_doc_size for size in sizes.values()
    )
    for checksum in {row.text_crc32 for row in plan}:
        duplicates = [row for row in plan if row.text_crc32 == checksum]
        assert len({row.shard for row in duplicates}) == 1


def reference_kd_tree(points, first_shard, num_shards, axis_width):
    """Map each ``(coordinates, size)`` to a shard by recursively splitting on the widest axis."""
    if num_shards == 1:
        return dict.fromkeys(points, first_shard)
    spans = [
        (max(axis) - min(axis)) / axis_width
        for axis in zip(*(coords for coords, _ in points))
    ]
    ordered = sorted(points, key=lambda point: point[0][spans.index(max(spans))])
    totals = list(accumulate((size for _, size in ordered), initial=0))
    target_size = totals[-1] * (num_shards // 2) // num_shards
    half = num_shards // 2
    split = min(
        range(len(totals)), key=lambda count: (abs(totals[count] - target_size), -count)
    )
    left = reference_kd_tree(ordered[:split], first_shard, half, axis_width)
    return left | reference_kd_tree(
        ordered[split:], first_shard + half, num_shards - half, axis_width
    )


def test_shard_assignment_matches_reference_kd_tree(spark):
    points = [((n, n * 37 % 211, n * 101 % 211), 20 + n * 13 % 90) for n in range(211)]
    rows = [
        (a, f"{a:0{size - 8}}", f"{a:03}", f"{b:03}", c) for (a, b, c), size in points
    ]
    expected = [
        (coords[0], shard)
        for (coords, _), shard in reference_kd_tree(points, 0, 11, 211).items()
    ]
    plan = sharding.assign_shards(create_corpus_df(spark, rows), 11)
    assert_same_rows(plan.select("doc_id", "shard"), expected)


def test_duplicate_groups_that_fit_a_shard_are_colocated_without_skew(spark):
    group_sizes = [60, 45, 80, 30, 2, 55]
    texts = [f"{n:092}" for n in range(528)]
    texts += [
        f"copy{group:088}"
        for group, count in enumerate(group_sizes)
        for _ in range(count)
    ]
    rows = [(n, text, "en", "web", 92) for n, text in enumerate(texts)]
    plan = sharding.assign_shards(create_corpus_df(spark, rows), 8).collect()
    assert list(validate_shard_sizes(plan).values()) == [10_000] * 8
    assert len({(row.text_crc32, row.shard) for row in plan}) == len(set(texts))


def test_shards_reach_target_size_and_cluster_by_lang_and_source(spark, tmp_path):
    rows = [(n, f"{n:092}", "abcd"[n % 4], "xy"[n // 4 % 2], 92) for n in range(400)]
    docs = create_corpus_df(spark, rows)
    plan = sharding.assign_shards(docs, target_bytes=5000)
    assert list(validate_shard_sizes(plan.collect()).values()) == [5000] * 8

    sharding.write_shards(docs, plan, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        written_df.select("shard", "document.lang", "document.source")
        .distinct()
        .count()
        == 8
    )
    assert_same_rows(written_df.select("document.*"), docs)


def test_sharding_handles_skewed_duplicates_and_edge_case_rows(spark, as_on_a_cluster):
    rows = [(n, "the same text", "en", "hot", 13) for n in range(600)]
    rows += [(n, prose(n, 3), None, "hot", None) for n in range(600, 900)]
    rows += [(900, None), (901, ""), (None, "no id"), (902, "twice"), (902, "twice")]
    docs = create_corpus_df(spark, rows)
    plan = sharding.assign_shards(docs, 5).collect()
    sizes = validate_shard_sizes(plan)
    assert len(plan) == len(rows) and len(sizes) == 5
    assert max(sizes.values()) <= 1.02 * sizes.total() / 5
    assert [row[1:3] for row in plan if row.doc_id in (900, 901)] == [(8, 0)] * 2
    assert rows_of(sharding.assign_shards(docs.repartition(7), 5)) == rows_of(plan)


def test_write_shards_preserves_duplicate_rows_and_null_ids(
    spark, as_on_a_cluster, tmp_path
):
    rows = [(n, prose(n, 30), "en") for n in range(200)] + [(None, "no id", "en")] * 60
    rows += [
        (None, None),
        (None, ""),
        (7, "same id"),
        (8, "twice", "de"),
        (8, "twice", "fr"),
    ]
    docs = create_corpus_df(spark, rows)
    plan = sharding.assign_shards(docs, 2)
    sharding.write_shards(docs, plan, str(tmp_path / "shards"))

    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.select("document.*"), docs)
    assignments_df = written_df.select("document.doc_id", "shard", "slot")
    assert_same_rows(assignments_df, plan.select("doc_id", "shard", "slot"))
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(len(slots)))


@pytest.mark.parametrize("rows", [[], [(1, prose(1, 500_000)), (2, "short")]])
def test_fewer_documents_than_shards(spark, rows):
    plan = sharding.assign_shards(create_corpus_df(spark, rows), 4).collect()
    assert len(plan) == len(rows) and set(validate_shard_sizes(plan)) <= {0, 1, 2, 3}
