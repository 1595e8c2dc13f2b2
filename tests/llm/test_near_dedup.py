from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_sorted_ids,
    prose,
    fetch_sql_rows,
)
from tests.support import assert_same_rows, get_query_plan
from wardflow.llm import census, circles, near_dedup, queries
from wardflow.llm.parity import (
    SimilarityRule,
    Tile,
    compute_band_sketches,
    compute_bit_sketches,
)
from wardflow.llm.words import RaggedArray, mix64


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    num_shingles = max(len(words) - width + 1, bool(words))
    return frozenset(
        tuple(words[start : start + width]) for start in range(num_shingles)
    )


def brute_force_links(sets, percent=75):
    pairs = combinations(sorted(sets), 2)
    overlaps = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b])) for a, b in pairs
    )
    return [pair for pair in overlaps if pair[2] and 100 * pair[2] >= percent * pair[3]]


def brute_force_groups(rows):
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    edges = brute_force_links(shingles)
    while any(component_ids[a] != component_ids[b] for a, b, *_ in edges):
        for a, b, *_ in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ]


@pytest.fixture(scope="module")
def tricky_rows():
    base_text = prose(1, 120)
    shared_prefix = prose(2, 60)
    words = prose(3, 900).split()
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        "one two",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    texts += [
        replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(150)
    ] + [base_text] * 40
    texts += [
        f"{shared_prefix} {prose(seed, 4 + seed % 20)}" for seed in range(200, 260)
    ]
    # A chain of prefixes across size bands, with pairs at and just below the similarity threshold.
    texts += [
        " ".join(words[: size + 4])
        for size in (48, 64, 85, 113, 150, 200, 267, 356, 475)
    ]
    texts += [
        prose(4, 40_000),
        replace_random_words(prose(4, 40_000), 5, 900),
        "again " * 5000,
        "again " * 9,
    ]
    return list(enumerate(texts, start=-5))


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(near_dedup, "_CELL_DOCUMENTS", 16)
    monkeypatch.setattr(circles, "_CELL_DOCUMENTS", 16)
    monkeypatch.setattr(census, "_KEYS_PER_BUCKET", 500)
    monkeypatch.setattr(census, "_MAX_DIRECT_BUCKETS", 16)


def test_near_duplicate_groups_matches_reference_sql(spark, sample_dir):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id")
    ]
    assert_same_rows(
        result_df, fetch_sql_rows(sample_dir, queries.NEAR_DUPLICATE_GROUPS_SQL)
    )


def test_matches_brute_force_when_candidate_groups_are_split(
    spark, as_on_a_cluster, small_cells, tricky_rows
):
    result_df = near_dedup.near_duplicate_groups(documents(spark, tricky_rows))
    assert_same_rows(result_df.drop("class_id"), brute_force_groups(tricky_rows))


@pytest.mark.parametrize(
    "rule", [SimilarityRule(), SimilarityRule(shingle_words=2, percent=40)]
)
def test_similar_pairs_matches_brute_force(spark, small_cells, tricky_rows, rule):
    shingles_by_id = {
        doc_id: shingle_set(text, rule.shingle_words) for doc_id, text in tricky_rows
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingles_by_id.items())
        if shingles
    }
    expected = brute_force_links(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, rule.percent
    )
    expected += [
        (canonical_ids[shingles], doc_id, len(shingles), len(shingles))
        for doc_id, shingles in shingles_by_id.items()
        if canonical_ids.get(shingles, doc_id) != doc_id
    ]
    assert_same_rows(
        near_dedup.similar_pairs(documents(spark, tricky_rows), rule), expected
    )


def test_sketches_bound_symmetric_difference_and_similar_sets_share_enough_blocks():
    rng = np.random.default_rng(1)
    rule = SimilarityRule()
    for _ in range(3000):
        num_shared = int(rng.choice([3, 4, 6, 48, 64, 190]))
        num_left_only = int(rng.integers(num_shared // 3 + 1))
        # Zeroing the leading bits skews the hashes into a few blocks.
        hashes = rng.integers(2**64, size=num_shared + num_shared // 3, dtype=np.uint64)
        hashes >>= np.uint64(rng.choice([0, 5, 12]))
        pair = [
            np.sort(hashes[: num_shared + num_left_only]),
            np.sort(hashes[num_left_only:]),
        ]
        sets = RaggedArray.of_sizes(
            np.concatenate(pair), [len(elements) for elements in pair]
        )
        left_sketch, right_sketch = compute_bit_sketches(sets)
        assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= num_shared // 3
        last_band = {
            row: (set(band.keys[i]), band.needed[i])
            for band in compute_band_sketches(sets, rule)
            for i, row in enumerate(band.rows)
            if 64 << band.bands[i] < 2 * max(sets.sizes.max(), 33)
        }
        assert len(last_band[0][0] & last_band[1][0]) >= max(
            last_band[0][1], last_band[1][1]
        )


def test_salting_spreads_hot_key_without_creating_singletons():
    keys = mix64(np.array([1] * 1000 + [2] * 3 + [3] + [4] * 4, np.uint64))
    salted = keys.copy()
    census._salt_frequent_keys(salted, np.array([7], np.uint64))
    assert (salted == keys[0]).sum() == 2
    assert [key for key, count in Counter(salted).items() if count == 1] == [keys[1003]]


@pytest.mark.parametrize(("direct_buckets", "legs"), [(1000, 1), (4, 2)])
def test_counts_shared_keys_with_one_or_two_shuffle_stages(
    spark, monkeypatch, direct_buckets, legs
):
    monkeypatch.setattr(census, "_KEYS_PER_BUCKET", 200)
    monkeypatch.setattr(census, "_KEYS_PER_SHIPMENT", 400)
    monkeypatch.setattr(census, "_MAX_DIRECT_BUCKETS", direct_buckets)
    doc_keys = np.random.default_rng(2).integers(
        1, 40_000, size=(500, 40), dtype=np.uint64
    )
    doc_keys[::3, 0] = 0

    def extract_keys(batch):
        ids = batch["doc_id"].to_numpy()
        yield mix64(doc_keys[ids].ravel()), np.repeat(ids, doc_keys.shape[1])

    docs_df = documents(spark, [(n, "") for n in range(len(doc_keys))]).select(
        "doc_id", "text"
    )
    counts_df = census.count_shared_keys(
        docs_df.repartition(12), extract_keys, doc_keys.size
    )
    assert get_query_plan(counts_df).count("FlatMapGroupsInArrow") == legs
    key_counts = Counter(doc_keys.ravel())
    expected = [
        (n, sum(key_counts[key] > 1 for key in keys)) for n, keys in enumerate(doc_keys)
    ]
    assert_same_rows(counts_df, expected)


def test_drop_near_duplicates_preserves_schema_and_handles_null_and_duplicate_ids(
    spark,
):
    text = prose(1, 100)
    rows = [
        (1, text),
        (1, text),
        (2, replace_random_words(text, 1, 1)),
        (3, None),
        (4, ""),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_ids(deduplicated_df) == [1, 3, 4, None]


def test_tile_assignments_scale_linearly_with_dissimilar_template_variants(
    spark, monkeypatch
):
    monkeypatch.setattr(circles, "_CELL_DOCUMENTS", 16)

    def count_tile_assignments(num_docs: int) -> int:
        counter = spark.sparkContext.accumulator(0)

        class CountingTile(Tile):
            def __init__(self, members, rule):
                counter.add(len(members))
                Tile.__init__(self, members, rule)

        monkeypatch.setattr(near_dedup, "Tile", CountingTile)
        docs_df = documents(
            spark,
            [(n, replace_random_words(prose(1, 200), n, 7)) for n in range(num_docs)],
        )
        near_dedup.near_duplicate_groups(docs_df)
        return counter.value

    assert 0 < count_tile_assignments(2000) < 2.5 * count_tile_assignments(1000)


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.near_duplicate_groups(documents(spark, [])).isEmpty()
