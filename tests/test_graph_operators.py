"""Validate the iterative and matching operators against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df, fetch_sql_rows
from wardflow.operators import graph
from wardflow.operators.claims import find_rejected_claimants
from wardflow.operators.itemsets import find_frequent_itemsets
from wardflow.operators.spelling import find_one_edit_pairs
from wardflow.plans import spread, treatments

MEMBERSHIP_SCHEMA = "member bigint, group bigint"


@pytest.fixture
def iterations(monkeypatch) -> list:
    """Record each intermediate DataFrame that a graph operator materializes."""
    materialized_dfs = []
    original_materialize = graph.materialize

    def materialize_spy(df):
        materialized_dfs.append(df)
        return original_materialize(df)

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    return materialized_dfs


def make_chain_memberships(length: int) -> list[tuple[int, int]]:
    """Build a chain of shuffled group IDs in which each member links two adjacent groups."""
    group_ids = random.Random(length).sample(range(length + 1), length + 1)
    return [
        (member, group_ids[member + offset])
        for member in range(length)
        for offset in (0, 1)
    ]


def test_connected_components_converge_quickly_on_long_chain(spark, iterations):
    rows = [
        *make_chain_memberships(2000),
        (5000, 7000),
        (5001, 7000),
        (5001, 7001),
        (5002, 7002),
    ]
    expected = [(member, 0, 2000, 2001) for member in range(2000)]
    expected += [(5000, 5000, 2, 2), (5001, 5000, 2, 2), (5002, 5002, 1, 1)]
    assert_same_rows(
        graph.cluster_members(create_df(spark, MEMBERSHIP_SCHEMA, rows)), expected
    )
    assert len(iterations) < 16


def test_nearest_sources_converges_quickly_on_long_chain(spark, iterations):
    side_branches = [
        (1000 + n, group) for n in range(0, 600, 7) for group in (n, 5000 + n)
    ]
    rows = make_chain_memberships(600) + side_branches
    sources = [0, 100]
    reachable_df = graph.nearest_sources(
        create_df(spark, MEMBERSHIP_SCHEMA, rows),
        create_df(spark, "member bigint", zip(sources)),
    )
    assert_same_rows(reachable_df, brute_force.find_nearest_sources(rows, sources))
    assert len(iterations) < 60


def test_nearest_sources_is_exact_with_cycles_and_branches(spark):
    rng = random.Random(3)
    shortcuts = [(200 + n, rng.randint(0, 120)) for n in range(4) for _ in range(2)]
    rows = sorted({*make_chain_memberships(120), *shortcuts, (300, 900)})
    sources = [0, 400]
    reachable_df = graph.nearest_sources(
        create_df(spark, MEMBERSHIP_SCHEMA, rows),
        create_df(spark, "member bigint", zip(sources)),
    )
    assert_same_rows(reachable_df, brute_force.find_nearest_sources(rows, sources))


def test_find_roots_converges_quickly_on_deep_tree(spark, iterations):
    edges = [(n, n - 1) for n in range(1, 1000)] + [(2001, 2000), (2002, 2000)]
    roots_df = graph.find_roots(create_df(spark, "node int, parent int", edges))
    expected = [(n, 0, n) for n in range(1, 1000)] + [(2001, 2000, 1), (2002, 2000, 1)]
    assert_same_rows(roots_df, expected)
    assert len(iterations) <= 11


@pytest.mark.parametrize(
    "edges",
    [[], [(0, 1, 1), (1, 2, 1), (2, 0, 3), (2, 1, 1)], [(0, 1, 2), (0, 2, 1)]],
    ids=["no edges", "no dead ends", "dead ends"],
)
def test_page_rank(spark, edges):
    scores_df = graph.page_rank(
        spark.range(3).toDF("node"),
        create_df(spark, "source bigint, target bigint, weight bigint", edges),
        iterations=6,
        damping=0.85,
    )
    assert_same_rows(scores_df, brute_force.page_rank(range(3), edges, 6).items())


@pytest.mark.parametrize("seed", [0, 1])
def test_claims_are_resolved_first_come_first_served(spark, seed):
    rng = random.Random(seed)
    keys_by_claimant = {
        n: set(rng.sample(range(60), rng.randint(1, 3))) for n in range(60)
    }
    keys_by_claimant |= {100 + n: {100 + n, 101 + n} for n in range(9)}
    claims_df = create_df(
        spark,
        "who int, key int",
        [(n, k) for n, keys in keys_by_claimant.items() for k in keys],
    )
    rejected_ids = keys_by_claimant.keys() - brute_force.first_come_first_served(
        keys_by_claimant, set()
    )
    assert_same_rows(
        find_rejected_claimants(claims_df, "who", ["key"]), zip(rejected_ids)
    )


def test_frequent_itemsets(spark):
    rng = random.Random(4)
    baskets = {
        n: sorted(rng.sample(range(7, 14), rng.randint(1, 6))) for n in range(80)
    }
    item_rows = [(n, item) for n, items in baskets.items() for item in items]
    rare_item_rows = [(0, item) for item in range(100, 3000)]
    itemsets_df = find_frequent_itemsets(
        create_df(spark, "holder bigint, item int", item_rows + rare_item_rows),
        spark.range(20).toDF("holder"),
        min_holders=6,
    )
    basket_subsets = [
        (n, s)
        for n, b in baskets.items()
        for k in range(2, 7)
        for s in combinations(b, k)
    ]
    support = Counter(s for _, s in basket_subsets)
    flagged_support = Counter(s for n, s in basket_subsets if n < 20)
    assert_same_rows(
        itemsets_df,
        [(list(s), n, flagged_support[s]) for s, n in support.items() if n >= 6],
    )


def test_one_edit_pairs_match_brute_force_edit_distance(spark):
    words = [
        "".join(chars)
        for length in (1, 2, 3, 4)
        for chars in product("a:😀", repeat=length)
    ]
    rows = [(n, 0, word) for n, word in enumerate(words)] + [(999, 1, "aa")]
    pairs_df = find_one_edit_pairs(
        create_df(spark, "id int, block int, word string", rows), ["block"], "id"
    )
    expected = [
        (left_id, right_id)
        for (left_id, left_word), (right_id, right_word) in combinations(
            enumerate(words), 2
        )
        if brute_force.edit_distance(left_word, right_word) == 1
    ]
    assert_same_rows(pairs_df, expected)


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir"])
def test_exposure_hops(spark, request, extract):
    extract_dir = request.getfixturevalue(extract)
    patient_addresses = fetch_sql_rows(
        extract_dir, "SELECT DISTINCT patient_id, address_id FROM patient_address"
    )
    inpatients = fetch_sql_rows(
        extract_dir, "SELECT patient_id FROM admission WHERE discharge_date IS NULL"
    )
    expected = brute_force.find_nearest_sources(
        [row for row in patient_addresses if None not in row],
        {row[0] for row in inpatients} - {None},
    )
    assert_same_rows(spread.exposure_hops(spark, extract_dir), expected)


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir"])
def test_physician_handover_rank(spark, request, extract):
    extract_dir = request.getfixturevalue(extract)
    physician_ids = [
        row[0]
        for row in fetch_sql_rows(extract_dir, "SELECT physician_id FROM physician")
    ]
    courses = fetch_sql_rows(
        extract_dir,
        """
        SELECT DISTINCT patient_id, start_date, treatment_result_id, physician_id
        FROM treatment_result JOIN physician USING (physician_id)
        WHERE patient_id IS NOT NULL AND start_date IS NOT NULL ORDER BY ALL
        """,
    )
    consecutive_courses = zip(courses, courses[1:], strict=False)
    handovers = [
        (a[3], b[3], 1) for a, b in consecutive_courses if a[0] == b[0] and a[3] != b[3]
    ]
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in handovers) for endpoint in (0, 1)
    )
    scores = brute_force.page_rank(physician_ids, handovers, 20)
    expected = [
        (node, in_degree[node], out_degree[node], scores[node])
        for node in physician_ids
    ]
    assert_same_rows(treatments.physician_handover_rank(spark, extract_dir), expected)
