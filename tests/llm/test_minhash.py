from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_sorted_ids,
    prose,
    fetch_sql_rows,
)
from tests.llm.test_near_dedup import brute_force_links, shingle_set
from tests.support import assert_same_rows, rows_of
from wardflow.llm import circles, minhash, queries
from wardflow.llm.parity import SimilarityRule
from wardflow.llm.sketching import Banding, compute_similarity_sketches
from wardflow.llm.words import RaggedArray, mix64


def brute_force_groups(rows, rule=minhash.DEFAULT_SIMILARITY):
    shingles = {doc_id: shingle_set(text, rule.shingle_words) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    edges = brute_force_links(shingles, rule.percent)
    while any(component_ids[a] != component_ids[b] for a, b, *_ in edges):
        for a, b, *_ in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [
        (key, len(shingles[key]), component_ids[key], key == component_ids[key])
        for key in shingles
    ]


def to_ragged(*sets):
    values = mix64(np.concatenate([np.array(elements, np.uint64) for elements in sets]))
    return RaggedArray.of_sizes(values, np.array([len(elements) for elements in sets]))


def reference_sketch(elements, size):
    """Compute a sketch element by element, running all ``2 * size`` passes with no early exit."""
    bin_minima = {}
    pass_bits = (2 * size).bit_length()
    for pass_index, salt in enumerate(mix64(np.arange(2 * size, dtype=np.uint64))):
        for hashed in mix64(elements ^ salt).tolist():
            bin_index = (
                (hashed % 2**32) * size >> 32
                if pass_index < size
                else pass_index - size
            )
            value = pass_index << 64 - pass_bits | hashed >> pass_bits
            bin_minima[bin_index] = min(value, bin_minima.get(bin_index, value))
    return [bin_minima[bin_index] for bin_index in range(size)]


@pytest.fixture(scope="module")
def crowded_rows():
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
        "a b c",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    texts += [
        replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(200)
    ] + [base_text] * 40
    texts += [
        f"{shared_prefix} {prose(seed, 2 + seed % 20)}" for seed in range(200, 320)
    ]
    # Variants of a template that is not in the corpus. Some match only a lightly edited copy.
    variants = [
        replace_random_words(prose(5, 150), seed, 3 + seed % 3)
        for seed in range(400, 520)
    ]
    texts += variants + [
        replace_random_words(text, 900 + n, 1 + n % 5)
        for n, text in enumerate(variants[:60])
    ]
    # A chain of growing prefixes, with adjacent pairs at and just below the similarity threshold.
    texts += [
        " ".join(words[: size + 3]) for size in (64, 80, 100, 125, 157, 196, 245, 307)
    ]
    texts += [
        prose(4, 40_000),
        replace_random_words(prose(4, 40_000), 5, 900),
        "again " * 5000,
        "again " * 9,
    ]
    return list(enumerate(texts, start=-5))


def test_minhash_duplicates_matches_reference_sql(spark, sample_dir):
    result_df = queries.minhash_duplicates(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(
        result_df, fetch_sql_rows(sample_dir, queries.MINHASH_DUPLICATES_SQL)
    )


@pytest.mark.parametrize(
    "rule", [minhash.DEFAULT_SIMILARITY, SimilarityRule(shingle_words=2, percent=90)]
)
def test_matches_brute_force_when_candidate_groups_are_split(
    spark, as_on_a_cluster, monkeypatch, crowded_rows, rule
):
    monkeypatch.setattr(circles, "_CELL_DOCUMENTS", 4)
    result_df = minhash.minhash_groups(documents(spark, crowded_rows), rule)
    assert_same_rows(result_df, brute_force_groups(crowded_rows, rule))


def test_single_lsh_bucket_matches_brute_force(spark, monkeypatch, crowded_rows):
    monkeypatch.setattr(circles, "_CELL_DOCUMENTS", 16)

    class SingleBucketBanding(Banding):
        def keys(self, sets):
            return np.zeros((len(sets), 1), np.uint64)

    result_df = minhash.minhash_groups(
        documents(spark, crowded_rows), banding=SingleBucketBanding(1, 1)
    )
    assert_same_rows(result_df, brute_force_groups(crowded_rows))


def test_dissimilar_template_variants_skip_all_pairs_cell_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(circles, "_CELL_DOCUMENTS", 16)
    monkeypatch.delattr(circles, "_all_seats")
    words = prose(6, 200).split()

    def fill_template(seed: int) -> str:
        field_positions = range(5 + seed % 20, 195, 25)
        return " ".join(
            f"entry{seed}" if n in field_positions else word
            for n, word in enumerate(words)
        )

    result_df = minhash.minhash_groups(
        documents(spark, [(n, fill_template(n)) for n in range(600)])
    )
    assert result_df.where("kept").count() == 600


def test_drop_minhash_duplicates_handles_edge_case_rows(spark):
    text = prose(7, 80)
    rows = [
        (1, text),
        (1, text),
        (2, text.upper().lower()),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs_df = documents(spark, [*rows, (5, replace_random_words(text, 1, 1)), (6, "")])
    deduplicated_df = minhash.drop_minhash_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_ids(deduplicated_df) == [1, 3, 4, 6, None]
    assert rows_of(minhash.minhash_groups(docs_df.limit(0))) == []


@pytest.mark.parametrize("size", [1, 7, 64])
def test_sketches_match_reference_implementation(size):
    sets = to_ragged([1], [1, 2], range(5), range(40), range(2000))
    expected = [reference_sketch(sets[row], size) for row in range(len(sets))]
    assert compute_similarity_sketches(sets, size).tolist() == expected


@pytest.mark.parametrize("union", [5, 50, 5000])
def test_jaccard_estimate_is_unbiased_with_low_variance_across_set_sizes(union):
    starts = range(0, 300 * union, union)
    supersets = to_ragged(*(range(start, start + union) for start in starts))
    subsets = to_ragged(*(range(start, start + union * 4 // 5) for start in starts))
    estimates = (
        compute_similarity_sketches(supersets, 200)
        == compute_similarity_sketches(subsets, 200)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.006)
    assert estimates.std() < 1.1 * (0.8 * 0.2 / 200) ** 0.5
    banding = Banding.for_threshold(80)
    assert (banding.keys(supersets) == banding.keys(subsets)).any(axis=1).all()


@pytest.mark.parametrize("percent", [10, 50, 75, 80, 95, 100])
def test_default_banding_has_negligible_false_negative_rate(percent):
    assert Banding.for_threshold(percent).miss_chance(percent / 100) <= 2e-7
