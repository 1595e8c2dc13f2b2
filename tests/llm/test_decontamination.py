from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    replace_random_words,
    collect_sorted_ids,
    prose,
    fetch_sql_rows,
)
from tests.support import assert_same_rows, create_df
from wardflow.llm import decontamination, queries
from wardflow.llm.screening import ShingleFilter
from wardflow.llm.simhash import HammingIndex, WindowHasher
from wardflow.llm.words import WordSpans, ngrams


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def test_job_flags_documents_containing_benchmark_items(spark, sample_dir):
    def load_normalized_texts(table):
        rows = fetch_sql_rows(sample_dir, f"FROM {table}")
        return {
            row[0]: " {} ".format(" ".join(re.findall(r"\w+", row[1].lower())))
            for row in rows
        }

    items = load_normalized_texts("benchmark").values()
    expected = [
        (n, any(item in text for item in items))
        for n, text in load_normalized_texts("documents").items()
    ]
    assert any(flag for _, flag in expected)
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(2**64, size=200, dtype=np.uint64)
    flip_masks = np.packbits(rng.random((5000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    query_hashes = rng.choice(indexed_hashes, 5000) ^ flip_masks
    expected = np.nonzero(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert set(
        zip(*HammingIndex(indexed_hashes, radius).within_radius(query_hashes))
    ) == set(zip(*expected))


@pytest.mark.parametrize("window", [1, 13, 127, 400])
def test_window_fingerprints_match_weighted_majority_of_word_bits(window):
    words = WordSpans.folded(pa.array([prose(1, 1500) + " longword" * 500]))
    hasher = WindowHasher(words, window)
    starts = np.arange(0, 2000 - window, 37)
    bits = np.unpackbits(hasher.words.values.view(np.uint8)).reshape(-1, 64).astype(int)
    votes = (2 * bits - 1) * np.where(words.lengths > 3, 2, 1)[:, None]
    expected = np.packbits(
        [votes[start : start + window].sum(axis=0) > 0 for start in starts]
    )
    assert list(hasher.fingerprints(starts, starts + window)) == list(
        expected.view(np.uint64)
    )


def test_detects_leaks_regardless_of_length_offset_and_block_size(spark):
    items = [
        (size, f"item{size} {prose(size, size - 1)}")
        for size in [*range(1, 70), 150, 400]
    ]
    rows, expected = [], []
    for size, text in items:
        for offset in (0, 1, 2, 5, 11):
            reformatted = text.upper().replace(" ", ",\n")
            doc_text = (
                f"{prose(1000, offset)} “{reformatted}” {prose(1001, offset % 2)}"
            )
            rows.append((len(rows), doc_text))
            expected.append((len(expected), size, 1.0))
    docs = documents(spark, rows)
    benchmark_df = create_benchmark_df(spark, items)
    leaks_df = decontamination.find_leaks(docs, benchmark_df)
    assert_same_rows(leaks_df.select("doc_id", "item_id", "similarity"), expected)
    assert_same_rows(
        decontamination.find_leaks(docs, benchmark_df, block_bytes=8000), leaks_df
    )


def test_flags_near_duplicates_but_not_superficial_overlap(spark):
    prefix = prose(999, 40)
    items = [(n, prose(n, 45 + n % 40)) for n in range(200)]
    items += [(n, f"{prefix} {prose(n, 10)}") for n in range(200, 260)]
    rows = [
        (n, f"{prose(n + 300, n)} {replace_random_words(text, n, 2)} end")
        for n, text in items[:200]
    ]
    rows += [(n + 200, " ".join(sorted(text.split()))) for n, text in items[:20]]
    rows += [(n + 220, " ".join(text.split()[:22])) for n, text in items[:20]]
    rows += [(240, f"{prefix} {prose(998, 10)}")]
    flags_df = decontamination.flag_contaminated(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    contaminated_ids = collect_sorted_ids(flags_df.where("contaminated"))
    assert len(contaminated_ids) >= 196 and max(contaminated_ids) < 200


def brute_force_leaks(docs, items):
    """Yield the index of each document that leaks its corresponding benchmark item.

    A leak is a span, 25% longer than the item, containing at least 75% of its shingle weight.
    """

    def get_shingles(words):
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    item_counts = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )
    for doc_index, (words, item) in enumerate(zip(docs, items, strict=True)):
        weights = {
            s: math.ceil(1000 * math.log1p(len(items) / item_counts[s]))
            for s in get_shingles(item)
        }
        shingles, span = get_shingles(words), len(item) + 2 * (len(item) // 8) - 4
        overlaps = (
            set(shingles[start : start + span]) & weights.keys()
            for start in range(len(shingles))
        )
        if max(sum(map(weights.get, overlap)) for overlap in overlaps) >= 0.75 * sum(
            weights.values()
        ):
            yield doc_index


def perturb_words(edit_type: str, words: list[str]) -> list[str]:
    """Apply an edit of the given type, sized to preserve just over 75% of the shingles."""
    edit_budget = (len(words) - 5) // 4
    middle = len(words) // 2
    run_length = max(edit_budget - 4, 0)
    prefix = words[: middle - run_length // 2]
    suffix = words[middle - run_length // 2 + run_length :]
    edit_positions = {
        len(words) * (n + 1) // (edit_budget // 5 + 1) for n in range(edit_budget // 5)
    }
    return {
        "middle replaced": prefix + ["other"] * run_length + suffix,
        "middle deleted": prefix + suffix,
        "middle inserted": words[:middle]
        + ["other"] * (len(words) // 5)
        + words[middle:],
        "start cut": words[edit_budget:],
        "end cut": words[:-edit_budget],
        "scattered": [
            "other" if i in edit_positions else word for i, word in enumerate(words)
        ],
    }[edit_type]


def test_leaks_match_brute_force_for_all_edit_types(spark):
    edit_types = ["start cut", "end cut", "scattered"]
    edit_types += [
        f"middle {operation}" for operation in ("replaced", "deleted", "inserted")
    ]
    cases = [
        (edit_type, size)
        for edit_type in edit_types
        for size in [*range(15, 60), *range(60, 201, 5)]
    ]
    items = [prose(n, size).split() for n, (_, size) in enumerate(cases)]
    docs = [
        [
            *prose(5000 + n, n % 23).split(),
            *perturb_words(edit_type, item),
            *prose(6000 + n, n % 7).split(),
        ]
        for n, ((edit_type, _), item) in enumerate(zip(cases, items, strict=True))
    ]
    expected = list(brute_force_leaks(docs, items))
    assert (
        min(
            Counter(cases[n][0] for n in expected)[edit_type]
            for edit_type in edit_types
        )
        > 60
    )
    doc_rows, item_rows = ([*enumerate(map(" ".join, rows))] for rows in (docs, items))
    input_dfs = documents(spark, doc_rows), create_benchmark_df(spark, item_rows)
    leaks_df = decontamination.find_leaks(*input_dfs)
    assert collect_sorted_ids(leaks_df) == expected
    assert_same_rows(
        decontamination.find_leaks(*input_dfs, block_bytes=100_000), leaks_df
    )


def test_multi_megabyte_benchmark_is_searched_in_one_pass(spark, monkeypatch):
    search_calls = []
    original_search = decontamination._search

    def search_spy(*args):
        search_calls.append(1)
        return original_search(*args)

    monkeypatch.setattr(decontamination, "_search", search_spy)
    items = [(n, prose(n, 200)) for n in range(5000)]
    assert sum(len(text) for _, text in items) > 5_000_000
    docs = documents(spark, [(1, f"so {items[77][1]} it is"), (2, prose(9999, 200))])
    assert (
        collect_sorted_ids(
            decontamination.find_leaks(docs, create_benchmark_df(spark, items))
        )
        == search_calls
        == [1]
    )


def test_multiple_blocks_scan_corpus_once_and_search_only_candidates(
    spark, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    searched_ids = []
    original_search = decontamination._search

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def search_spy(candidates_df, index):
        searched_ids.append(collect_sorted_ids(candidates_df))
        return original_search(candidates_df, index)

    monkeypatch.setattr(decontamination, "_search", search_spy)
    items = [(n, prose(n, 20 + n)) for n in range(100)]
    contaminated_ids = list(range(0, 100, 9))
    rows = [
        (n, f"{prose(500 + n, 300)} {items[n][1] if n in contaminated_ids else ''}")
        for n in range(400)
    ]
    docs = documents(spark, rows).select("doc_id", "text")
    instrumented_df = docs.mapInArrow(count_rows, docs.schema)
    leaks_df = decontamination.find_leaks(
        instrumented_df, create_benchmark_df(spark, items), block_bytes=12_000
    )
    assert collect_sorted_ids(leaks_df) == contaminated_ids and rows_read.value == len(
        rows
    )
    assert len(searched_ids) > 2 and all(
        ids == contaminated_ids for ids in searched_ids
    )


def test_edge_case_leaks_are_independent_of_block_size(spark):
    prefix = prose(999, 60)
    repetitive_text = " ".join(["again and"] * 40)
    items = [(n, f"{prefix} {prose(n, 12)}") for n in range(8)]
    items += [
        (8, repetitive_text),
        (9, None),
        (10, "?!"),
        (11, "solitary"),
        (None, prose(50, 30)),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, prefix),
        (None, items[0][1]),
        (4, "so solitary"),
        (5, repetitive_text),
    ]
    rows += [
        (5, repetitive_text),
        (6, " ".join(items[1][1].split()[18:])),
        (7, prose(50, 30)),
    ]
    docs = documents(spark, rows)
    benchmark_df = create_benchmark_df(spark, items)
    leaks_df = decontamination.find_leaks(docs, benchmark_df)
    assert {4, 5, 6, 7, None} <= set(collect_sorted_ids(leaks_df))
    assert_same_rows(
        decontamination.find_leaks(docs, benchmark_df, block_bytes=2000), leaks_df
    )
    assert decontamination.find_leaks(
        documents(spark, []), benchmark_df, block_bytes=2000
    ).isEmpty()
    assert decontamination.find_leaks(
        docs, create_benchmark_df(spark, [(1, "?!")]), block_bytes=1
    ).isEmpty()


@pytest.mark.parametrize(
    ("max_bytes", "exact"), [(1 << 20, True), (64, False), (1, False)]
)
def test_shingle_filter_flags_every_text_with_a_dense_span(max_bytes, exact):
    rng = np.random.default_rng(1)
    texts = [
        " ".join(rng.choice(list("abcdefghijkl"), size % 40)) for size in range(600)
    ]
    word_hashes = WordSpans.folded(pa.array(texts)).hashes()
    bigrams = ngrams(word_hashes, 2)
    indexed_bigrams = np.unique(bigrams.values)[::3]
    shingle_filter = ShingleFilter(1 << 20, max_bytes)
    shingle_filter.add(indexed_bigrams)
    shingle_filter.expect(*np.array([[2, 2], [4, 7], [4, 10]]))

    def has_dense_span(hits):
        return any(
            hits[i : i + 4].sum() > 3 or hits[i : i + 10].sum() > 6 for i in range(40)
        )

    expected = np.array(
        [
            has_dense_span(np.isin(bigrams[i], indexed_bigrams))
            for i in range(len(texts))
        ]
    )
    candidate_mask = shingle_filter.suspects(word_hashes)
    assert 50 < expected.sum() < 400 and candidate_mask[expected].all()
    assert np.array_equal(candidate_mask, expected) == exact


def test_drop_contaminated_handles_edge_case_rows(spark, as_on_a_cluster):
    item = prose(1, 30)
    benchmark_df = create_benchmark_df(
        spark, [(1, item), (2, item), (3, None), (4, "?!"), (None, prose(2, 30))]
    )
    rows = [(1, None), (2, ""), (3, "clean"), (3, "clean"), (3, item)]
    rows += [(None, item), (None, "clean")]
    docs = documents(
        spark, [*rows, (4, prose(2, 30)), (5, f"{prose(3, 400_000)} {item}")]
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark_df)
    assert clean_df.dtypes == docs.dtypes and collect_sorted_ids(clean_df) == [
        1,
        2,
        3,
        3,
        None,
    ]


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, "some text")])
    benchmark_df = create_benchmark_df(spark, [(1, "some text")])
    flags_df = decontamination.flag_contaminated(docs, create_benchmark_df(spark, []))
    assert_same_rows(flags_df, [(1, False, 0, 0.0)])
    assert decontamination.flag_contaminated(
        documents(spark, []), benchmark_df
    ).isEmpty()
