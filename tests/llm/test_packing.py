from __future__ import annotations

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, prose, fetch_sql_rows
from tests.support import assert_same_rows, create_df
from wardflow.llm import packing, patterns, queries, tokenizing

# Text fragments that normalisation merges, splits, drops or changes in length.
EDGE_CASE_FRAGMENTS = [
    "a",
    "'s",
    "İ",
    "Σ",
    "e",
    "́",
    "😀",
    "漢",
    "7",
    "!",
    "<|endoftext|>",
    *" \n\xa0\x1c\0",
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_into_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)


def validate_sequence_lengths(packed_rows, capacity):
    """Assert that sequences have no gaps or overlaps and fit ``capacity``; return their lengths."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return sequence_lengths


def test_packing_plan_matches_tokenizer_ids_with_little_padding(spark, sample_dir):
    result_df = queries.packing_plan(spark, sample_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint>"
    )
    packed_rows = result_df.collect()
    rows = fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents")
    expected = tokenize_into_chunks(rows, queries.default_tokenizer_file(), 4096)
    assert_same_rows([row[:5] for row in packed_rows], expected)
    sequence_lengths = validate_sequence_lengths(packed_rows, 4096)
    assert len(sequence_lengths) <= sequence_lengths.total() // 4096 + 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, as_on_a_cluster, name
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "".join(EDGE_CASE_FRAGMENTS)),
    ]
    rows += [(5, prose(1, 30_000)), (6, "a " * 62 + "a")]
    rows += [(n, "hot length") for n in range(7, 300)]
    packed_df = packing.pack_documents(
        documents(spark, rows), get_tokenizer_path(name), 64, 1
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert {
        key: len(ids) // 4 for key, ids in sequences.items()
    } == validate_sequence_lengths(packed_rows, 64)
    extracted_chunks = [
        (
            *row[:4],
            zlib.crc32(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_rows
    ]
    assert_same_rows(
        extracted_chunks, tokenize_into_chunks(rows, get_tokenizer_path(name), 64)
    )


def test_word_caching_and_eviction_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    tokenizer_json = Path(queries.default_tokenizer_file()).read_text("utf-8")
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word

    @settings(deadline=None, database=None, derandomize=True, max_examples=400)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        actual = encoder.encode(pa.array(["skipped", *texts])[1:])
        for i, text in enumerate(texts):
            assert (
                actual[i].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    assert_matches_tokenizer()


@pytest.mark.parametrize("pieces", [0, 50, 10**4, 10**11])
@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_plan_has_one_slot_per_chunk_and_is_comparable_to_best_fit(pieces, spread):
    density = np.exp(-((np.log(np.arange(1, 513) / 150) / spread) ** 2)) / np.arange(
        1, 513
    )
    histogram = np.append(
        0, np.random.default_rng(1).multinomial(pieces, density / density.sum())
    )
    plan = patterns.plan_sequences(histogram)
    slot_counts = np.zeros(513, np.int64)
    for layout in plan:
        assert 0 < sum(length * count for length, count in layout.parts) <= 512
        for length, count in layout.parts:
            slot_counts[length] += count * layout.repeats
    assert list(slot_counts) == list(histogram)
    best_fit_count = sum(
        layout.repeats for layout in patterns.best_fit_decreasing(histogram)
    )
    assert sum(layout.repeats for layout in plan) <= 1.005 * best_fit_count + 1


def test_plan_sequences_finds_optimal_packing_that_best_fit_misses():
    histogram = np.zeros(101, np.int64)
    histogram[[40, 35, 25]] = 1000
    assert (
        sum(layout.repeats for layout in patterns.best_fit_decreasing(histogram)) > 1100
    )
    assert sum(layout.repeats for layout in patterns.plan_sequences(histogram)) == 1000


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    empty_df = documents(spark, [])
    assert packing.pack_documents(
        empty_df, queries.default_tokenizer_file(), 64, 1
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        packing.place_pieces(
            create_df(spark, "length long", [(65,), (None,), (3,)]), 64
        )
