from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wardflow.llm.tasks import iter_slices
from wardflow.llm.words import HashIndex, WordSpans, shingles

TEXTS = st.lists(st.none() | st.text("ab\x00é \t\n\xa0", max_size=40), max_size=8)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_shingle_hashes_match_iff_shingles_are_equal(texts):
    hashes = shingles(WordSpans.between_spaces(pa.array(["x", *texts])[1:]).hashes(), 3)
    ngrams = []
    for doc_index, text in enumerate(texts):
        words = (text or "").encode().split()
        doc_ngrams = [
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        assert len(hashes[doc_index]) == len(doc_ngrams)
        ngrams += doc_ngrams
    assert (
        len(set(ngrams))
        == len(set(hashes.values))
        == len(set(zip(ngrams, hashes.values)))
    )


def test_normalization_ignores_case_and_punctuation_in_any_script():
    texts = pa.array(["Élan, “VITAL”—漢字 x²", "élan vital 漢 字 x²"])
    hashes = WordSpans.folded(texts).hashes()
    assert list(hashes[0]) == list(hashes[1]) and len(hashes[0]) == 5


def test_hash_index_finds_keys_with_same_leading_bits():
    keys = np.array([0, 1, 2, 2**63, 2**64 - 2], np.uint64)
    lookup_keys = np.array([2, 3, 0, 2**64 - 1, 2**64 - 2], np.uint64)
    assert HashIndex(keys).find(lookup_keys).tolist() == [2, -1, 0, -1, 4]
    assert HashIndex(keys[:0]).find(lookup_keys).tolist() == [-1] * 5


def test_slices_respect_size_limit_unless_single_text_exceeds_it():
    texts = pa.array(["aaa", None, "bb", "c" * 20, "d"])
    assert list(iter_slices(texts, 5)) == [slice(0, 3), slice(3, 4), slice(4, 5)]
