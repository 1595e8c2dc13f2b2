"""SimHash fingerprints of word windows, and an index for exact Hamming radius search."""

from __future__ import annotations

import numpy as np

from wardflow.llm.words import WordSpans, ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
# Words of up to this many bytes are mostly stop words common to all texts, so they get half weight.
_SHORT_WORD_BYTES = 3


class WindowHasher:
    """Computes the SimHash (Charikar, 2002) of any word window from prefix sums of bit votes."""

    def __init__(self, words: WordSpans, max_window_size: int) -> None:
        self.words = words.hashes()
        weights = np.where(words.lengths > _SHORT_WORD_BYTES, 2, 1)
        self._weight_before = np.concatenate([[0], np.cumsum(weights)])
        self._counter = np.min_scalar_type(2 * max_window_size)
        votes = np.zeros((len(weights) + 1, 64), self._counter)
        votes[1:] = np.unpackbits(self.words.values.view(np.uint8)).reshape(-1, 64)
        # Sum several counters at once as one packed uint64. Carries between counters cancel when
        # two prefix sums are subtracted, because no counter overflows within a window.
        packed = votes.view(np.uint64)
        packed[1:] *= weights.view(np.uint64)[:, None]
        self._votes_before = np.cumsum(packed, axis=0, out=packed)

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        votes = self._votes_before.take(ends, axis=0) - self._votes_before.take(
            starts, axis=0
        )
        half_weight = (self._weight_before[ends] - self._weight_before[starts]) >> 1
        majority = (
            votes.view(self._counter) > half_weight.astype(self._counter)[:, None]
        )
        return np.packbits(majority.ravel()).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over the four 16-bit blocks of a fingerprint.

    A budget of ``radius + 1`` bit errors is split across the blocks. By the pigeonhole principle,
    a fingerprint within the radius stays below the budget in at least one block. Each block is
    indexed under every value at a distance below its budget, so there are no false negatives and
    a query takes one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block in range(_BLOCKS):
            error_budget = (radius + _BLOCKS - block) // _BLOCKS
            flip_masks = values[np.bitwise_count(values) < error_budget]
            keys = (_extract_block(fingerprints, block)[:, None] ^ flip_masks).ravel()
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            entries = (
                np.argsort(keys, kind="stable") // max(len(flip_masks), 1)
            ).astype(np.int32)
            self._tables.append(
                (np.cumsum(sizes, dtype=np.int32) - sizes, sizes, entries)
            )

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius.

        Results are not deduplicated, so a pair may appear once per block.
        """
        query_indices, match_indices = [], []
        for block, (starts, sizes, entries) in enumerate(self._tables):
            keys = _extract_block(queries, block).astype(np.intp)
            counts = sizes[keys]
            candidates = entries[ranges(starts[keys], counts)]
            differences = self._fingerprints.take(candidates) ^ np.repeat(
                queries, counts
            )
            matches = np.flatnonzero(np.bitwise_count(differences) <= self._radius)
            query_indices.append(
                np.searchsorted(np.cumsum(counts), matches, side="right")
            )
            match_indices.append(candidates[matches])
        return np.concatenate(query_indices), np.concatenate(match_indices)


def _extract_block(fingerprints: np.ndarray, block: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block::_BLOCKS]
