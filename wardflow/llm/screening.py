"""Prefilter texts for decontamination when the benchmark is too large for a single index.

A match contains a known minimum number of an item's shingles within a span of known length. The
shingles of all items are added to one Bloom filter, and a text remains a candidate only if it has
that many hits within such a span. Bloom filters have no false negatives, so no match is missed.
"""

from __future__ import annotations

from math import log

import numpy as np

from wardflow.llm.words import RaggedArray, mix64, ngrams

# The filter is sent to every worker. Hitting this cap only increases the false positive rate.
MAX_FILTER_BYTES = 64 << 20

_MAX_PROBES = 8
_TEXT_BYTES_PER_SHINGLE = 5


class ShingleFilter:
    """A shingle Bloom filter for about ``text_bytes`` of items, with hit density thresholds."""

    def __init__(self, text_bytes: int, max_bytes: int = MAX_FILTER_BYTES) -> None:
        self._bits = np.zeros(min(text_bytes, max_bytes), np.uint8)
        bits_per_shingle = 8 * len(self._bits) * _TEXT_BYTES_PER_SHINGLE / text_bytes
        self._probes = min(max(round(log(2) * bits_per_shingle), 1), _MAX_PROBES)
        # Shingle width -> hit count -> longest span in which that many hits can be a match.
        self._spans: dict[int, dict[int, int]] = {}

    def add(self, shingles: np.ndarray) -> None:
        for _ in range(self._probes):
            shingles = mix64(shingles)
            np.bitwise_or.at(self._bits, *self._address(shingles))

    def expect(
        self, widths: np.ndarray, min_hits: np.ndarray, spans: np.ndarray
    ) -> None:
        """Register each item's shingle width and minimum hits in a span of consecutive shingles."""
        # Round down to three significant bits, leaving four checks per doubling of the length.
        excess_bits = np.maximum(np.frexp(min_hits)[1] - 3, 0)
        thresholds = np.column_stack(
            [widths, min_hits >> excess_bits << excess_bits, spans]
        )
        for width, count, span in np.unique(thresholds, axis=0).tolist():
            max_spans = self._spans.setdefault(width, {})
            max_spans[count] = max(max_spans.get(count, 0), span)

    def suspects(self, words: RaggedArray) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a benchmark item."""
        is_candidate = np.zeros(len(words), bool)
        for width, max_spans in self._spans.items():
            shingles = ngrams(words, width)
            hits = self._hits(shingles.values)
            text_ids = np.searchsorted(shingles.bounds, hits, side="right") - 1
            for count, span in max_spans.items():
                first = np.arange(len(hits) - count + 1)
                last = first + count - 1
                is_dense = (hits[last] - hits[first] < span) & (
                    text_ids[last] == text_ids[first]
                )
                is_candidate[text_ids[first[is_dense]]] = True
        return is_candidate

    def _hits(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of shingles that may be in the filter. Most fail the first probe."""
        indices = np.arange(len(shingles))
        for _ in range(self._probes):
            shingles = mix64(shingles)
            byte_offsets, masks = self._address(shingles)
            present = np.flatnonzero(self._bits[byte_offsets] & masks)
            indices = indices[present]
            shingles = shingles[present]
        return indices

    def _address(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        byte_offsets = (hashes >> np.uint64(3)) % np.uint64(len(self._bits))
        return byte_offsets.view(np.int64), np.uint8(1) << (
            hashes.astype(np.uint8) & np.uint8(7)
        )
