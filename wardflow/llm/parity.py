"""Parity sketches of shingle sets, and pairwise comparison of a bounded number of sets.

A sketch is an array of blocks. Each shingle's hash selects a block and is XORed into it, so shared
shingles cancel out when two sketches are compared, and each shingle in the symmetric difference
changes at most one block. The block-level Hamming distance between two sketches is therefore a
lower bound on the size of the symmetric difference.

The join uses 64-bit blocks, so unrelated documents do not collide by chance. The final filter
before the exact comparison uses 1-bit blocks, whose Hamming distance is a population count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.words import RaggedArray, WordSpans, mix64, shingles

# Maximum set size in each size band.
_BAND_LIMITS = 64 << np.arange(32)
_MIN_BLOCKS = 64
_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityRule:
    """Texts match if the Jaccard similarity of their word shingle sets is at least ``percent``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words produces a single shingle containing all of them.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be 1 to 100"
            )

    def sets(self, texts: pa.Array) -> RaggedArray:
        word_hashes = WordSpans.between_spaces(pc.ascii_lower(texts)).hashes()
        return shingles(word_hashes, self.shingle_words).distinct()

    def max_difference(self, total_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two matching sets, given their total size."""
        return total_sizes * (100 - self.percent) // (100 + self.percent)


@dataclass(frozen=True)
class BandSketches:
    """Non-empty sketch blocks (``keys``) for a subset of ``rows`` in their size ``bands``.

    By the pigeonhole principle, a row shares at least ``needed`` keys with any matching set it is
    compared with in that band.
    """

    rows: np.ndarray
    bands: np.ndarray
    keys: RaggedArray
    needed: np.ndarray


def compute_band_sketches(
    sets: RaggedArray, rule: SimilarityRule
) -> Iterator[BandSketches]:
    """Sketch each set in its own size band and in every larger band that could contain a match."""
    sizes = sets.sizes
    max_match_sizes = sizes * 100 // rule.percent
    bands, last_bands = np.searchsorted(_BAND_LIMITS, [sizes, max_match_sizes])
    while len(rows := np.flatnonzero((sizes > 0) & (bands <= last_bands))):
        band_sets = sets.take(rows)
        limits = _BAND_LIMITS[bands[rows]]
        widths = np.maximum(2 * rule.max_difference(2 * limits), _MIN_BLOCKS).astype(
            np.uint64
        )
        # Sets are sorted and the high bits select the block, so a block's shingles are contiguous.
        is_block_start = band_sets.run_starts(
            (band_sets.values >> 32) * np.repeat(widths, band_sets.sizes) >> 32
        )
        starts = np.flatnonzero(is_block_start)
        blocks = np.bitwise_xor.reduceat(band_sets.values, starts)
        bounds = np.searchsorted(starts, band_sets.bounds)
        max_distances = rule.max_difference(
            sizes[rows] + np.minimum(max_match_sizes[rows], limits)
        )
        min_overlap = np.diff(bounds) - max_distances
        # Sparse sketches might agree only on empty blocks, so give them a sentinel key to join on.
        is_sparse = min_overlap <= 0
        blocks = np.insert(blocks, bounds[:-1][is_sparse], 0)
        counts = np.diff(bounds) + is_sparse
        keys = mix64(blocks + np.repeat(bands[rows], counts).astype(np.uint64))
        yield BandSketches(
            rows,
            bands[rows],
            RaggedArray.of_sizes(keys, counts),
            np.maximum(min_overlap, 1),
        )
        bands = bands + 1


def compute_bit_sketches(sets: RaggedArray) -> np.ndarray:
    """Return one row of 64-bit words per set, with one bit toggled for each shingle."""
    width = -(-_BITS_PER_SHINGLE * int(sets.sizes.max(initial=1)) // 64)
    word_indices = sets.owners * width + ((sets.values >> 6) % width).view(np.int64)
    sketches = np.zeros(len(sets) * width, np.uint64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (sets.values & 63))
    return sketches.reshape(-1, width)


class Tile:
    """Compares shingle sets pairwise, either within one cell or between two cells.

    The input table has ``doc_id``, ``shingles`` and an optional ``side``, which is 0 for a single
    cell and 1 or 2 for a pair of cells.
    """

    def __init__(self, members: pa.Table, rule: SimilarityRule) -> None:
        if "side" not in members.column_names:
            members = members.append_column("side", pa.repeat(0, len(members)))
        members = members.sort_by([("side", "ascending"), ("doc_id", "ascending")])
        self._rule = rule
        self._ids = members["doc_id"].to_numpy()
        self._sets = RaggedArray.from_binary(members["shingles"], np.uint64)
        self._sizes, self._sketches = self._sets.sizes, compute_bit_sketches(self._sets)
        self._sides = members["side"].to_numpy()

    def all_links(self) -> dict:
        """Return every matching pair with its intersection and union sizes."""
        edges = [np.zeros((0, 4), np.int64)]
        for row, candidates in self._opponents():
            matches, intersections = self._partners(row, candidates)
            doc_id = self._ids[row]
            match_ids = self._ids[matches]
            unions = self._sizes[row] + self._sizes[matches] - intersections
            pairs = np.minimum(doc_id, match_ids), np.maximum(doc_id, match_ids)
            edges.append(np.column_stack([*pairs, intersections, unions]))
        columns = ("a", "b", "intersection", "union")
        return dict(zip(columns, np.concatenate(edges).T, strict=True))

    def spanning_links(self) -> dict:
        """Return just enough edges to connect each component, skipping already connected pairs."""
        roots = np.arange(len(self._ids))
        for row, candidates in self._opponents():
            matches, _ = self._partners(
                row, candidates[roots[candidates] != roots[row]]
            )
            if len(matches):
                merge_mask = np.zeros(len(roots), bool)
                merge_mask[roots[matches]] = merge_mask[roots[row]] = True
                roots[merge_mask[roots]] = merge_mask.argmax()
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return {"a": self._ids[non_roots], "b": self._ids[roots[non_roots]]}

    def _opponents(self) -> Iterator[tuple[int, np.ndarray]]:
        indices = np.arange(len(self._ids))
        right_start = np.searchsorted(self._sides, 2)
        for row in range(min(right_start, len(indices) - 1)):
            yield row, indices[right_start if self._sides[row] else row + 1 :]

    def _partners(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        total_sizes = self._sizes[row] + self._sizes[candidates]
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[row]
        ).sum(axis=1)
        is_within_bound = distances <= self._rule.max_difference(total_sizes)
        candidates = candidates[is_within_bound]
        total_sizes = total_sizes[is_within_bound]
        if not len(candidates):
            return candidates, total_sizes
        query_set = self._sets[row]
        candidate_sets = self._sets.take(candidates)
        is_shared = (
            query_set[np.searchsorted(query_set[:-1], candidate_sets.values)]
            == candidate_sets.values
        )
        intersections = candidate_sets.sums(is_shared.astype(np.int64))
        is_match = 100 * intersections >= self._rule.percent * (
            total_sizes - intersections
        )
        return candidates[is_match], intersections[is_match]
