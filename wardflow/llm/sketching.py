"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) with LSH banding.

A sketch has ``t`` coordinates. Each pass rehashes every element of a set to one coordinate and a
value. A coordinate keeps its minimum value, and values from earlier passes always compare lower.
A set is finished once all its coordinates are filled, which takes about ``t log t`` hashes or one
pass, whichever is more. After ``t`` passes, pass ``t + j`` assigns all elements to coordinate
``j``, so even a single-element set fills every coordinate.

Two sets match in a coordinate with probability equal to their Jaccard index, and the number of
matching coordinates obeys the same Chernoff bounds as ``t`` independent MinHashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log

import numpy as np

from wardflow.llm.words import RaggedArray, mix64

_EMPTY = ~np.uint64(0)


@dataclass(frozen=True)
class Banding:
    """LSH banding: sets are candidates if their sketches match in all ``rows`` of any band."""

    bands: int
    rows: int

    def __post_init__(self) -> None:
        if min(self.bands, self.rows) < 1:
            raise ValueError("a sketch needs at least one band of one row")

    @classmethod
    def for_threshold(cls, percent: int, false_negative_rate: float = 2e-7) -> Banding:
        """Choose enough bands to meet ``false_negative_rate`` for pairs exactly at the threshold.

        Uses as many rows per band as possible while about a third of the bands still match for
        such a pair.
        """
        similarity = min(percent, 95) / 100
        rows = max(1, round(log(1 / 3) / log(similarity)))
        return cls(ceil(log(false_negative_rate) / log(1 - similarity**rows)), rows)

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair shares no band, assuming independent coordinates."""
        return (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: RaggedArray) -> np.ndarray:
        """Return one 64-bit key per band for each set. Each band is hashed with its own seed."""
        sketches = compute_similarity_sketches(sets, self.bands * self.rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(mix64(keys) ^ sketches[:, row :: self.rows])
        return keys


def compute_similarity_sketches(sets: RaggedArray, size: int) -> np.ndarray:
    """Return a sketch of ``size`` coordinates per set. Only empty sets leave any unfilled."""
    sketches = np.full((len(sets), size), _EMPTY)
    coordinates = sketches.reshape(-1)
    salts = mix64(np.arange(2 * size, dtype=np.uint64))
    pass_bits = (2 * size).bit_length()
    pass_prefixes = np.arange(2 * size, dtype=np.uint64) << 64 - pass_bits

    pending = np.flatnonzero(sets.sizes)
    for pass_index in range(size):
        if not len(pending):
            return sketches
        elements = sets.take(pending)
        hashes = mix64(elements.values ^ salts[pass_index])
        bins = ((hashes & 0xFFFFFFFF) * np.uint64(size) >> 32).view(np.int64)
        flat_indices = np.repeat(pending * size, elements.sizes) + bins
        np.minimum.at(
            coordinates, flat_indices, pass_prefixes[pass_index] | hashes >> pass_bits
        )
        pending = pending[sketches[pending].max(axis=1) == _EMPTY]

    row_indices, bins = np.nonzero(sketches[pending] == _EMPTY)
    elements = sets.take(pending[row_indices])
    hashes = mix64(elements.values ^ np.repeat(salts[size + bins], elements.sizes))
    min_hashes = np.minimum.reduceat(hashes, elements.bounds[:-1])
    sketches[pending[row_indices], bins] = (
        pass_prefixes[size + bins] | min_hashes >> pass_bits
    )
    return sketches
