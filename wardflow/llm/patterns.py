"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

A pattern is a combination of up to three lengths that fill a sequence exactly. Pattern repeat
counts are fitted to the histogram (Krell et al., 2021) and rounded, and the remaining chunks are
packed with best-fit decreasing. Time and memory depend only on capacity, not on corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from dataclasses import dataclass

import numpy as np

_REFITS_PER_SWEEP = 30
# Stop when a sweep reduces the squared error by less than this fraction of its initial value.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class PackingLayout:
    """A layout shared by ``repeats`` sequences. ``parts`` holds (chunk length, count) pairs."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray) -> list[PackingLayout]:
    """Plan layouts with exactly ``histogram[n]`` slots of length n. Capacity is the last index."""
    layouts, residual = round_repeats(*fit_patterns(histogram), histogram)
    return layouts + best_fit_decreasing(residual)


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns as zero-padded rows of three lengths, and their fractional repeat counts.

    Each length's squared error is weighted by its tokens and normalized by its count, since long
    chunks are the hardest to place later. There are about capacity**2 / 12 patterns, so they are
    re-enumerated in each sweep and only the active ones are stored.
    """
    capacity = len(histogram) - 1
    weights = (np.arange(capacity + 1) / capacity) ** 2 / np.maximum(histogram, 1)
    repeats: Counter[tuple[int, int, int]] = Counter()
    residual = histogram.astype(float)
    initial_error = error = weights @ residual**2
    while True:
        _add_steepest_patterns(repeats, residual, weights, histogram)
        patterns = np.array(list(repeats), np.int64).reshape(-1, 3)
        counts = _refit(patterns, np.array(list(repeats.values())), weights, histogram)
        patterns = patterns[counts > 0]
        counts = counts[counts > 0]
        repeats = Counter(dict(zip(map(tuple, patterns.tolist()), counts, strict=True)))
        residual = histogram - _count_slots_by_length(patterns, counts, capacity)
        prev_error, error = error, weights @ residual**2
        if prev_error - error <= _TOLERANCE * initial_error:
            return patterns, counts


def _add_steepest_patterns(
    repeats: Counter, residual: np.ndarray, weights: np.ndarray, histogram: np.ndarray
) -> None:
    """For each longest length, take an exact line-search step along the steepest pattern."""
    capacity = len(histogram) - 1
    slopes = np.where(histogram > 0, weights * residual, -np.inf)
    slopes[0] = 0.0
    for longest in np.flatnonzero(histogram)[::-1].tolist():
        free_space = capacity - longest
        shortest = np.arange(max(0, free_space - longest), free_space // 2 + 1)
        if not len(shortest):
            break
        gains = slopes[longest] + slopes[free_space - shortest] + slopes[shortest]
        best = gains.argmax()
        if gains[best] > 0:
            pattern = (longest, free_space - int(shortest[best]), int(shortest[best]))
            step = gains[best] / sum(
                weights[length] * pattern.count(length) for length in pattern
            )
            repeats[pattern] += step
            for length in pattern:
                slopes[length] -= weights[length] * step


def _refit(
    patterns: np.ndarray, counts: np.ndarray, weights: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Refit the counts of the active patterns with accelerated projected gradient descent."""
    capacity = len(histogram) - 1
    slots_by_length = _count_slots_by_length(patterns, np.ones(len(patterns)), capacity)
    curvatures = (weights * slots_by_length)[patterns].sum(axis=1)
    lookahead = counts
    for iteration in range(_REFITS_PER_SWEEP):
        slopes = weights * (
            histogram - _count_slots_by_length(patterns, lookahead, capacity)
        )
        updated = np.maximum(lookahead + slopes[patterns].sum(axis=1) / curvatures, 0)
        lookahead = updated + iteration / (iteration + 3) * (updated - counts)
        counts = updated
    return counts


def _count_slots_by_length(
    patterns: np.ndarray, counts: np.ndarray, capacity: int
) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.repeat(counts, 3), capacity + 1)


def round_repeats(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingLayout], np.ndarray]:
    """Round counts by the largest remainder method, capped by the available chunks.

    Return the layouts and a histogram of the unassigned chunks.
    """
    available = histogram.tolist()
    floored = np.floor(counts).astype(np.int64)
    parts = [
        tuple(Counter(filter(None, pattern)).items()) for pattern in patterns.tolist()
    ]
    requests = [(idx, floored[idx]) for idx in np.argsort(-counts, kind="stable")]
    requests += [(idx, 1) for idx in np.argsort(floored - counts, kind="stable")]
    repeats: Counter[int] = Counter()
    for idx, requested in requests:
        allocated = int(
            min(requested, *(available[length] // n for length, n in parts[idx]))
        )
        repeats[idx] += allocated
        for length, n in parts[idx]:
            available[length] -= allocated * n
    return [
        PackingLayout(parts[idx], count) for idx, count in (+repeats).items()
    ], np.array(available)


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingLayout]:
    """Pack chunks with best-fit decreasing, updating sequences with the same layout in one step."""
    capacity = len(histogram) - 1
    bins: list[tuple[int, tuple, int]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            idx = bisect_left(bins, (length,))
            fits_existing = idx < len(bins)
            space, parts, repeats = (
                bins.pop(idx) if fits_existing else (capacity, (), remaining)
            )
            per_bin = min(space // length, remaining)
            num_filled = min(repeats, remaining // per_bin)
            insort(
                bins,
                (space - per_bin * length, (*parts, (length, per_bin)), num_filled),
            )
            if fits_existing and num_filled < repeats:
                insort(bins, (space, parts, repeats - num_filled))
            remaining -= num_filled * per_bin
    return [PackingLayout(parts, repeats) for _, parts, repeats in bins]
