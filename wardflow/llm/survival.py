"""Filter survival bitmasks, and positional popcounts using carry-save adders.

Five filters have 32 subsets. Subset ``s`` contains filter ``f`` if bit ``f`` of ``s`` is set, and
bit ``s`` of a document's survival bitmask is set if it passes every filter in that subset. Counting
each bit position across the bitmasks therefore gives the survivor counts of all subsets at once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from wardflow.llm.words import RaggedArray, ranges, concat_rowwise

MAX_FILTERS = 5
WORD_BITS = 1 << MAX_FILTERS


def survival_bitmask(failure_flags: Sequence[Column]) -> Column:
    """Return a bitmask of the filter subsets that a row passes. A null flag counts as a pass."""
    subsets = range(1 << len(failure_flags))
    mask = full_mask = lit((1 << len(subsets)) - 1).cast("long")
    for filter_index, failed in enumerate(failure_flags):
        unaffected_mask = sum(
            1 << subset for subset in subsets if not subset >> filter_index & 1
        )
        mask = mask.bitwiseAND(when(failed, unaffected_mask).otherwise(full_mask))
    return mask


def positional_popcounts(words: RaggedArray) -> np.ndarray:
    """Count the set bits at each position for each list of 32-bit words.

    A carry-save adder reduces three words of equal weight to a sum of that weight and a carry of
    twice the weight. This is repeated, vectorised across all lists, until each has one word per
    weight. Only those remaining words are unpacked into bits.
    """
    counts = np.zeros((len(words), WORD_BITS), np.int64)
    positions, weight = np.arange(WORD_BITS), 1
    while True:
        carries = []
        while words.sizes.max(initial=0) > 1:
            words, carry = _carry_save_add(words)
            carries.append(carry.where(carry.values != 0))
        counts[words.sizes > 0] += weight * (words.values[:, None] >> positions & 1)
        if not carries:
            return counts
        words = concat_rowwise(carries)
        weight = 2 * weight


def _carry_save_add(words: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
    """Return the sum and carry of each group of three words, zero-padding each list as needed."""
    num_triples = -(-words.sizes // 3)
    padded = np.zeros((num_triples.sum(), 3), np.uint32)
    padded.reshape(-1)[
        ranges(3 * (np.cumsum(num_triples) - num_triples), words.sizes)
    ] = words.values
    first, second, third = padded.T
    partial_sum = first ^ second
    carry = first & second | partial_sum & third
    return RaggedArray.of_sizes(partial_sum ^ third, num_triples), RaggedArray.of_sizes(
        carry, num_triples
    )
