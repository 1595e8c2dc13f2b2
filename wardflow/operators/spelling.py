"""Fuzzy matching of words at edit distance 1, without comparing all pairs.

Rows have a ``word``, an id, and non-null blocking keys. Words are distinct within a block, and only
words in the same block can match. Small blocks are compared pairwise. Large blocks are joined on
wildcard patterns, which takes two rows per character but avoids quadratic growth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    left,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substr,
    xxhash64,
)

from wardflow.operators.joins import (
    semi_join,
    bloom_prefilter,
    bloom_anti_join,
    skew_join,
    union_all,
)
from wardflow.operators.picking import filter_not_null
from wardflow.sources.scratch import materialize

# Two independent 64-bit hashes identify a block and pattern, making chance collisions negligible.
_PATTERN = ["_pattern_0", "_pattern_1"]
# Blocks with more words than this are matched by wildcard pattern instead of pairwise.
_MAX_PAIRWISE_WORDS = 64


def find_one_edit_pairs(
    words: DataFrame, block_keys: Sequence[str], word_id: str
) -> DataFrame:
    """Return the id pairs ``a`` < ``b`` of all words that are one edit apart."""
    direct_pairs, patterns = _pairs_and_patterns(words, block_keys, word_id)
    pairs = skew_join(patterns.withColumnRenamed("b", "a"), patterns, _PATTERN)
    return union_all(
        [direct_pairs, pairs.where(col("a") < col("b")).select("a", "b")]
    ).distinct()


def find_one_edit_edges(
    words: DataFrame, block_keys: Sequence[str], word_id: str
) -> DataFrame:
    """Return sparse edges ``a``, ``b`` with the connected components of ``find_one_edit_pairs``."""
    direct_pairs, patterns = _pairs_and_patterns(words, block_keys, word_id)
    id_ranges = patterns.groupBy(_PATTERN).agg(
        F.min("b").alias("a"), F.max("b").alias("_highest")
    )
    shared_patterns = id_ranges.where(col("a") < col("_highest"))
    return union_all(
        [direct_pairs, skew_join(patterns, shared_patterns, _PATTERN).select("a", "b")]
    )


def fuzzy_match_words(input_words: DataFrame, known_words: DataFrame) -> DataFrame:
    """Match each distinct input word ``a`` to every known word ``b`` at most one edit away."""
    vocabularies = (
        filter_not_null(words, "word").distinct()
        for words in (input_words, known_words)
    )
    input_patterns, known_patterns = (
        _build_wildcard_patterns(words, [], "word") for words in vocabularies
    )
    pairs = skew_join(
        input_patterns.withColumnRenamed("b", "a"), known_patterns, _PATTERN
    )
    return pairs.select("a", "b").distinct()


def _pairs_and_patterns(
    words: DataFrame, block_keys: Sequence[str], word_id: str
) -> tuple[DataFrame, DataFrame]:
    """Return matching pairs ``a`` < ``b`` for small blocks and wildcard patterns for large ones.

    Block sizes are counted by hash. A collision only makes both blocks use the same strategy.
    """
    hashed = words.withColumn("_block", xxhash64(*block_keys))
    block_sizes = hashed.groupBy("_block").count()
    large_blocks = materialize(block_sizes.where(col("count") > _MAX_PAIRWISE_WORDS))

    small_block_words = bloom_anti_join(hashed, large_blocks, "_block").select(
        *block_keys, word_id, "word"
    )
    pairs = small_block_words.toDF(*block_keys, "a", "_one").join(
        small_block_words.toDF(*block_keys, "b", "_other"), list(block_keys)
    )
    is_match = (col("a") < col("b")) & (levenshtein("_one", "_other", 1) == 1)
    large_block_words = semi_join(
        bloom_prefilter(hashed, large_blocks, "_block"), large_blocks, "_block"
    )
    return pairs.where(is_match).select("a", "b"), _build_wildcard_patterns(
        large_block_words, block_keys, word_id
    )


def _build_wildcard_patterns(
    words: DataFrame, block_keys: Sequence[str], word_id: str
) -> DataFrame:
    """Return one row per word and hashed wildcard pattern, with the word's id as ``b``.

    A pattern is the word with a wildcard in place of one character or between two. Distinct words
    share a pattern if and only if they differ by one insertion, deletion or substitution.
    """
    # Even positions insert the wildcard between characters; odd positions replace a character.
    position = col("_place")
    exploded = words.withColumn("_place", explode(sequence(lit(0), 2 * length("word"))))
    prefix = left("word", shiftright(position, 1))
    suffix = substr("word", shiftright(position + 1, 1) + 1)
    hashes = [
        xxhash64(lit(name), *block_keys, prefix, suffix).alias(name)
        for name in _PATTERN
    ]
    return exploded.select(col(word_id).alias("b"), *hashes)
