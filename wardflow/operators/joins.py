"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, greatest, xxhash64

from wardflow.session import configure_planner

# Maximum Bloom filter size in 64-bit words. Gives a 1% false positive rate for a million keys.
_SIEVE_WORDS = 1 << 18


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive execution can split a hot key across tasks.

    Spark splits a skewed join only if both sides come directly from their own shuffle. A right
    side that was just aggregated on the join key has none, and the hot key silently lands in one
    task. Wrapping the key in a no-op expression forces a shuffle on that side.

    Spark may still choose a broadcast join based on runtime size statistics.
    """
    configure_planner(left.sparkSession)
    keys = _normalize_join_keys(on)
    return left.join(right.withColumn(keys[0], greatest(keys[0], keys[0])), keys, how)


def skew_join_condition(left: str, right: str, key: str) -> str:
    """Build the SQL condition for a ``skew_join`` of two named relations.

    Spark propagates join key filters only across a plain equality, so the condition includes one
    alongside the no-op expression.
    """
    left_key = f"{left}.{key}"
    right_key = f"{right}.{key}"
    return (
        f"{left_key} = {right_key} AND {left_key} = greatest({right_key}, {right_key})"
    )


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return left rows whose key exists on the right. Either side may be skewed."""
    keys = right.select(_normalize_join_keys(on)).distinct()
    return skew_join(left, keys, on, "left_semi").select(left.columns)


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return left rows whose key is null or absent on the right. Either side may be skewed."""
    keys = right.select(_normalize_join_keys(on)).distinct()
    return skew_join(left, keys, on, "left_anti").select(left.columns)


def bloom_prefilter(
    rows: DataFrame, keys: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` to a superset of those matching ``keys``, without shuffling ``rows``.

    Use it to reduce the shuffle before a selective join whose keys are too large to broadcast.
    """
    return (
        rows
        if is_broadcastable(keys)
        else split_by_bloom_filter(rows, keys, _normalize_join_keys(on))[0]
    )


def bloom_anti_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run an ``anti_join`` that shuffles only the left rows that pass ``bloom_prefilter``."""
    if is_broadcastable(right.select(_normalize_join_keys(on))):
        return anti_join(left, right, on)
    candidates, unmatched = split_by_bloom_filter(left, right, _normalize_join_keys(on))
    return union_all([unmatched, anti_join(candidates, right, on)])


def bloom_left_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run a left ``skew_join`` that shuffles only the left rows that pass ``bloom_prefilter``.

    Both sides are read more than once, so they should be stored or materialized.
    """
    if is_broadcastable(right):
        return skew_join(left, right, on, "left")
    candidates, unmatched = split_by_bloom_filter(left, right, _normalize_join_keys(on))
    return union_all([skew_join(candidates, right, on, "left"), unmatched])


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast threshold."""
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    rows = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)
    configure_planner(rows.sparkSession)
    return rows


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches by a Bloom filter of ``keys``.

    The filter is a table of bounded size, so more keys only raise the false positive rate. Null is
    treated as a value, and rows with equal keys end up in the same output.
    """
    key_hash = xxhash64(
        *[col(name).try_cast(rows.schema[name].dataType) for name in key_columns]
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(_code >> {shift} & 63))" for shift in (40, 48, 56)
        )
    )

    def add_hash_columns(df: DataFrame) -> DataFrame:
        word_index = col("_code").bitwiseAND(_SIEVE_WORDS - 1)
        return df.withColumn("_code", key_hash).withColumn("_word", word_index)

    bloom_filter = (
        add_hash_columns(keys).groupBy("_word").agg(bit_or(bitmask).alias("_bits"))
    )
    probed = add_hash_columns(rows).join(broadcast(bloom_filter), "_word", "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidates, unmatched = (
        probed.where(cond).select(rows.columns) for cond in (may_match, ~may_match)
    )
    return candidates, unmatched


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
