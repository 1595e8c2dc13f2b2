"""Temporal joins and merges that scale with input plus output size, avoiding per-key cross joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from wardflow.operators.joins import skew_join, union_all
from wardflow.operators.ordering import (
    OrderedGroups,
    first_after,
    last_before,
    max_before,
    running_total,
)
from wardflow.operators.picking import filter_not_null
from wardflow.sources.scratch import materialize

# Base-2 logarithm of the block size used to bucket range joins.
_BLOCK_BITS = 6


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    left_id: str,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to its key's latest right row at or before its time, as struct ``match``.

    With ``strict``, only earlier right rows match. ``right`` must have one row per key and time,
    and ``left_id`` must be unique among left rows with the same key and time. All left rows are kept.
    """
    is_joinable = col(key).isNotNull() & col(left_time).isNotNull()
    left_events = left.where(is_joinable).withColumns(
        {"_at": col(left_time), "_turn": lit(0)}
    )
    right_events = filter_not_null(right, key, right_time).select(
        key,
        col(right_time).alias("_at"),
        lit(1 if strict else -1).alias("_turn"),
        struct(*right.drop(key).columns).alias("_offer"),
    )
    timeline = OrderedGroups.of(
        union_all([left_events, right_events]), [key], ["_at", "_turn", left_id]
    )
    matched = timeline.scan(match=last_before(col("_offer"))).rows.where(
        col("_turn") == 0
    )
    return union_all([matched.select(*left.columns, "match"), left.where(~is_joinable)])


def merge_periods(
    periods: DataFrame,
    keys: Sequence[str],
    gap: Column | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Merge each key's periods (``start`` to ``end``) that overlap, touch or lie within ``gap``.

    Returns the keys, ``number`` (from 1, in time order), ``start``, ``end``, ``previous_end`` (of
    the previous merged period) and the sum of each of ``totals``. Requires ``start <= end``.
    """
    totals = totals or {}
    by_start = periods.groupBy(*keys, "start").agg(
        F.max("end").alias("end"),
        *[F.sum(value).alias(name) for name, value in totals.items()],
    )
    merge_cutoff = col("_reach") if gap is None else col("_reach") + gap
    is_new_period = col("_reach").isNull() | (col("start") > merge_cutoff)
    numbered = (
        OrderedGroups.of(by_start, keys, ["start"])
        .scan(_reach=max_before(col("end")))
        .scan(number=running_total(is_new_period))
    )
    return numbered.rows.groupBy(*keys, "number").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.max(when(is_new_period, col("_reach"))).alias("previous_end"),
        *[F.sum(name).alias(name) for name in totals],
    )


def count_within(
    periods: DataFrame, events: DataFrame, key: str, period_id: str
) -> DataFrame:
    """Count the events with the same key whose time ``at`` falls in each period, bounds inclusive.

    Returns the key, the period id, ``moments`` (the count) and ``first_at`` for periods with events.
    The count is the difference of a running count at the endpoints, so matches are never enumerated.
    """
    endpoints = array(
        struct(col("start").alias("at"), lit(-1).alias("_side")),
        struct(col("end").alias("at"), lit(1).alias("_side")),
    )
    boundaries = periods.select(
        key, period_id, inline(endpoints), lit(0).alias("count")
    )
    event_counts = events.groupBy(key, "at").count().withColumn("_side", lit(0))
    side = col("_side")
    timeline = OrderedGroups.of(
        union_all([boundaries, event_counts]), [key], ["at", "_side", period_id]
    )
    scanned = timeline.scan(
        _so_far=running_total(col("count")),
        _next=first_after(when(side == 0, col("at"))),
    )
    return (
        scanned.rows.where(side != 0)
        .groupBy(key, period_id)
        .agg(
            F.sum(side * col("_so_far")).alias("moments"),
            F.min("_next").alias("first_at"),
        )
        .where(col("moments") > 0)
    )


def overlapping_pairs(periods: DataFrame, key: str, party: str) -> DataFrame:
    """Find overlapping periods (``start`` to ``end``) with the same key and a different ``party``.

    Rows must be distinct and free of nulls. Returns the key and the two rows as the structs
    ``first`` and ``second``, where ``second`` starts no earlier. Adjacent periods do not overlap.

    Periods are ranked by start time, so those that start during a given one form a range of ranks.
    Consecutive starts of one party form a run, so same-party matches are skipped a run at a time.
    """
    ranked = materialize(
        _rank_starts(periods.where(col("start") < col("end")), key, party)
    )
    runs = ranked.groupBy(key, "run").agg(
        F.min(col("period")[party]).alias("run_party"),
        F.min("rank").alias("run_from"),
        F.max("rank").alias("run_to"),
    )
    first_periods = ranked.where(col("last_run") > col("run")).select(
        key,
        col("period").alias("first"),
        (col("run") + 1).alias("next_run"),
        "last_run",
        "last_rank",
    )
    overlapping_runs = _range_join(
        first_periods, runs, key, "run", col("next_run"), col("last_run")
    )
    other_party_runs = overlapping_runs.where(col("run_party") != col("first")[party])
    second_periods = ranked.select(key, "rank", col("period").alias("second"))
    max_rank = least("run_to", "last_rank")
    pairs = _range_join(
        other_party_runs, second_periods, key, "rank", col("run_from"), max_rank
    )
    return pairs.select(key, "first", "second")


def _rank_starts(periods: DataFrame, key: str, party: str) -> DataFrame:
    """Compute the rank and run of each period's start, and of the last start before its end."""
    period_columns = periods.drop(key).columns
    endpoints = array(
        struct(col("start").alias("_at"), lit(True).alias("_opens")),
        struct(col("end").alias("_at"), lit(False).alias("_opens")),
    )
    is_start = col("_opens")
    timeline = (
        OrderedGroups.of(
            periods.select("*", inline(endpoints)),
            [key],
            ["_at", "_opens", *period_columns],
        )
        .scan(
            rank=running_total(is_start), _party=last_before(when(is_start, col(party)))
        )
        .scan(run=running_total(is_start & ~col(party).eqNullSafe(col("_party"))))
    )
    ranked = timeline.rows.groupBy(key, *period_columns).agg(
        F.min("rank").alias("rank"),
        F.max("rank").alias("last_rank"),
        F.min("run").alias("run"),
        F.max("run").alias("last_run"),
    )
    return ranked.withColumn("period", struct(*period_columns)).drop(*period_columns)


def _range_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    index_column: str,
    low: Column,
    high: Column,
) -> DataFrame:
    """Join on ``key`` where the right side's unique ``index_column`` is in ``[low, high]``."""
    blocks = sequence(shiftright(low, _BLOCK_BITS), shiftright(high, _BLOCK_BITS))
    joined = skew_join(
        left.withColumn("_block", explode(blocks)),
        right.withColumn("_block", shiftright(index_column, _BLOCK_BITS)),
        [key, "_block"],
    )
    return joined.where(col(index_column).between(low, high)).drop("_block")
