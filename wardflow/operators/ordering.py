"""Running totals, previous and next values within groups of any size.

A window partitioned by patient puts each patient in one task, and the placeholder id for
unidentified patients can account for a large share of a table. ``OrderedGroups`` splits such a
skewed group into consecutive slices, runs the window on each slice, and carries one summary row per
slice forward. When no group is large, it uses a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    inline,
    last,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardflow.sources.scratch import materialize

# Session config key for the approximate rows per slice. Smaller groups are never split.
SLICE_ROWS = "spark.wardflow.sliceRows"
_DEFAULT_SLICE_ROWS = 50_000
_SLICES_PER_PARTITION = 4
_MAX_BOUNDARIES = 32_768
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Scan:
    """A cumulative aggregation (prefix scan) over an ordered group.

    ``fold`` aggregates the preceding rows or slices. ``summarise`` aggregates a whole slice, given
    its rows' sort keys. ``combine`` merges the result within a slice with the value carried over
    from the preceding slices.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def running_total(value: Column) -> Scan:
    """Sum a non-null number, or count a condition, up to and including the current row."""
    increment = value.cast("long")

    def combine(local_total: Column, carry: Column) -> Column:
        return coalesce(local_total, lit(0)) + coalesce(carry, lit(0)) + increment

    return Scan(increment, F.sum, lambda sort_key: F.sum(increment), combine)


def max_before(value: Column) -> Scan:
    """Find the maximum value among the preceding rows."""
    return Scan(value, F.max, lambda sort_key: F.max(value), greatest)


def last_before(value: Column) -> Scan:
    """Find the previous non-null value. Pass a struct to get the previous row."""
    return _nearest(value, max_by, backwards=False)


def first_after(value: Column) -> Scan:
    """Find the next non-null value. Pass a struct to get the next row."""
    return _nearest(value, min_by, backwards=True)


def _nearest(
    value: Column, agg_fn: Callable[[Column, Column], Column], backwards: bool
) -> Scan:
    def summarise(sort_key: Column) -> Column:
        return agg_fn(value, when(value.isNotNull(), sort_key))

    return Scan(value, partial(last, ignorenulls=True), summarise, coalesce, backwards)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Group rows by ``keys``. Keys must be non-null and ``order`` unique within a group."""
        return cls(
            rows, tuple(keys), tuple(order), _find_slice_boundaries(rows, keys, order)
        )

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, rows=self.rows.where(condition))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per scan. Chained calls can reference the new columns."""
        if not self.cuts:
            null_carries = dict.fromkeys(scans, lit(None))
            return replace(
                self, rows=self._accumulate(self.rows, self.keys, scans, null_carries)
            )

        slice_keys = (*self.keys, "_slice")
        # Both the summaries and the window read these rows, which may be costly to compute.
        materialized = materialize(self._with_slice(self.rows))
        # Safe to broadcast: at most two rows per boundary, and ``_find_slice_boundaries`` caps those.
        slice_carries = broadcast(self._carried_into_slices(materialized, scans))
        carries = {name: col("_carried")[name] for name in scans}
        # An existing partitioning by key would satisfy the window and leave all slices in one task.
        sliced = materialized.repartition(*slice_keys)
        rows = self._accumulate(
            sliced.join(slice_carries, list(slice_keys), "left"),
            slice_keys,
            scans,
            carries,
        )
        return replace(self, rows=rows.select(*self.rows.columns, *scans))

    def _accumulate(
        self,
        rows: DataFrame,
        partition_keys: Sequence[str],
        scans: dict[str, Scan],
        carries: dict[str, Column],
    ) -> DataFrame:
        columns = {}
        for name, scan in scans.items():
            local_result = scan.fold(scan.value).over(
                _preceding_rows_window(partition_keys, self.order, scan.backwards)
            )
            columns[name] = scan.combine(local_result, carries[name])
        return rows.withColumns(columns)

    def _positions(self, boundaries: Sequence[str]) -> Column:
        boundary_schema = self.rows.select(*self.keys, *self.order).schema
        return from_json(lit(f"[{','.join(boundaries)}]"), ArrayType(boundary_schema))

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``, the number of boundaries at or before the row, using binary search."""
        sort_key = struct(*self.keys, *self.order)
        slice_index = col("_slice")
        rows = rows.withColumn("_slice", lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = self._positions(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            next_bit = when(get(pivots, slice_index) <= sort_key, 1).otherwise(0)
            rows = rows.withColumn("_slice", 2 * slice_index + next_bit)
        return rows

    def _carried_into_slices(
        self, sliced: DataFrame, scans: dict[str, Scan]
    ) -> DataFrame:
        boundaries = self.rows.sparkSession.range(1).select(
            inline(self._positions(self.cuts))
        )
        sort_key = struct(*self.order)
        summaries = (
            sliced.join(broadcast(boundaries), list(self.keys), "left_semi")
            .groupBy(*self.keys, "_slice")
            .agg(
                *[scan.summarise(sort_key).alias(name) for name, scan in scans.items()]
            )
        )
        carries = [
            scan.fold(col(name))
            .over(_preceding_rows_window(self.keys, ["_slice"], scan.backwards))
            .alias(name)
            for name, scan in scans.items()
        ]
        return summaries.select(
            *self.keys, "_slice", struct(*carries).alias("_carried")
        )


def _preceding_rows_window(
    partition_keys: Sequence[str], order: Sequence[str], backwards: bool
) -> WindowSpec:
    direction = desc if backwards else asc
    window = Window.partitionBy(*partition_keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[str, ...]:
    """Return JSON-encoded boundaries that split large groups into slices of similar size.

    Boundaries come from a bounded sample and affect only load balancing, never the result.
    Sampling by hash lets Spark push the filter below joins and shuffles, down to the scan.
    """
    conf = rows.sparkSession.conf
    slice_rows = int(conf.get(SLICE_ROWS, str(_DEFAULT_SLICE_ROWS)))
    max_boundaries = min(
        _MAX_BOUNDARIES,
        _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
    )
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)

    normalized_hash = xxhash64(*keys, *order) / 2.0**64 + 0.5
    sample = (
        rows.select(*keys, *order)
        .where(normalized_hash <= samples_per_slice / slice_rows)
        .orderBy(normalized_hash)
        .limit(max_boundaries * samples_per_slice)
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    boundaries = sample.withColumn("_place", row_number).where(
        col("_place") % samples_per_slice == 0
    )
    sorted_boundaries = boundaries.orderBy(*keys, *order).select(
        to_json(struct(*keys, *order))
    )
    return tuple(row[0] for row in sorted_boundaries.collect())
