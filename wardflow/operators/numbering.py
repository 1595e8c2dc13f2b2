"""Gapless global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from wardflow.functions.logic import collection_literal
from wardflow.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index in this many bits, below the partition id.
_POSITION_BITS = 33


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], output_column: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1``, sorted by ``order``, which must have no ties.

    The rows are range-partitioned, sorted and materialized with their index in the partition. Each
    partition is then offset by the row counts of the preceding ones to get the global row number.
    """
    indexed = materialize(
        rows.orderBy(*order).withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _POSITION_BITS).cast("int")
    row_index = col("_slot").bitwiseAND((1 << _POSITION_BITS) - 1)

    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = collection_literal(
        list(accumulate(ordered_sizes, initial=after + 1)), "array<bigint>"
    )
    return indexed.withColumn(output_column, offsets[partition_id] + row_index).drop(
        "_slot"
    )
