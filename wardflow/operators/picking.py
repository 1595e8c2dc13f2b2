"""Row filtering, deduplication and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct

from wardflow.operators.ordering import OrderedGroups, last_before

_MAX_FILTER_RANGES = 200


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        rows = rows.where(col(column).isNotNull())
    return rows


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row ordered by ``by``, with nulls sorting lowest.

    The remaining columns break ties, so the result never depends on row order. Partial aggregation
    reduces a hot key to one row per task before the shuffle.
    """
    other_columns = [column for column in rows.columns if column not in (*keys, *by)]
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*by, *other_columns)).alias("_best")
    )
    return max_rows.select(*keys, "_best.*").select(rows.columns)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in every task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_column, row_number().over(window)).where(
        col(rank_column) <= n
    )


def prefilter_by_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Prefilter ``rows`` to a superset of those whose integer key is in ``ids``.

    Small id sets become equality predicates and large ones a few ranges. The filter is pushed down
    to the scan, enabling data skipping in files that are sorted by the key or have a Bloom filter
    on it. Join the result with ``ids`` to remove false positives.
    """
    # Parquet checks each equality against a page, but only the min/max range of an IN list.
    predicates = [
        (
            f"{key} = {first}L"
            if first == last
            else f"({key} >= {first}L AND {key} <= {last}L)"
        )
        for first, last in covering_ranges(ids, key, _MAX_FILTER_RANGES)
    ]
    return rows.where(" OR ".join(["false", *predicates]))


def covering_ranges(
    rows: DataFrame, key: str, max_ranges: int
) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` ascending, inclusive ranges that cover all non-null ids.

    Each id gets its own range if the limit allows. Otherwise the ids are split at their widest
    gaps, which minimizes false positives and keeps an outlier from widening another range.
    """
    ids = filter_not_null(rows, key).select(col(key).alias("id")).distinct()
    collected_ids = sorted(row.id for row in ids.take(max_ranges + 1))
    if len(collected_ids) <= max_ranges:
        return [(value, value) for value in collected_ids]

    ordered_ids = OrderedGroups.of(ids.withColumn("all", lit(0)), ["all"], ["id"])
    lagged = ordered_ids.scan(previous=last_before(col("id"))).rows
    gap = col("id").cast("decimal(20,0)") - col("previous")
    widest_gaps = (
        lagged.where(gap > 1)
        .orderBy(gap.desc(), "id")
        .select("previous", "id")
        .take(max_ranges - 1)
    )
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).first()
    bounds = [min_id, *chain.from_iterable(sorted(widest_gaps)), max_id]
    return list(zip(bounds[::2], bounds[1::2], strict=True))
