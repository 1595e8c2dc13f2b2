"""A salted join for keys that are skewed on one or both sides.

Adaptive execution detects skew by input size, so it misses a key whose modest input multiplies into
a huge output. This module splits such a key's cross product into a grid of tiles for separate tasks.

Hot keys are detected in a sample of about one row in thirty, so no step counts every key. The grids
do not affect the join result, as long as both sides use the same ones. Sampling is therefore
hash-based: a sketch that depends on row order could differ between the two sides.

The steps are written in SQL, so that catalog views can use them too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.joins import skew_join_condition
from wardflow.session import configure_planner

# Target number of rows from each side per tile.
_TILE_ROWS = 1000
# Enough samples to estimate the row count of a single-tile key to within a third.
_SAMPLES_PER_TILE = 32
# Cap on tiles per task along one side. More would replicate rows without adding parallelism.
_TILES_PER_TASK = 4


def tile_grids(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return each key that is hot on either side, with its salt buckets per side as ``_ways``.

    Source tables can serve as proxies for join inputs derived from them.
    """
    spark = left.sparkSession
    query = tile_grids_sql(
        spark, key, ("{left}", left.columns), ("{right}", right.columns)
    )
    return spark.sql(query, left=left, right=right)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    grids: DataFrame,
    left_hash_columns: Sequence[str],
    right_hash_columns: Sequence[str],
) -> DataFrame:
    """Inner-join on the key of ``grids``, salting each side by a hash of the given columns."""
    spark, key = left.sparkSession, grids.columns[0]
    query = tiled_join_sql(
        spark,
        key,
        ("{left}", left_hash_columns),
        ("{right}", right_hash_columns),
        "{grids}",
    )
    return spark.sql(query, left=left, right=right, grids=grids)


# A SQL relation name and the columns that distinguish its rows with the same join key.
JoinSide = tuple[str, Sequence[str]]


def tile_grids_sql(
    spark: SparkSession, key: str, left: JoinSide, right: JoinSide
) -> str:
    """Build the SQL query for ``tile_grids``."""
    rows_per_sample = max(_TILE_ROWS // _SAMPLES_PER_TILE, 1)
    max_buckets = _TILES_PER_TASK * _get_shuffle_partitions(spark)

    def sample_sql(side_index: int, relation: str, hash_columns: Sequence[str]) -> str:
        return f"""
            SELECT {key}, {side_index} AS side FROM {relation}
            WHERE {key} IS NOT NULL AND xxhash64({key}, {", ".join(hash_columns)}) % {rows_per_sample} = 0"""

    def bucket_count_sql(side_index: int) -> str:
        estimated_buckets = (
            f"ceil(count_if(side = {side_index}) * {rows_per_sample} / {_TILE_ROWS})"
        )
        return f"CAST(least(greatest({estimated_buckets}, 1), {max_buckets}) AS INT)"

    return f"""
        SELECT {key}, array({bucket_count_sql(0)}, {bucket_count_sql(1)}) AS _ways
        FROM ({sample_sql(0, *left)} UNION ALL {sample_sql(1, *right)})
        GROUP BY {key} HAVING array_max(_ways) > 1"""


def tiled_join_sql(
    spark: SparkSession, key: str, left: JoinSide, right: JoinSide, grids: str
) -> str:
    """Build the SQL query for ``tiled_join``."""
    configure_planner(spark)

    def salted_side_sql(
        side_index: int, relation: str, hash_columns: Sequence[str]
    ) -> str:
        # A fixed partition count keeps Spark from coalescing tiles because their inputs are small.
        return f"""
            SELECT /*+ REPARTITION({_get_shuffle_partitions(spark)}, {key}, _salt_0, _salt_1) */ side.*,
                pmod(hash({", ".join(hash_columns)}), coalesce(_ways[{side_index}], 1)) AS _salt_{side_index},
                explode(sequence(0, coalesce(_ways[{1 - side_index}], 1) - 1)) AS _salt_{1 - side_index}
            FROM {relation} side LEFT JOIN {grids} grid ON {skew_join_condition("side", "grid", key)}
            WHERE side.{key} IS NOT NULL"""

    return f"""
        SELECT * EXCEPT (_salt_0, _salt_1)
        FROM ({salted_side_sql(0, *left)}) JOIN ({salted_side_sql(1, *right)}) USING ({key}, _salt_0, _salt_1)"""


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
