"""Joins must split a hot key once tables are too large to broadcast."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from tests.support import create_df, get_query_plan, settings
from wardflow.changes.identity import find_duplicate_pairs
from wardflow.operators.joins import skew_join
from wardflow.operators.picking import top_n_per_group
from wardflow.operators.tiling import tile_grids, tiled_join
from wardflow.schema import PATIENT

# Lower the size thresholds so Spark plans small test tables like large tables on a cluster.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
NUM_ROWS = 150_000


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    with settings(spark, SKEW_JOIN_CONF):
        yield spark.range(0, NUM_ROWS, 1, 16).select(
            key.alias("key"), xxhash64("id").alias("value")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_to_aggregate_splits_hot_key(lopsided, how):
    totals = lopsided.groupBy("key").count().where("count > 0")
    joined = skew_join(lopsided, totals, "key", how)
    max_row_hash = F.max(F.hash(*joined.columns))
    partition_stats = (
        joined.groupBy(spark_partition_id()).agg(count("*"), max_row_hash).collect()
    )
    assert sum(row[1] for row in partition_stats) == NUM_ROWS
    assert max(row[1] for row in partition_stats) < NUM_ROWS / 10


def test_skew_join_splits_hot_key_when_followed_by_group_by_join_key(lopsided):
    joined = skew_join(lopsided, lopsided.groupBy("key").count(), "key")
    aggregated = joined.groupBy("key").agg(F.max(F.hash("value", "count")))
    aggregated.collect()
    assert "skew=true" in get_query_plan(aggregated)


def test_tiled_join_distributes_large_fanout_without_losing_rows(spark):
    def make_skewed_df(col_name: str, num_hot_rows: int):
        key = when(col("id") < num_hot_rows, 0).when(col("id") < num_hot_rows + 2, 1)
        return spark.range(0, num_hot_rows + 5, 1, 1).select(
            key.alias("key"), col("id").alias(col_name)
        )

    left = make_skewed_df("a", 6000)
    right = make_skewed_df("b", 5000)
    joined = tiled_join(left, right, tile_grids(left, right, "key"), ["a"], ["b"])
    checksum = F.sum((col("a") + 1) * (col("b") + 1))
    partition_stats = (
        joined.groupBy(spark_partition_id()).agg(count("*"), checksum).collect()
    )
    assert sum(row[1] for row in partition_stats) == 6000 * 5000 + 4
    assert (
        sum(row[2] for row in partition_stats)
        == sum(range(6001)) * sum(range(5001)) + 12003 * 10003
    )
    assert max(row[1] for row in partition_stats) < 6000 * 5000 / 3


def test_tiled_join_splits_all_hot_keys_on_either_side(spark, monkeypatch):
    monkeypatch.setattr("wardflow.operators.tiling._TILE_ROWS", 10)
    rows_per_key = {key: (60, 60) for key in range(300)} | {
        300: (5000, 2),
        301: (2, 5000),
        302: (3, 3),
    }
    left, right = (
        create_df(
            spark,
            f"key int, {col_name} int",
            [(k, n) for k in rows_per_key for n in range(rows_per_key[k][side])],
        )
        for side, col_name in enumerate("ab")
    )
    joined = tiled_join(left, right, tile_grids(left, right, "key"), ["a"], ["b"])
    partition_counts = joined.groupBy("key", spark_partition_id()).count()
    key_stats = (
        partition_counts.groupBy("key").agg(F.sum("count"), F.max("count")).collect()
    )
    assert {key: total_rows for key, total_rows, _ in key_stats} == {
        key: a * b for key, (a, b) in rows_per_key.items()
    }
    assert [
        key
        for key, total_rows, max_partition_rows in key_stats
        if max_partition_rows > total_rows / 2
    ] == [302]


def test_duplicate_pairs_for_placeholder_name_are_distributed_and_complete(
    spark, monkeypatch
):
    monkeypatch.setattr("wardflow.operators.tiling._TILE_ROWS", 50)
    # Synthetic registrations: a placeholder name and a misspelling of it.
    names = ["Unknown"] * 600 + ["Unknwn"] * 100
    patients = [(n, name, "Person", date(1900, 1, 1)) for n, name in enumerate(names)]
    pairs = find_duplicate_pairs(create_df(spark, PATIENT, patients))
    partition_stats = (
        pairs.groupBy(spark_partition_id()).agg(count("*"), F.sum("edits")).collect()
    )
    exact_matches = (600 * 599 + 100 * 99) // 2
    fuzzy_matches = 600 * 100
    assert sum(row[1] for row in partition_stats) == exact_matches + fuzzy_matches
    assert sum(row[2] for row in partition_stats) == fuzzy_matches
    assert max(row[1] for row in partition_stats) < (exact_matches + fuzzy_matches) / 3


def test_top_n_per_group_applies_partial_limit_before_shuffle(lopsided):
    plan = get_query_plan(top_n_per_group(lopsided, ["key"], ["value"], 20, "place"))
    assert "row_number(), 20, Partial" in plan.split("Exchange")[1]
