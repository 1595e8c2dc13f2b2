from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, create_df, rows_of
from wardflow.schema import PHYSICIAN
from wardflow.sources import scratch
from wardflow.sources.warehouse import ConcurrentModificationError, Warehouse

KEY_VALUE_SCHEMA = "k int, v int"


def test_multi_table_transaction_is_atomic(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append("a", create_df(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
        tx.append("b", create_df(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
        assert warehouse.snapshot().tables() == []
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as tx:
        tx.replace("a", create_df(spark, KEY_VALUE_SCHEMA, [(2, 2)]))
        raise KeyboardInterrupt
    reopened = Warehouse(spark, warehouse.root)
    assert rows_of(reopened.read("a")) == rows_of(reopened.read("b")) == [(1, 1)]


def test_reads_have_snapshot_isolation(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append("a", create_df(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
    snapshot_df = warehouse.read("a")
    with warehouse.transaction() as tx:
        tx.replace("a", tx.read("a").withColumn("v", col("v") + 1))
    assert rows_of(snapshot_df) == [(1, 1)]
    assert rows_of(warehouse.read("a")) == [(1, 2)]


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    other_warehouse = Warehouse(spark, warehouse.root)
    df = create_df(spark, KEY_VALUE_SCHEMA, [(1, 1)])
    with warehouse.transaction() as tx, other_warehouse.transaction() as other_tx:
        tx.append("a", df)
        other_tx.append("b", df)
    assert warehouse.snapshot().tables() == ["a", "b"]
    with pytest.raises(ConcurrentModificationError):
        with warehouse.transaction() as tx, other_warehouse.transaction() as other_tx:
            tx.truncate("a")
            other_tx.append("a", df)
    assert warehouse.read("a").count() == 2


def test_key_counter_is_preserved_on_truncate_and_reset_on_drop(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.declare(PHYSICIAN)
        tx.append("physician", create_df(spark, PHYSICIAN, [(7,), (3,)]))
        tx.truncate("physician")
    after_truncate = Warehouse(spark, warehouse.root).snapshot()
    assert after_truncate.last_key("physician") == 7
    assert after_truncate.read("physician").schema == PHYSICIAN.schema
    with warehouse.transaction() as tx:
        tx.drop("physician")
        tx.declare(PHYSICIAN)
    assert warehouse.snapshot().last_key("physician") == 0


def test_random_appends_and_patches_match_in_memory_model(
    spark, warehouse, as_on_a_cluster
):
    rng, expected = random.Random(8), [(k % 50, 9) for k in range(200)] + [
        (None, 9),
        (-7, 9),
    ]
    with warehouse.transaction() as tx:
        tx.create("a", StructType.fromDDL(KEY_VALUE_SCHEMA), by="k")
        tx.append("a", create_df(spark, KEY_VALUE_SCHEMA, expected))
    unchanged_paths = warehouse.snapshot().locations("a", [2])
    for step in range(14):
        rows = [(rng.choice([-7, 0, 1, 16, 49]), rng.randint(0, 4)) for _ in range(3)]
        with warehouse.transaction() as tx:
            if step % 3 == 0:
                tx.append("a", create_df(spark, KEY_VALUE_SCHEMA, rows))
                expected += rows
            else:
                tx.patch(
                    "a",
                    create_df(spark, KEY_VALUE_SCHEMA, rows),
                    ["k"],
                    remove=col("v") == 0,
                )
                expected = [
                    existing
                    for existing in expected
                    if existing[0] not in {row[0] for row in rows}
                ]
                expected += [row for row in rows if row[1] != 0]
            if step == 12:
                tx.compact("a")
                assert len(tx.locations("a")) == 3
        assert_same_rows(warehouse.read("a"), expected)
        assert warehouse.snapshot().locations("a", [2]) == unchanged_paths


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    scratch_dir = Path(scratch.shared_folder(spark))
    outer_df = scratch.materialize(spark.range(3))
    paths_before = set(scratch_dir.iterdir())
    with scratch.scratch_scope():
        assert scratch.materialize(spark.range(5)).count() == 5
        assert len(set(scratch_dir.iterdir()) - paths_before) == 1
    assert set(scratch_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
