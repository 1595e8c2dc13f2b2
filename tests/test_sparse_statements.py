"""Discharge log file counts must scale with row count, even when statement ids are sparse."""

from __future__ import annotations

from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    create_df,
    ts_at_hour,
    settings,
    fetch_sql_rows,
    write_extract,
)
from wardflow.changes.discharge import EFFECTS_TABLE, UPDATE_LOG_TABLE
from wardflow.plans import changes
from wardflow.plans.specs import get_sql_spec
from wardflow.session import create_isolated_session
from wardflow.sources.partitioning import PARTITION_IDS

LOG_SCHEMA = "id bigint"
WARD_TABLES = {
    "patient": [(n,) for n in range(30)],
    "bed": [(1, 1), (2, 1)],
    "admission": [(n, n, ts_at_hour(0)) for n in range(30)],
    "patient_bed": [(n, 1, n, ts_at_hour(0)) for n in range(30)],
}


def update(n: int) -> tuple:
    end_date = ts_at_hour(n) if n % 3 else None
    return (
        n,
        n * 10**9 + n,
        "update",
        ts_at_hour(n),
        ts_at_hour(n),
        n % 30,
        1,
        n % 30,
        ts_at_hour(0),
        end_date,
    )


def test_replay_of_sparse_statement_ids_writes_few_directories(
    spark, tmp_path, warehouse
):
    extract_dir = write_extract(
        tmp_path / "extract", **WARD_TABLES, bed_change=map(update, range(100))
    )
    job = changes.replay_discharge_statements
    assert_same_rows(
        job(spark, extract_dir, warehouse.root),
        fetch_sql_rows(extract_dir, get_sql_spec(job)),
    )
    assert all(
        1 < len(warehouse.snapshot().locations(log_table)) <= 16
        for log_table in (UPDATE_LOG_TABLE, EFFECTS_TABLE)
    )


def test_inpatient_board_registers_few_catalog_partitions(spark, tmp_path, warehouse):
    extract_dir = write_extract(
        tmp_path / "extract", **WARD_TABLES, bed_change=map(update, range(100))
    )
    session = create_isolated_session(spark)
    board = changes.live_inpatient_board(
        session, extract_dir, warehouse.root, ts_at_hour(240)
    )
    assert_same_rows(board, [(n, n, None, 10, 1, 1, 1) for n in range(0, 30, 3)])
    for log_table in (UPDATE_LOG_TABLE, EFFECTS_TABLE):
        assert session.table(log_table).count() == 100
        assert session.sql(f"SHOW PARTITIONS {log_table}_files").count() <= 16


def test_patch_matches_existing_rows_after_partition_width_grows(spark, warehouse):
    initial_ids = [n * 10**6 for n in range(5)]
    later_ids = [n * 10**8 for n in range(1, 200)] + [2**63 - 1]
    for ids in (initial_ids, later_ids):
        with warehouse.transaction() as tx:
            tx.create("log", StructType.fromDDL(LOG_SCHEMA), by="id")
            tx.make_room(["log"], create_df(spark, LOG_SCHEMA, zip(ids)))
            tx.append("log", create_df(spark, LOG_SCHEMA, zip(ids)))
        assert 4 <= len(tx.partitions("log")) <= 16
    with warehouse.transaction() as tx:
        tx.patch(
            "log",
            create_df(spark, LOG_SCHEMA, [(initial_ids[3],), (later_ids[150],)]),
            ["id"],
        )
    assert_same_rows(warehouse.read("log"), zip(initial_ids + later_ids))


def test_configured_partition_width_is_preserved(spark, warehouse):
    df = create_df(spark, LOG_SCHEMA, zip(range(0, 200, 10)))
    with warehouse.transaction() as tx:
        with settings(spark, {PARTITION_IDS: "10"}):
            tx.create("log", df.schema, by="id")
        tx.make_room(["log"], df)
        tx.append("log", df)
    assert len(tx.partitions("log")) == 20
