"""Micro-batch cost must scale with the affected data, not with table size or history length."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    ts_at_hour,
    settings,
    fetch_sql_rows,
    unreadable,
    write_extract,
)
from wardflow.changes import discharge
from wardflow.plans import streams
from wardflow.plans.specs import get_sql_spec
from wardflow.schema import ADMISSION, BED_CHANGE, PATIENT_BED, TABLES
from wardflow.sources.partitioning import PARTITION_IDS
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming.sink import MAX_FOLDERS

HISTORY_SIZE = 3000
# For each streaming job, the tables that grow with its event history.
GROWING_TABLES_BY_JOB = {
    streams.stream_discharge: ["discharge_update_log", "discharge_effect"],
    streams.stream_unoccupied_beds: [],
    streams.stream_treatment_sessions: ["treatment_session_log", "treatment_session"],
    streams.stream_severe_alerts: ["severe_alert_log", "severe_alert"],
}
STATIC_TABLES = {
    "bed": [(1, 1), (2, 1)],
    "patient_bed": [(1, 1, 1), (2, 2, 1)],
    "admission": [(1, 1)],
}


def generate_feeds(job, steps) -> dict[str, list[tuple]]:
    """Generate the job's input feeds: one event per step, three days apart, all for patient 1."""
    event_times = [(n, datetime(1990, 1, 1) + timedelta(3 * n)) for n in steps]
    if job is streams.stream_treatment_sessions:
        return {"treatment_result": [(n, 1, 1, 1, ts) for n, ts in event_times]}
    if job is streams.stream_severe_alerts:
        exams = [(1, 1, ts, None, "Severe") for _, ts in event_times]
        return {
            "admission": [(n, 1, ts) for n, ts in event_times],
            "patient_examination": exams,
        }
    rows = [
        (n, n, "update", ts, ts, 1 + n % 2, 1, 1, ts, ts if n % 3 else None)
        for n, ts in event_times
    ]
    return {"bed_change": rows}


def run_with_long_history(spark, job, root: Path) -> None:
    source_dir = root / "live"
    warehouse = Warehouse(spark, str(root / "warehouse"))

    def write_batch(tables: dict[str, list[tuple]], file_name: object) -> None:
        for name, rows in tables.items():
            (source_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                create_arrow_table(TABLES[name].schema, rows),
                source_dir / f"{name}.parquet/{file_name}",
            )

    write_batch(STATIC_TABLES | generate_feeds(job, range(HISTORY_SIZE)), "history")
    job(spark, str(source_dir), warehouse.root)

    # All but the last two partitions of each growing table predate every later batch.
    before = warehouse.snapshot()
    old_partitions = {
        name: sorted(before.partitions(name))[:-2]
        for name in GROWING_TABLES_BY_JOB[job]
    }
    old_paths = [
        path
        for name, partitions in old_partitions.items()
        for path in before.locations(name, partitions)
    ]
    assert all(old_partitions.values())

    # Only streams that append to a log need compaction, which takes more batches to trigger.
    num_batches = 3 if "bed_change" in generate_feeds(job, []) else MAX_FOLDERS + 2
    steps = range(HISTORY_SIZE + 5, HISTORY_SIZE + 5 + num_batches)
    for step in steps:
        write_batch(generate_feeds(job, [step]), step)
    with unreadable(old_paths):
        result = job(spark, str(source_dir), warehouse.root)
    after = warehouse.snapshot()
    assert [
        batch_id for key, batch_id in after.notes.items() if key.endswith("_last_batch")
    ] == [num_batches]
    for name, partitions in old_partitions.items():
        assert after.locations(name, partitions) == before.locations(name, partitions)
        assert max(map(len, after.partitions(name).values())) <= MAX_FOLDERS

    full_extract_dir = write_extract(
        root / "whole",
        **STATIC_TABLES | generate_feeds(job, [*range(HISTORY_SIZE), *steps]),
    )
    assert_same_rows(result, fetch_sql_rows(full_extract_dir, get_sql_spec(job)))


def test_reverted_discharge_falls_back_to_much_older_statement(spark, warehouse):
    def apply_updates(*updates: tuple) -> None:
        rows = [
            (
                100 * statement_id + n,
                statement_id,
                "update",
                ts_at_hour(0),
                ts_at_hour(0),
                n,
                1,
                n,
                None,
                end_date,
            )
            for statement_id, n, end_date in updates
        ]
        with warehouse.transaction() as tx:
            discharge.apply_statements(tx, create_df(spark, BED_CHANGE, rows))

    with settings(spark, {PARTITION_IDS: "10"}), warehouse.transaction() as tx:
        discharge.create_state_tables(tx)
        for table, make_row in (
            (ADMISSION, lambda n: (n, n)),
            (PATIENT_BED, lambda n: (n, 1, n)),
        ):
            tx.declare(table)
            tx.append(
                table.name, create_df(spark, table, map(make_row, (1, 12, 23, 34)))
            )

    # Patient 1 never fires the trigger. Patient 12 fires it for statement 5, patient 23 for 95.
    unrelated_updates = [
        (statement_id, 34, ts_at_hour(statement_id))
        for statement_id in range(10, 90, 10)
    ]
    apply_updates(
        (5, 1, None),
        (5, 12, ts_at_hour(5)),
        *unrelated_updates,
        (95, 1, None),
        (95, 23, ts_at_hour(95)),
    )
    before = warehouse.snapshot()
    related_effects = discharge._read_related_effects(
        before, create_df(spark, "patient_id long", [(1,)])
    )
    assert {row.statement_id for row in related_effects.collect()} == {5, 95}

    correction = [
        (10**6, 95, "update", ts_at_hour(0), ts_at_hour(0), 23, 1, 23, None, None)
    ]
    with warehouse.transaction() as tx:
        discharge.apply_statements(tx, create_df(spark, BED_CHANGE, correction))
    origins = tx.read(discharge.ORIGINS_TABLE).select("patient_id", "last_statement_id")
    assert_same_rows(origins, [(1, 5), (12, 5), (23, None), (34, 80)])
    discharge_dates = tx.read("admission").select("patient_id", "discharge_date")
    assert_same_rows(
        discharge_dates,
        [(1, None), (12, ts_at_hour(5)), (23, None), (34, ts_at_hour(80))],
    )
    assert tx.locations("admission", [0, 1, 3]) == before.locations(
        "admission", [0, 1, 3]
    )
