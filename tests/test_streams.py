"""Streams must match their SQL spec regardless of batching, ordering, duplicates or restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    EXTRACT_TABLES,
    assert_same_rows,
    parse_ts,
    create_df,
    rows_of,
    settings,
    fetch_sql_rows,
)
from wardflow.changes import discharge
from wardflow.plans import streams
from wardflow.plans.specs import get_sql_spec
from wardflow.schema import ADMISSION, BED_CHANGE, PATIENT_BED
from wardflow.sources.extract import Extract
from wardflow.streaming import counts
from wardflow.streaming.sink import start_transactional_sink

FEEDS_BY_JOB = {
    streams.stream_discharge: ["bed_change"],
    streams.stream_bed_guard: ["bed_change"],
    streams.stream_unoccupied_beds: ["bed_change"],
    streams.stream_hourly_bed_changes: ["bed_change"],
    streams.stream_sliding_admissions: ["admission"],
    streams.stream_treatment_sessions: ["treatment_result"],
    streams.stream_severe_alerts: ["admission", "patient_examination"],
}
NUM_BATCHES = 3


class StreamingExtract:
    """A copy of an extract whose feeds start empty and receive randomly ordered rows in batches."""

    def __init__(self, extract_dir: str, folder: Path, feed_names: list[str]) -> None:
        self.folder = folder
        self._feeds = {}
        folder.mkdir()
        for table in EXTRACT_TABLES:
            name = f"{table.name}.parquet"
            rows = pq.read_table(Path(extract_dir) / name)
            if table.name in feed_names:
                (folder / name).mkdir()
                self._feeds[name] = rows
            else:
                pq.write_table(rows, folder / name)

    def deliver(self, batch_index: int) -> None:
        for name, rows in self._feeds.items():
            permutation = random.Random(0).sample(range(len(rows)), len(rows))
            pq.write_table(
                rows.take(permutation[batch_index::NUM_BATCHES]),
                self.folder / name / f"{batch_index}.parquet",
            )


def test_late_statement_can_revert_discharge_update_for_another_patient(
    spark, warehouse
):
    may = parse_ts("2021-05-01")
    june = parse_ts("2021-06-01")

    def reopen_assignments(statement_id: int, *assignment_ids: int) -> list:
        rows = [
            (10 * statement_id + n, statement_id, "update", june, june, n)
            for n in assignment_ids
        ]
        with warehouse.transaction() as tx:
            discharge.apply_statements(tx, create_df(spark, BED_CHANGE, rows))
        return [stay[3] for stay in rows_of(warehouse.read("admission"))]

    with warehouse.transaction() as tx:
        assignments = [(1, 7, 1, may, june), (2, 7, 1, may), (3, 8, 2, may)]
        tx.append("patient_bed", create_df(spark, PATIENT_BED, assignments))
        tx.append(
            "admission",
            create_df(spark, ADMISSION, [(1, 1, may, june), (2, 2, may, may)]),
        )

    # Patient 1's closed assignment fires the trigger for statement 9, until the
    # late-arriving statement 8 reopens that assignment.
    assert reopen_assignments(9, 2, 3) == [None, None]
    assert reopen_assignments(8, 1) == [june, may]


def test_running_query_picks_up_new_files(spark, awkward_dir, warehouse, tmp_path):
    source = StreamingExtract(awkward_dir, tmp_path / "live", ["bed_change"])
    feed = Extract(spark, str(source.folder)).stream("bed_change")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        query = counts.monitor_bed_feed(warehouse, feed, every="100 milliseconds")
    try:
        for batch_index in range(NUM_BATCHES):
            source.deliver(batch_index)
            query.processAllAvailable()
    finally:
        query.stop()
    expected = fetch_sql_rows(
        awkward_dir, get_sql_spec(streams.stream_hourly_bed_changes)
    )
    assert_same_rows(warehouse.read(counts.HOURLY_CHANGES), expected)


def test_stream_fails_to_resume_when_checkpoint_is_missing(
    spark, awkward_dir, warehouse
):
    with warehouse.transaction() as tx:
        tx.notes[f"{counts.HOURLY_CHANGES}_last_batch"] = 7
    with pytest.raises(RuntimeError, match="is gone"):
        streams.stream_hourly_bed_changes(spark, awkward_dir, warehouse.root)


def test_micro_batches_enable_aqe_for_skew_handling(spark, awkward_dir, warehouse):
    aqe_settings = []

    def record_aqe_setting(tx, batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    feed = Extract(spark, awkward_dir).stream("bed_change")
    start_transactional_sink(
        warehouse, "probe", feed, record_aqe_setting
    ).awaitTermination()
    assert aqe_settings == ["true"]
