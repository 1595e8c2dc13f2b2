from __future__ import annotations

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    ENCRYPTION_KEY,
    OTHER_ENCRYPTION_KEY,
    assert_same_rows,
    rows_of,
    fetch_sql_rows,
    collect_stage_metrics,
    write_extract,
)
from wardflow.functions.crypto import Cipher
from wardflow.plans.sharing import export_patient_charts
from wardflow.sources.charts import SECTIONS, ChartFolder
from wardflow.sources.extract import Extract
from wardflow.sources.files import Folder


def read_json_documents(folder: Path) -> list[dict]:
    lines = [
        line
        for file in folder.glob("*/part-*")
        for line in file.read_bytes().splitlines()
    ]
    return list(map(json.loads, lines))


def test_export_round_trips_each_record_exactly_once(
    spark, awkward_dir, tmp_path, as_on_a_cluster
):
    charts = ChartFolder(spark, str(tmp_path), Cipher(spark, ENCRYPTION_KEY))
    skipped_counts = charts.export(Extract(spark, awkward_dir), max_records=7)
    for section, table in SECTIONS.items():
        expected_sql = (
            f"SELECT DISTINCT * FROM {table.name} SEMI JOIN patient USING (patient_id)"
        )
        actual_df = charts.records(section).select(table.columns)
        assert_same_rows(actual_df, fetch_sql_rows(awkward_dir, expected_sql))
        orphans = fetch_sql_rows(
            awkward_dir, f"FROM {table.name} ANTI JOIN patient USING (patient_id)"
        )
        assert skipped_counts[table.name] == len(orphans)

    documents = read_json_documents(tmp_path)
    assert (
        max(sum(len(document[name]) for name in SECTIONS) for document in documents)
        == 7
    )
    assert "cured" not in json.dumps(documents).lower()
    for chart in charts.summary().collect():
        assert chart.documents == max(1, -(-sum(chart[name] for name in SECTIONS) // 7))


def test_incremental_export_writes_only_changed_charts(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "charts"
    history = [(7, 3, None, None, "Cured")]

    def export(name: str, key: bytes, discharge_type: str | None) -> list[tuple]:
        admissions = [(1, 1), (2, 2, None, None, None, discharge_type)]
        tables = {
            "patient": [(1,), (2,), (3,)],
            "admission": admissions,
            "medical_history": history,
        }
        extract = write_extract(tmp_path / name, **tables)
        result = export_patient_charts(spark, extract, str(output_dir), key)
        counts_df = result.select("patient_id", "documents", "admissions")
        assert rows_of(counts_df) == [(1, 1, 1), (2, 1, 1), (3, 1, 0)]
        return sorted(
            (doc["edition"], doc["patient_id"])
            for doc in read_json_documents(output_dir)
        )

    initial = export("first", ENCRYPTION_KEY, None)
    assert export("same", ENCRYPTION_KEY, None) == initial == [(1, 1), (1, 2), (1, 3)]
    assert export("changed", ENCRYPTION_KEY, "null") == [*initial, (2, 2)]
    assert export("other key", OTHER_ENCRYPTION_KEY, "null") == [
        *initial,
        (2, 2),
        (3, 3),
    ]

    def fail_publish(*args):
        raise ConnectionError

    monkeypatch.setattr(Folder, "publish_text", fail_publish)
    with pytest.raises(ConnectionError):
        export("stopped", OTHER_ENCRYPTION_KEY, "Dead")
    admissions = ChartFolder(
        spark, str(output_dir), Cipher(spark, OTHER_ENCRYPTION_KEY)
    ).records("admissions")
    assert rows_of(admissions.select("discharge_type")) == [(None,), ("null",)]


def test_persistent_export_requires_encryption_key(spark, awkward_dir, tmp_path):
    with pytest.raises(ValueError, match="key is needed"):
        export_patient_charts(spark, awkward_dir, str(tmp_path))


def test_large_export_is_compressed_and_stages_only_oversized_charts(
    spark, tmp_path, monkeypatch
):
    admissions = [(n, 0 if n < 2500 else 1 + n % 999) for n in range(110_000)]
    extract = write_extract(
        tmp_path / "extract", patient=zip(range(1000)), admission=admissions
    )
    output_dir = tmp_path / "charts"
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "wardflow.sources.scratch.shared_folder", lambda _: str(scratch_dir)
    )
    result = export_patient_charts(spark, extract, str(output_dir), ENCRYPTION_KEY)
    assert rows_of(result.groupBy("documents").count()) == [(2, 999), (25, 1)]
    assert (
        sum(pq.read_metadata(file).num_rows for file in scratch_dir.glob("*/*.parquet"))
        < 10_000
    )

    files = list(output_dir.glob("*/part-*"))
    text = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert sum(file.stat().st_size for file in files) < len(text) / 3
    documents = map(json.loads, text.splitlines())
    written = [
        (a["admission_id"], d["patient_id"]) for d in documents for a in d["admissions"]
    ]
    assert sorted(written) == admissions


def test_compression_codec_is_configurable(spark, tmp_path):
    tables = {
        "patient": [(1,), (2,)],
        "admission": [(1, 1), (2, 1)],
        "patient_bed": [(1, 1, 1)],
    }
    extract = write_extract(tmp_path / "extract", **tables)
    output_dir = tmp_path / "charts"
    result = export_patient_charts(
        spark, extract, str(output_dir), ENCRYPTION_KEY, 1, compression="gzip"
    )
    counts_df = result.select("patient_id", "documents", "admissions", "assignments")
    assert rows_of(counts_df) == [(1, 3, 2, 1), (2, 1, 0, 0)]
    assert {file.suffix for file in output_dir.glob("*/part-*")} == {".gz"}


@pytest.mark.parametrize(("busiest", "passes"), [(1, 3), (None, 2), (-1, 2)])
def test_export_and_summary_avoid_redundant_scans(spark, tmp_path, busiest, passes):
    admissions = [(n, busiest if n < 2100 else n % 5000) for n in range(10_000)]
    extract = write_extract(
        tmp_path / "extract", patient=zip(range(5000)), admission=admissions
    )
    charts = ChartFolder(spark, str(tmp_path / "charts"), Cipher(spark, ENCRYPTION_KEY))

    def count_input_rows(action) -> int:
        return sum(
            stage.inputRecords() for stage in collect_stage_metrics(spark, action)
        )

    # One scan to count and one to write. Only a known patient's oversized chart needs a third.
    export_input_rows = count_input_rows(lambda: charts.export(Extract(spark, extract)))
    assert 0 < export_input_rows < (passes + 0.5) * 15_000
    assert count_input_rows(charts.summary().collect) == len(
        read_json_documents(tmp_path / "charts")
    )


def test_oversized_chart_rescans_only_tables_containing_its_records(spark, tmp_path):
    extract = write_extract(
        tmp_path / "extract",
        patient=zip(range(100)),
        admission=[(n, 0) for n in range(2100)],
        patient_bed=[(n, 1, 1 + n % 99) for n in range(20_000)],
    )
    charts = ChartFolder(spark, str(tmp_path / "charts"), Cipher(spark, ENCRYPTION_KEY))
    stages = collect_stage_metrics(
        spark, lambda: charts.export(Extract(spark, extract))
    )
    assert 0 < sum(stage.inputRecords() for stage in stages) < 3 * 20_000
    counts_df = charts.summary().groupBy().sum("admissions", "assignments")
    assert rows_of(counts_df) == [(2100, 20_000)]


def test_no_records_are_staged_without_oversized_charts(spark, tmp_path, monkeypatch):
    extract = write_extract(tmp_path / "extract", patient=[(1,)], admission=[(1, 1)])
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "wardflow.sources.scratch.shared_folder", lambda _: str(scratch_dir)
    )
    export_patient_charts(spark, extract, str(tmp_path / "charts"), ENCRYPTION_KEY)
    # The only directory holds the empty list of patient IDs with oversized charts.
    assert len(list(scratch_dir.iterdir())) == 1


def test_oversized_charts_are_complete_with_null_unknown_and_duplicate_ids(
    spark, tmp_path
):
    patient_ids = [-7] * 25 + [0] * 22 + [3] * 2 + [9] + [None] * 30 + [50] * 30
    admissions = list(enumerate(patient_ids))
    extract = write_extract(
        tmp_path / "extract",
        patient=[(-7,), (0,), (3,), (9,), (None,)],
        admission=admissions + admissions[:3],
        patient_bed=[(n, 1, 9) for n in range(21)] + [(21, 1, 3)],
        medical_history=[(7, 0, None, None, "Cured"), (7, 3, None, None, None)],
    )
    charts = ChartFolder(spark, str(tmp_path / "charts"), Cipher(spark, ENCRYPTION_KEY))
    assert charts.export(Extract(spark, extract), max_records=1)["admission"] == 60
    count_columns = ["documents", "admissions", "assignments", "history_rows"]
    assert rows_of(charts.summary().select("patient_id", *count_columns)) == [
        (-7, 25, 25, 0, 0),
        (0, 23, 22, 0, 1),
        (3, 4, 2, 1, 1),
        (9, 22, 1, 21, 0),
    ]


def test_summary_concatenates_distinct_entry_names_across_documents(spark, tmp_path):
    catalog = [
        (n, "treatment", None, name) for n, name in enumerate(["b", "", None, "é", "B"])
    ]
    courses = [(n, 1, n // 10, 1) for n in range(70)] + [(70, 1, 2, 2), (71, 1, 0, 3)]
    orphans = [(72, 1, 0, None), (72, 1, 0, None), (73, 1, 0, 9)]
    extract = write_extract(
        tmp_path / "extract",
        patient=[(1,), (2,), (3, None, "Roe"), (3, None, "Doe"), (4,), (None,)],
        care_catalog=catalog,
        treatment_result=courses + courses[:5] + orphans,
    )
    charts = ChartFolder(spark, str(tmp_path / "charts"), Cipher(spark, ENCRYPTION_KEY))
    assert (
        charts.export(Extract(spark, extract), max_records=3)["treatment_result"] == 3
    )
    summary_df = charts.summary().select(
        "patient_id", "documents", "courses", "entry_names"
    )
    assert rows_of(summary_df) == [
        (1, 24, 70, "|B|b|é"),
        (2, 1, 1, ""),
        (3, 1, 1, "b"),
        (3, 1, 1, "b"),
        (4, 1, 0, ""),
    ]


def test_empty_source_exports_no_charts(spark, tmp_path):
    charts = ChartFolder(spark, str(tmp_path / "charts"), Cipher(spark, ENCRYPTION_KEY))
    skipped_counts = charts.export(Extract(spark, write_extract(tmp_path / "extract")))
    assert skipped_counts == {table.name: 0 for table in SECTIONS.values()}
    assert charts.summary().isEmpty()
