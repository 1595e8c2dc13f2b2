"""Test the warehouse state after each load, including interrupted runs and reruns."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from tests import brute_force
from tests.support import (
    EXTRACT_CLOCK,
    ENCRYPTION_KEY,
    assert_same_rows,
    parse_ts,
    create_df,
    lines,
    rows_of,
    settings,
    fetch_sql_rows,
)
from wardflow import schema
from wardflow.changes import assignments
from wardflow.functions.crypto import Cipher
from wardflow.integrity import audits
from wardflow.loading import database, imports, merges, records
from wardflow.plans import changes, loads
from wardflow.plans.specs import get_sql_spec
from wardflow.sources import deliveries
from wardflow.sources.extract import Extract
from wardflow.sources.warehouse import Transaction


def collect_warehouse_tables(warehouse) -> dict[str, list[tuple]]:
    snapshot = warehouse.snapshot()
    return {name: rows_of(snapshot.read(name)) for name in snapshot.tables()}


def test_interrupted_build_resumes_and_passes_integrity_checks(
    spark, awkward_dir, warehouse
):
    class FailingExtract(Extract):
        def read(self, name):
            if name == "admission":
                raise ConnectionError
            return super().read(name)

    cipher = Cipher(spark, ENCRYPTION_KEY)
    with pytest.raises(ConnectionError):
        database.build_database(
            warehouse, FailingExtract(spark, awkward_dir), cipher, EXTRACT_CLOCK
        )
    committed_locations = warehouse.snapshot().locations("patient")
    with pytest.raises(ValueError, match="clock"):
        loads.build_hospital_database(
            spark, awkward_dir, warehouse.root, parse_ts("2030-01-01"), ENCRYPTION_KEY
        )

    report_df = loads.build_hospital_database(
        spark, awkward_dir, warehouse.root, key=ENCRYPTION_KEY
    )
    assert_same_rows(
        report_df,
        fetch_sql_rows(awkward_dir, get_sql_spec(loads.build_hospital_database)),
    )
    snapshot = warehouse.snapshot()
    assert snapshot.locations("patient") == committed_locations
    for table in (*schema.RECORD_TABLES, *schema.LOADED_TABLES):
        assert snapshot.read(table.name).schema == table.stored_schema
    plaintext_columns = [
        f.name for t in schema.RECORD_TABLES for f in t.fields if not f.encrypted
    ]
    for violations_df in (
        audits.find_null_keys(snapshot),
        audits.find_orphans(snapshot),
        audits.find_duplicate_composite_keys(snapshot),
        audits.find_overlong_values(snapshot),
        audits.find_disallowed_values(snapshot, plaintext_columns),
        audits.find_invalid_zip_codes(snapshot.read("patient_address")),
        audits.find_implausible_ages(snapshot.read("patient"), EXTRACT_CLOCK),
        audits.find_underage_admissions(
            snapshot.read("admission"), snapshot.read("patient"), EXTRACT_CLOCK
        ),
    ):
        assert violations_df.collect() == []
    loaded_course_count = snapshot.read("treatment_result").count()
    assert spark.table("physician_treatment_effect").count() == loaded_course_count > 0


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loads.import_patients, "patient"),
        (loads.import_patient_symptoms, "patient_symptom"),
        (loads.add_physicians, "physician"),
        (loads.insert_admissions_named, "admission"),
        (loads.insert_examinations_multirow, "patient_examination"),
        (loads.load_addresses, "address"),
        (loads.load_treatment_results, "treatment_result"),
        (loads.recreate_bed_assignments, "patient_bed"),
        (loads.upsert_patients, "patient"),
        (loads.upsert_latest_examinations, "patient_examination"),
        (changes.guarded_bed_insert, "patient_bed"),
        (changes.merge_bed_changes, "patient_bed"),
    ],
)
def test_load_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, warehouse, monkeypatch, job, table
):
    original_route = Transaction.route

    def route_then_interrupt(*args):
        original_route(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "route", route_then_interrupt)
        job(spark, awkward_dir, warehouse.root)
    assert set(warehouse.snapshot().tables()) <= {table}

    result_df = job(spark, awkward_dir, warehouse.root)
    if get_sql_spec(job):
        assert_same_rows(result_df, fetch_sql_rows(awkward_dir, get_sql_spec(job)))
    tables_before_rerun = collect_warehouse_tables(warehouse)
    assert tables_before_rerun[table]
    assert all(
        rows
        for name, rows in tables_before_rerun.items()
        if name.endswith("_quarantine")
    )

    job(spark, awkward_dir, warehouse.root)
    assert collect_warehouse_tables(warehouse) == tables_before_rerun


@pytest.mark.parametrize(
    ("job", "table", "taken", "had_rows"),
    [
        (loads.import_patients, schema.PATIENT, "verdict = 'accepted'", True),
        (
            loads.import_patient_symptoms,
            schema.PATIENT_SYMPTOM,
            "verdict = 'accepted'",
            False,
        ),
        (loads.insert_admissions_named, schema.ADMISSION, "true", True),
        (loads.insert_examinations_multirow, schema.PATIENT_EXAMINATION, "true", True),
        (changes.guarded_bed_insert, schema.PATIENT_BED, "error_message IS NULL", True),
    ],
)
def test_load_appends_exactly_the_reported_rows(
    spark, awkward_dir, warehouse, job, table, taken, had_rows
):
    inserted = (
        job(spark, awkward_dir, warehouse.root)
        .where(taken)
        .select(table.columns)
        .collect()
    )
    existing = (
        Extract(spark, awkward_dir).read(table.name).collect() if had_rows else []
    )
    assert_same_rows(warehouse.read(table.name), existing + inserted)


def test_loaded_treatment_results_are_unchanged_and_deduplicated(
    spark, awkward_dir, warehouse
):
    verdicts_df = loads.load_treatment_results(spark, awkward_dir, warehouse.root)
    source_df = Extract(spark, awkward_dir).read("treatment_result").distinct()
    accepted_df = source_df.join(
        verdicts_df.where("verdict = 'accepted'"), "treatment_result_id", "semi"
    )
    assert_same_rows(warehouse.read("treatment_result"), accepted_df)


def test_every_address_row_is_linked_or_quarantined(spark, awkward_dir, warehouse):
    loads.load_addresses(spark, awkward_dir, warehouse.root)
    source_df = Extract(spark, awkward_dir).read("patient_address")
    assert_same_rows(
        records.ADDRESS_LOAD.outcomes(warehouse).select(source_df.columns), source_df
    )


def test_every_bed_change_is_merged_or_quarantined(spark, awkward_dir, warehouse):
    changes.merge_bed_changes(spark, awkward_dir, warehouse.root)
    ledgers = assignments.BED_INSERTS, assignments.BED_UPDATES
    processed_ids = [
        row.change_id
        for ledger in ledgers
        for row in ledger.outcomes(warehouse).collect()
    ]
    source_ids = fetch_sql_rows(
        awkward_dir, "SELECT DISTINCT change_id FROM bed_change"
    )
    assert_same_rows(zip(processed_ids), source_ids)


def parse_examination_line(
    text: str | None, exam_ids: set, patient_ids: set
) -> tuple | None:
    date_pattern = r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d"
    finding_pattern = "((?:ab)?normal *)?,((?:mild|moderate|severe) *)?"
    match = re.fullmatch(
        rf"(?ai)(\d{{1,18}}),(\d{{1,18}}),({date_pattern})?,{finding_pattern}",
        text or "",
    )
    if not match or int(match[1]) not in exam_ids or int(match[2]) not in patient_ids:
        return None
    try:
        examined_at = match[3] and datetime.fromisoformat(match[3].replace("/", "-"))
    except ValueError:
        return None
    return int(match[1]), int(match[2]), examined_at, match[4], match[5]


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir"])
def test_examination_batches_match_sequential_inserts(
    spark, request, warehouse, extract
):
    extract_dir = request.getfixturevalue(extract)
    catalog = fetch_sql_rows(
        extract_dir, "SELECT entry_id, entry_kind FROM care_catalog"
    )
    exam_ids = {entry_id for entry_id, kind in catalog if kind == "examination"}
    patient_ids = {
        row[0] for row in fetch_sql_rows(extract_dir, "SELECT * FROM patient")
    }
    existing_keys = {
        row[:2]
        for row in fetch_sql_rows(extract_dir, "SELECT * FROM patient_examination")
    }
    batches = defaultdict(list)
    for _, batch, target, text in fetch_sql_rows(
        extract_dir, "SELECT * FROM import_line"
    ):
        if target == "patient_examination":
            batches[batch].append(parse_examination_line(text, exam_ids, patient_ids))
    batch_keys = {
        batch: {row[:2] for row in rows if row} for batch, rows in batches.items()
    }
    valid_batches = {
        batch: keys
        for batch, keys in batch_keys.items()
        if len(keys) == len(batches[batch])
    }
    accepted_batches = brute_force.first_come_first_served(valid_batches, existing_keys)

    result_df = loads.insert_examinations_multirow(spark, extract_dir, warehouse.root)
    assert_same_rows(
        result_df,
        [(*row[:2], n, *row[2:]) for n in accepted_batches for row in batches[n]],
    )
    quarantine_df = warehouse.read(
        imports.get_import_ledger(schema.PATIENT_EXAMINATION).quarantine
    )
    errors_df = (
        quarantine_df.where("error_message IS NOT NULL").select("batch_id").distinct()
    )
    assert_same_rows(errors_df, zip(batches.keys() - accepted_batches))


def test_late_patient_record_does_not_overwrite_newer_record(spark, warehouse):
    merges.upsert_patients(warehouse, lines(spark, "1,New,,,", first_id=9))
    changed_df = merges.upsert_patients(
        warehouse, lines(spark, "1,Old,,,", "2,Other,,,")
    )
    assert rows_of(changed_df) == [(2, "inserted")]
    assert [row[1] for row in rows_of(warehouse.read("patient"))] == ["New", "Other"]


def test_late_examination_result_does_not_overwrite_newer_result(spark, warehouse):
    merges.upsert_examinations(
        warehouse, lines(spark, "5,1,2021-03-01,Abnormal,", first_id=9)
    )
    late_df = lines(spark, "5,1,2021-02-01,Normal,", "5,1,2021/03/01,Normal,")
    merges.upsert_examinations(warehouse, late_df)
    assert [row[3] for row in rows_of(warehouse.read("patient_examination"))] == [
        "Abnormal"
    ]


def test_late_bed_update_does_not_overwrite_newer_update(spark, warehouse):
    def create_update_df(statement_id: int, end: datetime):
        row = (statement_id, statement_id, "update", end, end, 1, None, None, None, end)
        return create_df(spark, schema.BED_CHANGE, [row])

    database.create_tables(warehouse)
    with warehouse.transaction() as tx:
        tx.append("patient_bed", create_df(spark, schema.PATIENT_BED, [(1, 2, 3)]))
    assignments.merge_changes(warehouse, create_update_df(8, parse_ts("2021-08-08")))
    assignments.merge_changes(warehouse, create_update_df(7, parse_ts("2021-07-07")))
    assert rows_of(warehouse.read("patient_bed")) == [
        (1, 2, 3, None, parse_ts("2021-08-08"))
    ]


def test_numbered_files_round_trip_arbitrary_text(spark, tmp_path):
    # Synthetic, deliberately corrupted lines.
    source_df = lines(
        spark, None, "", ",", " a ", 'a"b\\', "a\nb\r\n", "%0A%25", "﻿é😀\0"
    )
    deliveries.write_numbered_files(source_df, str(tmp_path / "files"))
    assert_same_rows(
        deliveries.read_numbered_files(spark, str(tmp_path / "files")), source_df
    )


def test_new_files_in_directory_are_imported_incrementally(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "b.txt").write_text("2,Bo,,,M\n\n1,Twin,,,F\n")
    (landing_dir / "a.txt").write_text("1,Ana,,1990/01/02,F\r\n")
    imports.import_files(warehouse, schema.PATIENT, str(landing_dir))
    (landing_dir / "0.txt").write_text("3,Cy,,,X")
    outcomes_df = imports.import_files(warehouse, schema.PATIENT, str(landing_dir))
    assert rows_of(outcomes_df.select("line_id", "batch_id", "verdict")) == [
        (1, 1, "accepted"),
        (2, 2, "accepted"),
        (3, 2, "malformed"),
        (4, 2, "duplicate_key"),
        (5, 5, "bad_sex"),
    ]
    assert rows_of(warehouse.read("patient")) == [
        (1, "Ana", None, date(1990, 1, 2), "F"),
        (2, "Bo", None, None, "M"),
    ]


def test_file_and_feed_line_ids_do_not_collide(spark, warehouse, tmp_path):
    (tmp_path / "roster.txt").write_text("From,File,\n")
    imports.import_physicians(warehouse, lines(spark, "From,Feed,"))
    imports.import_files(warehouse, schema.PHYSICIAN, str(tmp_path / "roster.txt"))
    assert [row[2] for row in rows_of(warehouse.read("physician"))] == ["Feed", "File"]


@pytest.mark.parametrize(
    "content", ["care_level,bed_id\n1,2\n", "bed_id,care_level\n1,high\n"]
)
def test_read_csv_fails_on_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "beds.csv").write_text(content)
    with pytest.raises(Py4JJavaError):
        deliveries.read_csv(spark, str(tmp_path), schema.BED).collect()


def test_csv_quoting_distinguishes_empty_string_from_null(spark, tmp_path):
    header = ",".join(schema.PHYSICIAN.columns)
    (tmp_path / "staff.csv").write_text(
        f'{header}\n1,"",,"Ear, ""nose""\nand throat"\n'
    )
    df = deliveries.read_csv(spark, str(tmp_path), schema.PHYSICIAN)
    assert rows_of(df) == [(1, "", None, 'Ear, "nose"\nand throat')]


def test_large_csv_file_is_split_across_partitions(spark, tmp_path):
    texts = ['say "when"', "a,b", "", None, " padded ", "#1", "é😀", '"']

    def write_csv(name: str, rows: list[tuple], line_sep: str) -> list[tuple]:
        def quote_field(value: object) -> str:
            return "" if value is None else '"' + str(value).replace('"', '""') + '"'

        csv_records = [
            ",".join(map(quote_field, row)) for row in [schema.PHYSICIAN.columns, *rows]
        ]
        (tmp_path / name).write_bytes(line_sep.join(csv_records).encode())
        return rows

    def read_with_partition_count() -> tuple[int, list[tuple]]:
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
            df = deliveries.read_csv(spark, str(tmp_path), schema.PHYSICIAN)
            collected = df.selectExpr("spark_partition_id()", "*").collect()
        return len({row[0] for row in collected if row[1] >= 0}), [
            row[1:] for row in collected
        ]

    single_line_rows = [
        (n, texts[n % 8], texts[n % 7], texts[n % 5]) for n in range(20_000)
    ]
    multiline_rows = [(-n, "two\nlines", '"\n"', "x") for n in range(1, 5000)]
    expected = []
    for name, rows, line_sep in (
        ("plain.csv", single_line_rows, "\r\n"),
        ("line breaks.csv", multiline_rows, "\n"),
    ):
        expected += write_csv(name, rows, line_sep)
        partition_count, actual = read_with_partition_count()
        assert partition_count >= 10
        assert_same_rows(actual, expected)
