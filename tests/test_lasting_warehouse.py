"""Verify that warehouse constraints and job guarantees hold when jobs run in sequence on one warehouse."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import groupby

import pytest

from tests.support import (
    FEED_END_CLOCK,
    ENCRYPTION_KEY,
    OTHER_ENCRYPTION_KEY,
    assert_same_rows,
    parse_ts,
    create_df,
    lines,
    rows_of,
    fetch_sql_rows,
    write_extract,
)
from wardflow import schema
from wardflow.functions.crypto import Cipher
from wardflow.integrity import audits
from wardflow.loading import history, imports, writes
from wardflow.plans import changes, loads, statements, streams, views
from wardflow.plans.specs import get_sql_spec
from wardflow.sources.extract import Extract

BIRTH_DATE = date(1970, 1, 1)


def test_jobs_preserve_referential_integrity_and_build_report(
    spark, awkward_dir, warehouse
):
    report = rows_of(
        loads.build_hospital_database(
            spark, awkward_dir, warehouse.root, key=ENCRYPTION_KEY
        )
    )
    loads.load_history_encrypted(spark, awkward_dir, warehouse.root, ENCRYPTION_KEY)
    incremental_jobs = [
        *(loads.import_patients, loads.import_patient_symptoms, loads.add_physicians),
        *(
            loads.insert_admissions_named,
            loads.insert_examinations_multirow,
            loads.load_addresses,
        ),
        *(
            loads.load_treatment_results,
            changes.guarded_bed_insert,
            changes.merge_bed_changes,
        ),
        *(statements.assign_proposed_beds, statements.correct_visit_counts),
        *(streams.stream_bed_guard, streams.stream_discharge),
    ]
    reload_jobs = [loads.reload_admissions, loads.recreate_bed_assignments]
    overwrite_jobs = [
        statements.carry_over_open_assignments,
        statements.renumber_courses,
    ]
    for jobs in (incremental_jobs, reload_jobs, overwrite_jobs):
        for job in jobs:
            job(spark, awkward_dir, warehouse.root)
        assert (
            audits.find_orphans(warehouse.snapshot(), schema.TABLES.values()).collect()
            == []
        )
    rebuild_report_df = loads.build_hospital_database(
        spark, awkward_dir, warehouse.root, key=ENCRYPTION_KEY
    )
    assert rows_of(rebuild_report_df) == report


def test_deliveries_are_validated_against_stored_rows(spark, tmp_path, warehouse):
    # Synthetic data: patient 2 is rejected by the build, and patient 3 is imported from a delivery.
    delivery_lines = [("admission", f"patient_id={n}") for n in (1, 2, 3)]
    delivery_lines += [
        ("patient", "3,Ida,Voss,,F"),
        ("patient", "1,,,,"),
        ("patient_symptom", "3,7,,"),
    ]
    extract_dir = write_extract(
        tmp_path / "extract",
        patient=[(1, "Ana", "Li", BIRTH_DATE, "F"), (2, None, None, BIRTH_DATE, "?")],
        admission=[(1, 1, parse_ts("2021-06-29")), (2, 2)],
        patient_address=[
            (1, 5, None, "Ulm"),
            (2, 6, None, "Hof"),
            (1, 8, None, None, None, 12),
        ],
        care_catalog=[(7, "symptom"), (8, "treatment"), (9, "treatment")],
        import_line=[(n, n, *line) for n, line in enumerate(delivery_lines)],
    )
    roster_path = tmp_path / "inbox" / "physician" / "roster.txt"
    roster_path.parent.mkdir(parents=True)
    roster_path.write_text("Max,Roe,Skin\nunreadable\n")
    for _ in range(2):
        report = loads.build_and_load_deliveries(
            spark,
            extract_dir,
            warehouse.root,
            key=ENCRYPTION_KEY,
            inbox_dir=str(tmp_path / "inbox"),
        ).collect()
        assert len(report) == 15
        assert {row[0]: row[1:] for row in report if any(row[1:])} == {
            "patient": (1, 1, 1, 2),
            "admission": (1, 2, 1, 3),
            "physician": (0, 1, 1, 1),
            "patient_symptom": (0, 1, 0, 1),
            "patient_address": (1, 0, 0, 1),
            "address": (2, 0, 0, 2),
            "clinical_symptom": (1, 0, 0, 1),
            "treatment": (2, 0, 0, 2),
        }
    assert rows_of(spark.sql("SELECT age FROM patient")) == [(None,), (51,)]
    assert spark.sql("SELECT max(length_of_stay) FROM admission").first() == (2,)

    updates_df = create_df(spark, "address_id bigint, city string", [(5, "Bonn")])
    writes.update_from(warehouse, schema.ADDRESS, updates_df, ["address_id"])
    assert (
        rows_of(spark.sql("SELECT city FROM patient_distribution")) == [("Bonn",)] * 2
    )


@pytest.mark.parametrize(
    "build", [changes.live_inpatient_board, loads.build_and_load_deliveries]
)
def test_build_preserves_previously_imported_rows(spark, tmp_path, warehouse, build):
    # Synthetic data: patient 2 violates a constraint, and patient 3 is imported from a delivery.
    delivery_lines = [
        ("patient", "3,Ida,Voss,,F"),
        *(("patient_symptom", f"{n},7,,") for n in (2, 3)),
    ]
    extract_dir = write_extract(
        tmp_path / "extract",
        patient=[(1,), (2, None, None, BIRTH_DATE, "?")],
        care_catalog=[(7, "symptom")],
        import_line=[(n, n, *line) for n, line in enumerate(delivery_lines)],
    )
    loads.import_patients(spark, extract_dir, warehouse.root)
    loads.import_patient_symptoms(spark, extract_dir, warehouse.root)
    if build is loads.build_and_load_deliveries:
        report = build(spark, extract_dir, warehouse.root, key=ENCRYPTION_KEY).collect()
        assert all(
            row.rows_stored == row.rows_built + row.lines_added for row in report
        )
    else:
        build(spark, extract_dir, warehouse.root)
    for table_name, expected in (
        ("patient", [(1,), (3,)]),
        ("patient_symptom", [(3,)]),
    ):
        assert rows_of(warehouse.read(table_name).select("patient_id")) == expected
        assert rows_of(
            warehouse.read(f"{table_name}_rejects").select("patient_id")
        ) == [(2,)]


def test_build_appends_extract_to_rows_from_other_sources(spark, tmp_path, warehouse):
    extract_dir = write_extract(
        tmp_path / "extract", patient=[(1, "Raw"), (2, "Raw")], bed=[(1, 1)]
    )
    imports.import_lines(
        warehouse, schema.PATIENT, lines(spark, "2,Sent,,,", "3,Sent,,,")
    )
    writes.delete_all(warehouse, schema.BED)
    changes.live_inpatient_board(spark, extract_dir, warehouse.root)
    names_df = warehouse.read("patient").select("patient_id", "first_name")
    assert rows_of(names_df) == [(1, "Raw"), (2, "Sent"), (3, "Sent")]
    rejects_df = warehouse.read("patient_rejects").select("first_name", "verdict")
    assert rows_of(rejects_df) == [("Raw", "duplicate_key")]
    assert warehouse.read("bed").isEmpty()


def test_unoccupied_beds_reflect_writes_from_other_jobs(spark, tmp_path, warehouse):
    release_ts = parse_ts("2021-06-01")
    extract_dir = write_extract(
        tmp_path / "extract",
        patient=[(1,)],
        bed=[(1, 1), (2, 1), (3, 1)],
        patient_bed=[(1, 1, 1), (2, 2, 1)],
        bed_change=[
            (1, 1, "update", release_ts, release_ts, 1, 1, 1, None, release_ts)
        ],
    )

    def get_unoccupied_beds() -> list[tuple]:
        return rows_of(
            streams.stream_unoccupied_beds(spark, extract_dir, warehouse.root)
        )

    assert get_unoccupied_beds() == [(1, 1, release_ts), (3, 1, None)]
    writes.insert(warehouse, schema.BED, create_df(spark, schema.BED, [(4, 2)]))
    updates_df = create_df(spark, "patient_bed_id bigint, bed_id bigint", [(2, 3)])
    extract = Extract(spark, extract_dir)
    writes.update_from(
        warehouse, schema.PATIENT_BED, updates_df, ["patient_bed_id"], extract
    )
    assert get_unoccupied_beds() == [(1, 1, release_ts), (2, 1, None), (4, 2, None)]


def test_admission_counts_use_stored_addresses(spark, tmp_path, warehouse):
    address = (1, 5, None, "Ulm", "Raw")
    admission = (1, 1, parse_ts("2021-06-01"))
    extract_dir = write_extract(
        tmp_path / "extract", patient_address=[address], admission=[admission]
    )
    with warehouse.transaction() as tx:
        tx.append(
            "patient_address",
            create_df(spark, schema.PATIENT_ADDRESS, [(*address[:4], "Stored")]),
        )
    counts_df = streams.stream_sliding_admissions(spark, extract_dir, warehouse.root)
    assert rows_of(counts_df.select("state_name")) == [("stored",)] * 7


def test_key_rotation_reencrypts_all_history_tables(spark, tmp_path, warehouse):
    # Synthetic data: patients 1 and 2 are duplicates, and patient 3 is inactive.
    extract_dir = write_extract(
        tmp_path / "extract",
        patient=[
            (1, "Ida", "Voss", BIRTH_DATE, "F"),
            (2, "Ida", "Vos", BIRTH_DATE, "F"),
            (3,),
        ],
        admission=[(1, 3, parse_ts("2020-04-01"), parse_ts("2020-04-09"))],
        care_catalog=[(7, "condition")],
        medical_history=[
            (7, patient_id, None, None, "Cured") for patient_id in (1, 2, 3, 99)
        ],
    )
    for job in (
        loads.build_hospital_database,
        changes.merge_duplicate_patients,
        changes.archive_inactive_patients,
    ):
        job(spark, extract_dir, warehouse.root, key=ENCRYPTION_KEY)
    with pytest.raises(ValueError, match="must differ"):
        loads.rotate_history_key(
            spark, extract_dir, warehouse.root, ENCRYPTION_KEY, ENCRYPTION_KEY
        )
    loads.rotate_history_key(
        spark, extract_dir, warehouse.root, ENCRYPTION_KEY, OTHER_ENCRYPTION_KEY
    )
    decrypt_exprs = [
        history.decrypt_status(Cipher(spark, key))
        for key in (ENCRYPTION_KEY, OTHER_ENCRYPTION_KEY)
    ]
    for suffix in ("", "_rejects", "_displaced", "_archive"):
        stored_df = warehouse.read(f"medical_history{suffix}")
        assert rows_of(stored_df.select(decrypt_exprs)) == [(None, "Cured")]


def test_duplicate_history_rows_count_once_after_key_rotation(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(history, "_COPIES_AT_ONCE", 1)
    rotated_df = loads.rotate_history_key(
        spark, awkward_dir, warehouse.root, ENCRYPTION_KEY, OTHER_ENCRYPTION_KEY
    )
    assert rotated_df.count() > rotated_df.distinct().count()
    expected = fetch_sql_rows(awkward_dir, get_sql_spec(views.conditions_and_prognosis))
    report_df = views.conditions_and_prognosis(
        spark, awkward_dir, warehouse.root, OTHER_ENCRYPTION_KEY
    )
    assert_same_rows(report_df, expected)
    encrypted_report_df = views.conditions_and_prognosis(
        spark, awkward_dir, warehouse.root
    )
    assert encrypted_report_df.count() == len(expected)


def test_rejected_overwrite_preserves_existing_rows(spark, warehouse):
    writes.insert(warehouse, schema.BED, create_df(spark, schema.BED, [(1, 1)]))
    with pytest.raises(writes.WriteRejectedError):
        writes.overwrite(
            warehouse, schema.BED, create_df(spark, schema.BED, [(2, 1), (2, 2)])
        )
    assert rows_of(warehouse.read("bed")) == [(1, 1)]


def replay_feed_sequentially(spark, change_feed: list[tuple]) -> list[tuple]:
    """Return the expected board by replaying each feed statement on in-memory copies of the SQL tables."""
    ages = dict(spark.sql("SELECT patient_id, age FROM patient").collect())
    bed_levels = dict(spark.table("bed").collect())
    admissions = [list(row[:4]) for row in spark.table("admission").collect()]
    stored_assignments = {
        row[0]: [row[1], row[2], row[4]] for row in spark.table("patient_bed").collect()
    }
    assignments = list(stored_assignments.values())
    for _, rows in groupby(change_feed, key=lambda row: row[1]):
        rows = list(rows)
        inserts = [[row[6], row[7], row[9]] for row in rows if row[2] == "insert"]
        if all(
            bed_id in bed_levels and patient_id in ages
            for bed_id, patient_id, _ in inserts
        ):
            assignments += inserts
        end_dates = {
            row[5]: row[9]
            for row in rows
            if row[2] == "update" and row[5] in stored_assignments
        }
        for key, end_date in end_dates.items():
            stored_assignments[key][2] = end_date
        discharge_dates = {
            stored_assignments[key][1]: end_dates[key] for key in sorted(end_dates)
        }
        if any(
            end_date and patient_id in discharge_dates
            for _, patient_id, end_date in assignments
        ):
            for admission in admissions:
                admission[3] = discharge_dates.get(admission[1], admission[3])

    open_assignments = {
        (bed_id, patient_id)
        for bed_id, patient_id, end_date in assignments
        if not end_date
    }
    unoccupied_counts = Counter(
        bed_levels[bed_id]
        for bed_id in bed_levels.keys() - {bed_id for bed_id, _ in open_assignments}
        if bed_levels[bed_id]
    )
    board_rows = []
    for key, patient_id, admission_date, discharge_date in admissions:
        assigned_levels = [
            bed_levels[bed_id]
            for bed_id, occupant_id in open_assignments
            if occupant_id == patient_id
        ]
        max_level = max(filter(None, assigned_levels), default=None)
        stay_days = (
            (FEED_END_CLOCK.date() - admission_date.date()).days
            if admission_date
            else 0
        )
        if not discharge_date:
            board_rows.append(
                (
                    key,
                    patient_id,
                    ages[patient_id],
                    stay_days,
                    len(assigned_levels),
                    max_level,
                    unoccupied_counts[max_level],
                )
            )
    return board_rows


@pytest.mark.parametrize("extract", ["sample_dir", "awkward_dir"])
def test_inpatient_board_matches_sequential_replay(
    spark, request, tmp_path, warehouse, extract
):
    extract_dir = request.getfixturevalue(extract)
    no_feed_path = tmp_path / "quiet"
    table_names = "patient", "bed", "admission", "patient_bed"
    no_feed_dir = write_extract(
        no_feed_path,
        **{name: fetch_sql_rows(extract_dir, f"FROM {name}") for name in table_names},
    )
    initial_rows = rows_of(
        changes.live_inpatient_board(spark, no_feed_dir, warehouse.root)
    )
    change_feed = fetch_sql_rows(
        extract_dir,
        "SELECT DISTINCT * FROM bed_change ORDER BY statement_id, change_id",
    )
    expected = replay_feed_sequentially(spark, change_feed)
    assert rows_of(expected) != initial_rows
    for _ in range(2):
        assert_same_rows(
            changes.live_inpatient_board(spark, extract_dir, warehouse.root), expected
        )
    assert (
        spark.sql("SELECT count(error_message) FROM bed_insert_quarantine").first()[0]
        > 0
    )
