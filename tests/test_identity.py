from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from tests.support import (
    ENCRYPTION_KEY,
    create_df,
    rows_of,
    fetch_sql_rows,
    write_extract,
)
from wardflow.changes.identity import (
    COMMON_NAME_REASON,
    build_crosswalk,
    merge_patients,
    resolve_identities,
)
from wardflow.plans.changes import duplicate_registrations, merge_duplicate_patients
from wardflow.plans.specs import get_sql_spec
from wardflow.schema import PATIENT, PATIENT_ADDRESS, RECORD_TABLES

BORN = date(1970, 1, 1)
OTHER_DAY = date(1995, 5, 5)
# All patient data in this file is synthetic. These rows exist only to make the other names rare.
UNRELATED_PATIENTS = [
    (n, f"given{n}", f"family{n}", BORN - timedelta(n)) for n in range(1000, 1900)
]


def resolve_survivors(spark, patients, homes=()) -> dict[int, int]:
    patients_df = create_df(spark, PATIENT, patients + UNRELATED_PATIENTS)
    matches = resolve_identities(patients_df, create_df(spark, PATIENT_ADDRESS, homes))
    return dict(matches.survivors.collect())


def test_fuzzy_name_matches_resolve_transitively_to_lowest_id(spark):
    patients = [
        (5, "Maren", "Holt", BORN, "F"),
        (3, " MARAN", "holt ", BORN, "f"),
        (7, "Maren", "Holtz", BORN, "F"),
        (8, "Maren", "Holt", BORN, None),
        (9, "Maren", "Holt", OTHER_DAY, "F"),
        (10, "Marek", "Holt", BORN, "M"),
        (11, None, "Holt", BORN, "F"),
    ]
    assert resolve_survivors(spark, patients) == {5: 3, 7: 3, 8: 3}


def test_common_name_match_requires_shared_address(spark):
    same_name_patients = [
        (100 + n, "Jo", "Roe", BORN + timedelta(n + 1), "M") for n in range(300)
    ]
    patients = [(n, "Jo", "Roe", BORN, "M") for n in (1, 2, 3)]
    assert resolve_survivors(
        spark, patients + same_name_patients, homes=[(1, 50), (2, 51), (3, 51)]
    ) == {3: 2}


def test_unmerged_matches_are_reported_with_reason(spark, tmp_path):
    same_name_patients = [
        (100 + n, "Jo", "Roe", BORN + timedelta(n + 1), "M") for n in range(300)
    ]
    patients = (
        [(n, "Jo", "Roe", BORN, "M") for n in (1, 2)]
        + same_name_patients
        + UNRELATED_PATIENTS
    )
    extract_dir = write_extract(tmp_path, patient=patients)
    strict_df = merge_duplicate_patients(spark, extract_dir).where(
        "merged OR held_back_reason IS NOT NULL"
    )
    assert rows_of(strict_df) == [(2, 2, 0, False, 1, COMMON_NAME_REASON)]
    lenient_df = merge_duplicate_patients(spark, extract_dir, max_namesakes=1.0)
    assert rows_of(lenient_df.where("merged")) == [(2, 1, 0, True, None, None)]


def test_missing_birth_date_is_imputed_only_when_unambiguous(spark):
    patients = [
        *[(1, "Ida", "Voss", BORN, "F"), (2, "Ida", "Voss", None, "F")],
        *[
            (3, "Max", "Voss", BORN, "M"),
            (4, "Max", "Voss", OTHER_DAY, "M"),
            (5, "Max", "Voss"),
        ],
    ]
    assert resolve_survivors(spark, patients, homes=[(n, 50) for n in range(1, 6)]) == {
        2: 1
    }


def test_merge_reassigns_records_and_keeps_keys_unique(spark, tmp_path, warehouse):
    extract_dir = write_extract(
        tmp_path / "extract",
        patient=[
            (1, "Ida", "Voss", BORN, "F"),
            (2, "Ida", "Vos", BORN, "F"),
            *UNRELATED_PATIENTS,
        ],
        admission=[(1, 1), (2, 2), (3, 1000), (4, None)],
        patient_examination=[(7, 1, None, "Normal"), (7, 2, None, "Abnormal"), (8, 2)],
    )
    for _ in range(2):
        result_df = merge_duplicate_patients(
            spark, extract_dir, warehouse.root, ENCRYPTION_KEY
        )
        expected = [(1, 1, 0, False), (2, 1, 3, True), (1000, 1000, 0, False)]
        assert rows_of(result_df)[:3] == [(*row, None, None) for row in expected]
    admissions_df = warehouse.read("admission").select("admission_id", "patient_id")
    assert rows_of(admissions_df) == [(1, 1), (2, 1), (3, 1000), (4, None)]
    columns = ["examination_id", "patient_id", "exam_result"]
    retained_df, displaced_df = (
        warehouse.read(f"patient_examination{suffix}") for suffix in ("", "_displaced")
    )
    assert rows_of(retained_df.select(columns)) == [(7, 1, "Normal"), (8, 1, None)]
    assert rows_of(displaced_df.select(*columns, "former_patient_id")) == [
        (7, 1, "Abnormal", 2)
    ]


def test_crosswalk_resolves_aliases_across_successive_merges(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append("patient", create_df(spark, PATIENT, [(1,), (2,), (3,)]))
    for pair in [(3, 2), (2, 1)]:
        survivors_df = create_df(
            spark, "patient_id bigint, surviving_patient_id bigint", [pair]
        )
        merge_patients(warehouse, survivors_df)
    assert [row[:2] for row in rows_of(build_crosswalk(warehouse.snapshot()))] == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_merge_preserves_all_records_in_realistic_extract(spark, sample_dir, warehouse):
    result = merge_duplicate_patients(
        spark, sample_dir, warehouse.root, ENCRYPTION_KEY
    ).collect()
    survivor_by_id = {row.patient_id: row.surviving_patient_id for row in result}
    candidate_pairs = fetch_sql_rows(sample_dir, get_sql_spec(duplicate_registrations))
    assert sum(
        survivor_by_id[a] == survivor_by_id[b] for a, b, _ in candidate_pairs
    ) >= 0.9 * len(candidate_pairs)
    assert sum(row.merged for row in result) <= len(candidate_pairs)

    snapshot = warehouse.snapshot()
    for table in (table for table in RECORD_TABLES if table.foreign_keys):
        source_rows = fetch_sql_rows(sample_dir, f"SELECT patient_id FROM {table.name}")
        table_names = [
            name
            for name in (table.name, f"{table.name}_displaced")
            if snapshot.has(name)
        ]
        stored_counts = Counter(
            row.patient_id
            for name in table_names
            for row in snapshot.read(name).collect()
        )
        assert stored_counts == Counter(
            survivor_by_id.get(patient_id, patient_id) for (patient_id,) in source_rows
        )
