from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.support import ENCRYPTION_KEY, parse_ts, create_df, rows_of
from wardflow.changes.assignments import UNKNOWN_BED_ERROR
from wardflow.functions.crypto import Cipher, row_context
from wardflow.loading import writes
from wardflow.loading.database import create_tables
from wardflow.loading.writes import WriteRejectedError
from wardflow.schema import (
    ADMISSION,
    BED,
    MEDICAL_HISTORY,
    PATIENT,
    PATIENT_BED,
    PHYSICIAN,
    TABLES,
)

CLOCK = parse_ts("2020-08-19")
MAY = parse_ts("2020-05-01")
JUNE = parse_ts("2020-06-01")
JULY = parse_ts("2020-07-01")


@pytest.fixture
def ward(spark, warehouse):
    """Seed the warehouse with three patients.

    Patient 1 has two admissions and an ended bed assignment, patient 2 has one admission, and
    patient 3 is a child.
    """
    seed_data = {
        "patient": [(1,), (2,), (3, None, None, date(2015, 1, 1))],
        "bed": [(10, 1), (11, 2)],
        "care_catalog": [(5, "condition")],
        "admission": [(1, 1, MAY, JUNE), (2, 1, JUNE), (3, 2, MAY, JUNE)],
        "patient_bed": [(1, 10, 1, MAY, JUNE), (2, 10, 1, JUNE), (3, 11, 2, MAY)],
    }
    create_tables(warehouse)
    with warehouse.transaction() as tx:
        for table_name, rows in seed_data.items():
            tx.append(table_name, create_df(spark, TABLES[table_name], rows))
    return warehouse


def test_insert_matches_columns_by_name_and_parses_date_strings(spark, ward):
    df = create_df(spark, "admission_date string, patient_id int", [("2020/07/01", 2)])
    writes.insert(ward, ADMISSION, df, clock=CLOCK)
    assert rows_of(ward.read("admission"))[-1] == (4, 2, JULY, None, None, None, None)
    with pytest.raises(ValueError, match="no column ward"):
        writes.insert(ward, ADMISSION, df.withColumn("ward", lit(1)))


def test_key_sequence_continues_after_delete_and_resets_after_recreate(spark, ward):
    def insert_physicians(*names: str) -> list[tuple]:
        df = create_df(spark, "a string, b string, c string", zip(names))
        inserted = writes.insert(
            ward, PHYSICIAN, writes.rename_columns_by_position(df, PHYSICIAN)
        )
        return rows_of(inserted.select("physician_id", "first_name"))

    assert insert_physicians("Cy", "Al", "Al") == [(1, "Al"), (2, "Al"), (3, "Cy")]
    writes.delete_all(ward, PHYSICIAN)
    assert insert_physicians("Di") == [(4, "Di")]
    writes.recreate(ward, PHYSICIAN)
    assert insert_physicians("Ed") == [(1, "Ed")]
    assert ward.read("physician").count() == 1


@pytest.mark.parametrize(
    ("table", "columns", "rows", "faults"),
    [
        (
            ADMISSION,
            "patient_id int",
            [(1,), (3,), (9,)],
            {"too_young": 1, "unknown_patient": 1},
        ),
        (ADMISSION, "admission_type string", [("Regular",)], {"null_reference": 1}),
        (
            ADMISSION,
            "patient_id int, admission_date string",
            [(1, "soon")],
            {"malformed": 1},
        ),
        (
            PATIENT,
            "last_name string",
            [("x" * 51,), ("x" * 50 + " ",)],
            {"too_long": 1},
        ),
        (BED, "bed_id int", [(12,), (12,), (10,), (13,)], {"duplicate_key": 2}),
        (BED, "care_level int", [(1,)], {"null_key": 1}),
    ],
)
def test_invalid_row_rejects_entire_insert(spark, ward, table, columns, rows, faults):
    before = ward.snapshot()
    with pytest.raises(WriteRejectedError) as exc_info:
        writes.insert(ward, table, create_df(spark, columns, rows), clock=CLOCK)
    assert exc_info.value.faults == faults
    assert rows_of(ward.read(table.name)) == rows_of(before.read(table.name))
    assert ward.snapshot().last_key(table.name) == before.last_key(table.name)


def test_insert_rejects_unknown_bed_but_allows_occupied_bed(spark, ward):
    schema = "bed_id int, patient_id int"
    with pytest.raises(WriteRejectedError, match=UNKNOWN_BED_ERROR):
        writes.insert(ward, PATIENT_BED, create_df(spark, schema, [(10, 2), (99, 2)]))
    inserted = writes.insert(ward, PATIENT_BED, create_df(spark, schema, [(10, 2)]))
    assert rows_of(inserted) == [(4, 10, 2, None, None)]


@pytest.mark.parametrize("empty", [writes.delete_all, writes.recreate])
def test_cannot_empty_table_referenced_by_foreign_key(ward, empty):
    with pytest.raises(WriteRejectedError, match="named_by_patient_bed"):
        empty(ward, BED)
    assert ward.read("bed").count() == 2


@pytest.mark.parametrize(
    ("updates", "discharges"),
    [
        pytest.param([(2, JULY)], [JULY, JULY, JUNE], id="every stay takes the date"),
        pytest.param([(3, None)], [JUNE, None, JUNE], id="no released bed, no change"),
        pytest.param(
            [(2, None)], [None, None, JUNE], id="a released bed lets a null through"
        ),
        pytest.param(
            [(2, JULY), (3, None)], [JULY, JULY, None], id="one gate for all patients"
        ),
        pytest.param([(1, JULY), (2, MAY)], [MAY, MAY, JUNE], id="the highest id wins"),
        pytest.param(
            [(1, None)], [JUNE, None, JUNE], id="the gate looks after the update"
        ),
    ],
)
def test_bed_end_dates_propagate_to_admissions(spark, ward, updates, discharges):
    source = create_df(spark, "patient_bed_id int, end_date timestamp_ntz", updates)
    writes.update_from(ward, PATIENT_BED, source, ["patient_bed_id"])
    end_dates = dict(
        ward.read("patient_bed").select("patient_bed_id", "end_date").collect()
    )
    assert end_dates == {1: JUNE, 2: None, 3: None} | dict(updates)
    assert [admission[3] for admission in rows_of(ward.read("admission"))] == discharges


def test_update_enforces_constraints(spark, ward):
    source = create_df(
        spark, "patient_id int, discharge_type string", [(1, "Gone"), (2, "Dead")]
    )
    with pytest.raises(WriteRejectedError, match=r"bad_discharge_type \(2\)"):
        writes.update_from(ward, ADMISSION, source, ["patient_id"], clock=CLOCK)
    with pytest.raises(ValueError, match="key of admission"):
        writes.update_from(
            ward, ADMISSION, source.withColumn("admission_id", lit(1)), []
        )


def test_medical_history_writes_require_encryption_key(spark, ward):
    cipher = Cipher(spark, ENCRYPTION_KEY)
    schema = "medical_condition_id int, patient_id int, current_condition string"
    df = create_df(spark, schema, [(5, 1, "Cured")])
    with pytest.raises(ValueError, match="without a key"):
        writes.insert(ward, MEDICAL_HISTORY, df)
    writes.insert(ward, MEDICAL_HISTORY, df, cipher=cipher)
    updates = create_df(spark, "patient_id int, end_date string", [(1, "2019/01/02")])
    writes.update_from(ward, MEDICAL_HISTORY, updates, ["patient_id"], cipher=cipher)
    status = cipher.decrypt(col("current_condition"), row_context(MEDICAL_HISTORY))
    stored = ward.read("medical_history").select("end_date", status)
    assert rows_of(stored) == [(date(2019, 1, 2), "Cured")]
