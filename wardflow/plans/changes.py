"""Batch jobs that apply the bed change feed or merge patient registrations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardflow.changes import archive, assignments, discharge, identity, versions
from wardflow.functions.crypto import Cipher
from wardflow.functions.time import DEFAULT_CLOCKS, Clock, length_of_stay
from wardflow.loading import database
from wardflow.operators.joins import bloom_left_join
from wardflow.plans.setup import open_cipher, open_warehouse
from wardflow.reports import sql
from wardflow.schema import ADMISSION, BED, PATIENT, PATIENT_BED, RECORD_TABLES
from wardflow.sources.extract import Extract
from wardflow.sources.warehouse import Warehouse


def propagate_discharge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
) -> DataFrame:
    """Apply all bed updates as one statement, propagate discharges, and return all admissions.

    Wards already record bed releases, so this saves them from entering the discharge again.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir, PATIENT_BED, ADMISSION)
    updated_patients = discharge.apply_as_one_statement(
        warehouse, extract.read("bed_change")
    )
    update_flags = updated_patients.withColumn("rewritten", lit(True))
    return bloom_left_join(
        warehouse.read("admission"), update_flags, "patient_id"
    ).select(
        "admission_id",
        "patient_id",
        "discharge_date",
        "discharge_type",
        col("rewritten").isNotNull().alias("rewritten"),
        length_of_stay(clock or DEFAULT_CLOCKS.after_feed).alias("length_of_stay"),
    )


def live_inpatient_board(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
) -> DataFrame:
    """Apply the bed change feed to validated tables, and query inpatients and their beds with SQL.

    Shows current inpatients, their length of stay, and the number of free beds at the same care
    level. Errors for rejected statements are stored in the ``bed_insert_quarantine`` table.
    """
    extract = Extract(spark, data_dir)
    clock = clock or DEFAULT_CLOCKS.after_feed
    warehouse = open_warehouse(extract, warehouse_dir)
    build_counts = database.get_build_counts(warehouse.snapshot())
    if missing_tables := [
        t for t in (PATIENT, BED, ADMISSION, PATIENT_BED) if t.name not in build_counts
    ]:
        database.build_database(
            warehouse, extract, cipher=None, clock=clock, tables=missing_tables
        )
    sql.register_warehouse(warehouse, clock)
    discharge.apply_feed(warehouse, extract.read("bed_change"))
    return sql.inpatient_board(spark)


def replay_discharge_statements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the bed updates statement by statement, and report the effect of each.

    Use it to recover from an outage, or to trace how a discharge date was set.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir, PATIENT_BED, ADMISSION)
    changes = extract.read("bed_change")
    with warehouse.transaction() as tx:
        discharge.apply_statements(tx, changes)
    return discharge.build_statement_report(warehouse.snapshot(), changes)


def guarded_bed_insert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new assignments, and return each one's generated key or statement error.

    Validation prevents a patient from being assigned to a nonexistent bed.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir, PATIENT_BED)
    assignments.insert_with_validation(warehouse, extract.read("bed_change"), extract)
    outcomes = assignments.BED_INSERTS.outcomes(warehouse)
    return outcomes.select(
        "change_id", "statement_id", "error_message", *PATIENT_BED.columns
    )


def merge_bed_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the whole bed change feed, and return all assignments with their merge actions.

    Brings a replica of the table up to date, even if the changes arrived out of order.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir, PATIENT_BED)
    assignments.merge_changes(warehouse, extract.read("bed_change"), extract)
    return assignments.with_merge_actions(warehouse.snapshot())


def assignment_version_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store every version of each bed assignment with its validity period (SCD Type 2).

    This supports point-in-time queries for audits.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    existing = extract.read("patient_bed")
    changes = extract.read("bed_change")
    return versions.write_version_history(warehouse, existing, changes)


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of registrations with the same birth date and near-identical names.

    Duplicate registrations split a patient's history. This job is read-only and lists candidates.
    """
    return identity.find_duplicate_pairs(Extract(spark, data_dir).read("patient"))


def merge_duplicate_patients(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    key: bytes | None = None,
    max_namesakes: float = 0.01,
) -> DataFrame:
    """Merge each patient's records under one id, and return the crosswalk of all registrations.

    Readmissions and prior conditions are only detected when a patient's records share one id. A
    match is left unmerged, and listed with the reason, if the expected number of other people with
    the same name and birth date exceeds ``max_namesakes`` and no address confirms it.
    """
    cipher = open_cipher(spark, key, warehouse_dir)
    warehouse = _open_patient_warehouse(Extract(spark, data_dir), warehouse_dir, cipher)
    read = warehouse.read
    matches = identity.resolve_identities(
        read("patient"), read("patient_address"), max_namesakes
    )
    identity.merge_patients(warehouse, matches.survivors, cipher)
    return identity.build_crosswalk(warehouse.snapshot()).join(
        matches.held_back, "patient_id", "left"
    )


def archive_inactive_patients(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    key: bytes | None = None,
    cutoff: Clock = datetime(2021, 1, 1),
) -> DataFrame:
    """Archive patients whose care ended before the cutoff, and return all archived patients.

    Keeps the live tables small. A patient's records move together to preserve referential integrity.
    """
    cipher = open_cipher(spark, key, warehouse_dir)
    warehouse = _open_patient_warehouse(Extract(spark, data_dir), warehouse_dir, cipher)
    archive.archive_inactive(warehouse, cutoff)
    return archive.summarize_archived_patients(warehouse.snapshot())


def _open_patient_warehouse(
    extract: Extract, warehouse_dir: str | None, cipher: Cipher
) -> Warehouse:
    warehouse = open_warehouse(extract, warehouse_dir)
    patient_tables = [table for table in RECORD_TABLES if "patient_id" in table.columns]
    database.copy_tables(warehouse, extract, patient_tables, cipher)
    return warehouse
