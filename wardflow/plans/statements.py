"""Maintenance jobs built from individual atomic write statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from wardflow import facts, schema
from wardflow.functions.logic import collection_literal
from wardflow.functions.time import Clock, clock_column
from wardflow.integrity.rules import ACCEPTED, filter_valid_rows
from wardflow.loading import database, writes
from wardflow.operators.joins import anti_join, semi_join
from wardflow.operators.picking import filter_not_null
from wardflow.plans.setup import open_cipher, open_warehouse
from wardflow.reports import beds, stays
from wardflow.sources.extract import Extract


def create_typed_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Create all tables, copy in the raw records as is, and return the data dictionary."""
    extract = Extract(spark, data_dir)
    cipher = open_cipher(spark, key, warehouse_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    database.copy_tables(warehouse, extract, schema.RECORD_TABLES, cipher)
    database.create_tables(warehouse)
    return database.data_dictionary(warehouse.snapshot())


def load_beds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert all beds, matching columns by position and preserving source IDs."""
    extract = Extract(spark, data_dir)
    source_beds = writes.rename_columns_by_position(extract.read("bed"), schema.BED)
    return writes.insert(
        open_warehouse(extract, warehouse_dir), schema.BED, source_beds
    )


def load_admissions_strictly(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
) -> DataFrame:
    """Insert admissions atomically, and return row counts per verdict and the total stored."""
    extract = Extract(spark, data_dir)
    table = schema.ADMISSION
    warehouse = open_warehouse(extract, warehouse_dir)
    with warehouse.transaction() as tx:
        tx.declare(table)
    try:
        inserted = writes.insert(
            warehouse, table, extract.read(table.name), (), extract, clock
        )
        verdict_counts = {ACCEPTED: inserted.count()}
    except writes.WriteRejectedError as exc:
        verdict_counts = exc.faults
    counts_map = collection_literal(verdict_counts, "map<string,bigint>")
    row_count = warehouse.read(table.name).agg(count("*").alias("rows_stored"))
    return row_count.select(
        explode(counts_map).alias("verdict", "rows_offered"), "rows_stored"
    )


def register_unknown_patients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert a placeholder record for each admitted patient missing from the patient table."""
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir, schema.PATIENT)
    admissions = warehouse.snapshot().or_else(extract).read("admission")
    admitted_ids = (
        filter_not_null(admissions, "patient_id").select("patient_id").distinct()
    )
    unmatched_ids = anti_join(admitted_ids, warehouse.read("patient"), "patient_id")
    placeholders = unmatched_ids.select(
        lit("Unregistered").alias("last_name"), "patient_id"
    )
    return writes.insert(warehouse, schema.PATIENT, placeholders)


def number_addresses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert distinct valid addresses, assigning surrogate keys in alphabetical order."""
    extract = Extract(spark, data_dir)
    table = schema.ADDRESS
    distinct_addresses = (
        extract.read("patient_address").select(table.value_columns).distinct()
    )
    warehouse = open_warehouse(extract, warehouse_dir)
    return writes.insert(warehouse, table, filter_valid_rows(distinct_addresses, table))


def assign_proposed_beds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
) -> DataFrame:
    """Insert an assignment starting at ``clock`` for each registered inpatient allocated a bed."""
    extract = Extract(spark, data_dir)
    table = schema.PATIENT_BED
    warehouse = open_warehouse(extract, warehouse_dir, table)
    read = warehouse.snapshot().or_else(extract).read
    registered_admissions = semi_join(read("admission"), read("patient"), "patient_id")
    proposals = beds.propose_allocation(
        registered_admissions, read(table.name), read("bed")
    )
    assignments = filter_not_null(proposals, "bed_id").select(
        "queue_position",
        "bed_id",
        "patient_id",
        clock_column(clock).alias("start_date"),
    )
    return writes.insert(warehouse, table, assignments, ["queue_position"], extract)


def correct_visit_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
) -> DataFrame:
    """Replace self-reported visit counts in valid admissions with recorded prior stay counts."""
    extract = Extract(spark, data_dir)
    table = schema.ADMISSION
    warehouse = open_warehouse(extract, warehouse_dir, table)
    snapshot = warehouse.snapshot().or_else(extract)
    admissions = snapshot.read(table.name)
    counts = stays.earlier_stays(admissions).toDF("admission_id", "frequency_record")
    updates = semi_join(
        counts, filter_valid_rows(admissions, table, snapshot, clock), "admission_id"
    )
    writes.update_from(warehouse, table, updates, ["admission_id"], extract, clock)
    return warehouse.read(table.name)


def carry_over_open_assignments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite assignments with the extract's valid open ones, continuing the key sequence."""
    extract = Extract(spark, data_dir)
    table = schema.PATIENT_BED
    warehouse = open_warehouse(extract, warehouse_dir, table)
    parents = warehouse.snapshot().or_else(extract)
    assignments = filter_valid_rows(
        facts.open_assignments(extract.read(table.name)), table, parents
    )
    return writes.overwrite(
        warehouse, table, assignments.drop(*table.key), parents=extract
    )


def renumber_courses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recreate the course table from distinct valid courses, assigning keys in start date order."""
    extract = Extract(spark, data_dir)
    table = schema.TREATMENT_RESULT
    warehouse = open_warehouse(extract, warehouse_dir)
    parents = warehouse.snapshot().or_else(extract)
    courses = filter_valid_rows(
        extract.read(table.name).distinct(), table, parents
    ).drop(*table.key)
    return writes.overwrite(
        warehouse, table, courses, ["start_date"], extract, restart_keys=True
    )
