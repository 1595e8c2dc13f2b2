"""Jobs that load raw records and delivered files into a warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from wardflow import schema
from wardflow.functions.crypto import Cipher, row_context
from wardflow.functions.time import Clock
from wardflow.integrity.rules import is_accepted
from wardflow.loading import complete, database, history, imports, merges, records
from wardflow.operators.joins import bloom_left_join
from wardflow.plans.setup import open_cipher, open_warehouse
from wardflow.reports.sql import register_warehouse
from wardflow.schema import Table
from wardflow.sources import deliveries
from wardflow.sources.extract import Extract
from wardflow.sources.scratch import scratch_path
from wardflow.sources.warehouse import Warehouse


def build_hospital_database(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
    key: bytes | None = None,
) -> DataFrame:
    """Build a validated, encrypted warehouse with its report views, and reconcile row counts.

    Run this job first; the other batch loaders and the streaming jobs keep its output up to date.
    """
    extract = Extract(spark, data_dir)
    cipher = open_cipher(spark, key, warehouse_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    database.build_database(warehouse, extract, cipher, clock)
    database.create_tables(warehouse)
    register_warehouse(warehouse, clock, cipher)
    return database.build_report(warehouse.snapshot())


def build_and_load_deliveries(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
    key: bytes | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Populate all fifteen tables, load every delivery, and reconcile row counts per table.

    This is the entry point for a nightly run. Deliveries are the extract's lines and the files in
    ``inbox_dir/<table>``. Each is validated against the stored data and loaded at most once.
    """
    extract = Extract(spark, data_dir)
    cipher = open_cipher(spark, key, warehouse_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    complete.build_all_tables(warehouse, extract, cipher, clock)
    complete.load_deliveries(warehouse, extract, inbox_dir, clock)
    register_warehouse(warehouse, clock, cipher)
    return complete.reconcile_row_counts(warehouse.snapshot())


def import_patients(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
) -> DataFrame:
    """Import delivered patient files and return the validation result for each line.

    Source IDs are preserved because other systems use them. Invalid lines do not fail the file.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir, schema.PATIENT)
    return _import_files(extract, warehouse, schema.PATIENT, clock)


def import_patient_symptoms(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import delivered symptom files and return the validation result for each line.

    Symptoms arrive only as text, so this is where their constraints are first enforced.
    """
    extract = Extract(spark, data_dir)
    return _import_files(
        extract, open_warehouse(extract, warehouse_dir), schema.PATIENT_SYMPTOM
    )


def _import_files(
    extract: Extract, warehouse: Warehouse, table: Table, clock: Clock = None
) -> DataFrame:
    staging_dir = scratch_path(extract.spark, "delivery")
    deliveries.write_numbered_files(extract.lines(table.name), staging_dir)
    lines = deliveries.read_numbered_files(extract.spark, staging_dir)
    imports.import_lines(warehouse, table, lines, extract, clock)
    accepted_cols = [
        when(is_accepted(), col(name)).alias(name) for name in table.columns
    ]
    return (
        imports.get_import_ledger(table)
        .outcomes(warehouse)
        .select("line_id", "verdict", *accepted_cols)
    )


def add_physicians(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append the delivered roster and return all physicians with their source line IDs.

    The roster is not deduplicated, because two physicians may share a name.
    """
    extract = Extract(spark, data_dir)
    table = schema.PHYSICIAN
    warehouse = open_warehouse(extract, warehouse_dir, table)
    imports.import_physicians(warehouse, extract.lines(table.name))
    lineage = warehouse.read(imports.get_import_ledger(table).journal).select(
        "physician_id", "line_id"
    )
    return warehouse.read(table.name).join(lineage, "physician_id", "left")


def insert_admissions_named(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
) -> DataFrame:
    """Insert admissions from ``name=value`` input lines and return the inserted rows.

    Front desks may omit fields or send them in any order; the admission rules cover omitted ones.
    """
    extract = Extract(spark, data_dir)
    table = schema.ADMISSION
    warehouse = open_warehouse(extract, warehouse_dir, table)
    imports.import_admissions(warehouse, extract.lines(table.name), extract, clock)
    inserted = warehouse.read(imports.get_import_ledger(table).journal)
    return inserted.select("admission_id", "line_id", *table.value_columns)


def insert_examinations_multirow(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each delivered batch of test results atomically and return the inserted rows.

    Each batch is one lab report, and a partial report would be misleading.
    """
    extract = Extract(spark, data_dir)
    table = schema.PATIENT_EXAMINATION
    warehouse = open_warehouse(extract, warehouse_dir, table)
    imports.import_atomic_batches(warehouse, table, extract.lines(table.name), extract)
    inserted = warehouse.read(imports.get_import_ledger(table).journal)
    return inserted.select(*table.key, "batch_id", *table.value_columns)


def load_addresses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalize raw addresses into address and link tables, and count patients per address.

    Spelling variants are deduplicated so that each household has a single address.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    records.load_addresses(warehouse, extract.read("patient_address"), extract)
    link_counts = warehouse.read("address_link").groupBy("address_id").count()
    addresses = warehouse.read("address").join(link_counts, "address_id", "left")
    return addresses.select(
        *schema.ADDRESS.columns, zeroifnull("count").alias("linked_patients")
    )


def load_treatment_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate and load valid treatment courses, and return every course's validation result.

    The source often contains duplicates, which would inflate downstream counts.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    records.load_courses(warehouse, extract.read("treatment_result"), extract)
    outcomes = records.COURSE_LOAD.outcomes(warehouse)
    return outcomes.select("treatment_result_id", "verdict", "copies")


def load_history_encrypted(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Encrypt and load valid medical history, and return it with both ciphertext and plaintext.

    Condition status is sensitive, so it must be encrypted at rest.
    """
    extract = Extract(spark, data_dir)
    cipher = open_cipher(spark, key, warehouse_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    history.load_history(warehouse, extract.read("medical_history"), cipher, extract)
    encrypted = warehouse.read("medical_history")
    decrypted = encrypted.withColumn("decrypted_condition", _decrypt_status(cipher))
    return decrypted.withColumnRenamed("current_condition", "encrypted_condition")


def rotate_history_key(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    old_key: bytes | None = None,
    new_key: bytes | None = None,
) -> DataFrame:
    """Re-encrypt the stored history with a new key, and report which key decrypts each row.

    Run this job when a key expires or may have been compromised.
    """
    extract = Extract(spark, data_dir)
    old_cipher, new_cipher = (
        open_cipher(spark, key, warehouse_dir) for key in (old_key, new_key)
    )
    warehouse = open_warehouse(extract, warehouse_dir)
    if not warehouse.snapshot().has("medical_history"):
        history.overwrite_history(
            warehouse, extract.read("medical_history"), old_cipher
        )
    history.rotate_key(warehouse, old_cipher, new_cipher)
    check_cols = {
        "decrypted_condition": _decrypt_status(new_cipher),
        "old_key_reads": history.decrypt_status(old_cipher).isNotNull(),
    }
    return (
        warehouse.read("medical_history")
        .withColumns(check_cols)
        .drop("current_condition")
    )


def _decrypt_status(cipher: Cipher) -> Column:
    return cipher.decrypt(col("current_condition"), row_context(schema.MEDICAL_HISTORY))


def reload_admissions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
) -> DataFrame:
    """Truncate the admission table and reload its valid rows, continuing the key sequence.

    Keys are never reused, so a stale external reference cannot resolve to a different stay.
    """
    return _reload(
        Extract(spark, data_dir), warehouse_dir, schema.ADMISSION, clock=clock
    )


def recreate_bed_assignments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Drop and recreate the assignment table from its valid rows, restarting keys at 1.

    Restarting the sequence is safe because no other table references these keys.
    """
    return _reload(
        Extract(spark, data_dir), warehouse_dir, schema.PATIENT_BED, restart_keys=True
    )


def _reload(
    extract: Extract,
    warehouse_dir: str | None,
    table: Table,
    restart_keys: bool = False,
    clock: Clock = None,
) -> DataFrame:
    warehouse = open_warehouse(extract, warehouse_dir, table)
    records.reload_table(
        warehouse, table, extract.read(table.name), restart_keys, extract, clock
    )
    ledger = records.get_reload_ledger(table)
    key_mapping = warehouse.read(ledger.journal).select(*table.key, ledger.id_column)
    return key_mapping.join(warehouse.read(table.name), list(table.key))


def upsert_patients(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
) -> DataFrame:
    """Upsert patients from input lines and return all patients with their merge action.

    Use this instead of ``import_patients`` for files that contain corrections.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir, schema.PATIENT)
    merge_actions = merges.upsert_patients(warehouse, extract.lines("patient"), clock)
    patients = warehouse.read("patient").join(merge_actions, "patient_id", "left")
    return patients.fillna({"merge_action": "kept"})


def upsert_latest_examinations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert test results, keeping the latest per patient and test, and return the merged table.

    The primary key allows one result per patient and test, and care decisions use the latest.
    """
    extract = Extract(spark, data_dir)
    table = schema.PATIENT_EXAMINATION
    warehouse = open_warehouse(extract, warehouse_dir, table)
    upserted = merges.upsert_examinations(warehouse, extract.lines(table.name))
    return bloom_left_join(warehouse.read(table.name), upserted, table.key)
