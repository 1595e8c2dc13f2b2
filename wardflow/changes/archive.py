"""Move inactive patients and all their records from the live tables to archive tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_and,
    col,
    count,
    isnull,
    lit,
    when,
)

from wardflow.functions.logic import any_of
from wardflow.functions.time import Clock, clock_column
from wardflow.operators.joins import skew_join, union_all
from wardflow.schema import LOADED_TABLES, PATIENT, RECORD_TABLES
from wardflow.session import run_concurrently
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Snapshot, Warehouse

# Table name -> (row count column in the summary, care timestamp columns).
_ARCHIVE_SPECS = {
    "admission": ("admissions", ("admission_date", "discharge_date")),
    "patient_bed": ("assignments", ("start_date", "end_date")),
    "treatment_result": ("courses", ("start_date", "end_date")),
    "patient_examination": ("examinations", ("exam_date",)),
    "medical_history": ("history_rows", ()),
    "patient_address": ("address_links", ()),
}


def get_archive_table_name(table_name: str) -> str:
    return f"{table_name}_archive"


def archive_inactive(warehouse: Warehouse, cutoff: Clock) -> None:
    """Atomically archive registered patients whose care timestamps all precede the cutoff.

    Patients with a null care timestamp, or none at all, are not archived. Rows are moved
    unchanged, so statuses stay encrypted.
    """
    with warehouse.transaction() as tx:
        patient_tables = [
            t.name
            for t in (*RECORD_TABLES, *LOADED_TABLES)
            if "patient_id" in t.columns
        ]
        table_names = list(filter(tx.has, patient_tables))
        for name in table_names:
            tx.create(get_archive_table_name(name), tx.schema(name), by="patient_id")
        inactive = materialize(_find_inactive_patients(tx, cutoff))

        def archive_table(name: str) -> None:
            flagged = skew_join(tx.read(name), inactive, "patient_id", "left")
            target = when(col("_inactive"), get_archive_table_name(name)).otherwise(
                name
            )
            tx.truncate(name)
            tx.route(flagged, target, [name, get_archive_table_name(name)])

        if not inactive.isEmpty():
            run_concurrently(tx.spark, archive_table, table_names)


def summarize_archived_patients(tables: Snapshot) -> DataFrame:
    """Return each archived patient's ``last_care_at`` and row count per archive table."""
    records = [tables.read(get_archive_table_name(PATIENT.name)).select("patient_id")]
    for name, (count_col, timestamp_cols) in _ARCHIVE_SPECS.items():
        summary_cols = lit(True).alias(count_col), _max_timestamp(timestamp_cols).alias(
            "at"
        )
        records.append(
            tables.read(get_archive_table_name(name)).select(
                "patient_id", *summary_cols
            )
        )
    counts = [
        count(count_col).alias(count_col) for count_col, _ in _ARCHIVE_SPECS.values()
    ]
    return (
        union_all(records)
        .groupBy("patient_id")
        .agg(F.max("at").alias("last_care_at"), *counts)
    )


def _find_inactive_patients(tables: Snapshot, cutoff: Clock) -> DataFrame:
    def ended_before_cutoff(timestamp_cols: tuple[str, ...]) -> Column:
        return ~any_of(map(isnull, timestamp_cols)) & (
            _max_timestamp(timestamp_cols) < clock_column(cutoff)
        )

    care_events = union_all(
        tables.read(name).select(
            "patient_id", ended_before_cutoff(timestamp_cols).alias("over")
        )
        for name, (_, timestamp_cols) in _ARCHIVE_SPECS.items()
        if timestamp_cols
    )
    inactive = (
        care_events.groupBy("patient_id")
        .agg(bool_and("over").alias("_inactive"))
        .where("_inactive")
    )
    return inactive.join(tables.read(PATIENT.name), "patient_id", "left_semi")


def _max_timestamp(timestamp_cols: tuple[str, ...]) -> Column:
    return array_max(array(*timestamp_cols).cast("array<timestamp_ntz>"))
