"""Streaming jobs that process all available files and return the resulting table.

Rerunning with the same ``warehouse_dir`` resumes from where the previous run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.changes.discharge import ORIGINS_TABLE
from wardflow.plans.setup import open_warehouse
from wardflow.schema import ADMISSION, BED, PATIENT_ADDRESS, PATIENT_BED
from wardflow.sources.extract import Extract
from wardflow.streaming import beds, care, counts


def stream_discharge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sync discharge dates from the bed change feed and return each with its source statement.

    The result matches applying the statements in commit order, even if they arrive days late.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir, PATIENT_BED, ADMISSION)
    beds.sync_discharges(warehouse, extract.stream("bed_change")).awaitTermination()
    snapshot = warehouse.snapshot()
    stays = snapshot.read("admission").select(
        "admission_id", "patient_id", "discharge_date", "discharge_type"
    )
    origins = snapshot.read(ORIGINS_TABLE).drop("original_date")
    return stays.join(origins, ["admission_id", "patient_id"], "left")


def stream_bed_guard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate that each new assignment in the change feed references an existing bed.

    Invalid rows are quarantined, because failing the stream would block every other ward.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    beds.validate_assignments(
        warehouse, extract.stream("bed_change"), extract
    ).awaitTermination()
    outcomes = beds.BED_GUARD.outcomes(warehouse)
    return outcomes.select(
        "change_id", "verdict", "error_message", *PATIENT_BED.value_columns
    )


def stream_unoccupied_beds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain the table of unoccupied beds from the bed change feed.

    This lets the admission desk read a small table instead of scanning all assignments.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir, BED, PATIENT_BED)
    beds.track_free_beds(warehouse, extract.stream("bed_change")).awaitTermination()
    return warehouse.read(beds.FREE_BEDS)


def stream_hourly_bed_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count changes, releases and late events in the bed change feed per hour.

    A drop in changes or a rise in late events indicates that a ward's system has stalled.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    counts.monitor_bed_feed(warehouse, extract.stream("bed_change")).awaitTermination()
    return warehouse.read(counts.HOURLY_CHANGES)


def stream_sliding_admissions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain admission counts per state over a seven-day sliding window.

    A full-week window smooths out the weekend dip, so an increase reflects a real trend.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir, PATIENT_ADDRESS)
    counts.count_weekly_admissions(
        warehouse, extract.stream("admission")
    ).awaitTermination()
    return warehouse.read(counts.WEEKLY_ADMISSIONS)


def stream_treatment_sessions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize the stream of treatment starts by patient.

    Sessions show active care even where no admission was recorded.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    care.sessionize_treatments(
        warehouse, extract.stream("treatment_result")
    ).awaitTermination()
    return warehouse.read(care.SESSIONS).drop("last_day")


def stream_severe_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each admission followed by a severe test result within two days.

    These patients may need a higher level of care than they were admitted to.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    stays = extract.stream("admission")
    exam_results = extract.stream("patient_examination")
    care.raise_severe_alerts(warehouse, stays, exam_results).awaitTermination()
    return warehouse.read(care.ALERTS)
