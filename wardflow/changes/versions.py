"""Bed assignment history as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from wardflow.changes.assignments import COMMIT_ORDER, PERIOD_COLUMNS
from wardflow.operators.joins import skew_join, union_all
from wardflow.operators.ordering import (
    OrderedGroups,
    first_after,
    last_before,
    running_total,
)
from wardflow.sources.warehouse import Warehouse

VERSION_HISTORY_TABLE = "patient_bed_history"


def build_assignment_versions(patient_bed: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each assignment with its validity period.

    The stored row is version 1. Updates that change neither date do not create a new version.
    """
    base_rows = patient_bed.select("patient_bed_id", *PERIOD_COLUMNS)
    updates = changes.where(col("change_kind") == "update").select(
        "patient_bed_id",
        *PERIOD_COLUMNS,
        *COMMIT_ORDER,
        col("changed_at").alias("valid_from"),
    )
    matched_updates = skew_join(
        updates.distinct(), base_rows, "patient_bed_id", "left_semi"
    )
    period = struct(*PERIOD_COLUMNS)
    versions = (
        OrderedGroups.of(
            union_all([base_rows, matched_updates]), ["patient_bed_id"], COMMIT_ORDER
        )
        .scan(_before=last_before(period))
        .where(~period.eqNullSafe(col("_before")))
        .scan(
            version_number=running_total(lit(1)),
            valid_to=first_after(col("valid_from")),
        )
    )
    return versions.rows.select(
        "patient_bed_id",
        col("version_number").cast("int"),
        *PERIOD_COLUMNS,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def write_version_history(
    warehouse: Warehouse, patient_bed: DataFrame, changes: DataFrame
) -> DataFrame:
    """Overwrite the version history table and return the written rows."""
    with warehouse.transaction() as tx:
        return tx.replace(
            VERSION_HISTORY_TABLE, build_assignment_versions(patient_bed, changes)
        )
