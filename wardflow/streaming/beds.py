"""Streaming jobs that consume the bed change feed.

Each micro-batch reads the latest snapshot of the tables, pruned to the partitions of the patients
and beds that it references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardflow.changes import discharge
from wardflow.changes.assignments import (
    COMMIT_ORDER,
    UNKNOWN_BED_ERROR,
    apply_inserts,
    lookup_target_assignments,
    select_inserts,
    select_updates,
    verdict_from_error,
)
from wardflow.loading.ledger import Ledger
from wardflow.operators.joins import anti_join, semi_join, skew_join, union_all
from wardflow.operators.picking import filter_not_null, max_row_per_key
from wardflow.schema import BED, PATIENT_BED
from wardflow.sources.extract import TableSource
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Transaction, Warehouse
from wardflow.streaming.sink import start_transactional_sink, exclude_existing_rows

BED_GUARD = Ledger("bed_guard", "change_id")
FREE_BEDS = "free_bed"

# The latest state of each stored assignment. Inserts from the feed are immutable, so they are
# aggregated into two slots per bed: whether any is open, and the most recently ended one.
_BED_USE = "free_bed_use"
_SLOT_KEY = ["bed_id", "inserted", "slot"]
_STATE_SCHEMAS = {
    FREE_BEDS: "bed_id bigint, care_level int, last_end_date timestamp_ntz",
    _BED_USE: """bed_id bigint, inserted boolean, slot bigint, statement_id bigint,
        change_id bigint, end_date timestamp_ntz""",
}
# Tracks the last commit version of the bed and assignment tables synced to FREE_BEDS.
_PROCESSED_TABLES = "free_bed_tables_seen"


def sync_discharges(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply updates from the change feed to the warehouse's assignments and discharge dates."""
    with warehouse.transaction() as tx:
        discharge.create_state_tables(tx)
    return start_transactional_sink(
        warehouse, "discharges", changes, discharge.apply_statements, every
    )


def append_assignments(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append new assignments whose bed and patient exist, and quarantine the rest.

    Rows are validated independently. Changes already processed by a batch job are skipped.
    """

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        apply_inserts(
            tx, batch_df, tx.near(select_inserts(batch_df)), together="change_id"
        )

    return start_transactional_sink(
        warehouse, "assignments", changes, apply_batch, every
    )


def validate_assignments(
    warehouse: Warehouse,
    changes: DataFrame,
    parent_tables: TableSource,
    every: str | None = None,
) -> StreamingQuery:
    """Check that each new assignment's bed exists and record per-row results in ``BED_GUARD``."""

    def validate_bed_ids(beds_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        lookup_df = semi_join(beds_df, batch_df, "bed_id").select(
            "bed_id", lit(True).alias("_known")
        )
        return (
            skew_join(select_inserts(batch_df).distinct(), lookup_df, "bed_id", "left")
            .withColumn(
                "error_message", when(col("_known").isNull(), UNKNOWN_BED_ERROR)
            )
            .withColumn("verdict", verdict_from_error())
            .drop("_known")
        )

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        pruned_tables = tx.near(batch_df, parent_tables)
        new_df = exclude_existing_rows(
            batch_df, BED_GUARD.outcomes(pruned_tables), "change_id"
        )
        BED_GUARD.record(tx, validate_bed_ids(pruned_tables.read(BED.name), new_df))

    with warehouse.transaction() as tx:
        BED_GUARD.create(
            tx,
            validate_bed_ids(tx.or_else(parent_tables).read(BED.name), changes).schema,
        )
    return start_transactional_sink(
        warehouse, BED_GUARD.name, changes, apply_batch, every
    )


def track_free_beds(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``FREE_BEDS`` by applying the change feed on top of the bed and assignment tables.

    Writes to those tables by other jobs are synced at startup and before every batch. State size
    does not grow with the feed.
    """

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        _sync_stored_changes(warehouse, tx)
        targets_df = lookup_target_assignments(tx, batch_df).select(
            "patient_bed_id", "bed_id"
        )
        updates = _add_slot_columns(
            skew_join(select_updates(batch_df), targets_df, "patient_bed_id")
        )
        slot_cols = {
            "inserted": lit(True),
            "slot": col("end_date").isNull().cast("long"),
        }
        inserts = select_inserts(batch_df).drop(*COMMIT_ORDER).withColumns(slot_cols)
        _update_bed_availability(
            tx, union_all([updates, inserts]).withColumn("in_table", lit(None))
        )

    with warehouse.transaction() as tx:
        for name, ddl in _STATE_SCHEMAS.items():
            tx.create(name, StructType.fromDDL(ddl), by="bed_id")
        _sync_stored_changes(warehouse, tx)
    return start_transactional_sink(warehouse, FREE_BEDS, changes, apply_batch, every)


def _add_slot_columns(assignments: DataFrame) -> DataFrame:
    return assignments.withColumns(
        {"inserted": lit(False), "slot": col("patient_bed_id")}
    )


def _sync_stored_changes(warehouse: Warehouse, tx: Transaction) -> None:
    """Update availability for beds whose row or assignments changed since the last sync."""
    previous = warehouse.snapshot(tx.notes.get(_PROCESSED_TABLES, 0))
    if all(
        previous.locations(name) == tx.locations(name)
        for name in (BED.name, PATIENT_BED.name)
    ):
        return
    old_beds, new_beds = tx.written_since(previous, BED.name)
    old_assignments, new_assignments = (
        _add_slot_columns(df.drop("patient_id", "start_date"))
        for df in tx.written_since(previous, PATIENT_BED.name)
    )
    changes = [
        new_assignments.exceptAll(old_assignments).withColumn("in_table", lit(True)),
        anti_join(old_assignments, new_assignments, _SLOT_KEY).withColumn(
            "in_table", lit(False)
        ),
        new_beds.exceptAll(old_beds),
        anti_join(old_beds, new_beds, "bed_id"),
    ]
    _update_bed_availability(tx, union_all(changes))
    tx.notes[_PROCESSED_TABLES] = tx.version


def _update_bed_availability(tx: Transaction, changes: DataFrame) -> None:
    """Apply slot changes and recompute availability for the affected beds.

    A row with a null slot only triggers recomputation of its bed. ``in_table`` is null for a feed
    change, true for a stored row (which only the feed overrides), and false for a deleted row.
    """
    schema = tx.schema(_BED_USE).add("in_table", "boolean")
    changes = materialize(filter_not_null(changes, "bed_id").to(schema))
    pruned_tables = tx.near(changes)
    is_deleted = when(~col("in_table"), True)
    state_df = semi_join(pruned_tables.read(_BED_USE), changes, "bed_id")
    versions = union_all([state_df, filter_not_null(changes, "slot")]).withColumn(
        "gone", is_deleted
    )
    latest_df = max_row_per_key(
        versions, _SLOT_KEY, by=["gone", *COMMIT_ORDER, "in_table"]
    )
    occupancy_df = (
        tx.patch(_BED_USE, latest_df, _SLOT_KEY, remove=col("gone"))
        .groupBy("bed_id")
        .agg(
            F.max("end_date").alias("last_end_date"),
            bool_or(col("end_date").isNull()).alias("occupied"),
        )
    )
    beds_df = pruned_tables.read(BED.name).withColumn("exists", lit(True))
    affected_beds = changes.select("bed_id").distinct()
    status_df = affected_beds.join(beds_df, "bed_id", "left").join(
        occupancy_df, "bed_id", "left"
    )
    tx.patch(
        FREE_BEDS,
        status_df,
        ["bed_id"],
        remove=col("occupied") | col("exists").isNull(),
    )
