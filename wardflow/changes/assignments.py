"""Apply inserts and updates from the bed change feed to the assignment table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from wardflow.functions.logic import first_matching_label
from wardflow.integrity.rules import ACCEPTED
from wardflow.loading.ledger import Ledger
from wardflow.operators.joins import semi_join, skew_join, union_all
from wardflow.operators.picking import max_row_per_key
from wardflow.schema import PATIENT_BED
from wardflow.sources.extract import TableSource
from wardflow.sources.lookups import lookup_by_key
from wardflow.sources.warehouse import Snapshot, Transaction, Warehouse

# Error messages returned to clients that submit bed assignments.
UNKNOWN_BED_ERROR = "The BedId Is Not Exist!"
UNKNOWN_PATIENT_ERROR = "unknown patient"

BED_INSERTS = Ledger("bed_insert", "change_id")
BED_UPDATES = Ledger("bed_update", "change_id")

COMMIT_ORDER = ("statement_id", "change_id")
PERIOD_COLUMNS = ("start_date", "end_date")


def select_inserts(changes: DataFrame) -> DataFrame:
    """Return the feed's inserts without deduplicating. Any supplied assignment id is ignored."""
    inserts = changes.where(col("change_kind") == "insert")
    return inserts.select(*COMMIT_ORDER, "bed_id", "patient_id", *PERIOD_COLUMNS)


def select_updates(changes: DataFrame) -> DataFrame:
    """Return the feed's updates without deduplicating.

    Updates change only the dates, never the bed or patient.
    """
    updates = changes.where(col("change_kind") == "update")
    return updates.select(*COMMIT_ORDER, "patient_bed_id", *PERIOD_COLUMNS)


def lookup_target_assignments(tables: Snapshot, changes: DataFrame) -> DataFrame:
    """Look up the stored assignments targeted by the feed's updates.

    The update's ``patient_id`` may be wrong, so it only decides which partition is searched first.
    """
    updates = changes.where(col("change_kind") == "update")
    return lookup_by_key(
        tables, PATIENT_BED, updates.select("patient_bed_id", "patient_id")
    )


def updated_assignments(assignments: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each targeted assignment with its latest committed update applied."""
    latest = max_row_per_key(updates, PATIENT_BED.key, by=COMMIT_ORDER)
    dates = latest.select("patient_bed_id", *PERIOD_COLUMNS)
    return assignments.drop(*PERIOD_COLUMNS).join(dates, "patient_bed_id")


def verdict_from_error() -> Column:
    """Return a column that is ``accepted`` if ``error_message`` is null, else ``rejected``."""
    return when(col("error_message").isNull(), ACCEPTED).otherwise("rejected")


def insert_with_validation(
    warehouse: Warehouse, changes: DataFrame, parents: TableSource | None = None
) -> None:
    """Append the feed's inserts with generated keys, treating each statement as atomic.

    A statement is rejected if it references a bed or patient that does not exist. Bed
    availability is not checked.
    """
    with warehouse.transaction() as tx:
        apply_inserts(tx, changes, tx.near(select_inserts(changes), parents))


def merge_changes(
    warehouse: Warehouse, changes: DataFrame, parents: TableSource | None = None
) -> None:
    """Apply the feed's updates and validated inserts in one commit, without changing admissions.

    A late-arriving update does not overwrite a newer one from an earlier batch.
    """
    with warehouse.transaction() as tx:
        tx.declare(PATIENT_BED)
        _apply_updates(tx, changes)
        apply_inserts(tx, changes, tx.near(select_inserts(changes), parents))


def with_merge_actions(tables: Snapshot) -> DataFrame:
    """Return all assignments with a ``merge_action`` of ``updated``, ``inserted`` or ``kept``."""
    changed = union_all(
        tables.read(ledger.journal).select(
            "patient_bed_id", lit(action).alias("action")
        )
        for ledger, action in [(BED_INSERTS, "inserted"), (BED_UPDATES, "updated")]
    )
    actions = changed.groupBy("patient_bed_id").agg(
        F.max("action").alias("merge_action")
    )
    labeled = tables.read(PATIENT_BED.name).join(actions, "patient_bed_id", "left")
    return labeled.fillna({"merge_action": "kept"})


def _apply_updates(tx: Transaction, changes: DataFrame) -> None:
    targets = lookup_target_assignments(tx, changes)
    non_inserts = changes.where(col("change_kind") != "insert")
    incoming = non_inserts.select(
        *COMMIT_ORDER, "change_kind", "patient_bed_id", *PERIOD_COLUMNS
    ).distinct()
    updates = BED_UPDATES.unseen(tx, incoming)
    existing_ids = targets.select("patient_bed_id", lit(True).alias("_known"))
    rejection_rules = [
        ("unknown_kind", col("change_kind") != "update"),
        ("unknown_assignment", col("_known").isNull()),
    ]
    verdict = first_matching_label(rejection_rules, ACCEPTED)
    validated = skew_join(updates, existing_ids, "patient_bed_id", "left").withColumn(
        "verdict", verdict
    )
    accepted = BED_UPDATES.record(tx, validated.drop("_known"))
    update_history = semi_join(tx.read(BED_UPDATES.journal), accepted, "patient_bed_id")
    tx.patch(
        PATIENT_BED.name, updated_assignments(targets, update_history), PATIENT_BED.key
    )


def apply_inserts(
    tx: Transaction,
    changes: DataFrame,
    parents: TableSource,
    together: str = "statement_id",
) -> None:
    """Apply inserts as ``insert_with_validation`` does, within an existing transaction.

    Rows with the same value in the column named by ``together`` are accepted or rejected as a
    group.
    """
    inserts = BED_INSERTS.unseen(tx, select_inserts(changes).distinct())
    validated = skew_join(
        inserts, _find_foreign_key_errors(inserts, parents, together), together, "left"
    )
    validated = validated.withColumn("verdict", verdict_from_error())
    BED_INSERTS.load_under_new_keys(tx, PATIENT_BED, validated, order=COMMIT_ORDER)


def _find_foreign_key_errors(
    inserts: DataFrame, parents: TableSource, together: str
) -> DataFrame:
    """Return an ``error_message`` per rejected group, preferring bed errors to patient errors."""
    unknown_bed = skew_join(inserts, parents.read("bed"), "bed_id", "left_anti")
    unknown_patient = skew_join(
        inserts, parents.read("patient"), "patient_id", "left_anti"
    )
    violations = union_all(
        [unknown_bed.withColumn("bed_error", lit(UNKNOWN_BED_ERROR)), unknown_patient]
    )
    message = coalesce(F.max("bed_error"), lit(UNKNOWN_PATIENT_ERROR))
    return violations.groupBy(together).agg(message.alias("error_message"))
