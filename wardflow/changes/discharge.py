"""Propagate bed assignment end dates to admission discharge dates.

The rule acts as a statement-level trigger. It fires if, after the statement is applied, any patient
with an updated assignment has at least one assignment with an end date. Each patient updated by the
statement then has the discharge date of all their admissions set to the end date (even if null) of
their updated assignment with the highest id. Earlier admissions are overwritten too, and the
discharge type is unchanged.

Assignments, admissions and discharge date origins are partitioned by patient, and the logs by
statement, so a batch reads and rewrites only the partitions for its own patients and statements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    nvl2,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wardflow.changes.assignments import (
    BED_INSERTS,
    COMMIT_ORDER,
    PERIOD_COLUMNS,
    apply_inserts,
    lookup_target_assignments,
    select_inserts,
    updated_assignments,
    select_updates,
)
from wardflow.operators.joins import (
    anti_join,
    semi_join,
    bloom_prefilter,
    bloom_left_join,
    skew_join,
    union_all,
)
from wardflow.operators.ordering import OrderedGroups, last_before, running_total
from wardflow.operators.picking import (
    filter_not_null,
    max_row_per_key,
    prefilter_by_ids,
)
from wardflow.schema import ADMISSION, PATIENT_BED
from wardflow.sources.extract import TableSource
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Snapshot, Transaction, Warehouse

# Per statement and assignment: the latest update, and whether the assignment had already ended.
UPDATE_LOG_TABLE = "discharge_update_log"
# Per patient and statement: the end date to propagate, and whether the patient fires the trigger.
EFFECTS_TABLE = "discharge_effect"
# Per admission: the statement that last set its discharge date, and the original date.
ORIGINS_TABLE = "discharge_origin"

# Each table is partitioned by its first column.
_STATE_SCHEMAS = {
    UPDATE_LOG_TABLE: """statement_id bigint, patient_bed_id bigint, patient_id bigint, change_id bigint,
        start_date timestamp_ntz, end_date timestamp_ntz, ended_before int""",
    EFFECTS_TABLE: "statement_id bigint, patient_id bigint, end_date timestamp_ntz, fires boolean",
    ORIGINS_TABLE: """patient_id bigint, admission_id bigint, original_date timestamp_ntz,
        last_statement_id bigint""",
}
_UPDATE_KEY = ["statement_id", "patient_bed_id"]


def propagate_end_dates(tx: Transaction, updated_assignments: DataFrame) -> None:
    """Run the discharge trigger for one statement, using only the affected patients' partitions."""
    pruned_tables = tx.near(updated_assignments)
    dates = _get_triggered_dates(pruned_tables, updated_assignments)
    admissions = pruned_tables.read(ADMISSION.name)
    _update_discharge_dates(
        tx, skew_join(admissions, dates.toDF("patient_id", "new_date"), "patient_id")
    )


def apply_as_one_statement(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply all updates as one bulk statement, fully rewriting assignments and admissions.

    Returns the ``patient_id`` of each patient whose discharge dates were overwritten.
    """
    latest = max_row_per_key(select_updates(changes), PATIENT_BED.key, by=COMMIT_ORDER)
    periods = materialize(latest.select("patient_bed_id", *PERIOD_COLUMNS))
    with warehouse.transaction() as tx:
        _overwrite_with_updates(tx, PATIENT_BED.name, periods)
        candidates = bloom_prefilter(
            tx.read(PATIENT_BED.name),
            periods.select("patient_bed_id"),
            "patient_bed_id",
        )
        dates = _get_triggered_dates(
            tx, semi_join(candidates, periods, "patient_bed_id")
        )
        _overwrite_with_updates(
            tx, ADMISSION.name, dates.toDF("patient_id", "discharge_date")
        )
    return dates.select("patient_id")


def apply_feed(warehouse: Warehouse, changes: DataFrame) -> None:
    """Apply validated inserts and updates in statement order, in one commit.

    Within a statement, inserts are applied first. Updates cannot target an assignment inserted by
    the feed, because its key is generated here.
    """
    with warehouse.transaction() as tx:
        apply_inserts(tx, changes, parents=tx.near(select_inserts(changes)))
        apply_statements(tx, changes, inserted=tx.read(BED_INSERTS.journal))


def create_state_tables(tx: Transaction) -> None:
    for table_name, ddl in _STATE_SCHEMAS.items():
        tx.create(table_name, StructType.fromDDL(ddl), by=ddl.split()[0])


def apply_statements(
    tx: Transaction, changes: DataFrame, inserted: DataFrame | None = None
) -> None:
    """Update assignments and admissions as if all statements so far had been applied in order.

    ``changes`` may contain late, duplicate or partial statements. Results are computed for all
    statements at once rather than sequentially, and only for the affected patients from the
    batch's minimum ``statement_id`` onward, which avoids reading earlier history. ``inserted``
    holds the stored assignments that exist only from their ``statement_id`` onward.
    """
    create_state_tables(tx)
    min_statement_id = changes.agg(F.min("statement_id")).first()[0]
    if min_statement_id is None:
        return

    # Statement ids increase monotonically but may have arbitrarily large gaps.
    tx.make_room([UPDATE_LOG_TABLE, EFFECTS_TABLE], select_updates(changes))
    is_recent = col("statement_id") >= min_statement_id

    def read_recent(table_name: str) -> DataFrame:
        return tx.read_span(table_name, min_statement_id).where(is_recent)

    updates = select_updates(changes)
    ended_inserts = []
    if inserted is not None:
        updates = anti_join(updates, inserted, "patient_bed_id")
        ended_inserts = [
            filter_not_null(inserted.where(is_recent), "end_date").drop(
                "patient_bed_id"
            )
        ]
    replayed = _replay_updates(
        tx,
        updates,
        lookup_target_assignments(tx, changes),
        read_recent(UPDATE_LOG_TABLE),
    )

    patients = union_all([replayed, *ended_inserts])
    events = semi_join(
        union_all([read_recent(UPDATE_LOG_TABLE), *ended_inserts]),
        patients,
        "patient_id",
    )
    assignments = tx.near(patients).read(PATIENT_BED.name)
    updated_effects = tx.patch(
        EFFECTS_TABLE,
        _compute_effects(events, assignments),
        ["statement_id", "patient_id"],
    )

    # One patient can change whether the trigger fires for every patient in the statement.
    effects = read_recent(EFFECTS_TABLE)
    affected_patients = semi_join(effects, updated_effects, "statement_id")
    _rewrite_admissions(
        tx,
        materialize(_get_last_triggered(effects, affected_patients)),
        min_statement_id,
    )


def build_statement_report(tables: Snapshot, changes: DataFrame) -> DataFrame:
    """Summarize the outcome of each update statement. Run ``apply_statements`` first."""
    assignment_counts = (
        tables.read(UPDATE_LOG_TABLE)
        .groupBy("statement_id")
        .agg(count_distinct("patient_bed_id").alias("assignments"))
    )
    admission_counts = tables.read(ADMISSION.name).groupBy("patient_id").count()
    outcomes = (
        skew_join(tables.read(EFFECTS_TABLE), admission_counts, "patient_id", "left")
        .groupBy("statement_id")
        .agg(
            count("*").alias("patients"),
            bool_or("fires").alias("fired"),
            F.sum("count").alias("admissions"),
        )
    )
    statements = select_updates(changes).select("statement_id").distinct()
    joined = statements.join(assignment_counts, "statement_id", "left").join(
        outcomes, "statement_id", "left"
    )
    return joined.select(
        "statement_id",
        zeroifnull("assignments").alias("updated_assignments"),
        zeroifnull("patients").alias("changed_patients"),
        coalesce("fired", lit(False)).alias("fired"),
        zeroifnull(when(col("fired"), col("admissions"))).alias("rewritten_admissions"),
    )


def _latest_assignment_end_date() -> Column:
    return max_by("end_date", "patient_bed_id")


def _ended_flag() -> Column:
    return col("end_date").isNotNull().cast("int")


def _get_triggered_dates(
    tables: TableSource, updated_assignments: DataFrame
) -> DataFrame:
    """Return the end date to propagate per patient, or no rows if the trigger does not fire."""
    by_patient = filter_not_null(updated_assignments, "patient_id").groupBy(
        "patient_id"
    )
    dates = materialize(by_patient.agg(_latest_assignment_end_date().alias("end_date")))
    # Any non-null date already proves an assignment has ended, so scan only if all are null.
    if not filter_not_null(dates, "end_date").isEmpty():
        return dates
    ended_assignments = filter_not_null(tables.read(PATIENT_BED.name), "end_date")
    return (
        dates.limit(0)
        if semi_join(ended_assignments, dates, "patient_id").isEmpty()
        else dates
    )


def _update_discharge_dates(tx: Transaction, admissions: DataFrame) -> None:
    """Set ``discharge_date`` to ``new_date``, skipping partitions with no changed rows."""
    new_date = col("new_date")
    changed = admissions.where(~col("discharge_date").eqNullSafe(new_date))
    tx.patch(
        ADMISSION.name, changed.withColumn("discharge_date", new_date), ADMISSION.key
    )


def _overwrite_with_updates(
    tx: Transaction, table_name: str, updates: DataFrame
) -> None:
    """Overwrite a table with ``updates`` applied, joining on the first column of ``updates``."""
    join_key, *update_cols = updates.columns
    new_values = updates.select(join_key, struct(*update_cols).alias("_new"))
    update_exprs = {
        column: nvl2("_new", f"_new.{column}", column) for column in update_cols
    }
    tx.replace(
        table_name,
        bloom_left_join(tx.read(table_name), new_values, join_key).withColumns(
            update_exprs
        ),
    )


def _replay_updates(
    tx: Transaction, updates: DataFrame, assignments: DataFrame, update_log: DataFrame
) -> DataFrame:
    """Merge new updates into the log, apply them to assignments and return the log rows written."""
    logged_ids = update_log.select(*_UPDATE_KEY, col("change_id").alias("_logged"))
    is_superseded = coalesce(col("change_id") <= col("_logged"), lit(False))
    stored_state = assignments.withColumn("ended_before", _ended_flag()).drop(
        *PERIOD_COLUMNS
    )
    unprocessed = (
        skew_join(updates, logged_ids, _UPDATE_KEY, "left")
        .where(~is_superseded)
        .drop("_logged")
    )
    new_updates = materialize(skew_join(unprocessed, stored_state, "patient_bed_id"))

    # Take the initial state from the earliest log entry, falling back to the stored assignment.
    logged_updates = semi_join(update_log, new_updates, "patient_bed_id")
    all_updates = union_all(
        [new_updates.withColumn("_fresh", lit(True)).drop("bed_id"), logged_updates]
    )
    initial_state = min_by("ended_before", struct("_fresh", "statement_id")).alias(
        "_at_first"
    )
    states = max_row_per_key(all_updates, _UPDATE_KEY, by=["change_id"])
    states = skew_join(
        states,
        all_updates.groupBy("patient_bed_id").agg(initial_state),
        "patient_bed_id",
    )
    ordered = OrderedGroups.of(
        materialize(states), ["patient_bed_id"], ["statement_id"]
    )
    with_previous = ordered.scan(_previous=last_before(_ended_flag())).rows
    with_previous = with_previous.withColumn(
        "ended_before", coalesce("_previous", "_at_first")
    )
    log_entries = tx.patch(UPDATE_LOG_TABLE, with_previous, _UPDATE_KEY)
    targets = new_updates.select("patient_bed_id", "bed_id", "patient_id").distinct()
    tx.patch(
        PATIENT_BED.name, updated_assignments(targets, log_entries), PATIENT_BED.key
    )
    return log_entries


def _compute_effects(events: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute ``end_date`` and ``fires`` for each patient and update statement.

    ``fires`` depends on a running count of the patient's ended assignments. The initial count is
    the current count minus the net change from ``events``.
    """
    deltas = materialize(
        events.groupBy("patient_id", "statement_id").agg(
            F.sum(_ended_flag() - zeroifnull("ended_before")).alias("newly_ended"),
            _latest_assignment_end_date().alias("end_date"),
            count("patient_bed_id").alias("updates"),
        )
    )
    currently_ended = semi_join(
        filter_not_null(assignments, "end_date"), deltas, "patient_id"
    )
    negated_deltas = deltas.select("patient_id", (-col("newly_ended")).alias("ended"))
    contributions = union_all(
        [currently_ended.select("patient_id", lit(1).alias("ended")), negated_deltas]
    )
    initial_counts = contributions.groupBy("patient_id").agg(
        F.sum("ended").alias("newly_ended")
    )
    timeline = union_all([deltas, initial_counts])
    running_counts = OrderedGroups.of(timeline, ["patient_id"], ["statement_id"]).scan(
        ended=running_total(col("newly_ended"))
    )
    return running_counts.rows.where(col("updates") > 0).withColumn(
        "fires", col("ended") > 0
    )


def _get_last_triggered(effects: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the ``last_statement_id`` that fired and its ``end_date`` per patient with effects."""
    fired = effects.where("fires").select(
        "statement_id", col("statement_id").alias("_fired")
    )
    patient_effects = semi_join(effects, patients, "patient_id")
    flagged = skew_join(patient_effects, fired.distinct(), "statement_id", "left")
    return flagged.groupBy("patient_id").agg(
        F.max("_fired").alias("last_statement_id"),
        max_by("end_date", "_fired").alias("end_date"),
    )


def _read_related_effects(tables: Snapshot, patients: DataFrame) -> DataFrame:
    """Read all effects, on any patient, of the statements that involved the given patients.

    Parquet dictionary filtering on patient id finds the statements, which are then used for
    partition pruning. The result may include other statements in the same partitions.
    """
    candidates = prefilter_by_ids(tables.read(EFFECTS_TABLE), patients, "patient_id")
    return tables.near(semi_join(candidates, patients, "patient_id")).read(
        EFFECTS_TABLE
    )


def _rewrite_admissions(
    tx: Transaction, last_fired: DataFrame, min_statement_id: int
) -> None:
    """Set discharge dates from the statements that fired at or after ``min_statement_id``.

    If none fired for a patient, restore the dates that applied before that statement.
    """
    pruned_tables = tx.near(last_fired)
    origins = pruned_tables.read(ORIGINS_TABLE)
    outcomes = filter_not_null(last_fired, "last_statement_id")
    not_fired = last_fired.where(col("last_statement_id").isNull())
    to_revert = semi_join(
        not_fired,
        origins.where(col("last_statement_id") >= min_statement_id),
        "patient_id",
    )
    if not to_revert.isEmpty():
        # Older history is needed only when a late-arriving statement stops a newer one from firing.
        outcomes = union_all(
            [
                outcomes,
                _get_last_triggered(_read_related_effects(tx, to_revert), to_revert),
            ]
        )

    admissions = pruned_tables.read(ADMISSION.name)
    saved_dates = origins.select("admission_id", struct("original_date").alias("_kept"))
    original_date = nvl2("_kept", "_kept.original_date", "discharge_date")
    date_exprs = {
        "original_date": original_date,
        "new_date": nvl2("last_statement_id", "end_date", original_date),
    }
    affected_admissions = skew_join(admissions, outcomes, "patient_id").join(
        saved_dates, "admission_id", "left"
    )
    rewritten = materialize(affected_admissions.withColumns(date_exprs))
    tx.patch(ORIGINS_TABLE, rewritten, ["patient_id"])
    _update_discharge_dates(tx, rewritten)
