"""Loaders that upsert input lines into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from wardflow.functions.logic import any_of, first_matching_label
from wardflow.functions.time import Clock
from wardflow.integrity.rules import ACCEPTED, MALFORMED, NULL_KEY, validate_rows
from wardflow.loading.ledger import Ledger
from wardflow.operators.joins import semi_join, bloom_prefilter, union_all
from wardflow.operators.picking import filter_not_null, max_row_per_key
from wardflow.schema import PATIENT, PATIENT_EXAMINATION, Table
from wardflow.sources.deliveries import parse_positional
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Transaction, Warehouse

PATIENT_MERGE = Ledger("patient_merge", "line_id")
EXAMINATION_MERGE = Ledger("patient_examination_merge", "line_id")


def upsert_patients(
    warehouse: Warehouse, lines_df: DataFrame, clock: Clock = None
) -> DataFrame:
    """Upsert the latest valid line for each patient.

    Returns ``patient_id`` and ``merge_action`` of the patients that were inserted or updated.
    """
    with warehouse.transaction() as tx:
        tx.declare(PATIENT)
        parsed_df = parse_positional(PATIENT_MERGE.unseen(tx, lines_df), PATIENT)
        candidates_df = _record_and_get_merge_candidates(
            tx, PATIENT_MERGE, validate_rows(parsed_df, PATIENT, clock=clock), PATIENT
        )
        latest_df = max_row_per_key(candidates_df, PATIENT.key, by=["line_id"])

        values = struct(*PATIENT.value_columns)
        stored_df = (
            tx.near(candidates_df)
            .read(PATIENT.name)
            .select("patient_id", values.alias("_stored"))
        )
        merge_action = first_matching_label(
            [
                ("inserted", col("_stored").isNull()),
                ("updated", col("_stored") != values),
            ]
        )
        compared_df = latest_df.join(stored_df, "patient_id", "left").withColumn(
            "merge_action", merge_action
        )
        changes_df = materialize(
            filter_not_null(compared_df, "merge_action").drop("_stored")
        )
        tx.patch(PATIENT.name, changes_df, PATIENT.key)
    return changes_df.select("patient_id", "merge_action")


def upsert_examinations(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Merge stored and incoming results, keeping the latest per patient and examination.

    On equal dates, input lines take precedence. Values are not validated, so an invalid new result
    still supersedes an old one. Returns the key and ``line_id`` of results upserted from input lines.
    """
    table = PATIENT_EXAMINATION
    key_columns = list(PATIENT_EXAMINATION.key)
    has_null_key = any_of(col(name).isNull() for name in key_columns)
    with warehouse.transaction() as tx:
        tx.declare(table)
        stored_df = tx.read(table.name)
        null_key_df = stored_df.where(has_null_key)
        if not null_key_df.isEmpty():
            stored_df = tx.replace(table.name, filter_not_null(stored_df, *key_columns))

        parsed_df = parse_positional(EXAMINATION_MERGE.unseen(tx, lines_df), table)
        verdict = first_matching_label(
            [(MALFORMED, col(MALFORMED)), (NULL_KEY, has_null_key)], ACCEPTED
        )
        validated_df = (
            union_all([parsed_df, null_key_df])
            .withColumn("verdict", verdict)
            .drop(MALFORMED)
        )
        source_df = _record_and_get_merge_candidates(
            tx, EXAMINATION_MERGE, validated_df, table
        )

        # Find duplicates using only the key columns, so that only duplicates are shuffled as full rows.
        key_counts_df = union_all([stored_df, source_df]).groupBy(key_columns).count()
        duplicate_keys_df = materialize(
            key_counts_df.where(col("count") > 1).select(key_columns)
        )
        candidates_df = union_all(
            [
                semi_join(
                    bloom_prefilter(stored_df, duplicate_keys_df, key_columns),
                    duplicate_keys_df,
                    key_columns,
                ),
                source_df,
            ]
        )
        precedence = ["exam_date", "line_id", "exam_result", "exam_severity"]
        latest_df = materialize(
            max_row_per_key(candidates_df, key_columns, by=precedence)
        )
        tx.patch(table.name, latest_df, key_columns)
    return filter_not_null(latest_df, "line_id").select(*key_columns, "line_id")


def _record_and_get_merge_candidates(
    tx: Transaction, ledger: Ledger, validated_df: DataFrame, table: Table
) -> DataFrame:
    """Record the verdicts, and return accepted lines plus previously accepted ones for the same keys.

    Previous lines are included so that a late-arriving line cannot overwrite a newer one.
    """
    ledger.create(tx, validated_df.schema)
    previous_df = tx.read(ledger.journal)
    accepted_df = ledger.record(tx, validated_df)
    candidates_df = union_all(
        [accepted_df, semi_join(previous_df, accepted_df, table.key)]
    )
    return candidates_df.select("line_id", *table.columns)
