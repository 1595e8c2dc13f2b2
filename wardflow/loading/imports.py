"""Loaders that parse input lines and append them to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring

from wardflow.functions.time import Clock
from wardflow.integrity.rules import (
    DUPLICATE_KEY,
    is_accepted,
    validate_rows,
    reject_where,
)
from wardflow.loading.ledger import Ledger
from wardflow.operators.claims import find_rejected_claimants
from wardflow.operators.joins import anti_join, semi_join, skew_join, union_all
from wardflow.schema import (
    ADMISSION,
    IMPORT_LINE,
    PATIENT_EXAMINATION,
    PHYSICIAN,
    Table,
)
from wardflow.sources.deliveries import ingest_files, parse_named, parse_positional
from wardflow.sources.extract import TableSource, filter_import_lines
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Snapshot, Warehouse

STATEMENT_REFUSED = "statement_refused"

# Lines from the ``import_line`` feed already have IDs; lines from plain files get them on ingestion.
FEED_CHANNEL = "feed"
FILES_CHANNEL = "files"


def get_import_ledger(table: Table, channel: str = FEED_CHANNEL) -> Ledger:
    """Return the import ledger for a table and channel. Line IDs are unique only within a channel."""
    return Ledger(f"{table.name}_{channel}", "line_id")


def lines_added(snapshot: Snapshot, table: Table) -> int:
    """Count the input lines accepted into the table so far, across both channels."""
    journals = [
        get_import_ledger(table, channel).journal
        for channel in (FEED_CHANNEL, FILES_CHANNEL)
    ]
    return sum(snapshot.read(name).count() for name in journals if snapshot.has(name))


def import_files(
    warehouse: Warehouse, table: Table, path: str, clock: Clock = None
) -> DataFrame:
    """Ingest new text files, run the table's loader, and return all file import verdicts so far."""
    ingest_files(warehouse, path, table.name)
    lines_df = filter_import_lines(warehouse.read(IMPORT_LINE.name), table.name)
    load_lines(warehouse, table, lines_df, clock, FILES_CHANNEL)
    return get_import_ledger(table, FILES_CHANNEL).outcomes(warehouse)


def load_lines(
    warehouse: Warehouse,
    table: Table,
    lines_df: DataFrame,
    clock: Clock = None,
    channel: str = FEED_CHANNEL,
) -> None:
    """Dispatch lines to the table's loader, which validates them against the stored data."""
    if table is PHYSICIAN:
        import_physicians(warehouse, lines_df, channel=channel)
    elif table is ADMISSION:
        import_admissions(warehouse, lines_df, clock=clock, channel=channel)
    elif table is PATIENT_EXAMINATION:
        import_atomic_batches(warehouse, table, lines_df, clock=clock, channel=channel)
    else:
        import_lines(warehouse, table, lines_df, clock=clock, channel=channel)


def import_lines(
    warehouse: Warehouse,
    table: Table,
    lines_df: DataFrame,
    parent_source: TableSource | None = None,
    clock: Clock = None,
    channel: str = FEED_CHANNEL,
) -> None:
    """Append positional lines using their supplied keys, validating each line independently.

    Only the first valid line per key is accepted, and only if the key is not already in the table.
    """
    ledger = get_import_ledger(table, channel)
    key_columns = list(table.key)
    with warehouse.transaction() as tx:
        tx.declare(table)
        parsed_df = parse_positional(ledger.unseen(tx, lines_df), table)
        validated_df = materialize(
            validate_rows(parsed_df, table, tx.or_else(parent_source), clock)
        )
        first_lines_df = (
            validated_df.where(is_accepted())
            .groupBy(*key_columns)
            .agg(F.min("line_id").alias("line_id"))
        )
        new_keys_df = anti_join(
            first_lines_df, tx.near(validated_df).read(table.name), key_columns
        )
        flagged_df = validated_df.join(
            new_keys_df.select("line_id", lit(True).alias("_new")), "line_id", "left"
        )
        validated_df = reject_where(
            flagged_df, col("_new").isNull(), DUPLICATE_KEY
        ).drop("_new")
        tx.append(table.name, ledger.record(tx, validated_df))


def import_physicians(
    warehouse: Warehouse, lines_df: DataFrame, channel: str = FEED_CHANNEL
) -> None:
    """Append physicians with generated keys, truncating text to fit. Names are not deduplicated."""
    ledger = get_import_ledger(PHYSICIAN, channel)
    columns = PHYSICIAN.value_columns
    with warehouse.transaction() as tx:
        parsed_df = parse_positional(ledger.unseen(tx, lines_df), PHYSICIAN, columns)
        truncated_columns = {
            name: substring(name, 1, PHYSICIAN.field(name).max_chars)
            for name in columns
        }
        validated_df = validate_rows(
            parsed_df.withColumns(truncated_columns), PHYSICIAN
        )
        ledger.load_under_new_keys(tx, PHYSICIAN, validated_df, order=["line_id"])


def import_admissions(
    warehouse: Warehouse,
    lines_df: DataFrame,
    parent_source: TableSource | None = None,
    clock: Clock = None,
    channel: str = FEED_CHANNEL,
) -> None:
    """Append admissions parsed from ``name=value`` lines, with generated keys."""
    ledger = get_import_ledger(ADMISSION, channel)
    with warehouse.transaction() as tx:
        parsed_df = parse_named(ledger.unseen(tx, lines_df), ADMISSION)
        validated_df = validate_rows(
            parsed_df, ADMISSION, tx.or_else(parent_source), clock
        )
        ledger.load_under_new_keys(tx, ADMISSION, validated_df, order=["line_id"])


def import_atomic_batches(
    warehouse: Warehouse,
    table: Table,
    lines_df: DataFrame,
    parent_source: TableSource | None = None,
    clock: Clock = None,
    channel: str = FEED_CHANNEL,
) -> None:
    """Append positional lines, accepting or rejecting each ``batch_id`` atomically.

    The result is equivalent to applying the batches sequentially, where a rejected batch reserves
    no keys. Every line of a rejected batch is quarantined with the batch's ``error_message``.
    """
    ledger = get_import_ledger(table, channel)
    with warehouse.transaction() as tx:
        tx.declare(table)
        parsed_df = parse_positional(ledger.unseen(tx, lines_df), table)
        validated_df = materialize(
            validate_rows(parsed_df, table, tx.or_else(parent_source), clock)
        )
        errors_df = _find_batch_errors(
            validated_df, tx.near(validated_df).read(table.name), list(table.key)
        )
        validated_df = skew_join(validated_df, errors_df, "batch_id", "left")
        validated_df = reject_where(
            validated_df, col("error_message").isNotNull(), STATEMENT_REFUSED
        )
        tx.append(table.name, ledger.record(tx, validated_df))


def _find_batch_errors(
    validated_df: DataFrame, stored_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the ``batch_id`` and one ``error_message`` for each batch that must be rejected."""
    batch_keys_df = validated_df.where(is_accepted()).select("batch_id", *key_columns)
    duplicates_df = (
        batch_keys_df.groupBy("batch_id", *key_columns).count().where(col("count") > 1)
    )
    key_violations_df = union_all(
        [duplicates_df, semi_join(batch_keys_df, stored_df, key_columns)]
    )
    errors_df = union_all(
        [
            validated_df.where(~is_accepted()),
            key_violations_df.withColumn("verdict", lit(DUPLICATE_KEY)),
        ]
    )
    invalid_batches_df = materialize(
        errors_df.groupBy("batch_id").agg(F.min("verdict").alias("error_message"))
    )
    conflicting_batches_df = find_rejected_claimants(
        anti_join(batch_keys_df, invalid_batches_df, "batch_id"),
        "batch_id",
        key_columns,
    )
    return union_all(
        [
            invalid_batches_df,
            conflicting_batches_df.withColumn("error_message", lit(DUPLICATE_KEY)),
        ]
    )
