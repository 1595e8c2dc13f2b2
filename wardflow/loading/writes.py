"""Atomic writes to any hospital table: each one either passes all validation or changes nothing.

The bulk loaders quarantine invalid rows and continue. These functions raise an error instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    struct,
    translate,
)
from pyspark.sql.types import DataType

from wardflow.changes.assignments import UNKNOWN_BED_ERROR
from wardflow.changes.discharge import propagate_end_dates
from wardflow.functions.crypto import Cipher, encrypt_columns, decrypt_columns
from wardflow.functions.logic import any_of
from wardflow.functions.time import Clock
from wardflow.integrity.rules import (
    DUPLICATE_KEY,
    MALFORMED,
    is_accepted,
    validate_rows,
)
from wardflow.loading.database import mark_as_loaded
from wardflow.loading.history import require_matching_encryption_key
from wardflow.operators.joins import semi_join, skew_join, union_all
from wardflow.operators.numbering import number_rows
from wardflow.operators.picking import max_row_per_key
from wardflow.schema import (
    ADMISSION,
    DATE,
    MEDICAL_HISTORY,
    PATIENT_BED,
    TABLES,
    TEXT,
    TIME,
    Table,
)
from wardflow.sources.extract import TableSource
from wardflow.sources.lookups import prefilter_stored_rows
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Transaction, Warehouse


class WriteRejectedError(ValueError):
    """Raised when a write violates a constraint. ``faults`` maps each verdict to its row count."""

    def __init__(self, table: Table, faults: Mapping[str, int]) -> None:
        summary = ", ".join(
            f"{verdict} ({row_count})" for verdict, row_count in sorted(faults.items())
        )
        prefix = f"{UNKNOWN_BED_ERROR} " if "unknown_bed" in faults else ""
        super().__init__(f"{prefix}{table.name} was left unchanged: {summary}")
        self.faults = dict(faults)


def insert(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str] = (),
    parents: TableSource | None = None,
    clock: Clock = None,
    cipher: Cipher | None = None,
) -> DataFrame:
    """Append rows by column name, and return them as stored. Omitted columns become null.

    If a generated key is omitted, keys are assigned in order of the ``order_by`` columns, which need
    not belong to the table, and then of the rows' values.
    """
    with warehouse.transaction() as tx:
        return _insert(tx, table, df, order_by, parents, clock, cipher)


def overwrite(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str] = (),
    parents: TableSource | None = None,
    clock: Clock = None,
    cipher: Cipher | None = None,
    restart_keys: bool = False,
) -> DataFrame:
    """Truncate the table (or recreate it, with ``restart_keys``) and insert rows in a single commit.

    Readers never see the intermediate empty table, and a rejected write keeps the existing rows.
    """
    with warehouse.transaction() as tx:
        _truncate(tx, table, restart_keys)
        return _insert(tx, table, df, order_by, parents, clock, cipher)


def rename_columns_by_position(df: DataFrame, table: Table) -> DataFrame:
    """Rename columns by position to match the table schema. A generated key may be omitted."""
    key_omitted = table.generated_key and len(df.columns) == len(table.value_columns)
    return df.toDF(*(table.value_columns if key_omitted else table.columns))


def update_from(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    join_keys: Sequence[str],
    parents: TableSource | None = None,
    clock: Clock = None,
    cipher: Cipher | None = None,
) -> DataFrame:
    """Update rows that match on ``join_keys`` with the source's other columns, including nulls.

    If several source rows match, the greatest by value is used. Updates to bed assignments propagate
    to the patients' admissions in the same commit. Only partitions that contain or receive a changed
    row are rewritten, so repeating an update writes nothing. Returns all matched rows with their
    updated values.
    """
    update_columns = [name for name in source_df.columns if name not in join_keys]
    _require_assignable(update_columns, table)
    with warehouse.transaction() as tx:
        updates_df = max_row_per_key(
            _cast_to_schema(source_df, table),
            join_keys,
            by=[MALFORMED, *update_columns],
        )
        stored_df = decrypt_columns(
            prefilter_stored_rows(tx, table, updates_df, join_keys), table, cipher
        )
        partition_column = table.partition_column
        matched_df = _apply_assignments(
            stored_df.withColumn("_home", col(partition_column)),
            updates_df,
            join_keys,
            update_columns,
        )
        return _update(tx, table, matched_df, update_columns, parents, clock, cipher)


def update_computed(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    join_keys: Sequence[str],
    assignments: Mapping[str, Column],
    condition: Column | str = "true",
    parents: TableSource | None = None,
    clock: Clock = None,
    cipher: Cipher | None = None,
) -> DataFrame:
    """Update rows like ``update_from``, using expressions over both the stored and source rows.

    ``assignments`` and ``condition`` refer to the pre-update row as ``stored.<column>`` and to its
    match as ``source.<column>``. The source may have any columns, and is deduplicated to the greatest
    row per join key before the condition is evaluated. Rows are read and written in one transaction,
    so a computed value such as a running total cannot overwrite a concurrent writer's change.
    """
    update_columns = list(assignments)
    _require_assignable(update_columns, table)
    keyed_df = _cast_to_schema(
        source_df.select(*join_keys, struct("*").alias("source")), table, ["source"]
    )
    deduplicated_df = max_row_per_key(
        keyed_df.drop(MALFORMED), join_keys, by=["source"]
    )
    with warehouse.transaction() as tx:
        stored_df = decrypt_columns(
            prefilter_stored_rows(tx, table, deduplicated_df, join_keys), table, cipher
        )
        joined_df = skew_join(
            stored_df.select(*join_keys, struct("*").alias("stored")),
            deduplicated_df,
            join_keys,
        )
        computed_df = joined_df.where(condition).select(
            "stored", *[assignments[name].alias(name) for name in update_columns]
        )
        old_row = col("stored")
        matched_df = _cast_to_schema(computed_df, table, ["stored"]).select(
            *[
                col(name) if name in assignments else old_row[name].alias(name)
                for name in table.columns
            ],
            MALFORMED,
            old_row[table.partition_column].alias("_home"),
            any_of(
                ~col(name).eqNullSafe(old_row[name]) for name in update_columns
            ).alias("_differs"),
        )
        return _update(tx, table, matched_df, update_columns, parents, clock, cipher)


def delete_all(warehouse: Warehouse, table: Table) -> None:
    """Truncate a table, keeping its schema and key counter so that deleted keys are not reused."""
    with warehouse.transaction() as tx:
        _truncate(tx, table, restart_keys=False)


def recreate(warehouse: Warehouse, table: Table) -> None:
    """Drop a table and recreate it empty, so that generated keys restart at 1."""
    with warehouse.transaction() as tx:
        _truncate(tx, table, restart_keys=True)


def _truncate(tx: Transaction, table: Table, restart_keys: bool) -> None:
    _require_no_child_rows(tx, table)
    if restart_keys:
        tx.drop(table.name)
    tx.declare(table)
    tx.truncate(table.name)
    mark_as_loaded(tx, table)


def _insert(
    tx: Transaction,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    parents: TableSource | None,
    clock: Clock,
    cipher: Cipher | None,
) -> DataFrame:
    generate_keys = table.generated_key and table.key[0] not in df.columns
    columns = table.value_columns if generate_keys else table.columns
    missing_columns = {name: lit(None) for name in columns if name not in df.columns}
    tx.declare(table)
    if table is MEDICAL_HISTORY and cipher:
        require_matching_encryption_key(tx, cipher)
    typed_df = _cast_to_schema(df.withColumns(missing_columns), table, order_by)
    valid_df = _require_valid(
        validate_rows(typed_df, table, tx.near(typed_df, parents), clock), table, cipher
    )
    if generate_keys:
        # The last sort key breaks ties, so a large group of identical rows can span several tasks.
        sort_keys = [*order_by, *columns, monotonically_increasing_id()]
        valid_df = number_rows(
            valid_df, sort_keys, table.key[0], after=tx.last_key(table.name)
        )
    else:
        _require_unique_keys(
            valid_df, prefilter_stored_rows(tx, table, valid_df, table.key), table
        )
    return tx.append(table.name, valid_df)


def _update(
    tx: Transaction,
    table: Table,
    matched_df: DataFrame,
    update_columns: Sequence[str],
    parents: TableSource | None,
    clock: Clock,
    cipher: Cipher | None,
) -> DataFrame:
    """Validate rows and write the changed ones, deleting moved rows from their old partition (``_home``)."""
    partition_column = table.partition_column
    valid_df = _require_valid(
        validate_rows(matched_df, table, tx.near(matched_df, parents), clock),
        table,
        cipher,
    )
    changes_df = valid_df.where("_differs").withColumn("_old", lit(False))
    if partition_column in update_columns:
        changes_df = changes_df.union(
            changes_df.withColumns({partition_column: col("_home"), "_old": lit(True)})
        )
    tx.patch(table.name, changes_df, table.key, remove=col("_old"))
    updated_df = valid_df.select(table.columns)
    if table is PATIENT_BED and tx.has(ADMISSION.name):
        propagate_end_dates(tx, updated_df)
    return updated_df


def _apply_assignments(
    stored_df: DataFrame,
    updates_df: DataFrame,
    join_keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return the matched rows with their new values and a ``_differs`` flag marking changed rows."""
    old_names = {name: f"_old_{name}" for name in update_columns}
    has_changed = any_of(
        ~col(name).eqNullSafe(col(old_name)) for name, old_name in old_names.items()
    )
    matched_df = skew_join(
        stored_df.withColumnsRenamed(old_names), updates_df, join_keys
    )
    return matched_df.withColumn("_differs", has_changed).drop(*old_names.values())


def _cast_to_schema(
    df: DataFrame, table: Table, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to the table's types, flagging rows with a failed cast as ``malformed``."""
    unknown_columns = set(df.columns) - {*table.columns, *extra_columns}
    if unknown_columns:
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    cast_columns = {
        field.name: _cast(col(field.name), field.dataType, table.field(field.name).type)
        for field in df.schema
        if field.name in table.columns
    }
    cast_failed = any_of(
        col(name).isNotNull() & value.isNull() for name, value in cast_columns.items()
    )
    return df.withColumns({**cast_columns, MALFORMED: cast_failed})


def _cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == TEXT and target_type in (DATE, TIME):
        value = translate(value, "/", "-")
    return value.try_cast(target_type)


def _require_assignable(update_columns: Sequence[str], table: Table) -> None:
    if set(update_columns) & set(table.key):
        raise ValueError(f"the key of {table.name} cannot be updated")


def _require_valid(
    validated_df: DataFrame, table: Table, cipher: Cipher | None
) -> DataFrame:
    """Encrypt and materialize rows so the data checked is the data written. Raise if any is invalid."""
    materialized_df = materialize(encrypt_columns(validated_df, table, cipher))
    violation_counts = dict(
        materialized_df.where(~is_accepted()).groupBy("verdict").count().collect()
    )
    if violation_counts:
        raise WriteRejectedError(table, violation_counts)
    return materialized_df


def _require_unique_keys(df: DataFrame, stored_df: DataFrame, table: Table) -> None:
    key_columns = list(table.key)
    keys_df = union_all(
        [
            df.select(key_columns),
            semi_join(stored_df.select(key_columns), df, key_columns),
        ]
    )
    duplicate_key_count = (
        keys_df.groupBy(key_columns).count().where(col("count") > 1).count()
    )
    if duplicate_key_count:
        raise WriteRejectedError(table, {DUPLICATE_KEY: duplicate_key_count})


def _require_no_child_rows(tx: Transaction, table: Table) -> None:
    for child in TABLES.values():
        references_table = any(
            field.parent.table == table.name for field in child.foreign_keys
        )
        if (
            references_table
            and tx.has(child.name)
            and (row_count := tx.read(child.name).count())
        ):
            raise WriteRejectedError(table, {f"named_by_{child.name}": row_count})
