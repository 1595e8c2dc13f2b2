"""Row validation against a table's declared rules.

A rule fails only if its violation condition is true, so nulls pass except in primary and foreign
key columns. Uniqueness is not checked here because each loader resolves duplicate keys differently.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, when

from wardflow import schema
from wardflow.functions.logic import any_of, first_matching_label
from wardflow.functions.text import matches_word, trimmed_length
from wardflow.functions.time import Clock, age
from wardflow.operators.joins import is_broadcastable, skew_join
from wardflow.schema import Field, Table
from wardflow.sources.extract import TableSource, catalog_entries
from wardflow.sources.scratch import materialize

ACCEPTED = "accepted"
MALFORMED = "malformed"
NULL_KEY = "null_key"
TOO_LONG = "too_long"
DUPLICATE_KEY = "duplicate_key"

# Status of the parent row referenced by a foreign key.
_SOUND, _UNKNOWN, _TOO_YOUNG = range(3)


def is_accepted() -> Column:
    return col("verdict") == ACCEPTED


def reject_where(validated_df: DataFrame, condition: Column, verdict: str) -> DataFrame:
    """Reject currently accepted rows that match ``condition`` with the given verdict."""
    updated_verdict = when(is_accepted() & condition, verdict).otherwise(col("verdict"))
    return validated_df.withColumn("verdict", updated_verdict)


def get_length_limited_fields(table: Table) -> list[Field]:
    return [field for field in table.fields if field.max_chars or field.max_bytes]


def measured_length(field: Field) -> Column:
    """Return the value's length in the unit of the field's limit (bytes or characters)."""
    value = col(field.name)
    return octet_length(value) if field.max_bytes else trimmed_length(value)


def length_limit(field: Field) -> Column:
    """Return the field's maximum length, or null for catalog entry kinds with no limit."""
    if isinstance(field.max_chars, Mapping):
        kind = col("entry_kind")
        return coalesce(
            *[when(kind == name, limit) for name, limit in field.max_chars.items()]
        )
    return lit(field.max_bytes or field.max_chars)


def is_too_long(field: Field) -> Column:
    return measured_length(field) > length_limit(field)


def is_disallowed(field: Field) -> Column:
    return col(field.name).isNotNull() & ~matches_word(field.name, *field.allowed.words)


def is_invalid_zip() -> Column:
    return trimmed_length(col("zip_code")) != schema.ZIP_LENGTH


def get_parent_rows(parents: TableSource, field: Field) -> DataFrame:
    """Return the rows a foreign key can reference, keyed by the foreign key's column name."""
    df = parents.read(field.parent.table)
    return (
        catalog_entries(df, field.parent.kind, field.name) if field.parent.kind else df
    )


def validate_rows(
    df: DataFrame,
    table: Table,
    parents: TableSource | None = None,
    clock: Clock = None,
    waive: Collection[str] = (),
    in_bulk: bool = False,
) -> DataFrame:
    """Add a ``verdict`` column with the first rule each row violates, or ``accepted``.

    The ``malformed`` flag on parsed lines takes precedence over all other rules. Key columns that
    have not been generated yet may be absent. ``waive`` lists the verdicts whose rules to skip.

    ``in_bulk`` is an optimization for large stored tables and does not affect results. Parent
    tables too large to broadcast are joined to the distinct foreign key values only, and just the
    invalid keys are joined back to the rows. This avoids shuffling the rows if few keys are invalid.
    """
    joined = df
    for field in table.foreign_keys:
        statuses = _get_fk_statuses(parents, table, field, clock)
        default_status = _UNKNOWN
        if in_bulk and not is_broadcastable(statuses):
            ids = _with_fk_status(
                df.select(field.name).distinct(), field, statuses, default_status
            )
            statuses = materialize(
                ids.where(col(_fk_status_column_name(field)) != _SOUND)
            )
            default_status = _SOUND
        joined = _with_fk_status(joined, field, statuses, default_status)
    rules = [
        rule
        for rule in _iter_validation_rules(table, df.columns, clock)
        if rule[0] not in waive
    ]
    verdict = first_matching_label(rules, otherwise=ACCEPTED)
    return joined.select(*df.columns, verdict.alias("verdict")).drop(MALFORMED)


def filter_valid_rows(
    df: DataFrame, table: Table, parents: TableSource | None = None, clock: Clock = None
) -> DataFrame:
    """Return the rows accepted by ``validate_rows``."""
    return validate_rows(df, table, parents, clock).where(is_accepted()).drop("verdict")


def _fk_status_column_name(field: Field) -> str:
    return f"_standing_of_{field.name}"


def _get_fk_statuses(
    parents: TableSource, table: Table, field: Field, clock: Clock
) -> DataFrame:
    """Return the parent IDs a foreign key can reference, each with its validation status."""
    status = lit(_SOUND)
    if table is schema.ADMISSION:
        is_underage = age(col("birth_date"), clock) < schema.MIN_ADMISSION_AGE
        status = when(is_underage, _TOO_YOUNG).otherwise(_SOUND)
    return get_parent_rows(parents, field).select(
        field.name, status.alias(_fk_status_column_name(field))
    )


def _with_fk_status(
    df: DataFrame, field: Field, statuses: DataFrame, default_status: int
) -> DataFrame:
    return skew_join(df, statuses, field.name, "left").fillna(
        {_fk_status_column_name(field): default_status}
    )


def _iter_validation_rules(
    table: Table, columns: Collection[str], clock: Clock
) -> Iterator[tuple[str, Column]]:
    """Yield (verdict, violation condition) pairs in order of precedence."""
    if MALFORMED in columns:
        yield MALFORMED, col(MALFORMED)
    yield NULL_KEY, any_of(col(name).isNull() for name in table.key if name in columns)
    yield "null_reference", any_of(
        col(field.name).isNull() for field in table.foreign_keys
    )
    for field in table.foreign_keys:
        yield f"unknown_{field.parent.noun}", col(
            _fk_status_column_name(field)
        ) == _UNKNOWN
    # An overlong value in a categorical column is reported as disallowed rather than too long.
    free_text_fields = [
        field
        for field in get_length_limited_fields(table)
        if field.max_bytes or not field.allowed
    ]
    yield TOO_LONG, any_of(map(is_too_long, free_text_fields))
    for field in table.fields:
        if field.allowed:
            yield field.allowed.verdict, is_disallowed(field)
    if "zip_code" in table.columns:
        yield "bad_zip", is_invalid_zip()
    if table is schema.PATIENT:
        yield "too_old", age(col("birth_date"), clock) >= schema.AGE_LIMIT
    if table is schema.ADMISSION:
        (patient_fk,) = table.foreign_keys
        yield "too_young", col(_fk_status_column_name(patient_fk)) == _TOO_YOUNG
