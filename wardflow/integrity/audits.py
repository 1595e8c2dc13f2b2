"""Read-only data quality audits of raw tables. Each returns the violations of one rule type."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnull,
    lit,
    regexp_extract,
    stack,
    struct,
    when,
)

from wardflow import schema
from wardflow.functions.logic import any_of
from wardflow.functions.parsing import parse_as
from wardflow.functions.text import trimmed_length
from wardflow.functions.time import Clock, age
from wardflow.integrity import rules
from wardflow.operators.joins import skew_join, union_all
from wardflow.operators.picking import filter_not_null
from wardflow.schema import RECORD_TABLES, Table
from wardflow.sources.extract import TableSource, filter_import_lines


def find_null_keys(
    source: TableSource, tables: Sequence[Table] = RECORD_TABLES
) -> DataFrame:
    """Return one row for each null value in a primary or foreign key column."""
    return union_all(
        _run_column_checks(
            source,
            table,
            {name: [col(name).isNull()] for name in table.required_columns},
        )
        for table in tables
    )


def find_overlong_values(source: TableSource) -> DataFrame:
    """Return one row for each text value that exceeds its column's length limit."""

    def build_checks(table: Table) -> dict[str, list[Column]]:
        return {
            field.name: [
                rules.is_too_long(field),
                rules.measured_length(field).alias("actual_length"),
                rules.length_limit(field).alias("max_length"),
            ]
            for field in rules.get_length_limited_fields(table)
        }

    tables_with_limits = [
        table for table in RECORD_TABLES if rules.get_length_limited_fields(table)
    ]
    return union_all(
        _run_column_checks(source, table, build_checks(table))
        for table in tables_with_limits
    )


def find_disallowed_values(
    source: TableSource, columns: Collection[str] | None = None
) -> DataFrame:
    """Return one row for each disallowed value in the given categorical columns (default: all)."""
    violations = []
    for table in RECORD_TABLES:
        checks = {
            field.name: [rules.is_disallowed(field), col(field.name).alias("bad_value")]
            for field in table.fields
            if field.allowed and (columns is None or field.name in columns)
        }
        if checks:
            violations.append(_run_column_checks(source, table, checks))
    return union_all(violations)


def find_orphans(
    source: TableSource, tables: Sequence[Table] = RECORD_TABLES
) -> DataFrame:
    """Return one row for each non-null foreign key reference with no matching parent row."""
    return union_all(
        _find_table_orphans(source, table) for table in tables if table.foreign_keys
    )


def _find_table_orphans(source: TableSource, table: Table) -> DataFrame:
    """Check all of a table's foreign keys for orphans in a single scan."""
    df, stack_args = source.read(table.name), []
    for field in table.foreign_keys:
        found_col = f"_found_{field.name}"
        parent_keys = rules.get_parent_rows(source, field).select(
            field.name, lit(True).alias(found_col)
        )
        df = skew_join(df, parent_keys, field.name, "left")
        stack_args += [lit(field.name), when(isnull(found_col), col(field.name))]
    unpivoted = stack(lit(len(table.foreign_keys)), *stack_args).alias(
        "column_name", "missing_id"
    )
    return filter_not_null(df.select(_row_key(table), unpivoted), "missing_id").select(
        lit(table.name).alias("table_name"), "column_name", "row_key", "missing_id"
    )


def find_duplicate_keys(source: TableSource) -> DataFrame:
    """Find duplicate single-column keys, including those of patients pending import.

    Addresses are denormalized onto their link rows, so each distinct version counts only once.
    """
    single_key_tables = [table for table in RECORD_TABLES if len(table.key) == 1]
    keys = [
        (table.name, source.read(table.name).select(*table.key))
        for table in single_key_tables
    ]

    first_field = regexp_extract("line_text", r"\A([^,]*),", 1)
    pending_lines = filter_import_lines(source.read("import_line"), schema.PATIENT.name)
    keys.append(
        (schema.PATIENT.name, pending_lines.select(parse_as(first_field, schema.ID)))
    )

    address_versions = (
        source.read("patient_address").select(schema.ADDRESS.columns).distinct()
    )
    keys.append((schema.ADDRESS.name, address_versions.select("address_id")))

    all_keys = union_all(
        ids.toDF("key_value").withColumn("table_name", lit(name)) for name, ids in keys
    )
    return (
        filter_not_null(all_keys, "key_value")
        .groupBy("table_name", "key_value")
        .agg(count("*").alias("occurrences"))
        .where(col("occurrences") > 1)
    )


def find_duplicate_composite_keys(source: TableSource) -> DataFrame:
    """Find duplicate two-column keys. A ``versions`` count above 1 indicates conflicting rows."""

    def find_duplicates(table: Table) -> DataFrame:
        versions = (
            filter_not_null(source.read(table.name), *table.key)
            .groupBy(*table.columns)
            .count()
        )
        first_key, second_key = map(col, table.key)
        return (
            versions.groupBy(first_key.alias("first_id"), second_key.alias("second_id"))
            .agg(F.sum("count").alias("occurrences"), count("*").alias("versions"))
            .where(col("occurrences") > 1)
            .select(lit(table.name).alias("table_name"), "*")
        )

    return union_all(
        find_duplicates(table) for table in RECORD_TABLES if len(table.key) == 2
    )


def find_implausible_ages(patient: DataFrame, clock: Clock = None) -> DataFrame:
    """Find patients at or above the age limit, which suggests a mistyped birth date."""
    ages = patient.select(
        "patient_id", "birth_date", age(col("birth_date"), clock).alias("age")
    )
    return ages.where(col("age") >= schema.AGE_LIMIT)


def find_underage_admissions(
    admission: DataFrame, patient: DataFrame, clock: Clock = None
) -> DataFrame:
    """Find admissions of patients who are underage as of ``clock``, regardless of admission date."""
    ages = patient.select("patient_id", age(col("birth_date"), clock).alias("age"))
    underage_patients = ages.where(col("age") < schema.MIN_ADMISSION_AGE)
    return skew_join(admission, underage_patients, "patient_id").select(
        "admission_id", "patient_id", col("age").cast("smallint")
    )


def find_invalid_zip_codes(patient_address: DataFrame) -> DataFrame:
    """Find addresses whose numeric zip code is not five characters long when cast to string."""
    zip_length = trimmed_length(col("zip_code")).alias("printed_length")
    invalid_rows = patient_address.where(rules.is_invalid_zip())
    return invalid_rows.groupBy("address_id", "zip_code", zip_length).agg(
        count("*").alias("link_rows")
    )


def _run_column_checks(
    source: TableSource, table: Table, checks: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Run column checks in one scan. Each is a failure condition followed by details to report."""
    violation_structs = [
        when(
            condition,
            struct(lit(column).alias("column_name"), _row_key(table), *details),
        )
        for column, (condition, *details) in checks.items()
    ]
    invalid_rows = source.read(table.name).where(
        any_of(check[0] for check in checks.values())
    )
    violations = invalid_rows.select(
        lit(table.name).alias("table_name"), inline(array(*violation_structs))
    )
    return filter_not_null(violations, "column_name")


def _row_key(table: Table) -> Column:
    parts = [coalesce(col(name).cast("string"), lit("")) for name in table.key]
    return concat_ws("|", *parts).alias("row_key")
