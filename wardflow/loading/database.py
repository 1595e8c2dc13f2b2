"""Initial load of the warehouse from a raw extract."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from wardflow.functions.crypto import Cipher, encrypt_columns, decrypt_columns
from wardflow.functions.logic import collection_literal
from wardflow.functions.time import Clock, resolve_clock
from wardflow.integrity.rules import DUPLICATE_KEY, is_accepted, validate_rows
from wardflow.loading.imports import lines_added
from wardflow.operators.joins import (
    anti_join,
    semi_join,
    split_by_bloom_filter,
    union_all,
)
from wardflow.schema import LOADED_TABLES, RECORD_TABLES, Table
from wardflow.session import run_concurrently
from wardflow.sources.extract import TableSource
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Snapshot, Transaction, Warehouse

_BUILD_CLOCK_PROPERTY = "build_clock"
# Lists the tables outside the extract that already held patient records when the build started.
_EARLY_RECORDS_PROPERTY = "build_early_records"
_COUNT_COLUMNS = ("rows_read", "rows_rejected", "rows_repeated", "rows_loaded")


def rejects_table_name(table: Table) -> str:
    """Return the name of the table holding build rejects with their ``verdict`` and ``copies``."""
    return f"{table.name}_rejects"


def create_tables(
    warehouse: Warehouse, tables: Sequence[Table] = (*RECORD_TABLES, *LOADED_TABLES)
) -> None:
    """Create empty hospital tables if they do not already exist."""
    with warehouse.transaction() as tx:
        for table in tables:
            tx.declare(table)


def copy_tables(
    warehouse: Warehouse,
    source: TableSource,
    tables: Sequence[Table],
    cipher: Cipher | None = None,
) -> None:
    """Copy tables from ``source`` without validation, skipping any already in the warehouse."""

    def copy_table(table: Table) -> None:
        with warehouse.transaction() as tx:
            if not tx.has(table.name):
                tx.declare(table)
                tx.append(
                    table.name, encrypt_columns(source.read(table.name), table, cipher)
                )
                mark_as_loaded(tx, table)

    run_concurrently(warehouse.spark, copy_table, tables)


def mark_as_loaded(tx: Transaction, table: Table) -> None:
    """Mark a table as loaded so later builds do not reinsert stored or deleted extract rows."""
    tx.notes[_loaded_property(table)] = 1


def build_database(
    warehouse: Warehouse,
    source: TableSource,
    cipher: Cipher | None,
    clock: Clock = None,
    tables: Sequence[Table] = RECORD_TABLES,
) -> None:
    """Load record tables, enforcing all constraints. Parents load first so rejections cascade.

    Each table is committed atomically with its rejects and row counts. A rerun skips completed
    tables and validates the rest using the clock from the first run.

    Rows written earlier by other jobs are never lost. They are validated with the source rows and
    either kept or moved to the rejects table with a reason. A source row never overwrites an
    existing row with the same key.
    """
    clock, preloaded_tables = _begin_build(warehouse, clock)
    create_tables(warehouse, tables)
    tables = [*tables, *preloaded_tables]

    def load_table(table: Table) -> None:
        with warehouse.transaction() as tx:
            if not tx.has(rejects_table_name(table)):
                validated_df = _validate_all_rows(tx, source, table, cipher, clock)
                output_df = encrypt_columns(
                    _deduplicate_by_key(validated_df, table), table, cipher
                )
                target = when(is_accepted(), table.name).otherwise(
                    rejects_table_name(table)
                )
                target_names = [table.name, rejects_table_name(table)]
                observation = Observation()
                tx.truncate(table.name)
                tx.route(
                    output_df,
                    target,
                    target_names,
                    lambda df: df.observe(observation, *_count_aggregates()),
                )
                counts = observation.get | {"lines_added": lines_added(tx, table)}
                tx.notes[_counts_property(table)] = json.dumps(counts)

    run_concurrently(
        warehouse.spark,
        load_table,
        [table for table in tables if not table.foreign_keys],
    )
    run_concurrently(
        warehouse.spark, load_table, [table for table in tables if table.foreign_keys]
    )


def get_build_counts(tables: Snapshot) -> dict[str, dict[str, int]]:
    """Return the read, rejected, duplicate and loaded row counts for each built table.

    Later loads do not affect these counts. ``lines_added`` is the number of rows read that came
    from deliveries before the build.
    """
    built_tables = [
        table for table in RECORD_TABLES if _counts_property(table) in tables.notes
    ]
    return {
        table.name: json.loads(tables.notes[_counts_property(table)])
        for table in built_tables
    }


def build_report(tables: Snapshot) -> DataFrame:
    """Return ``get_build_counts`` as a DataFrame with one row per table."""
    rows = [
        {"table_name": name, **counts}
        for name, counts in get_build_counts(tables).items()
    ]
    fields = ", ".join(
        ["table_name: string", *(f"{counter}: bigint" for counter in _COUNT_COLUMNS)]
    )
    report_columns = inline(collection_literal(rows, f"array<struct<{fields}>>"))
    return tables.spark.range(1, numPartitions=1).select(report_columns)


def data_dictionary(tables: Snapshot) -> DataFrame:
    """Return the stored type, row count and null count of each column in the hospital tables."""

    def profile_table(table: Table) -> DataFrame:
        df = tables.read(table.name)
        column_stats = [
            struct(
                lit(table.name).alias("table_name"),
                lit(name).alias("column_name"),
                lit(stored_type).alias("stored_type"),
                count("*").alias("row_count"),
                count_if(col(name).isNull()).alias("null_count"),
            )
            for name, stored_type in df.dtypes
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    return union_all(map(profile_table, (*RECORD_TABLES, *LOADED_TABLES)))


def _counts_property(table: Table) -> str:
    return f"{table.name}_build_counts"


def _loaded_property(table: Table) -> str:
    return f"{table.name}_filled"


def _validate_all_rows(
    tables: Snapshot,
    source: TableSource,
    table: Table,
    cipher: Cipher | None,
    clock: Clock,
) -> DataFrame:
    """Validate a table's existing rows and any source rows not yet loaded, adding ``verdict``."""
    existing_df = decrypt_columns(tables.read(table.name), table, cipher)
    if table in LOADED_TABLES or _loaded_property(table) in tables.notes:
        return validate_rows(
            existing_df, table, tables.or_else(source), clock, in_bulk=True
        )
    source_df = source.read(table.name)
    if not tables.locations(table.name):
        return validate_rows(source_df, table, tables, clock, in_bulk=True)
    combined_df = union_all([existing_df, anti_join(source_df, existing_df, table.key)])
    duplicates_df = semi_join(source_df, existing_df, table.key).withColumn(
        "verdict", lit(DUPLICATE_KEY)
    )
    return union_all(
        [validate_rows(combined_df, table, tables, clock, in_bulk=True), duplicates_df]
    )


def _count_aggregates() -> list[Column]:
    is_duplicate = col("verdict") == DUPLICATE_KEY
    conditions = lit(True), ~is_accepted() & ~is_duplicate, is_duplicate, is_accepted()
    return [
        zeroifnull(F.sum(when(condition, col("copies")))).alias(counter)
        for counter, condition in zip(_COUNT_COLUMNS, conditions, strict=True)
    ]


def _deduplicate_by_key(validated_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate like ``_aggregate_duplicates``, but shuffle and sort only candidate duplicates.

    Candidates are found by counting keys alone, since rows with a unique key need no comparison.
    """
    key_counts_df = validated_df.groupBy(*table.key).count()
    duplicate_keys_df = materialize(
        key_counts_df.where(col("count") > 1).select(*table.key)
    )
    single_copy = lit(1).cast("long").alias("copies")
    df = validated_df.select(*table.key, *table.value_columns, "verdict", single_copy)
    if duplicate_keys_df.isEmpty():
        return df
    candidates_df, unique_df = split_by_bloom_filter(df, duplicate_keys_df, table.key)
    return union_all([unique_df, _aggregate_duplicates(candidates_df, table)])


def _aggregate_duplicates(validated_df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate validated rows and count their ``copies`` in a single aggregation.

    The maximum accepted row is kept for each key. The key's other accepted rows become one
    ``duplicate_key`` row, represented by their minimum. Rejected rows are merged only if identical.
    """
    values = struct(*table.value_columns)
    grouped_df = validated_df.groupBy(
        *table.key, "verdict", when(~is_accepted(), values)
    ).agg(
        F.max(values).alias("greatest"),
        F.min(values).alias("least"),
        count("*").alias("rows"),
    )
    duplicate_count = when(is_accepted(), col("rows") - 1).otherwise(0)
    outcomes = stack(
        lit(2),
        *(col("greatest"), col("verdict"), col("rows") - duplicate_count),
        *(col("least"), lit(DUPLICATE_KEY), duplicate_count),
    )
    stacked_df = grouped_df.select(
        *table.key, outcomes.alias("row", "verdict", "copies")
    )
    return stacked_df.where(col("copies") > 0).select(
        *table.key, "row.*", "verdict", "copies"
    )


def _begin_build(warehouse: Warehouse, clock: Clock) -> tuple[datetime, list[Table]]:
    """Return the clock pinned by the build's first run and the preloaded tables to revalidate.

    Preloaded tables may reference patients that the build rejects.
    """
    with warehouse.transaction() as tx:
        child_names = [table.name for table in LOADED_TABLES if table.foreign_keys]
        preloaded_names = tx.notes.setdefault(
            _EARLY_RECORDS_PROPERTY, " ".join(filter(tx.locations, child_names))
        ).split()
        stored_clock = tx.notes.setdefault(
            _BUILD_CLOCK_PROPERTY, resolve_clock(tx.spark, clock).isoformat()
        )
    pinned_clock = datetime.fromisoformat(stored_clock)
    if clock not in (None, pinned_clock):
        raise ValueError(
            f"this warehouse was built with the clock at {pinned_clock}, not {clock}"
        )
    return pinned_clock, [
        table for table in LOADED_TABLES if table.name in preloaded_names
    ]
