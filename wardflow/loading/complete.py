"""End-to-end load of all fifteen hospital tables: record tables first, then deliveries.

Each step commits independently and skips completed work, so the pipeline can be rerun after an
interruption or whenever new deliveries arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, zeroifnull

from wardflow import schema
from wardflow.functions.crypto import Cipher
from wardflow.functions.logic import collection_literal
from wardflow.functions.time import Clock
from wardflow.loading import database, imports, records
from wardflow.operators.joins import union_all
from wardflow.schema import Table
from wardflow.session import run_concurrently
from wardflow.sources.extract import Extract, catalog_entries
from wardflow.sources.files import Folder
from wardflow.sources.warehouse import Snapshot, Warehouse

# Tables that receive deliveries, grouped into stages so that parent tables load first.
_DELIVERED_TABLES = (
    (schema.PATIENT, schema.PHYSICIAN),
    (schema.ADMISSION, schema.PATIENT_SYMPTOM, schema.PATIENT_EXAMINATION),
)
_DERIVED_TABLES = (
    *schema.CATALOG_LISTS,
    schema.ADDRESS.name,
    schema.PATIENT_SYMPTOM.name,
)


def build_all_tables(
    warehouse: Warehouse, extract: Extract, cipher: Cipher, clock: Clock = None
) -> None:
    """Build the record tables, then derive the four catalog lookup tables and the addresses."""
    database.build_database(warehouse, extract, cipher, clock)
    database.create_tables(warehouse)

    def build_derived_table(name: str) -> None:
        if _rows_built_property(name) in warehouse.snapshot().notes:
            return
        if name == schema.ADDRESS.name:
            records.load_addresses(warehouse, extract.read(schema.PATIENT_ADDRESS.name))
        with warehouse.transaction() as tx:
            if name in schema.CATALOG_LISTS:
                catalog_df = tx.read(schema.CARE_CATALOG.name)
                tx.replace(
                    name, catalog_entries(catalog_df, *schema.CATALOG_LISTS[name])
                )
            num_added = (
                imports.lines_added(tx, schema.TABLES[name])
                if name in schema.TABLES
                else 0
            )
            tx.notes[_rows_built_property(name)] = tx.read(name).count() - num_added

    run_concurrently(warehouse.spark, build_derived_table, _DERIVED_TABLES)


def load_deliveries(
    warehouse: Warehouse,
    extract: Extract,
    inbox: str | None = None,
    clock: Clock = None,
) -> None:
    """Load the extract's delivered lines and the text files in ``inbox/<table>``."""
    inbox_tables = Folder(warehouse.spark, inbox).names() if inbox else []

    def load_table(table: Table) -> None:
        imports.load_lines(warehouse, table, extract.lines(table.name), clock)

    for stage in _DELIVERED_TABLES:
        run_concurrently(warehouse.spark, load_table, stage)
        for table in stage:
            if table.name in inbox_tables:
                imports.import_files(warehouse, table, f"{inbox}/{table.name}", clock)


def reconcile_row_counts(snapshot: Snapshot) -> DataFrame:
    """Return per-table counts of rows built, lines added, lines rejected and rows now stored."""
    built_counts = {
        name: counts["rows_loaded"] - counts["lines_added"]
        for name, counts in database.get_build_counts(snapshot).items()
    }
    del built_counts[schema.CARE_CATALOG.name]
    built_counts |= {
        name: snapshot.notes[_rows_built_property(name)] for name in _DERIVED_TABLES
    }

    sources = [(name, "rows_stored", name) for name in built_counts]
    for table in (table for stage in _DELIVERED_TABLES for table in stage):
        for channel in (imports.FEED_CHANNEL, imports.FILES_CHANNEL):
            ledger = imports.get_import_ledger(table, channel)
            sources.append((table.name, "lines_added", ledger.journal))
            sources.append((table.name, "lines_refused", ledger.quarantine))
    indicator_dfs = [
        snapshot.read(source).select(
            lit(name).alias("table_name"), lit(1).alias(counter)
        )
        for name, counter, source in sources
        if snapshot.has(source)
    ]
    baseline = explode(collection_literal(built_counts, "map<string,bigint>")).alias(
        "table_name", "rows_built"
    )
    counts_df = union_all(
        [snapshot.spark.range(1, numPartitions=1).select(baseline), *indicator_dfs]
    )
    counters = ("rows_built", "lines_added", "lines_refused", "rows_stored")
    return counts_df.groupBy("table_name").agg(
        *(zeroifnull(F.sum(c)).alias(c) for c in counters)
    )


def _rows_built_property(table_name: str) -> str:
    return f"{table_name}_rows_built"
