"""Register a warehouse as a Spark catalog database, queryable by any session sharing the catalog.

Each table is an external, partitioned table ``<name>_files`` behind a view ``<name>`` that hides
the partition columns. Spark fetches a table's partitions from the catalog whenever it plans a
query, so a writer only has to update the locations of the partitions it changed. Views do not need
to be redefined, and readers do not need to refresh.

Partitions are updated one at a time, just after the commit. A query planned during the sync sees
a committed version of each partition, but not necessarily the same version for all of them. Use a
snapshot for consistent reads across tables.
"""

from __future__ import annotations

import hashlib
import re
import threading
from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql.types import StructType

from wardflow.schema import LOADED_TABLES, RECORD_TABLES
from wardflow.sources.files import Folder

if TYPE_CHECKING:
    from wardflow.sources.warehouse import Snapshot, Warehouse

# Database property that records the last commit synced to the catalog.
_SYNCED_COMMIT_PROPERTY = "wardflow_commit"
_PARTITIONS_PER_STATEMENT = 1000

_catalog_lock = threading.RLock()


class CatalogDatabase:
    """A warehouse's catalog database. Hospital tables are created up front, empty until written."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._sql = warehouse.spark.sql

    @cached_property
    def name(self) -> str:
        """The sanitized warehouse folder name, followed by a short hash of its full URI."""
        folder = re.sub(r"[^a-z0-9]+", "_", self._uri.rpartition("/")[2].lower())
        return f"{folder[:40]}_{hashlib.sha256(self._uri.encode()).hexdigest()[:10]}"

    def register(self) -> None:
        """Create the database if it does not exist, and sync it to the latest commit."""
        location = _quote_literal(f"{self._uri}/_catalog")
        self._sql(f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {location}")
        self.catch_up()

    def catch_up(self) -> None:
        """Sync pending commits if the database is registered. Safe to rerun if interrupted."""
        if not self._warehouse.spark.catalog.databaseExists(self.name):
            return
        with _catalog_lock:
            synced = self._shown()
            while synced is None or synced.version < self._warehouse.snapshot().version:
                next_snapshot = self._warehouse.snapshot(synced and synced.version + 1)
                self._switch(synced, next_snapshot)
                synced = next_snapshot
                self._sql(
                    f"ALTER DATABASE {self.name} SET PROPERTIES ({_SYNCED_COMMIT_PROPERTY} = {synced.version})"
                )

    def rows_of(self, table: str) -> str:
        """Return SQL for a table's rows. The partition filter gives Spark an accurate size."""
        return f"SELECT * EXCEPT (_part, _piece) FROM {self._files(table)} WHERE _piece >= 0"

    @cached_property
    def _uri(self) -> str:
        return Folder(self._warehouse.spark, self._warehouse.root).uri

    def _files(self, table: str) -> str:
        return f"{self.name}.`{table}_files`"

    def _shown(self) -> Snapshot | None:
        metadata = dict(self._sql(f"DESCRIBE DATABASE EXTENDED {self.name}").collect())
        version_match = re.search(
            rf"{_SYNCED_COMMIT_PROPERTY},(\d+)", metadata.get("Properties", "")
        )
        return version_match and self._warehouse.snapshot(int(version_match[1]))

    def _switch(self, old: Snapshot | None, new: Snapshot) -> None:
        old_schemas = _get_schemas(old) if old else {}
        new_schemas = _get_schemas(new)
        for table in sorted({*old_schemas, *new_schemas}):
            same_schema = old_schemas.get(table) == new_schemas.get(table)
            if not same_schema:
                self._recreate(table, new_schemas.get(table))
            self._repoint(
                table,
                self._pieces(old, table) if same_schema else {},
                self._pieces(new, table),
            )

    def _recreate(self, table: str, schema: StructType | None) -> None:
        # The table is external, so dropping it or its partitions does not delete any files.
        view = f"{self.name}.`{table}`"
        external_table = self._files(table)
        if self._warehouse.spark.catalog.tableExists(external_table):
            self._sql(f"DROP VIEW IF EXISTS {view}")
            self._sql(f"DROP TABLE {external_table}")
        if schema:
            self._sql(
                f"CREATE TABLE {external_table} ({schema.toDDL()}, _part INT, _piece INT) USING parquet "
                f"PARTITIONED BY (_part, _piece) LOCATION {_quote_literal(f'{self._uri}/_catalog')}"
            )
            self._sql(f"CREATE VIEW IF NOT EXISTS {view} AS {self.rows_of(table)}")

    def _pieces(self, snapshot: Snapshot, table: str) -> dict[str, str]:
        """Map the catalog partition spec of each data folder to its quoted location."""
        return {
            f"PARTITION (_part = {partition_id}, _piece = {piece})": _quote_literal(
                self._uri + folder.removeprefix(self._warehouse.root)
            )
            for partition_id, folders in snapshot.partitions(table).items()
            for piece, folder in enumerate(folders)
        }

    def _repoint(self, table: str, old: dict[str, str], new: dict[str, str]) -> None:
        """Sync partition locations, dropping stale ones first so readers never see duplicates."""
        alter = f"ALTER TABLE {self._files(table)}"
        for batch in _batch_clauses([spec for spec in old if spec not in new]):
            self._sql(f"{alter} DROP IF EXISTS {', '.join(batch)}")
        for spec in old.keys() & new.keys():
            if old[spec] != new[spec]:
                self._sql(f"{alter} {spec} SET LOCATION {new[spec]}")
        add_clauses = [
            f"{spec} LOCATION {new[spec]}" for spec in new if spec not in old
        ]
        for batch in _batch_clauses(add_clauses):
            self._sql(f"{alter} ADD IF NOT EXISTS {' '.join(batch)}")


def _get_schemas(snapshot: Snapshot) -> dict[str, StructType]:
    declared = {
        table.name: table.stored_schema for table in (*RECORD_TABLES, *LOADED_TABLES)
    }
    return {name: snapshot.schema(name) for name in snapshot.tables()} | declared


def _batch_clauses(clauses: list[str]) -> list[list[str]]:
    starts = range(0, len(clauses), _PARTITIONS_PER_STATEMENT)
    return [clauses[start : start + _PARTITIONS_PER_STATEMENT] for start in starts]


def _quote_literal(text: str) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"
