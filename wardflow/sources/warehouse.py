"""Partitioned Parquet tables with atomic multi-table transactions.

Data files are immutable: each write goes to a new directory, and files are never edited or deleted.
Inserts append files. Updates are copy-on-write: changes are merged with the affected partitions,
which are then rewritten, so reading a table is always a plain scan.

Each commit is a small versioned JSON manifest of every table's partition directories and key
high-water mark. Publishing the manifest is the only step visible to readers, so a failed job
exposes no partial writes. Concurrent writes to the same table conflict; the second commit fails.
"""

from __future__ import annotations

import dataclasses
import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, lit, when
from pyspark.sql.types import BooleanType, StructType

from wardflow.operators.joins import bloom_anti_join, union_all
from wardflow.schema import Table
from wardflow.sources.catalog import CatalogDatabase
from wardflow.sources.extract import TableSource
from wardflow.sources.files import Folder
from wardflow.sources.partitioning import Partitioning
from wardflow.sources.scratch import materialize


class ConcurrentModificationError(RuntimeError):
    """Another writer changed a table between the start of a transaction and its commit."""


@dataclass(frozen=True)
class _TableMetadata:
    """Metadata for one table in a commit manifest.

    ``folders`` maps each write's directory to its active partitions, oldest write first.
    ``last_key`` and ``last_position`` are high-water marks for the key and the partition value.
    """

    schema: str
    partitioning: Partitioning | None = None
    key_column: str | None = None
    last_key: int | None = None
    last_position: int | None = None
    folders: dict[str, list[int]] = dataclasses.field(default_factory=dict)

    @classmethod
    def of(cls, metadata: dict) -> _TableMetadata:
        spec = metadata["partitioning"]
        return cls(**metadata | {"partitioning": spec and Partitioning(**spec)})

    def number(self) -> Column:
        return self.partitioning.number() if self.partitioning else lit(0)

    def counters(self) -> dict[str, Column]:
        keys = {"last_key": F.col(self.key_column)} if self.key_column else {}
        return keys | (
            {"last_position": self.partitioning.position()} if self.partitioning else {}
        )


class Snapshot:
    """A view of all tables as of one commit. Its DataFrames remain valid after later commits."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, commit: dict
    ) -> None:
        self.spark, self.version = spark, version
        self.notes: dict[str, int | str] = dict(commit["notes"])
        self._root = root
        self._entries = {
            name: _TableMetadata.of(entry) for name, entry in commit["tables"].items()
        }

    def tables(self) -> list[str]:
        return sorted(self._entries)

    def has(self, name: str) -> bool:
        return name in self._entries

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(json.loads(self._entries[name].schema))

    def last_key(self, name: str) -> int:
        """Return the highest key ever written to the table, or 0."""
        return self._entries[name].last_key or 0

    def up_to_last_key(self, name: str, rows: DataFrame) -> DataFrame:
        """Filter out rows above the key high-water mark, since they cannot be in the table."""
        key = self._entries[name].key_column
        return (
            rows.where(F.col(key) <= self.last_key(name))
            if key in rows.columns
            else rows
        )

    def partitions(self, name: str) -> dict[int, list[str]]:
        """Map each partition to its paths, oldest first. Empty if the table does not exist."""
        partition_paths = {}
        for folder, partition_ids in (
            self._entries[name].folders.items() if self.has(name) else ()
        ):
            for part in partition_ids:
                partition_paths.setdefault(part, []).append(
                    f"{self._root}/{folder}/part={part}"
                )
        return partition_paths

    def locations(
        self, name: str, partition_ids: Iterable[int] | None = None
    ) -> list[str]:
        """Return the paths of a table or the given partitions. Unreferenced paths may expire."""
        partition_paths = self.partitions(name)
        selected_ids = sorted(
            partition_paths if partition_ids is None else partition_ids
        )
        return [path for part in selected_ids for path in partition_paths.get(part, ())]

    def read(self, name: str, partition_ids: Iterable[int] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self._scan(name, self.locations(name, partition_ids))

    def read_span(
        self, name: str, start: int | None, end: int | None = None
    ) -> DataFrame:
        """Read partitions for an inclusive id or day range. ``end`` defaults to the maximum."""
        entry = self._entries[name]
        if start is None:
            return self.read(name, [])
        end = (entry.last_position or 0) if end is None else end
        return self.read(name, entry.partitioning.numbers_between(start, end))

    def partitions_of(self, name: str, rows: DataFrame) -> set[int]:
        """Return existing partitions for ``rows``, or all if the partition column is missing."""
        spec = self._entries[name].partitioning
        existing = set(self.partitions(name))
        if len(existing) < 2 or spec.column not in rows.columns:
            return existing
        return existing & {
            row[0] for row in rows.select(spec.number()).distinct().collect()
        }

    def near(self, rows: DataFrame, fallback: TableSource | None = None) -> TableSource:
        """Return a source like ``or_else``, pruned to the partitions that ``rows`` map to."""
        return _FallbackSource(self, fallback, rows)

    def or_else(self, fallback: TableSource | None) -> TableSource:
        """Return a source that reads this snapshot, using ``fallback`` only for missing tables."""
        return _FallbackSource(self, fallback)

    def written_since(
        self, previous: Snapshot, name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the table's removed files and added files since ``previous``."""
        before = set(previous.locations(name))
        after = set(self.locations(name))
        return self._scan(name, sorted(before - after)), self._scan(
            name, sorted(after - before)
        )

    def _scan(self, name: str, locations: Sequence[str]) -> DataFrame:
        schema = self.schema(name)
        if locations:
            return self.spark.read.schema(schema).parquet(*locations)
        nulls = [
            f"CAST(NULL AS {col.dataType.simpleString()}) `{col.name}`"
            for col in schema
        ]
        return self.spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


@dataclass(frozen=True)
class _FallbackSource:
    stored: Snapshot
    fallback: TableSource | None
    near: DataFrame | None = None

    def read(self, name: str) -> DataFrame:
        if self.fallback and not self.stored.has(name):
            return self.fallback.read(name)
        partition_ids = (
            None if self.near is None else self.stored.partitions_of(name, self.near)
        )
        return self.stored.read(name, partition_ids)


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads see the transaction's uncommitted writes."""

    def create(
        self,
        name: str,
        schema: StructType,
        by: str | None = None,
        key: str | None = None,
    ) -> None:
        """Create an empty table if it does not exist, partitioned ``by`` an id or date column.

        An integer ``key`` gets a high-water mark and a Bloom filter in every Parquet row group.
        """
        if not self.has(name):
            spec = Partitioning.by(self.spark, schema[by]) if by else None
            self._entries[name] = _TableMetadata(schema.toNullable().json(), spec, key)

    def declare(self, table: Table) -> None:
        """Create a hospital table from its definition if it does not exist."""
        self.create(
            table.name, table.stored_schema, table.partition_column, table.single_key
        )

    def make_room(self, names: Sequence[str], rows: DataFrame) -> None:
        """Widen the tables' partition ranges if ``rows`` would span too many partitions.

        This rewrites existing data, but is rare because the width at least quadruples each time.
        """
        specs = {name: self._entries[name].partitioning for name in names}
        resized_specs = {spec: spec.fitted_to(rows) for spec in set(specs.values())}
        for name, spec in specs.items():
            if resized_specs[spec] != spec:
                self._change(name, partitioning=resized_specs[spec])
                if self.locations(name):
                    self.replace(name, self.read(name))

    def drop(self, name: str) -> None:
        """Drop a table and its key high-water mark, if it exists."""
        self._entries.pop(name, None)

    def truncate(self, name: str) -> None:
        """Remove all rows from a table, keeping its schema and key high-water mark."""
        self._change(name, folders={})

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows, creating the table if needed, and return the written rows."""
        self.create(name, rows.schema)
        folder = f"{name}/{uuid.uuid4().hex}"
        output_df = rows.to(self.schema(name)).withColumn(
            "part", self._entries[name].number()
        )
        return self._write(output_df, folder, {name: folder})[name]

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.create(name, rows.schema)
        self.truncate(name)
        return self.append(name, rows)

    def route(
        self,
        rows: DataFrame,
        target: Column,
        names: Sequence[str],
        observe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by ``target``, in a single pass.

        ``observe`` is applied in the write stage, so retries do not double-count rows.
        """
        for name in names:
            self.create(name, rows.schema)
        partition_exprs = [
            when(target == name, self._entries[name].number()) for name in names
        ]
        routed_df = rows.withColumns(
            {"table": target, "part": coalesce(*partition_exprs)}
        )
        folder = f"routed/{uuid.uuid4().hex}"
        return self._write(
            routed_df, folder, {n: f"{folder}/table={n}" for n in names}, observe
        )

    def patch(
        self,
        name: str,
        rows: DataFrame,
        key_columns: Sequence[str],
        remove: Column | None = None,
    ) -> DataFrame:
        """Upsert rows by key and return the upserted rows.

        Only the affected partitions are read and rewritten. A row matching ``remove`` is a
        tombstone: it deletes its key and is not written. To move a row to another partition, also
        pass its before-image as a tombstone. Keys must not be null.
        """
        self.create(name, rows.schema)
        is_delete = lit(False) if remove is None else remove.eqNullSafe(True)
        if not self.locations(name):
            return self.append(name, rows.where(~is_delete))

        observation = Observation()
        change_schema = self.schema(name).add("_removed", BooleanType())
        partitions_metric = collect_set(self._entries[name].number()).alias("touched")
        flagged_df = rows.withColumn("_removed", is_delete).to(change_schema)
        changes_df = materialize(flagged_df.observe(observation, partitions_metric))
        upserts_df = changes_df.where(~F.col("_removed")).drop("_removed")
        if affected_ids := set(observation.get["touched"]):
            unchanged_df = bloom_anti_join(
                self.read(name, affected_ids), changes_df, key_columns
            )
            self._replace_partitions(
                name, affected_ids, union_all([unchanged_df, upserts_df])
            )
        return upserts_df

    def compact(self, name: str, beyond: int = 1) -> None:
        """Compact each partition that is fragmented across more than ``beyond`` directories."""
        fragmented = {
            part for part, paths in self.partitions(name).items() if len(paths) > beyond
        }
        if fragmented:
            self._replace_partitions(name, fragmented, self.read(name, fragmented))

    def as_commit(self) -> dict:
        tables = {
            name: dataclasses.asdict(entry) for name, entry in self._entries.items()
        }
        return {"tables": tables, "notes": self.notes}

    def _replace_partitions(
        self, name: str, partitions: Collection[int], rows: DataFrame
    ) -> None:
        folders = self._entries[name].folders.items()
        remaining = {
            folder: [p for p in parts if p not in partitions]
            for folder, parts in folders
        }
        self._change(
            name,
            folders={folder: parts for folder, parts in remaining.items() if parts},
        )
        self.append(name, rows)

    def _write(
        self,
        rows: DataFrame,
        folder: str,
        table_dirs: dict[str, str],
        observe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> dict[str, DataFrame]:
        """Write rows partitioned by ``part``, and also by ``table`` for a multi-table write."""
        entries = {name: self._entries[name] for name in table_dirs}
        multi_table = len(table_dirs) > 1
        partition_cols = ["table", "part"] if multi_table else ["part"]
        specs = [entry.partitioning for entry in entries.values() if entry.partitioning]
        sort_cols = [spec.column for spec in specs]
        if specs:
            # Split wide partitions into id ranges so several tasks can write them in parallel.
            # Adaptive query execution coalesces small ranges and splits skewed ones.
            bucketed_df = rows.withColumn("_stretch", specs[0].stretch())
            rows = bucketed_df.hint("rebalance", *partition_cols, "_stretch").drop(
                "_stretch"
            )
        max_metrics = [
            F.max(when(F.col("table") == name, col) if multi_table else col).alias(
                name + counter
            )
            for name, entry in entries.items()
            for counter, col in entry.counters().items()
        ]
        observation = Observation()
        rows = rows.observe(observation, *max_metrics) if max_metrics else rows
        rows = observe(rows) if observe else rows
        writer = (
            rows.sortWithinPartitions(*partition_cols, *sort_cols)
            if sort_cols
            else rows
        ).write
        for entry in entries.values():
            writer.options(
                **_bloom_filter_options(entry.key_column) if entry.key_column else {}
            )
        writer.partitionBy(*partition_cols).parquet(f"{self._root}/{folder}")
        return {
            name: self._attach(name, path, observation)
            for name, path in table_dirs.items()
        }

    def _attach(self, name: str, folder: str, observation: Observation) -> DataFrame:
        entry = self._entries[name]
        location = f"{self._root}/{folder}"
        part_dirs = [
            d for d in Folder(self.spark, location).names() if d.startswith("part=")
        ]
        if part_dirs:
            partition_ids = sorted(
                int(part_dir.removeprefix("part=")) for part_dir in part_dirs
            )
            self._change(name, folders=entry.folders | {folder: partition_ids})
            for counter in entry.counters():
                candidates = {
                    getattr(entry, counter),
                    observation.get[name + counter],
                } - {None}
                self._change(name, **{counter: max(candidates, default=None)})
        return self._scan(name, [f"{location}/{part_dir}" for part_dir in part_dirs])

    def _change(self, name: str, **changes) -> None:
        self._entries[name] = dataclasses.replace(self._entries[name], **changes)


class Warehouse:
    """Tables stored under one root directory. ``database`` exposes them in the Spark catalog."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = CatalogDatabase(self)
        self._commits = Folder(spark, f"{self.root}/_commits")
        self._lock = threading.RLock()
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        self._version = max(
            (int(name.removesuffix(".json")) for name in commit_files), default=0
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at ``version`` (default: latest) for consistent multi-table reads."""
        version = self._latest_version() if version is None else version
        return Snapshot(self.spark, self.root, version, self._commit(version))

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits if the block succeeds and rolls back otherwise."""
        version = self._latest_version()
        before = self._commit(version)
        transaction = Transaction(self.spark, self.root, version, before)
        yield transaction
        after = transaction.as_commit()
        if after == before:
            return
        with self._lock:
            latest = self._commit(self._latest_version())
            commit = {
                key: _rebase(before[key], after[key], latest[key]) for key in latest
            }
            try:
                self._commits.publish_text(
                    _commit_name(self._version + 1), json.dumps(commit)
                )
            except FileExistsError as error:
                raise ConcurrentModificationError(
                    "another writer committed at the same moment"
                ) from error
        self.database.catch_up()

    def _latest_version(self) -> int:
        with self._lock:
            while self._commits.exists(_commit_name(self._version + 1)):
                self._version += 1
            return self._version

    def _commit(self, version: int) -> dict:
        if not version:
            return {"tables": {}, "notes": {}}
        return json.loads(self._commits.read_text(_commit_name(version)))


def _bloom_filter_options(column: str) -> dict[str, object]:
    """Return Parquet options for an adaptive Bloom filter of 4 KB to 8 MB per row group."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 0.001,
        f"parquet.bloom.filter.candidates.number#{column}": 12,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 8 << 20,
    }


def _commit_name(version: int) -> str:
    return f"{version:010d}.json"


def _rebase(before: dict, after: dict, latest: dict) -> dict:
    """Apply the difference between ``before`` and ``after`` on top of ``latest``."""
    changed = {
        name for name in {*before, *after} if before.get(name) != after.get(name)
    }
    conflicts = sorted(name for name in changed if latest.get(name) != before.get(name))
    if conflicts:
        raise ConcurrentModificationError(
            f"changed by another writer: {', '.join(conflicts)}"
        )
    unchanged = {name: value for name, value in latest.items() if name not in changed}
    return unchanged | {name: after[name] for name in sorted(changed) if name in after}
