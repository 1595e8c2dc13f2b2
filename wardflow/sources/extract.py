"""Read a raw, unvalidated extract with one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.schema import TABLES


class TableSource(Protocol):
    """Interface for reading hospital tables by name, from an extract or a warehouse."""

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Extract:
    """Reads the tables in a folder using their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name].schema).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        # The file source treats a plain path as a folder; a glob also matches a single file.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(TABLES[name].schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def lines(self, target_table: str) -> DataFrame:
        """Return the import lines for ``target_table``."""
        return filter_import_lines(self.read("import_line"), target_table)


def filter_import_lines(import_line: DataFrame, target_table: str) -> DataFrame:
    """Return ``line_id``, ``batch_id`` and ``line_text`` of the lines for ``target_table``."""
    return import_line.where(col("target_table") == target_table).drop("target_table")


def catalog_entries(care_catalog: DataFrame, kind: str, id_column: str) -> DataFrame:
    """Return catalog entries of one kind, with ``id_column`` as the join key for fact tables."""
    entries = care_catalog.where(col("entry_kind") == kind)
    return entries.select(col("entry_id").alias(id_column), "entry_type", "entry_name")
