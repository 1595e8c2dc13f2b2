"""Shared setup helpers for jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardflow.functions.crypto import Cipher, new_key
from wardflow.loading.database import copy_tables
from wardflow.schema import Table
from wardflow.sources.extract import Extract
from wardflow.sources.scratch import scratch_path
from wardflow.sources.warehouse import Warehouse


def open_warehouse(
    extract: Extract, warehouse_dir: str | None, *tables: Table
) -> Warehouse:
    """Open the warehouse, copying any missing ``tables`` from the extract."""
    warehouse = Warehouse(
        extract.spark, warehouse_dir or scratch_path(extract.spark, "warehouse")
    )
    copy_tables(warehouse, extract, tables)
    return warehouse


def open_cipher(
    spark: SparkSession, key: bytes | None, warehouse_dir: str | None
) -> Cipher:
    """Create a cipher from ``key``, defaulting to a random key only for a temporary warehouse."""
    if key is None and warehouse_dir is not None:
        raise ValueError(
            "an encryption key is needed to write history to a lasting warehouse"
        )
    return Cipher(spark, new_key() if key is None else key)
