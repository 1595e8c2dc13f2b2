"""Command-line interface for running jobs, importing files and querying a warehouse with SQL."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from wardflow.functions.crypto import Cipher
from wardflow.functions.logic import collection_literal
from wardflow.functions.time import Clock
from wardflow.loading import imports, writes
from wardflow.plans.catalog import JOBS
from wardflow.reports.sql import register_warehouse, publish_views
from wardflow.schema import LOADED_TABLES, RECORD_TABLES, TABLES
from wardflow.session import build_session
from wardflow.sources.deliveries import read_csv
from wardflow.sources.scratch import scratch_scope
from wardflow.sources.warehouse import Warehouse

_TABLE_NAMES = [table.name for table in (*RECORD_TABLES, *LOADED_TABLES)]
# Imported lines are stored verbatim, so they must not contain sensitive data.
_UNENCRYPTED_TABLE_NAMES = [
    name
    for name in _TABLE_NAMES
    if not any(field.encrypted for field in TABLES[name].fields)
]


def sql(
    spark: SparkSession,
    warehouse_dir: str,
    statement: str,
    clock: Clock = None,
    key: bytes | None = None,
) -> DataFrame:
    """Run a SQL statement against a warehouse's tables, report views and functions."""
    register_warehouse(
        Warehouse(spark, warehouse_dir), clock, key and Cipher(spark, key)
    )
    return spark.sql(statement)


def publish(spark: SparkSession, warehouse_dir: str, clock: Clock = None) -> DataFrame:
    """Publish a warehouse's tables, views and functions to the Spark catalog and list the views."""
    database = publish_views(Warehouse(spark, warehouse_dir), clock)
    return (
        spark.sql(f"SHOW VIEWS IN {database}")
        .where("NOT isTemporary")
        .drop("isTemporary")
    )


def compact(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Compact partitions fragmented by inserts and report the number rewritten per table."""
    warehouse = Warehouse(spark, warehouse_dir)
    counts = {}
    for name in warehouse.snapshot().tables():
        with warehouse.transaction() as tx:
            counts[name] = sum(
                len(folders) > 1 for folders in tx.partitions(name).values()
            )
            tx.compact(name)
    exploded_counts = explode(collection_literal(counts, "map<string,int>"))
    return spark.range(1).select(
        exploded_counts.alias("table_name", "partitions_rewritten")
    )


def import_files(
    spark: SparkSession, warehouse_dir: str, table: str, path: str, clock: Clock = None
) -> DataFrame:
    """Import new text files from a directory into a table and count all lines by verdict."""
    results = imports.import_files(
        Warehouse(spark, warehouse_dir), TABLES[table], path, clock
    )
    return results.groupBy("verdict").count()


def import_csv(
    spark: SparkSession,
    warehouse_dir: str,
    table: str,
    path: str,
    clock: Clock = None,
    key: bytes | None = None,
) -> DataFrame:
    """Atomically import CSV files with a header row into a table and count the inserted rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    df = read_csv(spark, path, TABLES[table])
    cipher = key and Cipher(spark, key)
    inserted = writes.insert(warehouse, TABLES[table], df, clock=clock, cipher=cipher)
    return inserted.agg(count("*").alias("rows_added"))


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    with scratch_scope():
        result = command(build_session(), **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardflow", description="Hospital analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (sql, publish, compact, import_files, import_csv, *JOBS.values()):
        description = inspect.getdoc(command)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=description
        )
        _add_arguments(subparser, command)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame]
) -> None:
    """Add a CLI argument for each command parameter after the Spark session."""
    parser.set_defaults(command=command)
    parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            tables = (
                _UNENCRYPTED_TABLE_NAMES if command is import_files else _TABLE_NAMES
            )
            parser.add_argument(name, choices=tables if name == "table" else None)
        elif name.endswith("key"):
            help_text = "file with the key as 32 hexadecimal digits"
            parser.add_argument(
                f"{flag}-file", dest=name, type=_key_file, help=help_text
            )
        elif name in ("clock", "cutoff"):
            help_text = f"an ISO date and time, or 'now' (default: {default or 'now'})"
            parser.add_argument(flag, type=_clock, default=default, help=help_text)
        else:
            arg_type = str if default is None else type(default)
            parser.add_argument(flag, type=arg_type, default=default)


def _key_file(path: str) -> bytes:
    """Read a hex-encoded key from a file, since CLI arguments are visible to other users."""
    try:
        return bytes.fromhex(Path(path).read_text())
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _clock(given: str) -> Clock:
    return None if given == "now" else datetime.fromisoformat(given)
