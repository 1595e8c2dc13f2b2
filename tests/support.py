"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.schema import FEEDS, RECORD_TABLES, AUXILIARY_TABLES, TABLES, Table

EXTRACT_TABLES = (*RECORD_TABLES, *FEEDS, *AUXILIARY_TABLES)

# Dummy encryption keys, for tests only.
ENCRYPTION_KEY = b"made-up test key"
OTHER_ENCRYPTION_KEY = b"another fake key"

parse_ts = datetime.fromisoformat

# The as-of time of the sample extracts, and the day after their bed feed ends.
EXTRACT_CLOCK = parse_ts("2021-07-01 12:00")
FEED_END_CLOCK = parse_ts("2021-07-16")


def ts_at_hour(hours: float, seconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2021-01-01 00:00."""
    return datetime(2021, 1, 1) + timedelta(hours=hours, seconds=seconds)


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding rows shorter than the schema with nulls."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def lines(spark: SparkSession, *texts: str | None, first_id: int = 1) -> DataFrame:
    """Build a DataFrame of raw input lines, one line per batch."""
    rows = [
        (line_id, line_id, text) for line_id, text in enumerate(texts, start=first_id)
    ]
    return create_df(spark, "line_id bigint, batch_id bigint, line_text string", rows)


def write_extract(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write a Parquet extract and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in {*rows, *(table.name for table in EXTRACT_TABLES)}:
        arrow_table = create_arrow_table(TABLES[name].schema, rows.get(name, []))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an extract and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in EXTRACT_TABLES:
            source = f"'{folder}/{table.name}.parquet'"
            connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM {source}")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    return run_sql(folder, sql)[1]


def rows_of(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""

    def sort_key(row: tuple) -> list[tuple]:
        rounded = [
            round(value, 6) if isinstance(value, float) else value for value in row
        ]
        return [(value is not None, value) for value in rounded]

    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding."""

    def is_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = rows_of(actual)
    expected = rows_of(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(is_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def measure_input_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the file bytes read by ``action``, using the counters behind Spark's input metrics."""
    counters = (
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    )
    # Disable vectored reads, which bypass these counters.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = counters.get("file").getLong("bytesRead")
        action()
        return counters.get("file").getLong("bytesRead") - bytes_before


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's task metrics for each of its stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def list_parquet_files(folders: Iterable[str]) -> list[Path]:
    return [file for folder in folders for file in Path(folder).glob("*.parquet")]


@contextmanager
def unreadable(folders: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in ``folders`` so that any read of them fails."""
    original_contents = {
        file: file.read_bytes() for file in list_parquet_files(folders)
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
