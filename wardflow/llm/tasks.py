"""Helpers for running Python inside Spark tasks with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.sources.files import TemporaryFolder
from wardflow.sources.scratch import shared_folder

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package via the shared folder so executors need not install it.

    Also caps Arrow batches at 8 MB unless the session already sets a limit, because each batch is
    buffered several times outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(file.relative_to(package_dir.parent)), file.read_bytes()
            )
    folder = TemporaryFolder(spark, shared_folder(spark), "wardflow-code")
    folder.publish_bytes("wardflow-code.zip", zip_buffer.getvalue())
    sc.addPyFile(f"{folder.location}/wardflow-code.zip")
    _shipped_contexts.add(sc)


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. A larger row gets its own slice."""
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(8)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(values):
        limit = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, which must be a string, binary or list."""
    for batch in batches:
        for row_slice in iter_slices(batch[column], max_bytes):
            yield batch[row_slice]


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-limited Arrow batches.

    ``func`` must return a dict that maps each output column name to an array or list.
    """
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column, max_bytes):
            yield pa.RecordBatch.from_pydict(func(batch), output_schema)

    return df.mapInArrow(process_partition, schema)


def rows_to_columns(rows: Sequence[tuple], schema: str) -> dict[str, list]:
    """Transpose row tuples into a dict of columns. ``schema`` must be a flat DDL schema."""
    names = [field.split()[0] for field in schema.split(",")]
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))
