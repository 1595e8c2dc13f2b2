"""Spark data source for web archives, registered as ``warc``.

Paths are opened through ``pyarrow.fs``, so they may be on a shared disk, HDFS or an object store.
"""

from __future__ import annotations

import operator
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from wardflow.llm import warc_format
from wardflow.llm.tasks import ship_library
from wardflow.llm.warc_format import CorruptArchiveError, RecordReader

# Header fields exposed as top-level columns. All others go in the ``headers`` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
RECORD_SCHEMA = StructType(
    [
        *(
            StructField(name, LongType() if name == "content_length" else StringType())
            for name in HEADER_COLUMNS
        ),
        StructField("headers", MapType(StringType(), StringType())),
        StructField("http_head", StringType()),
        StructField("payload", BinaryType()),
        StructField("file", StringType()),
    ]
)

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, values: value in values
    or (None if None in values else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_SPLITS_SUFFIX = ".splits"
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with a session."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


@contextmanager
def _activate_data_source(spark: SparkSession) -> Iterator[None]:
    """Temporarily make ``spark`` the active session and register the data source.

    Spark resolves Python data sources only in the current thread's active session.
    """
    session_class = spark._jvm.org.apache.spark.sql.classic.SparkSession
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        register(spark)
        yield
    finally:
        if previous_session.isDefined():
            session_class.setActiveSession(previous_session.get())
        else:
            session_class.clearActiveSession()


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(RECORD_SCHEMA.names),
    where: Column | None = None,
    **options: object,
) -> DataFrame:
    """Read ``columns`` of the records matching ``where`` from a file or a directory tree.

    Filters on header columns are evaluated before a record's content is read, and content is only
    decompressed if ``payload`` or ``http_head`` is selected. Missing fields are null. A directory
    without archives returns no rows, and a corrupt file raises an error that includes its path.

    Columns not in ``RECORD_SCHEMA`` map to the header field of that name, e.g. ``WARC-IP-Address``.
    """
    types = {column.name: column.dataType for column in RECORD_SCHEMA}
    schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )
    reader = spark.read.format("warc").schema(schema)
    with _activate_data_source(spark):
        df = reader.options(pushdown=where is not None, **options).load(path)
    if where is None:
        return df
    # This always-true filter blocks pushdown of any later filters; see ``WarcDataSource``.
    return df.where(where).where(spark_partition_id() >= 0)


def write_warc(df: DataFrame, folder: str, **options: object) -> None:
    """Append WARC files to ``folder``. Missing ``RECORD_SCHEMA`` columns are treated as null."""
    with _activate_data_source(df.sparkSession):
        df.write.format("warc").options(**options).mode("append").save(folder)


class WarcDataSource(source.DataSource):
    """Reads and writes ``.warc`` and ``.warc.gz`` files.

    Read options are ``partitionBytes`` and ``pushdown``. Pushdown is off unless ``read_warc``
    enables it, because Spark 4.1 applies the filters last pushed into a loaded DataFrame to every
    other use of it as well. Write options are ``fileBytes``, ``splitBytes`` and ``gzipLevel``
    (0 disables compression).

    Archives written by this source record their split offsets. With ``searchSplits``, tasks also
    split third-party archives by scanning for a record boundary. It is off by default because the
    read fails if a scan stops inside a payload that is itself an archive.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", 32 << 20))
        pushdown, search_splits = (
            self.options.get(name, "").lower() == "true"
            for name in ("pushdown", "searchSplits")
        )
        return WarcReader(
            self.options["path"], schema, partition_bytes, pushdown, search_splits
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to")
        return WarcWriter(
            self.options["path"],
            int(self.options.get("fileBytes", 1 << 30)),
            int(self.options.get("splitBytes", 16 << 20)),
            int(self.options.get("gzipLevel", 3)),
        )


@dataclass
class WarcPartition(source.InputPartition):
    """The ``(path, start, end)`` byte ranges read by one task."""

    ranges: list[tuple[str, int, int]] = field(default_factory=list)
    size: int = 0


@dataclass
class WarcReader(source.DataSourceReader):
    path: str
    schema: StructType
    partition_bytes: int
    pushdown: bool
    search_splits: bool = False
    conditions: list[source.Filter] = field(default_factory=list)

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self.conditions = [f for f in filters if self.pushdown and _is_header_filter(f)]
        return [f for f in filters if f not in self.conditions]

    def partitions(self) -> list[WarcPartition]:
        """Pack small files together and split large ones at indexed or scanned record offsets."""
        filesystem, root = _resolve_path(self.path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and _is_archive(file.path[len(root) :])
            ]
        partitions = [WarcPartition()]
        for file in sorted(files, key=lambda file: file.path):
            step = self.partition_bytes if self.search_splits else file.size + 1
            offsets = [0, *range(step, file.size, step)]
            splits_path = file.path + _SPLITS_SUFFIX
            if (
                file.size > self.partition_bytes
                and filesystem.get_file_info(splits_path).is_file
            ):
                with filesystem.open_input_stream(splits_path) as splits_file:
                    offsets = list(map(int, splits_file.read().split()))
            for start, end in zip(offsets, [*offsets[1:], file.size], strict=True):
                if (
                    partitions[-1].size
                    and partitions[-1].size + end - start > self.partition_bytes
                ):
                    partitions.append(WarcPartition())
                partitions[-1].ranges.append((file.path, start, end))
                partitions[-1].size += end - start
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(self.schema)
        filesystem = _resolve_path(self.path)[0]
        rows, batch_bytes = [], 0
        for file_range in partition.ranges:
            for record in self._records(filesystem, *file_range):
                rows.append(record)
                batch_bytes += len(record.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def _records(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict]:
        needs_content = {"http_head", "payload"} & set(self.schema.names)
        header_names = [
            (column, name.lower()) for column, name in HEADER_COLUMNS.items()
        ]
        extra_columns = [
            name for name in self.schema.names if name not in RECORD_SCHEMA.names
        ]
        try:
            with filesystem.open_input_file(path) as file:
                if self.search_splits:
                    start = warc_format.find_record(file, start, end)
                    end = (
                        warc_format.find_record(file, end, file.size())
                        if start < end
                        else end
                    )
                reader = RecordReader(file, start, end)
                while fields := reader.next_header():
                    record = {name: fields.get(name.lower()) for name in extra_columns}
                    record |= {
                        column: fields.pop(name, None) for column, name in header_names
                    }
                    record["content_length"] = int(record["content_length"])
                    if all(
                        _evaluate_filter(condition, record)
                        for condition in self.conditions
                    ):
                        if needs_content:
                            record |= _parse_content(
                                reader.read_block(), record["content_type"]
                            )
                        yield record | {"headers": fields, "file": path}
        except (CorruptArchiveError, zlib.error) as error:
            hint = (
                " (if it is sound, read it without searchSplits)" * self.search_splits
            )
            raise CorruptArchiveError(f"{path}: {error}{hint}") from error


def _parse_content(block: bytes, content_type: str | None) -> dict:
    is_http = (content_type or "").lower().startswith("application/http")
    head, payload = warc_format.split_http(block) if is_http else (None, block)
    return {"http_head": head, "payload": payload}


def _is_archive(relative_path: str) -> bool:
    is_hidden = any(part.startswith(("_", ".")) for part in relative_path.split("/"))
    return relative_path.endswith((".warc", ".warc.gz")) and not is_hidden


def _is_header_filter(condition: source.Filter) -> bool:
    if isinstance(condition, source.Not):
        return _is_header_filter(condition.child)
    if not isinstance(condition, (source.IsNull, source.IsNotNull, *_COMPARISONS)):
        return False
    return (
        condition.attribute[0] in HEADER_COLUMNS
        or condition.attribute[0] not in RECORD_SCHEMA.names
    )


def _evaluate_filter(condition: source.Filter, record: dict) -> bool | None:
    """Evaluate a filter with SQL three-valued logic: a comparison with null returns ``None``."""
    if isinstance(condition, source.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = record[condition.attribute[0]]
    if isinstance(condition, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(condition, source.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(source.DataSourceArrowWriter):
    """Writes to a hidden staging directory and publishes only committed task attempts."""

    path: str
    file_bytes: int
    split_bytes: int
    gzip_level: int
    _staging: str = field(
        init=False, default_factory=lambda: f"_staging-{uuid.uuid4().hex}"
    )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, root = _resolve_path(self.path)
        records = (self._encode(row) for batch in iterator for row in _iter_rows(batch))
        names = []
        for first_record in records:
            name = f"{uuid.uuid4().hex}.warc{'.gz' if self.gzip_level else ''}"
            path = f"{root}/{self._staging}/{name}"
            offsets = [0]
            filesystem.create_dir(f"{root}/{self._staging}")
            with filesystem.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    if file.tell() - offsets[-1] >= self.split_bytes:
                        offsets.append(file.tell())
                    file.write(record)
                    if file.tell() >= self.file_bytes:
                        break
            if len(offsets) > 1:
                with filesystem.open_output_stream(
                    path + _SPLITS_SUFFIX
                ) as splits_file:
                    splits_file.write(" ".join(map(str, offsets)).encode())
                names.append(name + _SPLITS_SUFFIX)
            names.append(name)
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_path(self.path)
        filesystem.create_dir(root)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.move(f"{root}/{self._staging}/{name}", f"{root}/{name}")
        self.abort(messages)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, root = _resolve_path(self.path)
        if (
            filesystem.get_file_info(f"{root}/{self._staging}").type
            == fs.FileType.Directory
        ):
            filesystem.delete_dir(f"{root}/{self._staging}")

    def _encode(self, row: dict) -> bytes:
        if not (row.get("record_type") and row.get("record_id") and row.get("date")):
            raise ValueError("every record needs a record_type, a record_id and a date")
        row.pop("content_length", None)
        fields = [(name, row.get(column)) for column, name in HEADER_COLUMNS.items()]
        headers = [
            pair
            for pair in chain(fields, row.get("headers") or ())
            if pair[1] is not None
        ]
        head = (
            b""
            if row.get("http_head") is None
            else f"{row['http_head']}\r\n\r\n".encode()
        )
        record = warc_format.encode_record(headers, head + (row.get("payload") or b""))
        return (
            warc_format.encode_gzip_member(record, self.gzip_level)
            if self.gzip_level
            else record
        )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for offset in range(0, len(batch), 256):
        yield from batch.slice(offset, 256).to_pylist()


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and the path within it. As in Hadoop, local paths are not decoded."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").strip("/")
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    return filesystem, fs_path.rstrip("/")
