"""Ingest delivered text files as raw lines, and parse those lines into typed rows.

The line format has no header, quoting or trimming. Every comma is a delimiter, and empty fields
are null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    from_csv,
    get,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    translate,
    when,
)

from wardflow.functions.logic import any_of
from wardflow.functions.parsing import parse_as
from wardflow.operators.joins import anti_join, skew_join
from wardflow.operators.numbering import number_rows
from wardflow.schema import IMPORT_LINE, TEXT, Table
from wardflow.sources.csv_records import ends_in_quotes, assemble_records
from wardflow.sources.warehouse import Warehouse

LANDED_FILES = "landed_file"

_TEXT_FILE_SCHEMA = "value string"
# Characters that must be escaped in numbered files, with their escape sequences.
_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))
# Only unquoted empty fields are null. nullValue never matches, since no field contains NUL.
_CSV_DIALECT = {"escape": '"', "nullValue": "\0", "mode": "FAILFAST"}


def ingest_files(warehouse: Warehouse, path: str, target_table: str) -> DataFrame:
    """Append the lines of plain text files to ``import_line``, and return the new rows.

    Lines are numbered by file name and position, and each file becomes one batch. Previously
    ingested files are skipped, so this can be rerun on the same folder as new files arrive.
    """
    text_df = warehouse.spark.read.schema(_TEXT_FILE_SCHEMA).text(path)
    lines = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
        lit(target_table).alias("target_table"),
    )
    with warehouse.transaction() as tx:
        tx.declare(IMPORT_LINE)
        if tx.has(LANDED_FILES):
            lines = anti_join(lines, tx.read(LANDED_FILES), "file")
        order_by = ["file", "block", "position"]
        numbered = number_rows(
            lines, order_by, "line_id", after=tx.last_key(IMPORT_LINE.name)
        )
        batches = numbered.groupBy("file").agg(F.min("line_id").alias("batch_id"))
        batches = tx.append(LANDED_FILES, batches)
        return tx.append(IMPORT_LINE.name, skew_join(numbered, batches, "file"))


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table from CSV files with a header. An invalid header or value fails the job.

    Every file is split across tasks, which Spark's reader supports only if no quoted field contains
    a line break. All files are therefore scanned for multiline fields first, and those that have
    any go through ``assemble_records``, at the cost of a shuffle.
    """
    file_path = col("_metadata.file_path")
    lines = spark.read.schema(_TEXT_FILE_SCHEMA).text(path)
    unclosed_lines = lines.where(ends_in_quotes(col("value")))
    # Safe to collect: at most one path per file, and the driver has already listed them all.
    multiline_files = [
        row[0] for row in unclosed_lines.select(file_path).distinct().collect()
    ]

    reader = spark.read.schema(table.schema).options(**_CSV_DIALECT)
    single_line_df = reader.csv(path, header=True, enforceSchema=False)
    if not multiline_files:
        return single_line_df
    is_multiline = file_path.isin(multiline_files)
    text_df = (
        spark.read.schema(_TEXT_FILE_SCHEMA)
        .text(path, lineSep="\n")
        .where(is_multiline)
    )
    return single_line_df.where(~is_multiline).union(
        _parse_csv(assemble_records(text_df), table)
    )


def _parse_csv(records: DataFrame, table: Table) -> DataFrame:
    header = lower(translate("text", '"\r\n', ""))
    expected = ",".join(table.columns)
    error_msg = concat(lit(f"the header must be {expected} in "), col("file"))
    is_data_row = when(col("record") > 0, True).when(
        header != expected, raise_error(error_msg)
    )
    text = regexp_replace("text", r"(?:\r\n|\r|\n)\z", "")
    row = from_csv(text, table.schema.toDDL(), _CSV_DIALECT)
    return records.where(is_data_row).select(inline(array(row)))


def write_numbered_files(lines: DataFrame, path: str) -> None:
    """Write lines as ``line_id,batch_id,text`` text files, omitting the third field if null."""
    text = col("line_text")
    for character, escape in _ESCAPES:
        text = replace(text, lit(character), lit(escape))
    lines.select(concat_ws(",", "line_id", "batch_id", text)).write.text(path)


def read_numbered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from text files in the format written by ``write_numbered_files``."""
    parts = split("value", ",", 3)
    text = get(parts, 2)
    for character, escape in reversed(_ESCAPES):
        text = replace(text, lit(escape), lit(character))
    text_df = spark.read.schema(_TEXT_FILE_SCHEMA).text(path)
    return text_df.select(
        parts[0].cast("long").alias("line_id"),
        parts[1].cast("long").alias("batch_id"),
        text.alias("line_text"),
    )


def parse_positional(
    lines: DataFrame, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse fields by position into typed columns, and add a ``malformed`` flag.

    ``columns`` defaults to all of the table's columns, in order.
    """
    columns = columns or table.columns
    fields = col("_fields")
    raw_fields = {name: get(fields, index) for index, name in enumerate(columns)}
    split_df = lines.withColumn("_fields", split("line_text", ","))
    return _cast_fields(split_df, table, raw_fields, size(fields) == len(columns)).drop(
        "_fields"
    )


def parse_named(lines: DataFrame, table: Table) -> DataFrame:
    """Like ``parse_positional``, for ``name=value`` fields in any order and without the key."""
    line = concat(lit(","), col("line_text"))
    names = table.value_columns
    raw_fields = {name: regexp_extract(line, f",{name}=([^,]*)", 1) for name in names}
    # If the number of distinct known names equals the field count, no field is unknown,
    # duplicated or missing its "=".
    known_count = sum(line.contains(f",{name}=").cast("int") for name in names)
    return _cast_fields(
        lines, table, raw_fields, known_count == regexp_count(line, lit(","))
    )


def _cast_fields(
    lines: DataFrame,
    table: Table,
    raw_fields: Mapping[str, Column],
    is_well_formed: Column,
) -> DataFrame:
    if any(table.field(name).encrypted for name in raw_fields):
        raise ValueError(
            f"lines are kept as they came, so they cannot carry {table.name}"
        )
    raw_df = lines.withColumns(
        {name: nullif(text, lit("")) for name, text in raw_fields.items()}
    )
    types = {name: table.field(name).type for name in raw_fields}
    values = {
        name: parse_as(col(name), dtype)
        for name, dtype in types.items()
        if dtype != TEXT
    }
    cast_failed = any_of(
        col(name).isNotNull() & value.isNull() for name, value in values.items()
    )
    malformed = col("line_text").isNull() | ~is_well_formed | cast_failed
    parsed_df = raw_df.withColumns({**values, "malformed": malformed})
    # The generator blocks predicate pushdown, which would repeat the parsing many times.
    return parsed_df.select(
        *lines.columns, inline(array(struct(*raw_fields, "malformed")))
    )
