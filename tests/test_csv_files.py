"""Test that multiline CSV files parse to the same rows regardless of input split boundaries."""

from __future__ import annotations

import csv
import io
from datetime import date
from random import Random

import pytest

from tests.support import assert_same_rows, settings
from wardflow.schema import PATIENT, PHYSICIAN
from wardflow.sources import csv_records
from wardflow.sources.deliveries import read_csv

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
HEADER = ",".join(PHYSICIAN.columns)
# Synthetic fields that a reader starting mid-file could misparse. The last three are unquoted.
EDGE_CASE_FIELDS = [
    '"two\nlines"',
    '"\n"',
    '"\n\n \n"',
    '"a\r\nb\rc"',
    '"\n7,looks,like,a record\n"',
    f'"\n{HEADER}\n"',
    '"""\n"""',
    '","',
    '",\n,"',
    '"\n"",""\n"',
    '""',
    '5" nail',
    "Zoë",
    " padded ",
]


@pytest.mark.parametrize("block_bytes", [397, 1 << 20])
def test_rows_match_serial_reader_for_any_split_size(spark, tmp_path, block_bytes):
    rng, expected = Random(block_bytes), []
    for name, line_end in {"feed": "\n", "both": "\r\n", "lone return": "\r"}.items():
        records = [
            ",".join([str(n), *rng.choices(EDGE_CASE_FIELDS, k=3)]) for n in range(120)
        ]
        records[40:40] = [
            "",
            '-1,a,b,"{}"'.format("longer than, three blocks\n" * 60),
            "",
        ]
        content = line_end.join([HEADER, *records])
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
        rows = [row for row in csv.reader(io.StringIO(content, newline="")) if row]
        expected += [(int(key), *values) for key, *values in rows[1:]]
    with settings(spark, {MAX_PARTITION_BYTES_KEY: str(block_bytes)}):
        assert_same_rows(read_csv(spark, str(tmp_path), PHYSICIAN), expected)


def test_large_file_is_split_across_tasks(spark, tmp_path, as_on_a_cluster):
    records = [f'{n},"first\n{n}",last {n},ward {n % 7}' for n in range(20_000)]
    (tmp_path / "staff.csv").write_text("\n".join([HEADER, *records, ""]))
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "32k"}):
        df = read_csv(spark, str(tmp_path), PHYSICIAN)
        tasks = (
            df.selectExpr("spark_partition_id() task").groupBy("task").count().collect()
        )
    rows_per_task = [count for _, count in tasks]
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 5_000


def test_type_casting_is_consistent_with_and_without_line_breaks(spark, tmp_path):
    header = '\ufeff"Patient_ID",first_name,last_name,birth_date,sex'
    for name, last_name in {"plain": "Voss", "broken": "Voss\nKern"}.items():
        content = f'{header}\n1,"","{last_name}",1980-02-29,\n\n2,,null,,F\n'
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
    expected = [
        (1, "", name, date(1980, 2, 29), None) for name in ("Voss", "Voss\nKern")
    ]
    expected += [(2, None, "null", None, "F")] * 2
    assert_same_rows(read_csv(spark, str(tmp_path), PATIENT), expected)


@pytest.mark.parametrize(
    "content, complaint",
    [
        (
            'physician_id,last_name,first_name,specialty\n1,"a\nb",c,d\n',
            "the header must be",
        ),
        (f'{HEADER}\none,"a\nb",c,d\n', "MALFORMED"),
        (f'{HEADER}\n1,"a\nb",c\n', "MALFORMED"),
        (f'{HEADER}\n1,a,b,"cut\nshort', "ends inside a quoted field"),
    ],
)
def test_malformed_file_raises(spark, tmp_path, content, complaint):
    (tmp_path / "staff.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), PHYSICIAN).collect()


def test_records_are_numbered_per_file(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(b'\na\r\n"b\n\nc"\n \nd')
    with settings(spark, {MAX_PARTITION_BYTES_KEY: "3"}):
        records_df = csv_records.assemble_records(
            spark.read.text(str(tmp_path), lineSep="\n")
        )
    expected = [(0, "a\r\n"), (1, '"b\n\nc"\n'), (2, "d\n")]
    assert_same_rows(records_df.select("record", "text"), expected)
