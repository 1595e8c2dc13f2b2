from __future__ import annotations

import gzip
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import datasource as source
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.llm.corpora import create_pages_df, prose, fetch_sql_rows
from tests.support import assert_same_rows, get_query_plan
from wardflow.llm import archiving, queries, warc_format
from wardflow.llm.warc_source import RECORD_SCHEMA, WarcReader, WarcWriter, read_warc
from wardflow.session import create_isolated_session

# The file layouts that different tools use to store a list of WARC records.
WARC_ENCODERS = [
    b"".join,
    lambda records: gzip.compress(b"".join(records)),
    lambda records: b"".join(map(gzip.compress, records)),
    lambda records: b"".join(
        warc_format.encode_gzip_member(data, 1) for data in records
    ),
]


def read(
    path, *filters, columns=RECORD_SCHEMA.names, partition_bytes=1 << 30, search=False
):
    schema = StructType([RECORD_SCHEMA[name] for name in columns])
    reader = WarcReader(str(path), schema, partition_bytes, True, search)
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


def record(record_type, block, *headers):
    return warc_format.encode_record([("WARC-Type", record_type), *headers], block)


def make_payload_batches(payloads):
    rows = [
        {
            "record_type": "resource",
            "record_id": f"<{n}>",
            "date": "2024",
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    return iter([pa.RecordBatch.from_pylist(rows)])


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    result = queries.archived_pages(spark, sample_dir)
    assert result.schema.simpleString() == (
        "struct<page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
        "refers_to:bigint>"
    )
    assert_same_rows(result, fetch_sql_rows(sample_dir, queries.ARCHIVED_PAGES_SQL))


def test_edge_case_pages_round_trip(spark, as_on_a_cluster, tmp_path):
    large = "é" * 500
    small = "x" * 999
    nested = record("response", b"inner").decode() * 40
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", small),
        (4, "u", small),
        (None, "u", large),
    ]
    rows += [(5, "u", nested), (5, "u", nested), (6, "u", nested), (6, "u", nested)]
    rows += [(7, "u", prose(1, 500_000)), *((n, f"u{n}", large) for n in range(8, 201))]
    archive_dir = f"file://{tmp_path}/with space"
    archiving.archive_pages(create_pages_df(spark, rows), archive_dir)
    originals = {5: 6} | dict.fromkeys(range(8, 200), 200)
    expected = [
        (
            n,
            url,
            "revisit" if n in originals else "response",
            originals.get(n),
            payload.encode(),
        )
        for n, url, payload in ((n, url, html or "") for n, url, html in rows)
    ]
    assert_same_rows(archiving.restore_pages(spark, archive_dir), expected)

    revisits_df = read_warc(spark, archive_dir, where=col("record_type") == "revisit")
    assert "EqualTo(record_type,revisit)" in get_query_plan(revisits_df, "formatted")
    first_df, second_df = (
        revisits_df.where(col("target_uri") == url) for url in ("u8", "u9")
    )
    union_df = first_df.union(second_df).select("target_uri", "payload")
    assert_same_rows(union_df, [("u8", b""), ("u9", b"")])
    assert revisits_df.count() == 194
    records_df = spark.read.format("warc").load(archive_dir)
    assert (records_df.where("target_uri = 'u8'").count(), records_df.count()) == (
        1,
        len(rows),
    )


def test_empty_table_round_trip(spark, tmp_path):
    archiving.archive_pages(create_pages_df(spark, []), f"{tmp_path}/archives")
    assert archiving.restore_pages(spark, f"{tmp_path}/archives").isEmpty()


def test_filtered_or_pruned_payloads_are_not_decompressed(tmp_path):
    # The middle of the second record is deliberately corrupted for the test.
    corrupt = bytearray(
        warc_format.encode_gzip_member(record("request", prose(1, 9000).encode()), 6)
    )
    corrupt[5000:6000] = bytes(1000)
    valid = warc_format.encode_gzip_member(record("response", b"wanted"), 6)
    (tmp_path / "a.warc.gz").write_bytes(valid + corrupt + valid)
    responses = read(tmp_path, source.EqualTo(("record_type",), "response"))
    assert [row["payload"] for row in responses] == [b"wanted"] * 2
    assert len(read(tmp_path, columns=["record_type"])) == 3
    with pytest.raises(warc_format.CorruptArchiveError, match="a.warc.gz"):
        read(tmp_path)


@pytest.mark.parametrize("pack", WARC_ENCODERS)
def test_header_filters_work_for_all_archive_layouts(tmp_path, pack):
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1\r\nc\r\n0\r\n\r\n"
    content_type = "Content-Type", "application/http"
    records = [
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: a\r\n b\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        record("response", chunked, content_type, ("WARC-Target-URI", "a\nb")),
        *(
            record("resource", Random(size).randbytes(size))
            for size in (*range(690, 730), 10**6)
        ),
    ]
    file = tmp_path / "a.warc"
    file.write_bytes(pack(records))
    all_rows = read(file)
    assert all_rows[0]["headers"] == [("note", "a b")]
    assert (all_rows[1]["payload"], all_rows[1]["target_uri"]) == (b"abc", "a%0Ab")
    assert all_rows[-1]["payload"] == Random(10**6).randbytes(10**6)

    uri, size = ("target_uri",), ("content_length",)
    assert read(file, source.Not(source.StringStartsWith(uri, "x"))) == all_rows[1:2]
    assert read(file, source.IsNull(uri), source.LessThan(size, 1)) == all_rows[:1]
    assert read(file, source.In(size, (691, 729, None))) == [all_rows[3], all_rows[-2]]
    file.write_bytes(pack(records)[:-500])
    for columns in (RECORD_SCHEMA.names, ["record_type"]):
        with pytest.raises(warc_format.CorruptArchiveError, match="cut short"):
            read(file, columns=columns)


def test_only_committed_attempts_are_published_and_large_files_are_split(tmp_path):
    payloads = [Random(n).randbytes(1000) for n in range(50)]
    writer = WarcWriter(
        str(tmp_path), file_bytes=30_000, split_bytes=4000, gzip_level=1
    )
    writer.write(make_payload_batches([b"from an executor that was lost"]))
    commit_message = writer.write(make_payload_batches(payloads))
    assert read(tmp_path) == []
    writer.commit([commit_message])

    files = sorted(tmp_path.glob("*.gz"))
    assert len(files) == 2 and not list(tmp_path.glob("_*"))
    assert gzip.decompress(files[0].read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
    )
    assert len(WarcReader(str(tmp_path), RECORD_SCHEMA, 5000, False).partitions()) > 10
    rows = read(tmp_path, partition_bytes=5000)
    assert sorted(row["payload"] for row in rows) == sorted(payloads)


@pytest.mark.parametrize("pack", WARC_ENCODERS)
def test_search_splits_reads_each_record_exactly_once(tmp_path, pack):
    false_markers = b"\x1f\x8b\x08 WARC/1.1\r\n\r\n"
    payloads = [false_markers + Random(n).randbytes(37 * n % 900) for n in range(60)]
    file = tmp_path / "a.warc"
    file.write_bytes(pack([record("resource", payload) for payload in payloads]))
    for size in (7, 500, 4000):
        rows = read(file, partition_bytes=size, search=True)
        assert [row["payload"] for row in rows] == payloads
        assert (
            len(read(file, columns=["record_type"], partition_bytes=size, search=True))
            == 60
        )

    reader = WarcReader(str(file), RECORD_SCHEMA, 4000, False, True)
    num_nonempty = sum(
        bool(list(reader.read(partition))) for partition in reader.partitions()
    )
    assert num_nonempty == 1 if pack is WARC_ENCODERS[1] else num_nonempty > 5


@pytest.mark.parametrize("pack", [bytes, lambda data: gzip.compress(data, 0)])
def test_split_inside_nested_archive_is_detected(tmp_path, pack):
    nested = pack(record("resource", b"inner")) * 100
    (tmp_path / "a.warc").write_bytes(pack(record("response", nested)) * 2)
    assert [row["payload"] for row in read(tmp_path, partition_bytes=1000)] == [
        nested
    ] * 2
    for columns in (RECORD_SCHEMA.names, ["record_type"]):
        with pytest.raises(
            warc_format.CorruptArchiveError, match="without searchSplits"
        ):
            read(tmp_path, columns=columns, partition_bytes=1000, search=True)


def test_arbitrary_header_columns_support_filter_pushdown(spark, tmp_path):
    language_col = "WARC-Identified-Content-Language"
    headers = [[(language_col, "deu")], [(language_col.lower(), "eng")], []]
    records = [record("conversion", b"%d" % n, *headers[n % 3]) for n in range(90)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    options = {
        "where": col(language_col) == "eng",
        "searchSplits": True,
        "partitionBytes": 3000,
    }
    english_df = read_warc(spark, str(tmp_path), [language_col, "payload"], **options)
    assert f"EqualTo(`{language_col}`,eng)" in get_query_plan(english_df, "formatted")
    assert_same_rows(english_df, [("eng", b"%d" % n) for n in range(1, 90, 3)])


def test_round_trip_in_isolated_session_on_another_thread(spark, tmp_path):
    session = create_isolated_session(spark)
    archive_dir = str(tmp_path / "archives")

    def round_trip():
        archiving.archive_pages(
            create_pages_df(session, [(1, "http://a.example/", "<p>one")]), archive_dir
        )
        is_response = col("record_type") == "response"
        return read_warc(
            session, archive_dir, ["record_type", "payload"], is_response
        ).collect()

    with ThreadPoolExecutor(1) as pool:
        assert_same_rows(pool.submit(round_trip).result(), [("response", b"<p>one")])
