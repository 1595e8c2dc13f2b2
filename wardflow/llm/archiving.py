"""Write web pages to WARC archives, deduplicating large payloads, and read them back."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    map_from_arrays,
    md5,
    nullif,
    regexp_replace,
    sha1,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wardflow.llm.corpus import coalesce_to_empty, workspace
from wardflow.llm.warc_source import read_warc, write_warc
from wardflow.operators.joins import skew_join, union_all
from wardflow.sources.scratch import materialize

_PAGE_ID_HEADER = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# WARC requires a target URI, and this one is reserved for nonexistent resources.
_PLACEHOLDER_URL = "about:invalid"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    **options: object,
) -> None:
    """Write one WARC record per row from ``page_id``, ``url`` and ``html``, ignoring other columns.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    ID is written as a response record and the rest as revisit records that refer to it. Rows that
    tie for the highest ID or have a null ID are all written as responses.

    Null HTML becomes an empty payload, duplicate rows share a record ID, and empty input produces
    an empty directory. ``options`` are passed to the data source.
    """
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    warc_date = capture_time.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(col("url").cast("string"), lit(_PLACEHOLDER_URL)).alias("url"),
        coalesce_to_empty("html").cast("binary").alias("payload"),
    )
    # SHA-1 is the conventional WARC digest, but collisions can be crafted, so add a second hash.
    content_hash = struct(
        sha1("payload").alias("sha1"), xxhash64("payload").alias("check")
    )
    captures = captures.withColumn("content", content_hash).withColumn(
        "record_id", _record_id(warc_date)
    )

    with workspace(pages.sparkSession):
        revisits = materialize(_find_revisits(captures, min_revisit_bytes))
        joined = skew_join(captures, revisits, "record_id", "left")
        is_revisit = col("original").isNotNull()
        headers = {
            _PAGE_ID_HEADER: col("page_id").cast("string"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To-Target-URI": col("original.url"),
            "WARC-Refers-To-Date": when(is_revisit, warc_date),
        }
        names = array(*map(lit, headers))
        values = array(*headers.values())
        records = joined.select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            "record_id",
            lit(warc_date).alias("date"),
            col("url").alias("target_uri"),
            concat(lit("sha1:"), "content.sha1").alias("payload_digest"),
            col("original.record_id").alias("refers_to"),
            lit("application/http; msgtype=response").alias("content_type"),
            map_from_arrays(names, values).alias("headers"),
            concat(lit(_HTTP_HEADER_PREFIX), length("payload").cast("string")).alias(
                "http_head"
            ),
            when(~is_revisit, col("payload")).alias("payload"),
        )
        write_warc(records, path, **options)


def restore_pages(
    spark: SparkSession, path: str, metrics: Mapping[str, Column] | None = None
) -> DataFrame:
    """Read each page's ``page_id``, ``url``, ``record_type``, ``refers_to`` and full ``payload``.

    A revisit gets its payload from the response whose page ID is in ``refers_to``. Both columns are
    null if that response is missing from the archives. If ``metrics`` (named expressions over
    ``payload``) are given, they replace the payload, which is then never materialized or shuffled.
    """
    metrics = metrics or {"payload": col("payload")}
    header_cols = ["record_type", "target_uri", "headers"]
    page_cols = [
        try_element_at("headers", lit(_PAGE_ID_HEADER.lower()))
        .try_cast("long")
        .alias("page_id"),
        nullif("target_uri", lit(_PLACEHOLDER_URL)).alias("url"),
        "record_type",
    ]

    def read_records(record_type: str, *columns: str) -> DataFrame:
        return read_warc(
            spark, path, [*header_cols, *columns], col("record_type") == record_type
        )

    metrics_struct = struct(
        *(expr.alias(name) for name, expr in metrics.items())
    ).alias("facts")
    responses = materialize(
        read_records("response", "record_id", "payload").select(
            *page_cols, "record_id", metrics_struct
        )
    )
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), "facts"
    )
    revisits = read_records("revisit", "refers_to").select(
        *page_cols, col("refers_to").alias("record_id")
    )
    resolved = skew_join(
        revisits, originals.dropDuplicates(["record_id"]), "record_id", "left"
    )
    pages = union_all([responses, resolved])
    return pages.select("page_id", "url", "record_type", "refers_to", "facts.*")


def _record_id(warc_date: str) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same record ID."""
    digest = md5(concat_ws(" ", lit(warc_date), "content.sha1", "url", "page_id"))
    uuid = regexp_replace(digest, "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-")
    return concat(lit("<urn:uuid:"), uuid, lit(">"))


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``record_id`` and the ``original`` record that stores its payload."""
    candidates = materialize(
        captures.where(length("payload") >= min_bytes).drop("payload")
    )
    original = F.max(struct("page_id", "record_id", "url")).alias("original")
    groups = candidates.groupBy("content").agg(original, count("*").alias("copies"))
    duplicates = skew_join(candidates, groups.where(col("copies") > 1), "content")
    revisits = duplicates.where(col("page_id") < col("original.page_id"))
    return revisits.select("record_id", "original").distinct()
