"""Export complete patient charts as nested JSON documents, for transfer to another provider.

A chart folder holds numbered editions. The first is a full export. Later editions are incremental
and contain only new or changed charts, so documents are never written twice and files are never
overwritten. An edition is committed once its manifest, ``edition-<number>.json``, exists. A
patient's current chart is the one in the latest edition that includes that patient.

A document contains the patient's fields, its ``edition``, its 1-based ``document`` number, and one
array per section. Statuses are encrypted and bound to their rows (see ``row_context``).
Files have one document per line, and the extension indicates whether they are compressed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from wardflow import schema
from wardflow.functions.crypto import Cipher, row_context
from wardflow.integrity.rules import get_parent_rows
from wardflow.operators.joins import anti_join, semi_join, skew_join, union_all
from wardflow.operators.ordering import OrderedGroups, running_total
from wardflow.operators.picking import filter_not_null
from wardflow.schema import PATIENT, Field, Table
from wardflow.sources.extract import TableSource
from wardflow.sources.files import Folder
from wardflow.sources.scratch import materialize

# Maps each array field of a document to its source table.
SECTIONS = {
    "addresses": schema.PATIENT_ADDRESS,
    "admissions": schema.ADMISSION,
    "assignments": schema.PATIENT_BED,
    "examinations": schema.PATIENT_EXAMINATION,
    "history_rows": schema.MEDICAL_HISTORY,
    "courses": schema.TREATMENT_RESULT,
}

_HISTORY = "history_rows"
_STATUS = "current_condition"
# Spark's default format would truncate timestamps to milliseconds.
_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Charts that may need more documents than this are treated as skewed and split across tasks.
_MAX_COLLECTED_DOCUMENTS = 20
# Small enough to group and sort in memory, and for a single task to read the whole output file.
_ROWS_PER_TASK = 250_000
# JSON repeats every field name in every record, so larger sources are exported compressed.
_PLAIN_ROWS = 100_000


@dataclass(frozen=True)
class _SourceStats:
    """Statistics computed in a single pass over a source's patient ids.

    ``long_ids`` holds the skewed ids, which have too many records for one task. ``long_spans``
    holds the min and max skewed id of known patients, for each table that contains any.
    """

    records: int
    not_exported: dict[str, int]
    long_ids: DataFrame
    long_spans: dict[str, tuple[int, int]]

    @classmethod
    def of(cls, source: TableSource, max_records: int) -> _SourceStats:
        is_skewed = col("records") / max_records > _MAX_COLLECTED_DOCUMENTS
        is_unknown = (col(PATIENT.name) == 0) | col("patient_id").isNull()
        observation = Observation()
        counts = _count_rows_per_patient(_union_patient_ids(source)).observe(
            observation,
            zeroifnull(F.sum("records")).alias("records"),
            _spans(is_skewed & ~is_unknown).alias("long_spans"),
            *_sum_row_counts(is_unknown),
        )
        skewed_ids = materialize(counts.where(is_skewed).select("patient_id"))
        metrics = observation.get
        not_exported = {table.name: metrics[table.name] for table in SECTIONS.values()}
        id_ranges = metrics["long_spans"].asDict()
        skewed_ranges = {
            name: bounds for name, bounds in id_ranges.items() if bounds != (None, None)
        }
        return cls(metrics["records"], not_exported, skewed_ids, skewed_ranges)


@dataclass(frozen=True)
class _FilteredSource:
    """A source that filters each table to its ``patient_id`` range.

    Tables without that column are unchanged. The others are empty if they have no range.
    """

    source: TableSource
    spans: Mapping[str, tuple[int, int]]

    def read(self, name: str) -> DataFrame:
        df = self.source.read(name)
        bounds = self.spans.get(name)
        if "patient_id" not in df.columns:
            return df
        return df.where(col("patient_id").between(*bounds)) if bounds else df.limit(0)


@dataclass(frozen=True)
class ChartFolder:
    """Reads and writes the charts at one location, using ``cipher`` for their statuses."""

    spark: SparkSession
    location: str
    cipher: Cipher

    def export(
        self,
        source: TableSource,
        max_records: int = 100,
        compression: str | None = None,
    ) -> dict[str, int]:
        """Write new and changed charts, using as few documents as possible.

        Rows are deduplicated but not otherwise modified or validated. Returns the number of rows
        per table skipped because they reference no known patient, as also saved in the manifest.

        ``compression`` is a Spark JSON writer codec, such as ``gzip`` or ``none``. By default,
        files are gzipped if the source has more than 100,000 records.
        """
        if max_records < 1:
            raise ValueError("a document must be able to hold a record")
        patients = source.read(PATIENT.name)
        prior_manifests = self._manifests()
        stats = _SourceStats.of(source, max_records)
        manifest = {"folder": None, "not_exported": stats.not_exported}
        if prior_manifests:
            records = _records(source, lambda df: df)
            exported_records = {section: self.records(section) for section in SECTIONS}
            exported_hashes = _fingerprints(
                self.documents().where("document = 1"), exported_records
            )
            changed_hashes = _fingerprints(patients, records).subtract(exported_hashes)
            patients = materialize(semi_join(patients, changed_hashes, "patient_id"))

        name = f"edition-{len(prior_manifests) + 1:06d}"
        if not prior_manifests or not patients.isEmpty():
            manifest["folder"] = f"{name}-{uuid.uuid4().hex}"
            documents = self._documents_of(source, stats, patients, max_records)
            edition_df = documents.withColumn("edition", lit(len(prior_manifests) + 1))
            writer = edition_df.select(_document_schema().names).write.options(**_JSON)
            codec = compression or ("gzip" if stats.records > _PLAIN_ROWS else "none")
            writer.json(f"{self.location}/{manifest['folder']}", compression=codec)
        if (
            manifest["folder"]
            or manifest["not_exported"] != prior_manifests[-1]["not_exported"]
        ):
            Folder(self.spark, self.location).publish_text(
                f"{name}.json", json.dumps(manifest)
            )
        return manifest["not_exported"]

    def documents(self, record_schema: StructType | None = None) -> DataFrame:
        """Read the documents of every patient's current chart, as stored.

        Spark parses every field inside a JSON array, even unused ones. Pass a narrower
        ``record_schema`` to prune them.
        """
        folders = [manifest["folder"] for manifest in self._manifests()]
        paths = [f"{self.location}/{folder}" for folder in folders if folder]
        reader = self.spark.read.schema(_document_schema(record_schema)).options(
            **_JSON, mode="FAILFAST"
        )
        documents = reader.json(paths)
        if len(paths) == 1:
            return documents
        latest = documents.groupBy("patient_id").agg(F.max("edition").alias("edition"))
        return semi_join(documents, latest, ["patient_id", "edition"])

    def records(self, section: str) -> DataFrame:
        """Flatten a section of all current charts. Statuses encrypted with another key are null."""
        df = self.documents().select("patient_id", inline(section))
        status = self.cipher.try_decrypt(
            col(_STATUS), row_context(schema.MEDICAL_HISTORY)
        )
        return df.withColumn(_STATUS, status) if section == _HISTORY else df

    def summary(self) -> DataFrame:
        """Return each chart's document count, record count per section and catalog entry names."""
        catalog_sections = [
            section for section, table in SECTIONS.items() if _catalog_field(table)
        ]
        group_keys = ["patient_id", "last_name", "birth_date"]
        entry_names = array_distinct(
            concat(*(f"{section}.entry_name" for section in catalog_sections))
        )
        is_first = col("document") == 1
        document_stats = self.documents(
            StructType().add("entry_name", schema.TEXT)
        ).select(
            *group_keys,
            *(size(section).alias(section) for section in SECTIONS),
            when(is_first, entry_names).alias("opening"),
            when(~is_first, entry_names).alias("later"),
        )
        # A chart can have any number of later documents. Explode their names so they are
        # deduplicated before the shuffle, and count only the first row of each document.
        exploded = document_stats.select(
            "*", posexplode_outer("later").alias("place", "name")
        )
        is_first_row = zeroifnull("place") == 0
        all_names = array_union(flatten(collect_set("opening")), collect_set("name"))
        return exploded.groupBy(group_keys).agg(
            count_if(is_first_row).alias("documents"),
            *(
                F.sum(when(is_first_row, col(section))).alias(section)
                for section in SECTIONS
            ),
            array_join(sort_array(all_names), "|").alias("entry_names"),
        )

    def _manifests(self) -> list[dict]:
        folder = Folder(self.spark, self.location)
        names = [
            name
            for name in folder.names()
            if name.startswith("edition-") and "." in name
        ]
        return [json.loads(folder.read_text(name)) for name in sorted(names)]

    def _documents_of(
        self,
        source: TableSource,
        stats: _SourceStats,
        patients: DataFrame,
        max_records: int,
    ) -> DataFrame:
        """Build the patients' documents, shuffling each record once unless its chart is skewed.

        That single shuffle by patient is reused for deduplication, aggregation and the joins.
        """
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, stats.records // _ROWS_PER_TASK
        )

        def filter_unskewed(df: DataFrame) -> DataFrame:
            unskewed_df = anti_join(
                filter_not_null(df, "patient_id"), stats.long_ids, "patient_id"
            )
            return unskewed_df.repartition(num_partitions, "patient_id")

        unskewed_docs = _collect_then_chunk(
            filter_unskewed(patients),
            self._sealed(source, filter_unskewed),
            max_records,
        )
        if not stats.long_spans:
            return unskewed_docs
        candidates = patients.where(
            col("patient_id").between(*stats.long_spans[PATIENT.name])
        )
        skewed_patients = materialize(
            semi_join(candidates, stats.long_ids, "patient_id")
        )

        def filter_skewed(df: DataFrame) -> DataFrame:
            return semi_join(df, skewed_patients, "patient_id")

        records = self._sealed(_FilteredSource(source, stats.long_spans), filter_skewed)
        return union_all(
            [unskewed_docs, _chunk_then_collect(skewed_patients, records, max_records)]
        )

    def _sealed(
        self, source: TableSource, row_filter: Callable[[DataFrame], DataFrame]
    ) -> dict[str, DataFrame]:
        records = _records(source, row_filter)
        status = self.cipher.encrypt(col(_STATUS), row_context(schema.MEDICAL_HISTORY))
        return records | {_HISTORY: records[_HISTORY].withColumn(_STATUS, status)}


def _collect_then_chunk(
    patients: DataFrame, records: Mapping[str, DataFrame], max_records: int
) -> DataFrame:
    """Aggregate each chart into one row, then slice its arrays into documents."""
    charts = patients
    for section, table in SECTIONS.items():
        sorted_records = sort_array(collect_list(struct(*_record_schema(table).names)))
        section_df = (
            records[section].groupBy("patient_id").agg(sorted_records.alias(section))
        )
        # Force a sort-merge join: Spark estimates an array's size as one element, so it would
        # broadcast far more data than it expects.
        charts = charts.join(section_df.hint("merge"), "patient_id", "left")
    charts = charts.withColumns(
        {section: coalesce(section, array()) for section in SECTIONS}
    )

    *starts, total = accumulate(map(size, SECTIONS), initial=lit(0))
    document_numbers = sequence(
        lit(1), _document_number(greatest(total, lit(1)), max_records)
    )

    def slice_section(section: str, start: Column) -> Column:
        end = col("document") * max_records - start
        offset = greatest(end - max_records, lit(0))
        length = greatest(least(end, size(section)) - offset, lit(0))
        return F.slice(section, (offset + 1).cast("int"), length.cast("int"))

    slices = {
        name: slice_section(name, start)
        for name, start in zip(SECTIONS, starts, strict=True)
    }
    return charts.withColumn("document", explode(document_numbers)).withColumns(slices)


def _chunk_then_collect(
    patients: DataFrame, records: Mapping[str, DataFrame], max_records: int
) -> DataFrame:
    """Assign records to documents before aggregating, so no group exceeds one document."""
    nested = union_all(
        records[section].select(
            "patient_id",
            lit(index).alias("section"),
            struct(*_record_schema(table).names).alias(section),
        )
        for index, (section, table) in enumerate(SECTIONS.items())
    )
    materialized = materialize(
        nested.withColumn("serial", monotonically_increasing_id())
    )
    ordered_groups = OrderedGroups.of(
        materialized, ["patient_id"], ["section", "serial"]
    )
    numbered = ordered_groups.scan(place=running_total(lit(1))).rows
    placeholders = patients.select("patient_id", lit(1).alias("place"))
    document = _document_number(col("place"), max_records)
    section_arrays = [
        sort_array(collect_list(section)).alias(section) for section in SECTIONS
    ]
    grouped = union_all([numbered, placeholders]).groupBy(
        "patient_id", document.alias("document")
    )
    return skew_join(grouped.agg(*section_arrays), patients, "patient_id")


def _document_number(position: Column, max_records: int) -> Column:
    return call_function("div", position - 1, lit(max_records)) + 1


def _catalog_field(table: Table) -> Field | None:
    return next((field for field in table.foreign_keys if field.parent.kind), None)


def _record_schema(table: Table) -> StructType:
    base_schema = StructType(
        [field for field in table.stored_schema if field.name != "patient_id"]
    )
    return (
        base_schema.add("entry_name", schema.TEXT)
        if _catalog_field(table)
        else base_schema
    )


def _document_schema(record_schema: StructType | None = None) -> StructType:
    document_schema = PATIENT.schema.add("edition", schema.INT).add(
        "document", schema.ID
    )
    for section, table in SECTIONS.items():
        document_schema.add(section, ArrayType(record_schema or _record_schema(table)))
    return document_schema


def _records(
    source: TableSource, row_filter: Callable[[DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Return each section's filtered, deduplicated rows, joined to their catalog entry names."""
    records = {}
    for section, table in SECTIONS.items():
        df = row_filter(source.read(table.name)).distinct()
        if field := _catalog_field(table):
            entry_names = get_parent_rows(source, field).drop("entry_type")
            df = skew_join(df, entry_names, field.name, "left")
        records[section] = df
    return records


def _fingerprints(patients: DataFrame, records: Mapping[str, DataFrame]) -> DataFrame:
    """Hash each chart's plaintext for change detection. The hashes are never persisted."""

    def hash_rows(df: DataFrame, kind: str, columns: list[str]) -> DataFrame:
        row_hash = xxhash64(lit(kind), to_json(struct(*columns), _JSON))
        return df.select("patient_id", row_hash.alias("hash"))

    section_hashes = [
        hash_rows(records[name], name, _record_schema(t).names)
        for name, t in SECTIONS.items()
    ]
    all_hashes = union_all(
        [hash_rows(patients, PATIENT.name, PATIENT.columns), *section_hashes]
    )
    return all_hashes.groupBy("patient_id").agg(bit_xor("hash"))


def _union_patient_ids(source: TableSource) -> DataFrame:
    """Return the ``patient_id`` and source ``table`` of every patient row and section row."""
    return union_all(
        source.read(table.name).select("patient_id", lit(table.name).alias("table"))
        for table in (PATIENT, *SECTIONS.values())
    )


def _count_rows_per_patient(patient_ids: DataFrame) -> DataFrame:
    """Count rows per table for each id, known or not, and total the sections as ``records``."""
    names = [table.name for table in SECTIONS.values()]
    counts = [
        count_if(col("table") == name).alias(name) for name in (PATIENT.name, *names)
    ]
    return (
        patient_ids.groupBy("patient_id")
        .agg(*counts)
        .withColumn("records", sum(map(col, names)))
    )


def _sum_row_counts(condition: Column) -> list[Column]:
    """Sum each section table's row counts over the ids matching ``condition``."""
    names = [table.name for table in SECTIONS.values()]
    return [zeroifnull(F.sum(when(condition, col(name)))).alias(name) for name in names]


def _spans(condition: Column) -> Column:
    """Return the min and max id in each table, among the ids matching ``condition``."""

    def get_bounds(name: str) -> Column:
        ids = when(condition & (col(name) > 0), col("patient_id"))
        return struct(F.min(ids), F.max(ids)).alias(name)

    return struct(*(get_bounds(table.name) for table in (PATIENT, *SECTIONS.values())))
