"""Jobs that share records across Spark sessions, with other providers and with the front desk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardflow import schema
from wardflow.changes import linkage
from wardflow.changes.assignments import select_inserts
from wardflow.functions.time import Clock
from wardflow.loading import database, imports, writes
from wardflow.operators.joins import anti_join
from wardflow.operators.picking import filter_not_null
from wardflow.plans.setup import open_cipher
from wardflow.reports import sql
from wardflow.session import configure_planner, create_isolated_session
from wardflow.sources.charts import ChartFolder
from wardflow.sources.extract import Extract
from wardflow.sources.scratch import scratch_path
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming.beds import append_assignments

_WARD_TABLES = (
    schema.PATIENT,
    schema.PATIENT_ADDRESS,
    schema.ADMISSION,
    schema.BED,
    schema.PATIENT_BED,
)


def share_database_between_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
) -> DataFrame:
    """Run each daily load in its own session, and report the counts a SQL reader sees after each.

    The reader session is created once, before any data is written, and only runs SQL. Each load
    builds on the output of the earlier ones, and rerunning the first load is a no-op.
    """
    warehouse_root = warehouse_dir or scratch_path(spark, "warehouse")
    configure_planner(spark)
    reader_session = create_isolated_session(spark)
    reader_session.sql(
        f"USE {sql.publish_views(Warehouse(spark, warehouse_root), clock)}"
    )

    jobs = {
        "load": _load,
        "import": _import_deliveries,
        "add_beds": _add_missing_beds,
        "stream": _stream_assignments,
        "load_again": _load,
    }
    report_dir = scratch_path(spark, "counts")
    for name, job in jobs.items():
        job_session = create_isolated_session(spark)
        job(
            Warehouse(job_session, warehouse_root),
            Extract(job_session, data_dir),
            clock,
        )
        counts = sql.ward_counts(reader_session).select(
            lit(name).alias("job_name"), "*"
        )
        counts.write.parquet(f"{report_dir}/{name}")
    return spark.read.schema(counts.schema).parquet(
        *(f"{report_dir}/{name}" for name in jobs)
    )


def _load(warehouse: Warehouse, extract: Extract, clock: Clock) -> None:
    database.copy_tables(warehouse, extract, _WARD_TABLES)


def _import_deliveries(warehouse: Warehouse, extract: Extract, clock: Clock) -> None:
    for table in (schema.PATIENT, schema.ADMISSION):
        imports.load_lines(warehouse, table, extract.lines(table.name), clock)


def _add_missing_beds(warehouse: Warehouse, extract: Extract, clock: Clock) -> None:
    bed_ids = (
        filter_not_null(select_inserts(extract.read("bed_change")), "bed_id")
        .select("bed_id")
        .distinct()
    )
    writes.insert(
        warehouse, schema.BED, anti_join(bed_ids, warehouse.read("bed"), "bed_id")
    )


def _stream_assignments(warehouse: Warehouse, extract: Extract, clock: Clock) -> None:
    append_assignments(warehouse, extract.stream("bed_change")).awaitTermination()


def export_patient_charts(
    spark: SparkSession,
    data_dir: str,
    chart_dir: str | None = None,
    key: bytes | None = None,
    max_records: int = 100,
    compression: str | None = None,
) -> DataFrame:
    """Export every patient's chart as nested JSON documents, then read back and summarize each.

    Other providers can ingest the output. Repeat exports to the same directory are incremental and
    add only changed charts. The directory's manifest counts rows with no matching patient.
    Exports of over 100,000 records are gzipped, unless ``compression`` is a codec name or ``none``.
    """
    cipher = open_cipher(spark, key, chart_dir)
    charts = ChartFolder(spark, chart_dir or scratch_path(spark, "charts"), cipher)
    charts.export(Extract(spark, data_dir), max_records, compression)
    return charts.summary()


def match_desk_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each front-desk registration to the matching patient record, if any.

    Record linkage tolerates typos and name or address changes, so each patient keeps one history.
    """
    tables = map(
        Extract(spark, data_dir).read,
        ("desk_registration", "patient", "patient_address"),
    )
    return linkage.link_registrations(*tables).drop("evidence")
