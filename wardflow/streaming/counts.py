"""Windowed counts that are updated incrementally as late data arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, window
from pyspark.sql.streaming import StreamingQuery

from wardflow.facts import daily_admissions
from wardflow.operators.joins import semi_join, union_all
from wardflow.sources.extract import TableSource
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Transaction, Warehouse
from wardflow.streaming.sink import deduplicate_and_log, start_transactional_sink

HOURLY_CHANGES = "hourly_bed_change"
WEEKLY_ADMISSIONS = "sliding_admission_count"

_CHANGE_LOG = "hourly_bed_change_log"
_LATE_THRESHOLD_MINUTES = 10


def monitor_bed_feed(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``HOURLY_CHANGES``: change, release and late-arrival counts per commit hour."""
    is_update = col("change_kind") == "update"
    delay = col("received_at") - col("changed_at")
    flags_df = changes.select(
        "change_id",
        "changed_at",
        (col("change_kind") == "insert").alias("inserts"),
        is_update.alias("updates"),
        (is_update & col("end_date").isNotNull()).alias("releases"),
        (delay > make_dt_interval(mins=lit(_LATE_THRESHOLD_MINUTES))).alias(
            "late_changes"
        ),
    )

    def count_by_hour(df: DataFrame) -> DataFrame:
        counts = [count_if(flag).alias(flag) for flag in flags_df.columns[2:]]
        hour_start = window("changed_at", "1 hour")["start"].alias("hour_start")
        return df.groupBy(hour_start).agg(count("*").alias("changes"), *counts)

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        new_df = deduplicate_and_log(tx, _CHANGE_LOG, batch_df, "change_id")
        _increment_counts(tx, HOURLY_CHANGES, count_by_hour(new_df), ["hour_start"])

    with warehouse.transaction() as tx:
        tx.create(HOURLY_CHANGES, count_by_hour(flags_df).schema, by="hour_start")
    return start_transactional_sink(
        warehouse, HOURLY_CHANGES, flags_df, apply_batch, every
    )


def count_weekly_admissions(
    warehouse: Warehouse, admissions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``WEEKLY_ADMISSIONS``: per-state counts in 7-day windows starting each midnight.

    An admission is attributed to a state using the patient's addresses as of processing time.
    """

    def count_by_window(tables: TableSource, batch_df: DataFrame) -> DataFrame:
        sliding_window = window(col("day").cast("timestamp_ntz"), "7 days", "1 day")
        addresses = semi_join(tables.read("patient_address"), batch_df, "patient_id")
        return (
            daily_admissions(batch_df, addresses, ["state_name"])
            .groupBy("state_name", sliding_window["start"].alias("window_start"))
            .agg(
                F.sum("admissions").alias("admissions"),
                F.sum("emergencies").alias("emergencies"),
            )
        )

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        counts = count_by_window(tx.near(batch_df), batch_df)
        _increment_counts(tx, WEEKLY_ADMISSIONS, counts, ["state_name", "window_start"])

    with warehouse.transaction() as tx:
        tx.create(
            WEEKLY_ADMISSIONS, count_by_window(tx, admissions).schema, by="window_start"
        )
    return start_transactional_sink(
        warehouse, WEEKLY_ADMISSIONS, admissions, apply_batch, every
    )


def _increment_counts(
    tx: Transaction, table: str, counts: DataFrame, keys: Sequence[str]
) -> None:
    counts = materialize(counts)
    combined_df = union_all(
        [counts, semi_join(tx.near(counts).read(table), counts, keys)]
    )
    sums = [F.sum(name).alias(name) for name in counts.columns if name not in keys]
    tx.patch(table, combined_df.groupBy(*keys).agg(*sums), keys)
