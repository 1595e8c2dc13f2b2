"""Sessionization and alerting on the admission, examination and treatment streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, to_date, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wardflow.functions.text import matches_word
from wardflow.functions.time import hours
from wardflow.operators.joins import skew_join, union_all
from wardflow.operators.periods import count_within, merge_periods
from wardflow.operators.picking import filter_not_null
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Transaction, Warehouse
from wardflow.streaming.sink import deduplicate_and_log, start_transactional_sink

SESSIONS = "treatment_session"
ALERTS = "severe_alert"

_SESSION_LOG = "treatment_session_log"
_ALERT_LOG = "severe_alert_log"
# Parquet predicate pushdown works on dates but not on timestamp_ntz, hence the day columns.
_SESSION_KEY = ["last_day", "patient_id", "session_start"]
_SESSION_SCHEMA = """last_day date, patient_id bigint, session_start timestamp_ntz,
    last_start timestamp_ntz, courses bigint"""
_ALERT_SCHEMA = "admission_id bigint, patient_id bigint, first_severe_at timestamp_ntz, severe_tests bigint"


def sessionize_treatments(
    warehouse: Warehouse,
    courses: DataFrame,
    gap_hours: int = 48,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``SESSIONS``, grouping each patient's treatment starts at most ``gap_hours`` apart.

    New starts are merged with the patient's adjacent sessions, so a late event can merge two
    sessions. Sessions that ended earlier are neither read nor written.
    """
    gap = hours(gap_hours)

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        new_df = deduplicate_and_log(tx, _SESSION_LOG, batch_df, "treatment_result_id")
        first_day, _ = _get_day_range(new_df, "start_date", gap)
        recent_df = tx.read_span(SESSIONS, first_day).where(
            col("last_day") >= _epoch_day_to_date(first_day)
        )
        adjacent_df = skew_join(
            recent_df, _spans(new_df, "start_date"), "patient_id"
        ).where(
            (col("last_start") >= col("first") - gap)
            & (col("session_start") <= col("last") + gap)
        )
        existing_df = materialize(
            adjacent_df.select(recent_df.drop("last_day").columns)
        )
        columns = ["patient_id", "start", "end", "courses"]
        new_periods = new_df.select("patient_id", "start_date", "start_date", lit(1))
        periods = union_all([existing_df.toDF(*columns), new_periods.toDF(*columns)])
        merged_df = merge_periods(
            periods,
            ["patient_id"],
            hours(gap_hours),
            totals={"courses": col("courses")},
        )
        tombstones = existing_df.withColumn("_replaced", lit(True))
        sessions = union_all(
            [merged_df.select(columns).toDF(*existing_df.columns), tombstones]
        )
        changes = sessions.withColumn("last_day", to_date("last_start"))
        tx.patch(SESSIONS, changes, _SESSION_KEY, remove=col("_replaced"))

    with warehouse.transaction() as tx:
        tx.create(SESSIONS, StructType.fromDDL(_SESSION_SCHEMA), by="last_day")
    starts = courses.select("treatment_result_id", "patient_id", "start_date")
    return start_transactional_sink(
        warehouse,
        SESSIONS,
        filter_not_null(starts, *starts.columns),
        apply_batch,
        every,
    )


def raise_severe_alerts(
    warehouse: Warehouse,
    admissions: DataFrame,
    examinations: DataFrame,
    within_hours: int = 48,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``ALERTS``: admissions followed by a severe test result within ``within_hours``.

    Both streams are appended to one event log, so either side may arrive first. Each batch
    reprocesses only its own patients, and only around each patient's event times.
    """
    admission_events = admissions.select(
        "patient_id", col("admission_date").alias("at"), "admission_id"
    )
    severe_events = examinations.where(matches_word("exam_severity", "Severe")).select(
        "patient_id", col("exam_date").alias("at"), "examination_id"
    )
    events = filter_not_null(
        union_all([admission_events, severe_events]), "patient_id", "at"
    )
    event_time = col("at")
    alert_window = hours(within_hours)

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        dated_df = batch_df.distinct().select(to_date(event_time).alias("day"), "*")
        tx.create(_ALERT_LOG, dated_df.schema, by="day")
        new_df = tx.append(_ALERT_LOG, dated_df)
        day_range = _get_day_range(new_df, "at", alert_window)
        log_df = tx.read_span(_ALERT_LOG, *day_range).where(
            col("day").between(*map(_epoch_day_to_date, day_range))
        )
        candidates = skew_join(log_df, _spans(new_df, "at"), "patient_id").where(
            event_time.between(col("first") - alert_window, col("last") + alert_window)
        )
        affected_df = filter_not_null(candidates, "admission_id").where(
            event_time <= col("last")
        )
        windows = affected_df.withColumns(
            {"start": event_time, "end": event_time + alert_window}
        )
        severe_results = candidates.where(col("admission_id").isNull()).distinct()
        alerts = count_within(windows, severe_results, "patient_id", "admission_id")
        column_mapping = {"first_at": "first_severe_at", "moments": "severe_tests"}
        tx.patch(ALERTS, alerts.withColumnsRenamed(column_mapping), ["admission_id"])

    with warehouse.transaction() as tx:
        tx.create(ALERTS, StructType.fromDDL(_ALERT_SCHEMA), by="admission_id")
    return start_transactional_sink(warehouse, ALERTS, events, apply_batch, every)


def _spans(df: DataFrame, ts_col: str) -> DataFrame:
    """Return each patient's earliest and latest timestamps as ``first`` and ``last``."""
    return df.groupBy("patient_id").agg(
        F.min(ts_col).alias("first"), F.max(ts_col).alias("last")
    )


def _get_day_range(df: DataFrame, ts_col: str, margin: Column) -> list[int | None]:
    """Return the time range, padded by ``margin``, as two epoch days (both None if empty)."""
    # Collect epoch days because an outlier date may be outside Python's supported year range.
    bounds = [
        unix_date(to_date(ts))
        for ts in (F.min(ts_col) - margin, F.max(ts_col) + margin)
    ]
    return list(df.agg(*bounds).first())


def _epoch_day_to_date(day: int | None) -> Column:
    return date_from_unix_date(lit(day))
