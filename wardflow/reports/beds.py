"""Reports for bed management."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    least,
    lit,
    stack,
    struct,
    to_date,
    when,
    zeroifnull,
)

from wardflow import facts
from wardflow.functions.logic import first_matching_label
from wardflow.functions.time import (
    Clock,
    clock_column,
    date_range,
    elapsed_hours,
    elapsed_seconds,
    end_or_clock,
    hours,
    day_boundaries_crossed,
)
from wardflow.operators.joins import anti_join, skew_join
from wardflow.operators.numbering import number_rows
from wardflow.operators.ordering import OrderedGroups, last_before
from wardflow.operators.periods import merge_periods, overlapping_pairs
from wardflow.operators.picking import filter_not_null, max_row_per_key
from wardflow.reports.views import unoccupied_beds


def current_beds(
    admission: DataFrame, patient_bed: DataFrame, bed: DataFrame
) -> DataFrame:
    """Return each open stay's bed, or null if the patient has zero or multiple open assignments."""
    per_patient = (
        facts.open_assignments(patient_bed)
        .groupBy("patient_id")
        .agg(
            count("*").alias("held"),
            when(count("*") == 1, F.max("bed_id")).alias("bed_id"),
        )
    )
    bed_lookup = skew_join(per_patient, bed, "bed_id", "left")
    status = first_matching_label(
        [("found", col("held") == 1), ("ambiguous", col("held") > 1)], "none"
    )
    return skew_join(
        facts.open_stays(admission), bed_lookup, "patient_id", "left"
    ).select(
        "admission_id",
        "patient_id",
        zeroifnull("held").alias("open_assignments"),
        status.alias("lookup_status"),
        "bed_id",
        "care_level",
    )


def occupancy_by_level(
    patient_bed: DataFrame, bed: DataFrame, clock: Clock = None
) -> DataFrame:
    """Compute the daily noon occupancy rate per care level, through the date of ``clock``.

    Each bed's assignments are merged into date intervals. Occupancy is a running sum of +1 on an
    interval's first day and -1 after its last, which avoids exploding assignments into daily rows.
    """
    beds = filter_not_null(bed, "care_level")
    assignments = skew_join(filter_not_null(patient_bed, "start_date"), beds, "bed_id")
    today = to_date(clock_column(clock))
    periods = assignments.withColumns(
        {
            "start": _first_noon_from(col("start_date")),
            "end": least(_first_noon_from(col("end_date")), date_add(today, 1)),
        }
    )
    merged = merge_periods(
        periods.where(col("start") < col("end")), ["bed_id", "care_level"]
    )
    deltas = stack(lit(2), "start", lit(1), "end", lit(-1)).alias("census_day", "step")
    daily_deltas = (
        merged.select("care_level", deltas)
        .groupBy("care_level", "census_day")
        .agg(F.sum("step").alias("change"))
    )

    first_day = assignments.agg(to_date(F.min("start_date"))).scalar()
    calendar = (
        beds.groupBy("care_level")
        .agg(count("*").alias("beds"))
        .withColumn("first_day", first_day)
        .withColumn("census_day", explode(date_range(col("first_day"), today)))
    )
    running_window = Window.partitionBy("care_level").orderBy("census_day")
    occupied = zeroifnull(F.sum("change").over(running_window)).alias("occupied_beds")
    return (
        calendar.join(daily_deltas, ["care_level", "census_day"], "left")
        .select("care_level", "census_day", "beds", occupied)
        .withColumn("occupancy", col("occupied_beds") / col("beds"))
    )


def _first_noon_from(timestamp: Column) -> Column:
    """Return the date of the first noon at or after ``timestamp``."""
    day = to_date(timestamp)
    return date_add(
        day, (timestamp > day.cast("timestamp_ntz") + hours(12)).cast("int")
    )


def turnover(patient_bed: DataFrame, bed: DataFrame, clock: Clock = None) -> DataFrame:
    """Compute each bed's occupied hours and longest idle gap, counting overlapping time once."""
    periods = _as_periods(filter_not_null(patient_bed, "bed_id"), clock)
    busy_periods = merge_periods(periods, ["bed_id"], totals={"assignments": lit(1)})
    start, end = col("start"), col("end")
    totals = busy_periods.groupBy("bed_id").agg(
        F.sum("assignments").alias("assignments"),
        count("*").alias("busy_periods"),
        (F.sum(elapsed_seconds(start, end)).cast("double") / 3600).alias("busy_hours"),
        F.max(elapsed_hours(col("previous_end"), start)).alias("longest_idle_hours"),
    )
    all_beds = bed.select("bed_id").join(totals, "bed_id", "left")
    return all_beds.fillna(0, ["assignments", "busy_periods", "busy_hours"])


def double_bookings(patient_bed: DataFrame, clock: Clock = None) -> DataFrame:
    """Find pairs of overlapping assignments of different patients to the same bed."""
    periods = _as_periods(filter_not_null(patient_bed, "bed_id", "patient_id"), clock)
    id_cols = ("first.patient_bed_id", "second.patient_bed_id")
    return overlapping_pairs(periods, "bed_id", party="patient_id").select(
        least(*id_cols).alias("patient_bed_id"),
        greatest(*id_cols).alias("other_patient_bed_id"),
        "bed_id",
        col("second.start").alias("overlap_start"),
        least("first.end", "second.end").alias("overlap_end"),
    )


def _as_periods(patient_bed: DataFrame, clock: Clock) -> DataFrame:
    """Convert assignments to ``start``/``end`` intervals, keeping those with positive duration."""
    periods = patient_bed.withColumns(
        {"start": col("start_date"), "end": end_or_clock("end_date", clock)}
    )
    return periods.where(col("start") < col("end")).drop("start_date", "end_date")


def propose_allocation(
    admission: DataFrame, patient_bed: DataFrame, bed: DataFrame
) -> DataFrame:
    """Match unassigned inpatients, emergencies first, to free beds, highest care level first."""
    inpatients = (
        filter_not_null(facts.open_stays(admission), "patient_id")
        .groupBy("patient_id")
        .agg(
            bool_or(facts.is_emergency()).alias("emergency"),
            F.min("admission_date").alias("since"),
        )
    )
    queue = number_rows(
        anti_join(inpatients, facts.open_assignments(patient_bed), "patient_id"),
        [desc("emergency"), asc_nulls_last("since"), "patient_id"],
        "queue_position",
    )
    free_beds = number_rows(
        unoccupied_beds(bed, patient_bed),
        [desc_nulls_last("care_level"), "bed_id"],
        "queue_position",
    )
    return queue.join(free_beds, "queue_position", "left").select(
        "patient_id", "queue_position", "emergency", "bed_id", "care_level"
    )


def level_transitions(
    patient_bed: DataFrame, bed: DataFrame, tolerance_hours: int = 24
) -> DataFrame:
    """Count patient transfers between care levels.

    Two consecutive assignments count as a transfer if the second starts within
    ``tolerance_hours`` of the end of the first.
    """
    assignments = skew_join(
        filter_not_null(patient_bed, "patient_id", "start_date"),
        filter_not_null(bed, "care_level"),
        "bed_id",
    )
    lagged = OrderedGroups.of(
        assignments, ["patient_id"], ["start_date", "patient_bed_id"]
    ).scan(before=last_before(struct("care_level", "end_date")))
    is_transfer = F.abs(col("start_date") - col("before.end_date")) <= hours(
        tolerance_hours
    )
    levels = col("before.care_level").alias("from_level"), col("care_level").alias(
        "to_level"
    )
    transitions = (
        lagged.rows.where(is_transfer)
        .groupBy(*levels)
        .agg(count("*").alias("moves"), count_distinct("patient_id").alias("patients"))
    )
    from_level_total = F.sum("moves").over(Window.partitionBy("from_level"))
    return transitions.withColumn("share", col("moves") / from_level_total)


def discharge_mismatches(admission: DataFrame, patient_bed: DataFrame) -> DataFrame:
    """Find patients whose latest stay and bed assignment have inconsistent discharge data."""

    def get_latest(
        df: DataFrame, start_col: str, id_col: str, end_col: str
    ) -> DataFrame:
        periods = filter_not_null(df, "patient_id").select(
            "patient_id", start_col, id_col, end_col
        )
        return max_row_per_key(periods, ["patient_id"], by=[start_col, id_col]).drop(
            start_col
        )

    latest_stays = get_latest(
        admission, "admission_date", "admission_id", "discharge_date"
    )
    latest_assignments = get_latest(
        patient_bed, "start_date", "patient_bed_id", "end_date"
    )
    is_discharged = col("discharge_date").isNotNull()
    is_released = col("end_date").isNotNull()
    mismatch = first_matching_label(
        [
            ("no_bed", col("patient_bed_id").isNull()),
            ("no_admission", col("admission_id").isNull()),
            ("bed_not_released", is_discharged & ~is_released),
            ("stay_not_closed", is_released & ~is_discharged),
            ("dates_differ", day_boundaries_crossed("discharge_date", "end_date") != 0),
        ]
    )
    joined = latest_stays.join(latest_assignments, "patient_id", "full")
    labelled = joined.select(
        "patient_id", mismatch.alias("mismatch"), *joined.columns[1:]
    )
    return filter_not_null(labelled, "mismatch")
