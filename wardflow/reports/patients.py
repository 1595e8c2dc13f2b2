"""Reports that combine patient records from multiple tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from wardflow import facts
from wardflow.functions.logic import first_matching_label
from wardflow.functions.time import Clock, age, elapsed_hours, length_of_stay
from wardflow.operators.joins import skew_join, union_all
from wardflow.operators.ordering import OrderedGroups, last_before, running_total
from wardflow.operators.picking import filter_not_null
from wardflow.sources.extract import TableSource


def missing_from_distribution(
    patient: DataFrame, patient_address: DataFrame, admission: DataFrame
) -> DataFrame:
    """Return patient IDs missing from the geographic report, flagging which tables contain them."""
    tables = {
        "registered": patient,
        "has_address": patient_address,
        "has_admission": admission,
    }
    tagged_ids = union_all(
        filter_not_null(df, "patient_id").select("patient_id", lit(flag).alias("flag"))
        for flag, df in tables.items()
    )
    flags = [bool_or(col("flag") == flag).alias(flag) for flag in tables]
    is_complete = col("registered") & col("has_address") & col("has_admission")
    return tagged_ids.groupBy("patient_id").agg(*flags).where(~is_complete)


def demographics_cube(
    admission: DataFrame, patient: DataFrame, clock: Clock = None
) -> DataFrame:
    """Count admissions, patients and deaths by sex, age band and admission type, with subtotals.

    A patient has one sex and one age band, so only the subtotal over types could double-count
    them. Pre-aggregating that subtotal per patient makes the measures additive and avoids a
    distinct count over the cube.
    """
    stays = admission.select(
        "patient_id", facts.admission_type_label(), "discharge_type"
    )
    per_patient = stays.groupingSets(
        [["patient_id", "admission_type"], ["patient_id"]],
        "patient_id",
        "admission_type",
    ).agg(count("*").alias("admissions"), count_if(facts.is_death()).alias("deaths"))
    patients = patient.select(
        "patient_id", facts.sex_label(), _age_band(clock).alias("age_band")
    )

    dimensions = ["sex", "age_band", "admission_type"]
    grouping_sets = [
        [*cols, "admission_type"]
        for cols in (dimensions[:2], ["sex"], ["age_band"], [])
    ]
    cube = (
        skew_join(per_patient, patients, "patient_id")
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            F.sum("admissions").alias("admissions"),
            count("*").alias("patients"),
            F.sum("deaths").alias("deaths"),
        )
    )
    return cube.fillna("all", dimensions)


def _age_band(clock: Clock) -> Column:
    years = age(col("birth_date"), clock)
    bands = [
        ("under_12", years < 12),
        ("12_39", years < 40),
        ("40_64", years < 65),
        ("65_plus", years >= 65),
    ]
    return first_matching_label(bands, facts.UNKNOWN)


def timeline(source: TableSource) -> DataFrame:
    """Number each patient's admissions, discharges, bed moves, tests and treatments by time."""

    def read_events(table: str, id_col: str, **time_cols: str) -> DataFrame:
        event_structs = [
            struct(col(column).alias("event_time"), lit(kind).alias("event_kind"))
            for kind, column in time_cols.items()
        ]
        return source.read(table).select(
            "patient_id", inline(array(*event_structs)), col(id_col).alias("source_id")
        )

    events_to_deduplicate = [
        read_events("patient_examination", "examination_id", examined="exam_date"),
        read_events("treatment_result", "treatment_result_id", treated="start_date"),
    ]
    all_events = union_all(
        [
            read_events(
                "admission",
                "admission_id",
                admitted="admission_date",
                discharged="discharge_date",
            ),
            read_events(
                "patient_bed",
                "patient_bed_id",
                bed_taken="start_date",
                bed_released="end_date",
            ),
            union_all(events_to_deduplicate).distinct(),
        ]
    )
    valid_events = filter_not_null(all_events, "patient_id", "event_time")
    ordered = OrderedGroups.of(
        valid_events.withColumn("_no_source", col("source_id").isNull()),
        ["patient_id"],
        ["event_time", "event_kind", "_no_source", "source_id"],
    ).scan(event_number=running_total(lit(1)), _previous=last_before(col("event_time")))
    gap_hours = elapsed_hours(col("_previous"), col("event_time")).alias(
        "hours_since_previous"
    )
    return ordered.rows.select(
        "patient_id", "event_number", "event_time", "event_kind", "source_id", gap_hours
    )


def summary(source: TableSource, clock: Clock = None) -> DataFrame:
    """Return one summary row per patient, aggregating each table to that grain before joining."""
    read = source.read
    stays = (
        read("admission")
        .groupBy("patient_id")
        .agg(
            count("*").alias("admissions"),
            F.sum(length_of_stay(clock)).alias("stay_days"),
            bool_or(facts.is_death()).alias("died"),
        )
    )
    beds_used = read("patient_bed").select("patient_id", "bed_id").distinct()
    care_levels = (
        skew_join(beds_used, read("bed"), "bed_id")
        .groupBy("patient_id")
        .agg(F.max("care_level").alias("top_care_level"))
    )
    conditions = (
        read("medical_history")
        .groupBy("patient_id")
        .agg(count_distinct("medical_condition_id").alias("conditions"))
    )
    abnormal_tests = (
        read("patient_examination")
        .where(facts.is_abnormal())
        .groupBy("patient_id")
        .agg(count_distinct("examination_id").alias("abnormal_tests"))
    )
    is_effective = facts.is_effective().alias("effective")
    courses = (
        facts.distinct_courses(read("treatment_result"), "patient_id", is_effective)
        .groupBy("patient_id")
        .agg(
            count("*").alias("courses"),
            count_if("effective").alias("effective_courses"),
        )
    )
    joined = read("patient").select("patient_id")
    for metrics in (stays, care_levels, conditions, abnormal_tests, courses):
        joined = joined.join(metrics, "patient_id", "left")
    count_cols = set(joined.columns) - {"patient_id", "died", "top_care_level"}
    return joined.fillna({**dict.fromkeys(count_cols, 0), "died": False})


def activity_after_death(source: TableSource) -> DataFrame:
    """Find patients with care records dated after their first recorded death, counted by kind."""
    deaths = (
        filter_not_null(source.read("admission"), "discharge_date")
        .where(facts.is_death())
        .groupBy("patient_id")
        .agg(F.min("discharge_date").alias("died_at"))
    )

    def read_after_death(table: str, time_col: str) -> DataFrame:
        records = skew_join(source.read(table), deaths, "patient_id")
        return records.where(col(time_col) > col("died_at"))

    records_by_kind = {
        "later_admissions": read_after_death("admission", "admission_date"),
        "later_beds": read_after_death("patient_bed", "start_date"),
        "later_exams": read_after_death("patient_examination", "exam_date").distinct(),
        "later_courses": read_after_death("treatment_result", "start_date").distinct(),
    }
    records = union_all(
        df.select("patient_id", "died_at", lit(kind).alias("kind"))
        for kind, df in records_by_kind.items()
    )
    counts = [count_if(col("kind") == kind).alias(kind) for kind in records_by_kind]
    return records.groupBy("patient_id", "died_at").agg(*counts)
