"""Shared business definitions that keep metrics consistent across reports, models and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, max_by, to_date

from wardflow.functions.text import normalize_name, matches_word, normalize_category
from wardflow.operators.joins import skew_join
from wardflow.operators.periods import as_of_join
from wardflow.operators.picking import filter_not_null
from wardflow.schema import ADMISSION_TYPES, COURSE_RESULTS, SEXES

UNKNOWN = "unknown"


def is_death() -> Column:
    return matches_word("discharge_type", "Dead")


def has_outcome() -> Column:
    """Return whether a stay has a recorded outcome of recovery or death."""
    return matches_word("discharge_type", "Recover", "Dead")


def is_emergency() -> Column:
    return matches_word("admission_type", "Emergency")


def is_abnormal() -> Column:
    return matches_word("exam_result", "Abnormal")


def is_effective() -> Column:
    return matches_word("course_result", "Effective")


def is_rated() -> Column:
    """Return whether a treatment course was rated effective or ineffective."""
    return matches_word("course_result", *COURSE_RESULTS.words)


def sex_label() -> Column:
    return normalize_category("sex", SEXES.words, UNKNOWN).alias("sex")


def admission_type_label() -> Column:
    return normalize_category("admission_type", ADMISSION_TYPES.words, UNKNOWN).alias(
        "admission_type"
    )


def open_stays(admission: DataFrame) -> DataFrame:
    return admission.where(col("discharge_date").isNull())


def finished_stays(admission: DataFrame) -> DataFrame:
    """Return stays with both dates set and the discharge on or after the admission."""
    return admission.where(col("discharge_date") >= col("admission_date"))


def open_assignments(patient_bed: DataFrame) -> DataFrame:
    """Return assignments with no end date. Any end date, even a future one, releases the bed."""
    return patient_bed.where(col("end_date").isNull())


def distinct_courses(treatment_result: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the course ID and ``columns``, deduplicating courses delivered more than once."""
    return treatment_result.select("treatment_result_id", *columns).distinct()


def patient_conditions(medical_history: DataFrame) -> DataFrame:
    """Return distinct patient-condition pairs, regardless of condition status."""
    key_columns = ["patient_id", "medical_condition_id"]
    return filter_not_null(medical_history, *key_columns).select(key_columns).distinct()


def match_records_to_stays(
    records: DataFrame, admission: DataFrame, time_col: str, id_col: str
) -> DataFrame:
    """Return the records that fall within a stay, with that stay's ``admission_id``.

    No foreign key links the two, so an as-of join matches each record to the patient's latest stay
    starting at or before it. The record is dropped if that stay had already ended.
    """
    stays = admission.groupBy("patient_id", "admission_date").agg(
        F.max("admission_id").alias("admission_id"),
        max_by("discharge_date", "admission_id").alias("discharge_date"),
    )
    dated_records = filter_not_null(records, "patient_id", time_col)
    matched = as_of_join(
        dated_records, stays, "patient_id", time_col, "admission_date", id_col
    )
    within_stay = coalesce("match.discharge_date", time_col) >= col(time_col)
    return (
        filter_not_null(matched, "match")
        .where(within_stay)
        .select(*records.columns, "match.admission_id")
    )


def daily_admissions(
    admission: DataFrame, patient_address: DataFrame, location_cols: Sequence[str]
) -> DataFrame:
    """Count ``admissions`` and ``emergencies`` by normalized location and ``day``.

    An admission counts once for each of its patient's distinct locations. Admissions are
    pre-aggregated by patient and day to limit join fan-out for patients with many admissions.
    """
    normalized = patient_address.select(
        "patient_id", *[normalize_name(c).alias(c) for c in location_cols]
    )
    locations = filter_not_null(normalized, "patient_id", *location_cols).distinct()
    patient_daily_counts = (
        filter_not_null(admission, "admission_date")
        .groupBy("patient_id", to_date("admission_date").alias("day"))
        .agg(
            count("*").alias("admissions"),
            count_if(is_emergency()).alias("emergencies"),
        )
    )
    return (
        skew_join(patient_daily_counts, locations, "patient_id")
        .groupBy(*location_cols, "day")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.sum("emergencies").alias("emergencies"),
        )
    )
