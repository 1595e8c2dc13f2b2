"""Reports on treatment courses and treating physicians."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lower,
    rtrim,
    struct,
    try_divide,
    when,
)

from wardflow import facts
from wardflow.facts import distinct_courses
from wardflow.functions.time import Clock, end_or_clock, hour_boundaries_crossed
from wardflow.operators.graph import page_rank
from wardflow.operators.joins import skew_join
from wardflow.operators.ordering import OrderedGroups, last_before
from wardflow.operators.periods import merge_periods, overlapping_pairs
from wardflow.operators.picking import filter_not_null, top_n_per_group
from wardflow.sources.extract import catalog_entries
from wardflow.sources.scratch import materialize


def hours_per_treatment(treatment_result: DataFrame, clock: Clock = None) -> DataFrame:
    """Aggregate course hours per treatment, counting open courses up to ``clock``."""
    duration_hours = hour_boundaries_crossed(
        col("start_date"), end_or_clock("end_date", clock)
    )
    courses = distinct_courses(
        filter_not_null(treatment_result, "treatment_id", "start_date"),
        "treatment_id",
        duration_hours.alias("hours"),
        col("end_date").isNull().alias("running"),
    )
    return courses.groupBy("treatment_id").agg(
        count("*").alias("courses"),
        count_if("running").alias("open_courses"),
        F.sum("hours").alias("total_hours"),
        F.max("hours").alias("max_hours"),
    )


def worklist(
    treatment_result: DataFrame,
    patient: DataFrame,
    care_catalog: DataFrame,
    physician_id: int,
) -> DataFrame:
    """Return a physician's open courses, with patient and treatment names where available."""
    worklist_filter = (col("physician_id") == physician_id) & col("end_date").isNull()
    courses = distinct_courses(
        treatment_result.where(worklist_filter),
        "patient_id",
        "treatment_id",
        "start_date",
    )
    treatments = catalog_entries(care_catalog, "treatment", "treatment_id")
    patient_courses = skew_join(courses, patient, "patient_id", "left")
    return skew_join(patient_courses, treatments, "treatment_id", "left").select(
        "treatment_result_id",
        "patient_id",
        "last_name",
        col("entry_name").alias("treatment_name"),
        "start_date",
    )


def top_by_specialty(
    treatment_result: DataFrame,
    physician: DataFrame,
    care_catalog: DataFrame,
    top_n: int = 5,
) -> DataFrame:
    """Return each specialty's top treatments by effective courses, then by fewest rated courses."""
    specialists = filter_not_null(physician, "specialty").select(
        "physician_id", lower(rtrim("specialty")).alias("specialty")
    )
    totals = (
        skew_join(_count_rated_courses(treatment_result), specialists, "physician_id")
        .groupBy("specialty", "treatment_id")
        .agg(
            F.sum("rated").alias("courses"),
            F.sum("effective").alias("effective_courses"),
        )
        .join(
            catalog_entries(care_catalog, "treatment", "treatment_id"), "treatment_id"
        )
    )
    rank_order = [desc("effective_courses"), "courses", "treatment_id"]
    return top_n_per_group(totals, ["specialty"], rank_order, top_n, "place").select(
        "specialty",
        "place",
        "treatment_id",
        col("entry_name").alias("treatment_name"),
        "courses",
        "effective_courses",
        (col("effective_courses") / col("courses")).alias("effective_rate"),
    )


def physician_scorecard(treatment_result: DataFrame, physician: DataFrame) -> DataFrame:
    """Compare observed and expected effective courses per physician, adjusted for treatment mix."""
    totals = materialize(_count_rated_courses(treatment_result))
    rates = totals.groupBy("treatment_id").agg(
        (F.sum("effective") / F.sum("rated")).alias("rate")
    )
    scores = (
        skew_join(totals, rates, "treatment_id")
        .groupBy("physician_id")
        .agg(
            F.sum("rated").alias("rated_courses"),
            F.sum("effective").alias("effective_courses"),
            F.sum(col("rated") * col("rate")).alias("expected_effective"),
        )
    )
    scorecard = (
        physician.select("physician_id").join(scores, "physician_id", "left").fillna(0)
    )
    ratio = try_divide("effective_courses", "expected_effective")
    return scorecard.withColumn("observed_to_expected", ratio)


def _count_rated_courses(treatment_result: DataFrame) -> DataFrame:
    """Count ``rated`` and ``effective`` courses per physician and treatment."""
    group_keys = ["physician_id", "treatment_id"]
    rated_courses = filter_not_null(treatment_result, "treatment_id").where(
        facts.is_rated()
    )
    return (
        distinct_courses(
            rated_courses, *group_keys, facts.is_effective().alias("worked")
        )
        .groupBy(*group_keys)
        .agg(count("*").alias("rated"), count_if("worked").alias("effective"))
    )


def switches(treatment_result: DataFrame) -> DataFrame:
    """Count treatment switches after an ineffective course, and how many were effective."""
    is_effective = when(facts.is_rated(), facts.is_effective())
    courses = filter_not_null(treatment_result, "treatment_id").withColumn(
        "worked", is_effective
    )
    treatment_changed = col("before.treatment_id") != col("treatment_id")
    return (
        _with_previous_course(courses, "treatment_id", "worked")
        .where(~col("before.worked") & treatment_changed)
        .groupBy(
            col("before.treatment_id").alias("from_treatment_id"),
            col("treatment_id").alias("to_treatment_id"),
        )
        .agg(
            count("*").alias("switches"),
            count_distinct("patient_id").alias("patients"),
            count_if("worked").alias("effective_switches"),
        )
    )


def handover_rank(
    treatment_result: DataFrame,
    physician: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return each physician's handover counts and PageRank in the handover graph.

    A handover occurs when a patient's next course has a different physician.
    """
    physician_ids = physician.select("physician_id")
    matched_courses = skew_join(
        treatment_result, physician_ids, "physician_id", "left_semi"
    )
    source_id = col("before.physician_id")
    target_id = col("physician_id")
    handovers = materialize(
        _with_previous_course(matched_courses, "physician_id")
        .where(source_id != target_id)
        .groupBy(source_id.alias("source"), target_id.alias("target"))
        .agg(count("*").alias("weight"))
    )

    def sum_edge_weights(node_col: str, output_col: str) -> DataFrame:
        return handovers.groupBy(col(node_col).alias("node")).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        page_rank(physician_ids.toDF("node"), handovers, iterations, damping)
        .join(sum_edge_weights("target", "handovers_in"), "node", "left")
        .join(sum_edge_weights("source", "handovers_out"), "node", "left")
        .select(
            col("node").alias("physician_id"), "handovers_in", "handovers_out", "score"
        )
        .fillna(0)
    )


def _with_previous_course(treatment_result: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` per course, with those of the patient's previous course in ``before``."""
    dated_courses = filter_not_null(treatment_result, "patient_id", "start_date")
    courses = distinct_courses(dated_courses, "patient_id", "start_date", *columns)
    ordered = OrderedGroups.of(
        courses, ["patient_id"], ["start_date", "treatment_result_id"]
    )
    return ordered.scan(before=last_before(struct(*columns))).rows


def concurrent_pairs(treatment_result: DataFrame, clock: Clock = None) -> DataFrame:
    """Return the patient count and earliest overlap for each pair of concurrent treatments.

    Courses are first merged per patient and treatment. A period can then start within at most one
    period of each other treatment, regardless of how many courses the patient has.
    """
    group_keys = ["patient_id", "treatment_id"]
    periods = filter_not_null(treatment_result, *group_keys).withColumns(
        {"start": col("start_date"), "end": end_or_clock("end_date", clock)}
    )
    merged = merge_periods(periods.where(col("start") < col("end")), group_keys)
    exposures = materialize(merged.select(*group_keys, "start", "end"))
    id_cols = ("first.treatment_id", "second.treatment_id")
    pair_keys = least(*id_cols).alias("treatment_id"), greatest(*id_cols).alias(
        "other_treatment_id"
    )
    return (
        overlapping_pairs(exposures, "patient_id", party="treatment_id")
        .groupBy(*pair_keys)
        .agg(
            count_distinct("patient_id").alias("patients"),
            F.min("second.start").alias("first_overlap_at"),
        )
    )
