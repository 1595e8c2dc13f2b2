"""Reports on test results, symptoms and pre-existing conditions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    avg,
    bool_or,
    col,
    count,
    count_if,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from wardflow import facts
from wardflow.functions.text import matches_word
from wardflow.functions.time import day_boundaries_crossed, week_start
from wardflow.operators.itemsets import find_frequent_itemsets
from wardflow.operators.joins import skew_join
from wardflow.operators.picking import filter_not_null
from wardflow.schema import EXAM_RESULTS, EXAM_SEVERITIES, PATIENT_SYMPTOM
from wardflow.sources.deliveries import parse_positional
from wardflow.sources.extract import catalog_entries


def serious_findings(
    patient_examination: DataFrame, care_catalog: DataFrame
) -> DataFrame:
    """Return moderate or severe abnormal results, with the test name where available."""
    is_serious = facts.is_abnormal() & matches_word(
        "exam_severity", "Moderate", "Severe"
    )
    findings = patient_examination.where(is_serious).distinct()
    exams = catalog_entries(care_catalog, "examination", "examination_id")
    return skew_join(findings, exams, "examination_id", "left").select(
        *findings.columns, col("entry_name").alias("exam_name")
    )


def weekly_abnormal_rate(
    patient_examination: DataFrame, care_catalog: DataFrame
) -> DataFrame:
    """Compute the abnormal result rate and severity counts per test type and week."""
    dated_results = filter_not_null(patient_examination, "exam_date")
    results = dated_results.where(
        matches_word("exam_result", *EXAM_RESULTS.words)
    ).distinct()
    exams = filter_not_null(
        catalog_entries(care_catalog, "examination", "examination_id"), "entry_type"
    )
    is_abnormal = facts.is_abnormal()
    grade_counts = [
        count_if(is_abnormal & matches_word("exam_severity", grade)).alias(
            grade.lower()
        )
        for grade in EXAM_SEVERITIES.words
    ]
    week = week_start("exam_date").alias("week_start")
    return (
        skew_join(results, exams, "examination_id")
        .groupBy(col("entry_type").alias("exam_type"), week)
        .agg(
            count("*").alias("tests"),
            count_if(is_abnormal).alias("abnormal"),
            *grade_counts,
        )
        .withColumn("abnormal_rate", col("abnormal") / col("tests"))
    )


def symptom_durations(lines: DataFrame, care_catalog: DataFrame) -> DataFrame:
    """Compute symptom frequency and mean duration from the first line per patient and symptom."""
    parsed = parse_positional(lines, PATIENT_SYMPTOM).where(~col("malformed"))
    days = day_boundaries_crossed("start_date", "end_date")
    episodes = (
        filter_not_null(parsed, *PATIENT_SYMPTOM.key)
        .groupBy(*PATIENT_SYMPTOM.key)
        .agg(
            min_by(col("end_date").isNull(), "line_id").alias("ongoing"),
            min_by(when(days >= 0, days), "line_id").alias("days"),
        )
    )
    totals = episodes.groupBy("symptom_id").agg(
        count("*").alias("patients"),
        count_if("ongoing").alias("ongoing"),
        avg("days").alias("mean_days"),
    )
    symptoms = catalog_entries(care_catalog, "symptom", "symptom_id").select(
        "symptom_id", col("entry_name").alias("symptom_name")
    )
    return symptoms.join(totals, "symptom_id", "left").fillna(
        0, ["patients", "ongoing"]
    )


def mortality_by_condition(
    admission: DataFrame, medical_history: DataFrame, care_catalog: DataFrame
) -> DataFrame:
    """Compute each condition's mortality rate and relative risk versus patients without it."""
    cohort = (
        filter_not_null(admission, "patient_id")
        .where(facts.has_outcome())
        .groupBy("patient_id")
        .agg(bool_or(facts.is_death()).alias("died"))
    )
    agg_exprs = [count("*").alias("patients"), count_if("died").alias("deaths")]
    per_condition = (
        skew_join(facts.patient_conditions(medical_history), cohort, "patient_id")
        .groupBy("medical_condition_id")
        .agg(*agg_exprs)
        .withColumn("cohort", cohort.agg(struct(*agg_exprs)).scalar())
    )
    death_rate = col("deaths") / col("patients")
    baseline_rate = try_divide(
        col("cohort.deaths") - col("deaths"), col("cohort.patients") - col("patients")
    )
    conditions = catalog_entries(care_catalog, "condition", "medical_condition_id")
    return per_condition.join(conditions, "medical_condition_id").select(
        "medical_condition_id",
        col("entry_name").alias("description"),
        "patients",
        "deaths",
        death_rate.alias("death_rate"),
        try_divide(death_rate, baseline_rate).alias("relative_risk"),
    )


def condition_combinations(
    medical_history: DataFrame,
    admission: DataFrame,
    min_patients: int = 3,
    support_divisor: int = 500,
) -> DataFrame:
    """Find frequent itemsets of conditions, with their death counts.

    An itemset needs at least ``min_patients`` patients and support of ``1 / support_divisor``.
    """
    patient_items = facts.patient_conditions(medical_history).toDF("holder", "item")
    population = patient_items.select("holder").distinct().count()
    deceased = (
        admission.where(facts.is_death())
        .select(col("patient_id").alias("holder"))
        .distinct()
    )
    itemsets = find_frequent_itemsets(
        patient_items,
        deceased,
        max(min_patients, math.ceil(population / support_divisor)),
    )
    return itemsets.select(
        array_join(col("items").cast("array<string>"), ",").alias("condition_ids"),
        size("items").alias("set_size"),
        col("holders").alias("patients"),
        (col("holders") / population).alias("support"),
        col("flagged").alias("deaths"),
    )
