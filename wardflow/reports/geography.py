"""Admission reports by location. All window functions run over daily or weekly aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date, zeroifnull

from wardflow.facts import daily_admissions
from wardflow.functions.time import week_start
from wardflow.operators.joins import skew_join
from wardflow.operators.picking import filter_not_null


def weekly_cases_by_zip(admission: DataFrame, patient_address: DataFrame) -> DataFrame:
    """Count admissions, patients, new patients and cumulative patients per zip code and week."""
    first_week = F.min("week_start").over(Window.partitionBy("patient_id"))
    patient_weeks = (
        filter_not_null(admission, "patient_id", "admission_date")
        .groupBy("patient_id", week_start("admission_date").alias("week_start"))
        .count()
        .withColumn("is_new", col("week_start") == first_week)
    )
    zip_codes = (
        filter_not_null(patient_address, "zip_code")
        .select("patient_id", "zip_code")
        .distinct()
    )
    running_window = Window.partitionBy("zip_code").orderBy("week_start")
    return (
        skew_join(patient_weeks, zip_codes, "patient_id")
        .groupBy("zip_code", "week_start")
        .agg(
            F.sum("count").alias("admissions"),
            count("*").alias("patients"),
            count_if("is_new").alias("new_patients"),
        )
        .withColumn("cumulative_patients", F.sum("new_patients").over(running_window))
    )


def city_hotspots(
    admission: DataFrame,
    patient_address: DataFrame,
    min_admissions: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Find days when a city's 7-day admissions are at least ``min_ratio`` times the prior week's."""
    geo_cols = ["state_name", "city"]
    city_window = Window.partitionBy(*geo_cols).orderBy(unix_date("day"))
    admissions = F.sum("admissions")
    rolling = daily_admissions(admission, patient_address, geo_cols).select(
        *geo_cols,
        col("day").alias("report_day"),
        admissions.over(city_window.rangeBetween(-6, 0)).alias("recent_admissions"),
        zeroifnull(admissions.over(city_window.rangeBetween(-13, -7))).alias(
            "prior_admissions"
        ),
    )
    recent = col("recent_admissions")
    return rolling.where(
        (recent >= min_admissions) & (recent >= min_ratio * col("prior_admissions"))
    )
