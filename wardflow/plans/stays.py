"""Jobs that report on hospital stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.time import Clock
from wardflow.reports import stays
from wardflow.sources.extract import Extract


def daily_census(spark: SparkSession, data_dir: str, clock: Clock = None) -> DataFrame:
    """Count admissions, discharges, deaths and inpatients per day.

    The inpatient count determines staffing levels.
    """
    return stays.daily_census(Extract(spark, data_dir).read("admission"), clock)


def stay_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile length of completed stays per month and type.

    The mean alone hides the few long stays that account for much of the bed usage.
    """
    return stays.length_percentiles(Extract(spark, data_dir).read("admission"))


def survival_curve(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Estimate survival by day of stay for regular and emergency admissions.

    Unlike a crude mortality rate, this treats open stays as right-censored.
    """
    return stays.survival_curve(Extract(spark, data_dir).read("admission"), clock)


def care_episodes(spark: SparkSession, data_dir: str, clock: Clock = None) -> DataFrame:
    """Merge each patient's overlapping and adjacent stays into episodes.

    A transfer is recorded as a new admission even though it is for the same illness.
    """
    return stays.care_episodes(Extract(spark, data_dir).read("admission"), clock)


def readmissions_30_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag recoveries followed by a readmission within 30 days.

    An early readmission suggests a premature discharge.
    """
    return stays.readmissions(
        Extract(spark, data_dir).read("admission"), within_days=30
    )


def last_exam_before_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each admission to the patient's latest test result as of the admission time.

    This shows what information was available to the admitting physician.
    """
    read = Extract(spark, data_dir).read
    return stays.last_exam_before_admission(
        read("admission"), read("patient_examination")
    )


def courses_per_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the treatment courses that started during each stay.

    No foreign key links a course to a stay, so they are matched by time range.
    """
    read = Extract(spark, data_dir).read
    return stays.courses_per_stay(read("admission"), read("treatment_result"))


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample of stays for chart review, stratified by month and outcome.

    Stratifying by outcome ensures that rare outcomes are represented.
    """
    return stays.audit_sample(Extract(spark, data_dir).read("admission"), seed)
