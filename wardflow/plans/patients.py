"""Jobs that report on patients and their health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.time import Clock
from wardflow.reports import clinical, patients
from wardflow.sources.extract import Extract


def patients_missing_from_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients excluded from the geographic report, and which records each is missing.

    That report silently drops patients who lack a registration, an address or an admission.
    """
    read = Extract(spark, data_dir).read
    return patients.missing_from_distribution(
        read("patient"), read("patient_address"), read("admission")
    )


def admission_demographics_cube(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Count admissions, patients and deaths by sex, age band and type, with all subtotals.

    Dashboards can query any slice of the cube without rescanning the source tables.
    """
    read = Extract(spark, data_dir).read
    return patients.demographics_cube(read("admission"), read("patient"), clock)


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's stays, bed transfers, tests and treatments into one numbered timeline.

    The patient ID is the tables' only shared key, so events can only be related by timestamp.
    """
    return patients.timeline(Extract(spark, data_dir))


def patient_summary(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Aggregate each patient's records into one row.

    Joining the tables directly would fan out their rows and inflate every count.
    """
    return patients.summary(Extract(spark, data_dir), clock)


def activity_after_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with care recorded after their death.

    Either the death record or the patient ID on the later records is wrong.
    """
    return patients.activity_after_death(Extract(spark, data_dir))


def serious_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abnormal test results graded moderate or severe.

    These results require follow-up.
    """
    read = Extract(spark, data_dir).read
    return clinical.serious_findings(read("patient_examination"), read("care_catalog"))


def weekly_abnormal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of abnormal results per test type and week.

    A shift can indicate sicker patients or a laboratory error.
    """
    read = Extract(spark, data_dir).read
    return clinical.weekly_abnormal_rate(
        read("patient_examination"), read("care_catalog")
    )


def symptom_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each symptom from the raw input lines.

    No import is required, so a delivery can be profiled as soon as it arrives.
    """
    extract = Extract(spark, data_dir)
    lines = extract.lines("patient_symptom")
    return clinical.symptom_durations(lines, extract.read("care_catalog"))


def mortality_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mortality rates of patients with and without each pre-existing condition.

    This shows which conditions are risk factors.
    """
    read = Extract(spark, data_dir).read
    return clinical.mortality_by_condition(
        read("admission"), read("medical_history"), read("care_catalog")
    )


def condition_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of pre-existing conditions, with their death counts.

    Some comorbidities are far more dangerous together than alone.
    """
    read = Extract(spark, data_dir).read
    return clinical.condition_combinations(read("medical_history"), read("admission"))
