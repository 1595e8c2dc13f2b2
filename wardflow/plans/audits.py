"""Jobs that run data quality checks on a raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.time import Clock
from wardflow.integrity import audits
from wardflow.schema import RECORD_TABLES
from wardflow.sources.extract import Extract


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null primary and foreign keys in the clinical record tables.

    Such rows cannot be linked to other records and drop out of joins.
    """
    child_tables = [table for table in RECORD_TABLES if table.foreign_keys]
    return audits.find_null_keys(Extract(spark, data_dir), child_tables)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate single-column primary keys across existing and incoming rows.

    Run it before an import to see which ids would conflict.
    """
    return audits.find_duplicate_keys(Extract(spark, data_dir))


def check_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate two-column keys and report whether their rows conflict.

    Exact duplicates can be dropped safely, whereas conflicts need review.
    """
    return audits.find_duplicate_composite_keys(Extract(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows that reference a nonexistent patient, bed, physician or catalog entry.

    Reports silently drop these rows.
    """
    return audits.find_orphans(Extract(spark, data_dir))


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed their column's maximum length.

    These are usually notes typed into the wrong field, and a load would reject their rows.
    """
    return audits.find_overlong_values(Extract(spark, data_dir))


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside the allowed set in all seven categorical columns.

    Reports would count these values as unknown.
    """
    return audits.find_disallowed_values(Extract(spark, data_dir))


def check_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose sex is neither M nor F."""
    return audits.find_disallowed_values(Extract(spark, data_dir), ["sex"])


def check_exam_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test results that are neither Normal nor Abnormal."""
    return audits.find_disallowed_values(Extract(spark, data_dir), ["exam_result"])


def check_exam_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find test severities other than Mild, Moderate and Severe."""
    return audits.find_disallowed_values(Extract(spark, data_dir), ["exam_severity"])


def check_admission_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find admissions that are neither Regular nor Emergency."""
    return audits.find_disallowed_values(Extract(spark, data_dir), ["admission_type"])


def check_discharge_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find discharge types other than Recover, Dead and the string "null"."""
    return audits.find_disallowed_values(Extract(spark, data_dir), ["discharge_type"])


def check_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find medical history statuses other than Cured, Continue and the string "null"."""
    return audits.find_disallowed_values(
        Extract(spark, data_dir), ["current_condition"]
    )


def check_treatment_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find treatment course results that are neither Effective nor Ineffective."""
    return audits.find_disallowed_values(Extract(spark, data_dir), ["course_result"])


def check_age_limit(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Find patients whose birth date makes them 150 or older.

    Such a date is a data entry error or a placeholder.
    """
    return audits.find_implausible_ages(Extract(spark, data_dir).read("patient"), clock)


def check_zip_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses whose zip code is not five characters long as a string.

    These addresses cannot be geocoded.
    """
    return audits.find_invalid_zip_codes(
        Extract(spark, data_dir).read("patient_address")
    )


def check_min_admission_age(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Find admissions of patients under 12.

    The hospital is not equipped for pediatric care.
    """
    read = Extract(spark, data_dir).read
    return audits.find_underage_admissions(read("admission"), read("patient"), clock)
