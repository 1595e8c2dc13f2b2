"""Jobs for the standard reports and derived columns. Each report is also registered as a view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.facts import distinct_courses
from wardflow.functions.crypto import Cipher
from wardflow.functions.time import Clock
from wardflow.loading.history import encrypt_history, overwrite_history
from wardflow.plans.setup import open_cipher, open_warehouse
from wardflow.reports import sql, views
from wardflow.sources.extract import Extract


def patient_distribution(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Report where admitted patients live, with their sex and age.

    Used to track the epidemic's geographic spread.
    """
    read = Extract(spark, data_dir).read
    tables = read("patient"), read("patient_address"), read("admission")
    return views.as_view(
        views.patient_distribution(*tables, clock), "patient_distribution"
    )


def unoccupied_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unoccupied beds with their care level.

    The admission desk assigns beds from this list.
    """
    read = Extract(spark, data_dir).read
    return views.as_view(
        views.unoccupied_beds(read("bed"), read("patient_bed")), "unoccupied_beds"
    )


def conditions_and_prognosis(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    key: bytes | None = None,
) -> DataFrame:
    """Report pre-existing conditions from the encrypted medical history with each stay's outcome.

    Used to analyze how prior illness affects recovery. History already stored in the warehouse
    can be read without a key, in which case it remains encrypted.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    if warehouse.snapshot().has("medical_history"):
        cipher = None if key is None else Cipher(spark, key)
    else:
        cipher = open_cipher(spark, key, warehouse_dir)
        overwrite_history(warehouse, extract.read("medical_history"), cipher)
    read = warehouse.snapshot().or_else(extract).read
    report = views.conditions_and_prognosis(
        read("patient"),
        read("medical_history"),
        read("care_catalog"),
        read("admission"),
        cipher,
    )
    return views.as_view(report, "conditions_and_prognosis")


def physician_treatment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each course of treatment with its physician, name and result.

    Used to analyze treatment effectiveness by physician.
    """
    read = Extract(spark, data_dir).read
    tables = read("treatment_result"), read("physician"), read("care_catalog")
    return views.as_view(
        views.physician_treatment_effect(*tables), "physician_treatment_effect"
    )


def sql_over_views(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Register the views and SQL functions, with statuses encrypted, and count each view's rows.

    Analysts can then work in SQL alone, with the same definitions as the Python jobs.
    """
    extract = Extract(spark, data_dir)
    cipher = open_cipher(spark, key=None, warehouse_dir=None)
    encrypted_history = encrypt_history(extract.read("medical_history"), cipher)
    sql.register_views(spark, extract, encrypted_history, clock)
    return sql.view_sizes(spark)


def length_of_stay(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """List admissions with their length of stay, measuring open stays as of ``clock``.

    The length of an open stay increases daily, so it is computed at read time.
    """
    stays = views.with_length_of_stay(Extract(spark, data_dir).read("admission"), clock)
    still_open = col("discharge_date").isNull().alias("still_open")
    return stays.select("admission_id", "patient_id", still_open, "length_of_stay")


def patient_age(spark: SparkSession, data_dir: str, clock: Clock = None) -> DataFrame:
    """List patients with their age as of ``clock``.

    A stored age would go stale, so it is computed at read time.
    """
    patients = views.with_age(Extract(spark, data_dir).read("patient"), clock)
    return patients.select("patient_id", "birth_date", "age")


def age_lookup(spark: SparkSession, data_dir: str, clock: Clock = None) -> DataFrame:
    """Look up the patient's age for every course of treatment.

    Dosing depends on age, which the course record does not include.
    """
    read = Extract(spark, data_dir).read
    courses = distinct_courses(read("treatment_result"), "patient_id")
    return views.with_patient_age(courses, read("patient"), clock)
