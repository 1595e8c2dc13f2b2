"""The four standard reports and the two derived columns.

Each report is defined once, as a SQL template over named relations. The functions here run the
templates against DataFrames, and ``wardflow.reports.sql`` registers them as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.functions.crypto import Cipher, decrypt_columns
from wardflow.functions.time import Clock, age, length_of_stay
from wardflow.operators.joins import skew_join_condition, skew_join
from wardflow.operators.tiling import tile_grids_sql, tiled_join_sql
from wardflow.schema import MEDICAL_HISTORY, PATIENT_ADDRESS
from wardflow.session import configure_planner


def _patient_distribution_sql(spark: SparkSession) -> str:
    stay_cols = ["admission_id"]
    address_cols = ["address_id", *PATIENT_ADDRESS.value_columns]
    grid_inputs = ("{admission}", stay_cols), ("{patient_home}", ["address_id"])
    return f"""
        WITH stays AS (
            SELECT stay.patient_id, admission_id, admission_date, sex, age
            FROM {{admission}} stay
            JOIN {{patient}} person ON {skew_join_condition("stay", "person", "patient_id")}
        ), homes AS (
            SELECT DISTINCT * FROM {{patient_home}}
        ), grids AS (
            {tile_grids_sql(spark, "patient_id", *grid_inputs)}
        )
        SELECT patient_id, sex, age, city, state_name, zip_code, admission_date
        FROM ({tiled_join_sql(spark, "patient_id", ("stays", stay_cols), ("homes", address_cols), "grids")})"""


def _unoccupied_beds_sql(spark: SparkSession) -> str:
    return f"""
        WITH taken AS (SELECT DISTINCT bed_id FROM {{patient_bed}} WHERE end_date IS NULL)
        SELECT * FROM {{bed}} bed ANTI JOIN taken ON {skew_join_condition("bed", "taken", "bed_id")}"""


def _conditions_and_prognosis_sql(spark: SparkSession) -> str:
    stays_input = "{admission}", ["admission_id"]
    history_cols = ["medical_condition_id", "start_date", "end_date"]
    return f"""
        WITH entries AS (
            SELECT history.*, first_name, last_name, entry_name
            FROM {{history_entry}} history
            JOIN {{care_catalog}} ON medical_condition_id = entry_id AND entry_kind = 'condition'
            JOIN {{patient}} person ON {skew_join_condition("history", "person", "patient_id")}
        ), grids AS (
            {tile_grids_sql(spark, "patient_id", stays_input, ("{medical_history}", history_cols))}
        )
        SELECT first_name, last_name, current_condition, entry_name AS description, discharge_type
        FROM ({tiled_join_sql(spark, "patient_id", stays_input, ("entries", history_cols), "grids")})"""


def _physician_treatment_effect_sql(spark: SparkSession) -> str:
    return """
        WITH courses AS (
            SELECT DISTINCT treatment_result_id, physician_id, treatment_id, course_result
            FROM {treatment_result}
        )
        SELECT first_name, last_name, specialty, entry_name AS treatment_name, course_result
        FROM courses
        JOIN {physician} USING (physician_id)
        JOIN {care_catalog} ON treatment_id = entry_id AND entry_kind = 'treatment'"""


# SQL template builders for the standard reports, with input placeholders in braces. Inputs are
# the tables, plus ``patient_home`` (denormalized patient addresses) and ``history_entry``
# (deduplicated medical history). ``patient`` includes the ``age`` column.
REPORT_VIEWS = {
    "patient_distribution": _patient_distribution_sql,
    "unoccupied_beds": _unoccupied_beds_sql,
    "conditions_and_prognosis": _conditions_and_prognosis_sql,
    "physician_treatment_effect": _physician_treatment_effect_sql,
}


def with_age(patient: DataFrame, clock: Clock = None) -> DataFrame:
    """Add ``age``. It depends on ``clock``, so it is computed on read and never stored."""
    return patient.withColumn("age", age(col("birth_date"), clock))


def with_length_of_stay(admission: DataFrame, clock: Clock = None) -> DataFrame:
    """Add ``length_of_stay``, measured up to ``clock`` for open stays."""
    return admission.withColumn("length_of_stay", length_of_stay(clock))


def with_patient_age(
    records: DataFrame, patient: DataFrame, clock: Clock = None
) -> DataFrame:
    """Add the ``age`` of each record's patient; null if the patient or birth date is unknown."""
    ages = with_age(patient, clock).select("patient_id", col("age").cast("smallint"))
    return skew_join(records, ages, "patient_id", "left").select(
        *records.columns, "age"
    )


def patient_distribution(
    patient: DataFrame,
    patient_address: DataFrame,
    admission: DataFrame,
    clock: Clock = None,
) -> DataFrame:
    """Return admitted patients' home locations, with one row per patient, address and admission."""
    return _run_report(
        "patient_distribution",
        patient=with_age(patient, clock),
        patient_home=patient_address,
        admission=admission,
    )


def unoccupied_beds(bed: DataFrame, patient_bed: DataFrame) -> DataFrame:
    """Return beds with no open assignment, including those that were never assigned."""
    return _run_report("unoccupied_beds", bed=bed, patient_bed=patient_bed)


def conditions_and_prognosis(
    patient: DataFrame,
    encrypted_history: DataFrame,
    care_catalog: DataFrame,
    admission: DataFrame,
    cipher: Cipher | None = None,
) -> DataFrame:
    """Join each distinct medical history entry to the outcome of each of the patient's stays.

    The condition status remains encrypted in the report unless ``cipher`` is provided.
    """
    return _run_report(
        "conditions_and_prognosis",
        patient=patient,
        medical_history=encrypted_history,
        history_entry=decrypt_columns(
            encrypted_history.distinct(), MEDICAL_HISTORY, cipher
        ),
        care_catalog=care_catalog,
        admission=admission,
    )


def physician_treatment_effect(
    treatment_result: DataFrame, physician: DataFrame, care_catalog: DataFrame
) -> DataFrame:
    """Return each treatment course with its physician, treatment name and result."""
    return _run_report(
        "physician_treatment_effect",
        treatment_result=treatment_result,
        physician=physician,
        care_catalog=care_catalog,
    )


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _run_report(report_name: str, **relations: DataFrame) -> DataFrame:
    spark = next(iter(relations.values())).sparkSession
    configure_planner(spark)
    return spark.sql(REPORT_VIEWS[report_name](spark), **relations)
