"""Model features built from the patient data available at the start of a stay or course.

Each row gets an array of numeric features, ``numbers``, and one of categorical features, ``codes``.
Missing and invalid values get a neutral number or no code, and never cause a row to be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    log2,
    when,
    zeroifnull,
)

from wardflow import facts
from wardflow.functions.text import matches_word
from wardflow.functions.time import HOURS_PER_YEAR, day_boundaries_crossed
from wardflow.operators.joins import skew_join
from wardflow.schema import AGE_LIMIT
from wardflow.sources.extract import TableSource, catalog_entries

_TYPICAL_AGE = 55


def build_stay_features(stays: DataFrame, source: TableSource) -> DataFrame:
    """Build features for the admissions of patients registered in ``source``."""
    emergency = _encode_signed(
        facts.is_emergency(), matches_word("admission_type", "Regular")
    )
    visit_count = col("frequency_record")
    log_visits = when(visit_count >= 0, log2(visit_count + 1.0))
    return _with_features(
        _with_patient_features(stays, source, "admission_date"),
        numbers=[emergency, emergency * col("_decades"), zeroifnull(log_visits)],
        codes=[encode_category("visits", ceil(log_visits))],
    )


def course_features(courses: DataFrame, source: TableSource) -> DataFrame:
    """Build features for the courses of registered patients, with the physician as ``group``."""
    encoded = _with_catalog_category(courses, source, "treatment", "treatment_id")
    features = _with_features(
        _with_patient_features(encoded, source, "start_date"), [], [col("_code")]
    )
    return features.withColumn("group", col("physician_id")).drop("_code")


def encode_category(name: str, value: Column) -> Column:
    """Encode a category as ``name=value``. Null is treated as a separate category."""
    return concat_ws("=", lit(name), value)


def _with_catalog_category(
    df: DataFrame, source: TableSource, kind: str, key: str
) -> DataFrame:
    """Add ``_code``, with one category per catalog entry and a shared one for unknown ids."""
    entries = catalog_entries(source.read("care_catalog"), kind, key)
    joined = skew_join(df, entries.select(key, col(key).alias("_code")), key, "left")
    return joined.withColumn("_code", encode_category(kind, col("_code")))


def _with_patient_features(
    df: DataFrame, source: TableSource, start_col: str
) -> DataFrame:
    conditions = facts.patient_conditions(source.read("medical_history"))
    histories = (
        _with_catalog_category(conditions, source, "condition", "medical_condition_id")
        .groupBy("patient_id")
        .agg(
            collect_set("_code").alias("_conditions"),
            count("*").alias("_condition_count"),
        )
    )
    patients = source.read("patient").select("patient_id", "birth_date", "sex")
    age_years = day_boundaries_crossed("birth_date", start_col) / (HOURS_PER_YEAR / 24)
    scaled_age = when(age_years.between(0, AGE_LIMIT), (age_years - _TYPICAL_AGE) / 10)
    enriched = skew_join(
        df, patients.join(histories, "patient_id", "left"), "patient_id"
    )
    return enriched.withColumn("_decades", zeroifnull(scaled_age))


def _with_features(
    df: DataFrame, numbers: list[Column], codes: list[Column]
) -> DataFrame:
    patient_features = [
        col("_decades"),
        _encode_signed(matches_word("sex", "M"), matches_word("sex", "F")),
        log2(zeroifnull("_condition_count") + 1),
    ]
    features = {
        "numbers": array(*patient_features, *numbers).cast("array<double>"),
        "codes": concat(coalesce("_conditions", array()), array(*codes)),
    }
    input_cols = "_decades", "_conditions", "_condition_count", "birth_date", "sex"
    return df.withColumns(features).drop(*input_cols)


def _encode_signed(positive: Column, negative: Column) -> Column:
    """Encode a binary feature as 1 or -1, or as 0 if its value is unknown."""
    return positive.cast("int") - negative.cast("int")
