"""Outcome prediction for stays and treatment courses, using data available at their start.

Each job trains on most patients, saves the model, and scores the held-out patients with the
reloaded model. The split is by patient, so a test patient's records cannot leak into training.
``source`` supplies the patients, their history and the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardflow import facts
from wardflow.functions.time import day_boundaries_crossed
from wardflow.models import training
from wardflow.models.features import course_features, build_stay_features
from wardflow.sources.extract import TableSource
from wardflow.sources.scratch import materialize

# Patients whose id is divisible by this are held out.
HOLDOUT_MODULUS = 5


def predict_mortality(
    admission: DataFrame, source: TableSource, model_path: str
) -> DataFrame:
    """Return the in-hospital mortality ``risk`` and actual outcome for each held-out stay."""
    stays = admission.where(facts.has_outcome()).withColumn("label", facts.is_death())
    train_df, test_df = _train_test_split(
        build_stay_features(stays, source), "admission_id"
    )
    fitted = training.fit(train_df, "binomial")
    model = training.save_and_reload(train_df.sparkSession, fitted, model_path)
    scored = training.predict(test_df, model, "risk")
    return scored.select("admission_id", col("label").alias("died"), "risk")


def predict_stay_length(
    admission: DataFrame, source: TableSource, model_path: str
) -> DataFrame:
    """Return the predicted and actual length in days of each held-out finished stay."""
    length_of_stay = day_boundaries_crossed("admission_date", "discharge_date")
    stays = facts.finished_stays(admission).withColumn("label", length_of_stay)
    train_df, test_df = _train_test_split(
        build_stay_features(stays, source), "admission_id"
    )
    fitted = training.fit(train_df, "poisson")
    model = training.save_and_reload(train_df.sparkSession, fitted, model_path)
    scored = training.predict(test_df, model, "predicted_days")
    return scored.select(
        "admission_id", col("label").alias("actual_days"), "predicted_days"
    )


def predict_treatment_effect(
    treatment_result: DataFrame, source: TableSource, model_path: str
) -> DataFrame:
    """Return each held-out course's ``probability`` of being effective and its actual result."""
    courses = facts.distinct_courses(
        treatment_result.where(facts.is_rated()),
        "patient_id",
        "physician_id",
        "treatment_id",
        "start_date",
        facts.is_effective().alias("label"),
    )
    features_df = course_features(courses, source)
    train_df, test_df = _train_test_split(features_df, "treatment_result_id")
    fitted = training.fit(train_df, "binomial", prior_rows=25)
    model = training.save_and_reload(train_df.sparkSession, fitted, model_path)
    scored = training.predict(test_df, model, "probability")
    return scored.select(
        "treatment_result_id", col("label").alias("effective"), "probability"
    )


def _train_test_split(df: DataFrame, id_col: str) -> tuple[DataFrame, DataFrame]:
    is_held_out = (col("patient_id") % HOLDOUT_MODULUS == 0).alias("held_out")
    input_cols = [
        name for name in ("numbers", "codes", "group", "label") if name in df.columns
    ]
    examples = materialize(df.select(id_col, *input_cols, is_held_out))
    return examples.where(~col("held_out")), examples.where("held_out")
