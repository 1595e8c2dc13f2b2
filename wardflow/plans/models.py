"""ML and statistical jobs. Trained models are saved to ``model_dir``, a new directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.time import Clock, resolve_clock
from wardflow.models import benefit, exposure, forecast, outbreaks, outcomes, segments
from wardflow.plans.setup import open_warehouse
from wardflow.sources.extract import Extract
from wardflow.sources.scratch import scratch_path


def predict_mortality(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train an in-hospital mortality model and score the held-out stays.

    Only features available at admission are used, so the risk score can guide triage.
    """
    extract = Extract(spark, data_dir)
    model_dir = model_dir or scratch_path(spark, "model")
    return outcomes.predict_mortality(extract.read("admission"), extract, model_dir)


def predict_stay_length(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a length-of-stay model and score the held-out stays.

    Only features available at admission are used, so beds can be planned from the first day.
    """
    extract = Extract(spark, data_dir)
    model_dir = model_dir or scratch_path(spark, "model")
    return outcomes.predict_stay_length(extract.read("admission"), extract, model_dir)


def predict_treatment_effect(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a model of the probability that a course is effective, and score the held-out courses.

    Only features available at course start are used, so treatments can be compared in advance.
    """
    extract = Extract(spark, data_dir)
    model_dir = model_dir or scratch_path(spark, "model")
    return outcomes.predict_treatment_effect(
        extract.read("treatment_result"), extract, model_dir
    )


def forecast_admissions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    clock: Clock = None,
    weeks: int = 8,
) -> DataFrame:
    """Forecast next-day admissions per state, backtesting on the weeks before the as-of date.

    A one-day horizon gives enough lead time to call in staff.
    """
    read = Extract(spark, data_dir).read
    as_of_date = resolve_clock(spark, clock).date()
    return forecast.forecast_admissions(
        read("admission"),
        read("patient_address"),
        first_day=as_of_date - timedelta(weeks=weeks),
        last_day=as_of_date - timedelta(days=1),
        model_path=model_dir or scratch_path(spark, "model"),
    )


def patient_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster patients into six segments by pre-existing conditions.

    Each segment can then be given its own care plan.
    """
    extract = Extract(spark, data_dir)
    tables = extract.read("medical_history"), extract.read("care_catalog")
    return segments.segment_patients(open_warehouse(extract, warehouse_dir), *tables)


def adjusted_treatment_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each treatment's effect on survival, adjusted for risk and elapsed length of stay.

    Crude mortality makes treatment look harmful because the sickest patients get the most
    (confounding by indication). Late treatments look beneficial because of immortal time bias.
    """
    return benefit.estimate_adjusted_benefit(Extract(spark, data_dir))


def study_drug_benefit(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Estimate each study drug's effect on the daily mortality rate among comparable patients.

    Days before the drug is started count as unexposed, to avoid immortal time bias.
    """
    table_names = (
        "study_course",
        "admission",
        "patient",
        "medical_history",
        "patient_examination",
    )
    return exposure.drug_rate_ratios(
        *map(Extract(spark, data_dir).read, table_names), clock
    )


def detect_outbreak_clusters(
    spark: SparkSession,
    data_dir: str,
    max_weeks: int = 4,
    max_p: float = 0.001,
    largest_noise: float = 9.0,
) -> DataFrame:
    """Find cities and weeks with excess admissions over the seasonal and regional baseline.

    A fixed threshold would flag every city during a widespread wave. Windows of up to ``max_weeks``
    are scanned, and a cluster that may have lasted longer is flagged ``at_length_limit``.
    """
    read = Extract(spark, data_dir).read
    tables = read("admission"), read("patient_address")
    return outbreaks.outbreak_clusters(*tables, max_weeks, max_p, largest_noise)
