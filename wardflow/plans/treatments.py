"""Jobs that report on treatments and physicians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.time import Clock
from wardflow.plans.setup import open_warehouse
from wardflow.reports import estimates, treatments
from wardflow.sources.extract import Extract


def treatment_hours(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Sum the hours spent on each treatment.

    Hours measure the demand on staff and equipment better than course counts do.
    """
    return treatments.hours_per_treatment(
        Extract(spark, data_dir).read("treatment_result"), clock
    )


def physician_worklist(
    spark: SparkSession, data_dir: str, physician_id: int = 1
) -> DataFrame:
    """List a physician's active treatment courses, defaulting to the shared on-call account.

    These are the courses a physician takes over at the start of a shift.
    """
    read = Extract(spark, data_dir).read
    return treatments.worklist(
        read("treatment_result"), read("patient"), read("care_catalog"), physician_id
    )


def top_treatments_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five treatments in each specialty by number of effective courses.

    These are the treatments that a department must keep in stock.
    """
    read = Extract(spark, data_dir).read
    return treatments.top_by_specialty(
        read("treatment_result"), read("physician"), read("care_catalog")
    )


def physician_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each physician's observed and expected number of effective courses.

    An unadjusted success rate would penalize physicians who give more difficult treatments.
    """
    read = Extract(spark, data_dir).read
    return treatments.physician_scorecard(read("treatment_result"), read("physician"))


def treatment_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which treatments follow an ineffective one and how often they succeed.

    This identifies effective second-line treatments.
    """
    return treatments.switches(Extract(spark, data_dir).read("treatment_result"))


def concurrent_treatments(
    spark: SparkSession, data_dir: str, clock: Clock = None
) -> DataFrame:
    """Count the patients who received each pair of treatments concurrently.

    Frequent pairs should be checked for interactions first.
    """
    return treatments.concurrent_pairs(
        Extract(spark, data_dir).read("treatment_result"), clock
    )


def physician_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank physicians by centrality in the patient handover graph.

    Care is disrupted most when a central physician is absent.
    """
    read = Extract(spark, data_dir).read
    return treatments.handover_rank(read("treatment_result"), read("physician"))


def approx_patients_treated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct patients per treatment from stored HLL sketches.

    Distinct counts are not additive, but sketches can be merged, so past months need no rescan.
    """
    extract = Extract(spark, data_dir)
    warehouse = open_warehouse(extract, warehouse_dir)
    sketches = estimates.update_patient_sketches(
        warehouse, extract.read("treatment_result")
    )
    return estimates.patients_treated(sketches)


def approx_course_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of completed course duration per treatment.

    The upper percentiles help identify active courses that are running unusually long.
    """
    return estimates.course_quantiles(Extract(spark, data_dir).read("treatment_result"))


def approx_busiest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the physician-treatment pairs that account for a significant share of all courses.

    These heavy hitters reveal shared accounts and treatments that depend on a single physician.
    """
    return estimates.busiest_pairs(Extract(spark, data_dir).read("treatment_result"))
