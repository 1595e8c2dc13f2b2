"""Jobs that track epidemic spread across locations and households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from wardflow.functions.time import Clock
from wardflow.operators.picking import filter_not_null
from wardflow.plans.setup import open_warehouse
from wardflow.reports import anonymity, contacts, geography
from wardflow.sources.extract import Extract


def weekly_cases_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions and new patients per zip code and week.

    First admissions are counted separately so that readmissions do not look like an outbreak.
    """
    read = Extract(spark, data_dir).read
    return geography.weekly_cases_by_zip(read("admission"), read("patient_address"))


def city_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a city's weekly admissions have at least doubled.

    This is an early-warning heuristic; see ``detect_outbreak_clusters`` for a statistical test.
    """
    read = Extract(spark, data_dir).read
    return geography.city_hotspots(read("admission"), read("patient_address"))


def household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients who are connected through shared addresses.

    An infection can reach everyone in a cluster through household transmission alone.
    """
    return contacts.household_clusters(Extract(spark, data_dir).read("patient_address"))


def exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace contacts outward from current inpatients through shared addresses.

    Contacts with the fewest hops should be tested first.
    """
    read = Extract(spark, data_dir).read
    return contacts.exposure_hops(read("patient_address"), read("admission"))


def transmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each case to its likely household source, and trace the chain back to the index case.

    Long chains show where home isolation is failing.
    """
    read = Extract(spark, data_dir).read
    return contacts.transmission_chains(read("admission"), read("patient_address"))


def publish_anonymous_cases(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    clock: Clock = None,
    min_patients: int = 5,
) -> DataFrame:
    """Publish cases generalized for k-anonymity, with k set by ``min_patients``.

    Consumers can track the spread without identifying patients. Cases are written to
    ``anonymous_case``, and the released and suppressed counts to ``anonymous_case_count``.
    """
    extract = Extract(spark, data_dir)
    tables = map(extract.read, ("admission", "patient", "patient_address"))
    cases = anonymity.anonymize_cases(*tables, min_patients, clock)
    counts = count("level").alias("released"), count_if(isnull("level")).alias(
        "withheld"
    )
    with open_warehouse(extract, warehouse_dir).transaction() as tx:
        tx.replace("anonymous_case_count", cases.agg(*counts))
        # Sort so that row order does not leak the order of admission.
        return tx.replace(
            "anonymous_case", filter_not_null(cases, "level").orderBy(cases.columns)
        )
