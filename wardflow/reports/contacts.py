"""Contact tracing through shared addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, zeroifnull

from wardflow.facts import open_stays
from wardflow.functions.time import hours
from wardflow.operators.graph import find_roots, cluster_members, nearest_sources
from wardflow.operators.joins import skew_join
from wardflow.operators.periods import as_of_join
from wardflow.operators.picking import filter_not_null
from wardflow.sources.scratch import materialize


def household_clusters(patient_address: DataFrame) -> DataFrame:
    """Cluster patients into connected components of the shared-address graph."""
    clusters = cluster_members(
        materialize(_distinct_residences(patient_address).toDF("member", "group"))
    )
    return clusters.toDF(
        "patient_id", "cluster_id", "cluster_patients", "cluster_addresses"
    )


def exposure_hops(patient_address: DataFrame, admission: DataFrame) -> DataFrame:
    """Find patients linked to a current inpatient by shared addresses, with minimum hop counts."""
    inpatients = (
        filter_not_null(open_stays(admission), "patient_id")
        .select("patient_id")
        .distinct()
    )
    residences = materialize(
        _distinct_residences(patient_address).toDF("member", "group")
    )
    reachable = nearest_sources(residences, inpatients.toDF("member"))
    return reachable.toDF("patient_id", "hops", "source_patient_id")


def transmission_chains(
    admission: DataFrame, patient_address: DataFrame, infectious_hours: int = 14 * 24
) -> DataFrame:
    """Return each case with its likely source, the index case of its chain, and its generation.

    A case's onset is its first admission. Its source is the household member with the most recent
    prior onset, provided that onset falls within the infectious period.
    """
    cases = (
        filter_not_null(admission, "patient_id", "admission_date")
        .groupBy("patient_id")
        .agg(F.min("admission_date").alias("onset"))
    )
    residents = materialize(
        skew_join(_distinct_residences(patient_address), cases, "patient_id")
    )
    onsets = residents.groupBy("address_id", "onset").agg(
        F.min("patient_id").alias("source")
    )
    candidates = as_of_join(
        residents,
        onsets,
        "address_id",
        "onset",
        "onset",
        left_id="patient_id",
        strict=True,
    )
    serial_interval = col("onset") - col("match.onset")
    nearest_match = F.min(struct(serial_interval, col("match.source").alias("source")))
    sources = materialize(
        candidates.where(serial_interval <= hours(infectious_hours))
        .groupBy("patient_id")
        .agg(nearest_match["source"].alias("source_patient_id"))
    )
    chains = find_roots(sources.toDF("node", "parent")).withColumnRenamed(
        "node", "patient_id"
    )
    return cases.join(sources.join(chains, "patient_id"), "patient_id", "left").select(
        "patient_id",
        "onset",
        "source_patient_id",
        coalesce("root", "patient_id").alias("root_patient_id"),
        zeroifnull("depth").alias("generation"),
    )


def _distinct_residences(patient_address: DataFrame) -> DataFrame:
    key_cols = ["patient_id", "address_id"]
    return filter_not_null(patient_address, *key_cols).select(key_cols).distinct()
