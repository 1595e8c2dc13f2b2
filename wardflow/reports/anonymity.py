"""A k-anonymized case list for sharing outside the hospital."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, lit, struct, upper, when

from wardflow import facts
from wardflow.functions.text import normalize_name, normalize_category
from wardflow.functions.time import Clock, age, month_start
from wardflow.operators.joins import anti_join, semi_join, skew_join, union_all
from wardflow.operators.picking import filter_not_null
from wardflow.schema import SEXES
from wardflow.sources.scratch import materialize

_QUASI_IDENTIFIERS = ("admission_month", "sex", "age_band", "state_name", "city")
# Number of leading quasi-identifiers retained at each generalization level.
_IDENTIFIERS_PER_LEVEL = (5, 4, 3, 1)
_TOP_AGE_BAND = 90


def anonymize_cases(
    admission: DataFrame,
    patient: DataFrame,
    patient_address: DataFrame,
    min_patients: int = 5,
    clock: Clock = None,
) -> DataFrame:
    """Return ``level``, quasi-identifiers and ``died`` for each dated stay of a registered patient.

    A case is released at the first generalization level where at least ``min_patients`` distinct
    patients among the unreleased cases share its quasi-identifiers. If no level qualifies, its
    level and quasi-identifiers are null.
    """
    cases = materialize(_build_cases(admission, patient, patient_address, clock))
    # A patient has only one set of quasi-identifiers per month, so these counts are additive.
    pending = cases.groupBy("traits").agg(
        count_distinct("patient_id").alias("patients")
    )
    released = []
    for level, num_retained in enumerate(_IDENTIFIERS_PER_LEVEL):
        groups = materialize(
            pending.withColumn("shown", _generalize_identifiers(num_retained))
        )
        class_sizes = groups.groupBy("shown").agg(F.sum("patients").alias("patients"))
        k_anonymous = class_sizes.where(col("patients") >= min_patients)
        released.append(
            semi_join(groups, k_anonymous, "shown").withColumn("level", lit(level))
        )
        pending = anti_join(groups, k_anonymous, "shown")
    generalized_cases = skew_join(cases, union_all(released), "traits", "left")
    return generalized_cases.select("level", "shown.*", "died")


def _build_cases(
    admission: DataFrame, patient: DataFrame, patient_address: DataFrame, clock: Clock
) -> DataFrame:
    geo_cols = _QUASI_IDENTIFIERS[-2:]
    cleaned = patient_address.select(
        "patient_id", *(normalize_name(c).alias(c) for c in geo_cols)
    )
    addresses = (
        filter_not_null(cleaned, *geo_cols)
        .groupBy("patient_id")
        .agg(F.min(struct(*geo_cols)).alias("home"))
    )
    years = age(col("birth_date"), clock)
    demographics = patient.join(addresses, "patient_id", "left").select(
        "patient_id",
        upper(normalize_category("sex", SEXES.words, None)).alias("sex"),
        when(years >= 0, least(years - years % 10, lit(_TOP_AGE_BAND))).alias(
            "age_band"
        ),
        "home.*",
    )
    stays = filter_not_null(admission, "admission_date").select(
        "patient_id",
        month_start("admission_date").alias("admission_month"),
        facts.is_death().alias("died"),
    )
    quasi_ids = struct(*_QUASI_IDENTIFIERS).alias("traits")
    return skew_join(stays, demographics, "patient_id").select(
        "patient_id", quasi_ids, "died"
    )


def _generalize_identifiers(num_retained: int) -> Column:
    masked = (
        when(lit(name in _QUASI_IDENTIFIERS[:num_retained]), col("traits")[name])
        for name in _QUASI_IDENTIFIERS
    )
    return struct(
        *(
            value.alias(name)
            for name, value in zip(_QUASI_IDENTIFIERS, masked, strict=True)
        )
    )
