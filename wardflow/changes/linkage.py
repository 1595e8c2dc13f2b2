"""Link front desk registrations to existing patient records.

The first name must match within one edit, since it is the only field that distinguishes twins. Two
of last name, birth date and address must also match: name changes, moves and typos are common but
rarely coincide. Relatives with the same name and address are distinguished by a substantially
different birth date.

To avoid pairwise comparison, entered names are first fuzzy-matched to the distinct stored
spellings. Each match rule then becomes an exact join key on which patients are pre-aggregated.
Cost therefore stays linear for skewed values such as a care home address, a placeholder name or a
default birth date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_format,
    forall,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    year,
)

from wardflow.functions.text import normalize_name, normalize_category
from wardflow.operators.joins import semi_join, skew_join, union_all
from wardflow.operators.picking import filter_not_null, max_row_per_key
from wardflow.operators.spelling import fuzzy_match_words
from wardflow.schema import SEXES
from wardflow.sources.scratch import materialize

_NO_BIRTH_DATE = "birth date missing"
# Evidence label -> (base score, columns that must match in addition to the first name).
_MATCH_RULES = {
    "all agree": (1.0, ("last_name", "birth_date", "address_id")),
    "new last name": (0.95, ("birth_date", "address_id")),
    "day or month mistyped": (0.9, ("last_name", "birth_year", "address_id")),
    "year mistyped": (0.9, ("last_name", "birthday", "address_id")),
    "new home": (0.85, ("last_name", "birth_date")),
    _NO_BIRTH_DATE: (0.75, ("last_name", "address_id")),
}
# Penalty multipliers applied to the base score.
_FIRST_NAME_TYPO_WEIGHT = 0.9
_LAST_NAME_TYPO_WEIGHT = 0.97
_SWAPPED_NAMES_WEIGHT = 0.6
_SEX_MISMATCH_WEIGHT = 0.5


def link_registrations(
    desk_registration: DataFrame, patient: DataFrame, patient_address: DataFrame
) -> DataFrame:
    """Return each ``desk_patient_id`` with its best matching ``patient_id``, if any.

    Each match has an ``evidence`` label and a ``match_score`` in (0, 1]. Ties resolve to the lowest
    patient id, and the score is divided by the number of tied patients. Matching ignores case and
    leading or trailing spaces. Null and empty values never match.
    """
    registrations = _normalize_registrations(desk_registration).withColumnRenamed(
        "patient_id", "desk_patient_id"
    )
    stored_patients = _normalize_registrations(patient)
    variants = materialize(_expand_name_variants(registrations, stored_patients))

    addresses = patient_address.select("patient_id", "address_id")
    patient_ids = patient.select("patient_id")
    candidates = semi_join(stored_patients, variants, "first_name")
    with_address = skew_join(
        union_all([addresses, patient_ids]).distinct(), candidates, "patient_id"
    )
    is_dob_missing = col("birth_date").isNull()
    patient_keys = _explode_match_keys(
        with_address, "patient_id", "sex", is_dob_missing.alias("undated")
    ).distinct()
    patients_by_key = patient_keys.groupBy("evidence", "key", "sex", "undated").agg(
        F.min("patient_id").alias("patient_id"), count("*").alias("bearers")
    )

    desk_fields = struct(
        "sex", is_dob_missing.alias("undated"), "trust", "last_name_trust"
    ).alias("typed")
    matches = skew_join(
        _explode_match_keys(variants, "desk_patient_id", desk_fields),
        patients_by_key,
        ["evidence", "key"],
    )
    is_eligible = (
        (col("evidence") != _NO_BIRTH_DATE) | col("undated") | col("typed.undated")
    )
    scored = matches.where(is_eligible).select(
        "desk_patient_id",
        "patient_id",
        _match_score().alias("score"),
        "bearers",
        "evidence",
    )
    return registrations.select("desk_patient_id").join(
        _best(scored), "desk_patient_id", "left"
    )


def _normalize_registrations(registrations: DataFrame) -> DataFrame:
    names = {name: normalize_name(name) for name in ("first_name", "last_name")}
    return registrations.withColumns(
        names | {"sex": normalize_category("sex", SEXES.words, None)}
    )


def _expand_name_variants(registrations: DataFrame, patients: DataFrame) -> DataFrame:
    """Expand each registration to all fuzzy-matching stored spellings, including swapped names."""
    swapped_names = {"first_name": col("last_name"), "last_name": col("first_name")}
    variants = registrations.withColumn("trust", lit(1.0)).union(
        registrations.withColumns(swapped_names | {"trust": lit(_SWAPPED_NAMES_WEIGHT)})
    )
    entered_names = variants.select(col("first_name").alias("word"))
    for name, typo_weight in (
        ("first_name", _FIRST_NAME_TYPO_WEIGHT),
        ("last_name", _LAST_NAME_TYPO_WEIGHT),
    ):
        spellings = fuzzy_match_words(
            entered_names, patients.select(col(name).alias("word"))
        ).toDF(name, "stored")
        weight = when(col(name) == col("stored"), 1.0).otherwise(typo_weight)
        variant_exprs = {name: col("stored"), f"{name}_trust": weight}
        matched = skew_join(variants, spellings, name, "left")
        variants = matched.withColumns(variant_exprs).drop("stored")
    weighted = variants.withColumn("trust", col("trust") * col("first_name_trust"))
    return filter_not_null(weighted, "first_name")


def _explode_match_keys(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode rows into one ``evidence`` and ``key`` per rule, dropping keys with a null part."""
    date_parts = {
        "birth_year": year("birth_date"),
        "birthday": date_format("birth_date", "MM-dd"),
    }

    def build_key(match_cols: tuple[str, ...]) -> Column:
        return array(
            [col(name).cast("string") for name in ("first_name", *match_cols)]
        ).alias("key")

    keys = [
        struct(lit(label).alias("evidence"), build_key(cols))
        for label, (_, cols) in _MATCH_RULES.items()
    ]
    exploded = df.withColumns(date_parts).select(*passthrough_cols, inline(array(keys)))
    return exploded.where(forall("key", isnotnull))


def _match_score() -> Column:
    def score_rule(base_score: float, match_cols: tuple[str, ...]) -> Column:
        return base_score * (
            col("typed.last_name_trust") if "last_name" in match_cols else lit(1.0)
        )

    rule_scores = [
        when(col("evidence") == label, score_rule(*rule))
        for label, rule in _MATCH_RULES.items()
    ]
    sex_weight = when(col("sex") != col("typed.sex"), _SEX_MISMATCH_WEIGHT).otherwise(
        1.0
    )
    return coalesce(*rule_scores) * col("typed.trust") * sex_weight


def _best(scored: DataFrame) -> DataFrame:
    candidates = max_row_per_key(
        scored, ["desk_patient_id", "patient_id"], by=["score"]
    )
    ties = candidates.groupBy("desk_patient_id", "score").agg(
        F.min(struct("patient_id", "evidence")).alias("first"),
        F.sum("bearers").alias("bearers"),
    )
    best_matches = max_row_per_key(ties, ["desk_patient_id"], by=["score"])
    match_score = (col("score") / col("bearers")).alias("match_score")
    return best_matches.select(
        "desk_patient_id", "first.patient_id", match_score, "first.evidence"
    )
