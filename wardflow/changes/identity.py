"""Detect duplicate patient registrations and merge their records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, zeroifnull

from wardflow.facts import UNKNOWN
from wardflow.functions.crypto import Cipher
from wardflow.functions.text import normalize_name, normalize_category
from wardflow.loading.history import reencrypt_for_new_patient
from wardflow.operators.graph import connected_components
from wardflow.operators.joins import bloom_prefilter, skew_join, union_all
from wardflow.operators.picking import filter_not_null
from wardflow.operators.spelling import find_one_edit_edges, find_one_edit_pairs
from wardflow.operators.tiling import tile_grids, tiled_join
from wardflow.schema import MEDICAL_HISTORY, PATIENT, SEXES, TABLES, Table
from wardflow.session import run_concurrently
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Snapshot, Transaction, Warehouse

# Maps each merged registration to its surviving patient id.
ALIAS_TABLE = "patient_alias"
COMMON_NAME_REASON = "common name and no shared address"

_NAME_COLUMNS = ("first_name", "last_name")
_GLOBAL_SCOPE = "anywhere"


def find_duplicate_pairs(patient: DataFrame) -> DataFrame:
    """Find patient pairs sharing a birth date and one name, with the other name within one edit.

    Distinct spellings are matched first and then expanded to patients, so cost scales with the
    output size. Pairs for a skewed spelling, such as a placeholder name, are spread across tasks.
    """
    spelling_cols = ["birth_date", *_NAME_COLUMNS]
    normalized = filter_not_null(_normalize_patients(patient), *spelling_cols)
    spellings = _get_distinct_spellings(normalized, spelling_cols)
    fuzzy_pairs = [
        find_one_edit_pairs(words, blocking_cols, "spelling_id").withColumn(
            "edits", lit(1)
        )
        for words, blocking_cols in _iter_name_blocking_passes(
            spellings, ["birth_date"]
        )
    ]
    spelling_id = col("spelling_id")
    shared_spellings = spellings.where("shared")
    exact_pairs = shared_spellings.select(
        spelling_id.alias("a"), spelling_id.alias("b"), lit(0).alias("edits")
    )

    patient_spellings = materialize(
        skew_join(normalized, spellings, spelling_cols).select(
            "spelling_id", "patient_id"
        )
    )
    left = materialize(
        skew_join(
            union_all([exact_pairs, *fuzzy_pairs]),
            patient_spellings.toDF("a", "one"),
            "a",
        )
    )
    right = patient_spellings.toDF("b", "other")
    pairs = tiled_join(left, right, tile_grids(left, right, "b"), ["one"], ["other"])
    return pairs.where((col("edits") == 1) | (col("one") < col("other"))).select(
        least("one", "other").alias("patient_id"),
        greatest("one", "other").alias("other_patient_id"),
        "edits",
    )


@dataclass(frozen=True)
class IdentityMatches:
    """Confirmed and possible duplicate registrations.

    ``survivors`` has ``patient_id`` and ``surviving_patient_id``. ``held_back`` has ``patient_id``,
    ``possible_patient_id`` and ``held_back_reason``, for manual review.
    """

    survivors: DataFrame
    held_back: DataFrame


def resolve_identities(
    patient: DataFrame, patient_address: DataFrame, max_namesakes: float = 0.01
) -> IdentityMatches:
    """Identify registrations that belong to the same person.

    Two registrations match if birth date and sex agree and the names differ by at most one edit.
    If more than ``max_namesakes`` other patients are expected to share the name and birth date by
    chance, which becomes more likely as the table grows, the match is held for review unless the
    registrations also share an address.

    A missing birth date is imputed from patients with the same name and address, and a missing sex
    from those with the same name and birth date, provided their values agree. Matches are
    transitive, and the lowest id survives.
    """
    addresses = (
        filter_not_null(patient_address, "address_id")
        .select("patient_id", "address_id")
        .distinct()
    )
    imputed = _impute_demographics(
        filter_not_null(_normalize_patients(patient), *_NAME_COLUMNS), addresses
    )
    candidates = materialize(_with_expected_namesakes(imputed)).withColumn(
        "scope", lit(_GLOBAL_SCOPE)
    )
    is_common = col("namesakes") > max_namesakes
    address_scoped = skew_join(candidates, addresses, "patient_id")
    address_scoped = address_scoped.withColumn(
        "scope", col("address_id").cast("string")
    )
    survivors = _find_match_components(
        union_all([candidates.where(~is_common), address_scoped])
    )
    possible_matches = (
        survivors
        if candidates.where(is_common).isEmpty()
        else _find_match_components(candidates)
    )
    needs_review = possible_matches.join(survivors, ["node", "component"], "left_anti")
    return IdentityMatches(
        survivors.toDF("patient_id", "surviving_patient_id"),
        needs_review.toDF("patient_id", "possible_patient_id").withColumn(
            "held_back_reason", lit(COMMON_NAME_REASON)
        ),
    )


def _find_match_components(patients: DataFrame) -> DataFrame:
    """Return the connected components of registrations that match within the same ``scope``."""
    blocking_cols = ["birth_date", "sex", "scope"]
    spelling_cols = [*blocking_cols, *_NAME_COLUMNS]
    patients = materialize(patients.select("patient_id", *spelling_cols))
    spellings = _get_distinct_spellings(patients, spelling_cols)
    shared_spellings = spellings.where("shared")
    matched = skew_join(
        bloom_prefilter(patients, shared_spellings, spelling_cols),
        shared_spellings,
        spelling_cols,
    )
    exact_edges = matched.select("patient_id", "spelling_id")
    fuzzy_edges = [
        find_one_edit_edges(words, pass_blocking_cols, "spelling_id")
        for words, pass_blocking_cols in _iter_name_blocking_passes(
            spellings, blocking_cols
        )
    ]
    return connected_components(union_all([exact_edges.toDF("a", "b"), *fuzzy_edges]))


def merge_patients(
    warehouse: Warehouse, survivors: DataFrame, cipher: Cipher | None = None
) -> None:
    """Reassign all records of each ``patient_id`` to its ``surviving_patient_id`` in one commit.

    No data is discarded. Merged registrations move to ``patient_alias`` with a ``records_moved``
    count. Records whose key conflicts with one from the person's earlier registration move to
    ``<table>_displaced``. Encrypted statuses are bound to the patient id, so ``cipher`` is required
    to re-encrypt any stored medical history.
    """
    survivor_id = col("surviving_patient_id")
    self_mappings = survivors.select(
        survivor_id.alias("patient_id"), survivor_id
    ).distinct()
    involved = materialize(union_all([survivors, self_mappings]))
    with warehouse.transaction() as tx:
        child_tables = [
            table
            for table in TABLES.values()
            if tx.has(table.name)
            and "patient_id" in (field.name for field in table.foreign_keys)
        ]
        records = run_concurrently(
            tx.spark, partial(_reassign_records, tx, involved, cipher), child_tables
        )
        record_counts = (
            union_all([involved.limit(0), *records]).groupBy("patient_id").count()
        )

        if tx.has(ALIAS_TABLE):
            id_mapping = survivors.toDF("surviving_patient_id", "_now")
            stale_aliases = skew_join(
                tx.read(ALIAS_TABLE), id_mapping, "surviving_patient_id"
            )
            updated_aliases = stale_aliases.withColumn(
                "surviving_patient_id", col("_now")
            )
            tx.patch(ALIAS_TABLE, updated_aliases, PATIENT.key)

        merged = tx.near(survivors).read(PATIENT.name).join(survivors, "patient_id")
        aliases = merged.join(record_counts, "patient_id", "left").select(
            *merged.columns, zeroifnull("count").alias("records_moved")
        )
        tx.create(ALIAS_TABLE, aliases.schema, by="patient_id")
        tx.patch(
            PATIENT.name, tx.append(ALIAS_TABLE, aliases), PATIENT.key, remove=lit(True)
        )


def build_crosswalk(tables: Snapshot) -> DataFrame:
    """Map every registration, merged or not, to its surviving patient id."""
    survivors = tables.read(PATIENT.name).select(
        "patient_id",
        col("patient_id").alias("surviving_patient_id"),
        lit(0).cast("long").alias("records_moved"),
    )
    crosswalk = union_all(
        [survivors, tables.read(ALIAS_TABLE).select(survivors.columns)]
    )
    return crosswalk.withColumn(
        "merged", col("patient_id") != col("surviving_patient_id")
    )


def _reassign_records(
    tx: Transaction, involved: DataFrame, cipher: Cipher | None, table: Table
) -> DataFrame:
    """Reassign one table's records and return the former ``patient_id`` of each affected row."""
    candidates = bloom_prefilter(
        tx.near(involved).read(table.name), involved, "patient_id"
    )
    records = materialize(skew_join(candidates, involved, "patient_id"))
    reassigned = records.withColumns(
        {
            "former_patient_id": col("patient_id"),
            "patient_id": col("surviving_patient_id"),
        }
    ).drop("surviving_patient_id")
    if table is MEDICAL_HISTORY and tx.locations(table.name):
        reassigned = reencrypt_for_new_patient(reassigned, "former_patient_id", cipher)
    if "patient_id" in table.key:
        key_owners = reassigned.groupBy(*table.key).agg(
            F.min("former_patient_id").alias("_holder")
        )
        with_owner = skew_join(reassigned, key_owners, table.key, "left")
        is_displaced = coalesce(col("former_patient_id") > col("_holder"), lit(False))
        tx.append(
            f"{table.name}_displaced", with_owner.where(is_displaced).drop("_holder")
        )
        reassigned = with_owner.where(~is_displaced)
    delete_markers = involved.select("patient_id", lit(True).alias("_clear"))
    tx.patch(
        table.name,
        union_all([reassigned, delete_markers]),
        ["patient_id"],
        remove=col("_clear"),
    )
    return records.select("patient_id")


def _normalize_patients(patient: DataFrame) -> DataFrame:
    names = [normalize_name(name).alias(name) for name in _NAME_COLUMNS]
    sex = normalize_category("sex", SEXES.words, None).alias("sex")
    return patient.select("patient_id", "birth_date", *names, sex)


def _get_distinct_spellings(
    patients: DataFrame, spelling_cols: Sequence[str]
) -> DataFrame:
    """Return one row per distinct spelling.

    ``spelling_id`` is its lowest patient id, and ``shared`` is true if it occurs more than once.
    """
    return materialize(
        patients.groupBy(*spelling_cols).agg(
            F.min("patient_id").alias("spelling_id"), (count("*") > 1).alias("shared")
        )
    )


def _iter_name_blocking_passes(
    spellings: DataFrame, blocking_cols: Sequence[str]
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield one pass per name column, renaming it to ``word`` and also blocking on the other."""
    for fuzzy_col, exact_col in (_NAME_COLUMNS, reversed(_NAME_COLUMNS)):
        yield spellings.withColumnRenamed(fuzzy_col, "word"), [
            *blocking_cols,
            exact_col,
        ]


def _impute_demographics(patients: DataFrame, addresses: DataFrame) -> DataFrame:
    """Impute missing birth date and sex, dropping patients whose birth date remains unknown."""
    candidates = bloom_prefilter(
        patients, patients.where(col("birth_date").isNull()), _NAME_COLUMNS
    )
    with_address = materialize(skew_join(candidates, addresses, "patient_id"))
    join_keys = [*_NAME_COLUMNS, "address_id"]
    missing_dob = with_address.where(col("birth_date").isNull()).drop("birth_date")
    dob_candidates = skew_join(
        missing_dob,
        _get_unambiguous_values(with_address, join_keys, "birth_date"),
        join_keys,
    )
    imputed_dob = _get_unambiguous_values(
        dob_candidates, patients.drop("birth_date").columns, "birth_date"
    )
    with_dob = materialize(
        union_all([filter_not_null(patients, "birth_date"), imputed_dob])
    )

    spelling_cols = ["birth_date", *_NAME_COLUMNS]
    missing_sex = with_dob.where(col("sex").isNull()).drop("sex")
    sex_lookup = _get_unambiguous_values(
        bloom_prefilter(with_dob, missing_sex, spelling_cols), spelling_cols, "sex"
    )
    imputed_sex = skew_join(missing_sex, sex_lookup, spelling_cols, "left").fillna(
        {"sex": UNKNOWN}
    )
    return union_all([filter_not_null(with_dob, "sex"), materialize(imputed_sex)])


def _get_unambiguous_values(
    df: DataFrame, key_cols: Sequence[str], column: str
) -> DataFrame:
    """Return the value of ``column`` for each key with exactly one distinct non-null value."""
    min_max = df.groupBy(*key_cols).agg(
        F.min(column).alias(column), F.max(column).alias("_highest")
    )
    return min_max.where(col(column) == col("_highest")).drop("_highest")


def _with_expected_namesakes(patients: DataFrame) -> DataFrame:
    """Add ``namesakes``, the expected number of chance matches on both names and birth date."""
    with_counts = patients
    for column in ("birth_date", *_NAME_COLUMNS):
        other_counts = patients.groupBy(column).agg(
            (count("*") - 1).alias(f"_with_{column}")
        )
        with_counts = skew_join(with_counts, other_counts, column)
    patient_count = max(patients.count(), 1)
    name_probability = (col("_with_first_name") / patient_count) * (
        col("_with_last_name") / patient_count
    )
    expected_namesakes = col("_with_birth_date") * name_probability
    return with_counts.select(*patients.columns, expected_namesakes.alias("namesakes"))
