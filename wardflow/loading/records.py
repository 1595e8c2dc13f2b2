"""Loaders for typed raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, struct

from wardflow.functions.time import Clock
from wardflow.integrity.rules import is_accepted, validate_rows, reject_where
from wardflow.loading.ledger import Ledger
from wardflow.operators.joins import skew_join
from wardflow.schema import ADDRESS, ADDRESS_LINK, TREATMENT_RESULT, Table
from wardflow.sources.extract import TableSource
from wardflow.sources.warehouse import Warehouse

ADDRESS_LOAD = Ledger("address_load", "address_id")
COURSE_LOAD = Ledger("treatment_result_load", "treatment_result_id")

_UNKNOWN_PATIENT = "unknown_patient"


def load_addresses(
    warehouse: Warehouse,
    patient_address_df: DataFrame,
    parent_source: TableSource | None = None,
) -> None:
    """Normalize patient address records and upsert them into ``address`` and ``address_link``.

    A valid address is loaded even if its patient is unknown; only the link is quarantined. Stored
    addresses and links that are absent from the input are left unchanged.
    """
    with warehouse.transaction() as tx:
        tx.declare(ADDRESS)
        tx.declare(ADDRESS_LINK)
        patients_df = tx.or_else(parent_source).read("patient")
        patient_ids_df = patients_df.select("patient_id", lit(True).alias("_known"))
        validated_df = skew_join(
            validate_rows(patient_address_df, ADDRESS),
            patient_ids_df,
            "patient_id",
            "left",
        )
        validated_df = reject_where(
            validated_df, col("_known").isNull(), _UNKNOWN_PATIENT
        ).drop("_known")

        ADDRESS_LOAD.reset(tx)
        links_df = ADDRESS_LOAD.record(tx, validated_df)
        has_valid_address = is_accepted() | (col("verdict") == _UNKNOWN_PATIENT)
        addresses_df = _most_common_versions(
            ADDRESS_LOAD.outcomes(tx).where(has_valid_address)
        )
        tx.patch(ADDRESS.name, addresses_df, ADDRESS.key)
        tx.patch(
            ADDRESS_LINK.name,
            links_df.select(*ADDRESS_LINK.key).distinct(),
            ADDRESS_LINK.key,
        )


def _most_common_versions(df: DataFrame) -> DataFrame:
    """Return the most frequent version of each address, breaking ties by lowest value, nulls last."""
    value_columns = ADDRESS.value_columns
    tiebreakers = [
        expr for name in value_columns for expr in (col(name).isNull(), col(name))
    ]
    most_common = min_by(struct(*value_columns), struct(-col("count"), *tiebreakers))
    version_counts_df = df.groupBy(*ADDRESS.columns).count()
    return (
        version_counts_df.groupBy("address_id")
        .agg(most_common.alias("_best"))
        .select("address_id", "_best.*")
    )


def load_courses(
    warehouse: Warehouse,
    treatment_result_df: DataFrame,
    parent_source: TableSource | None = None,
) -> None:
    """Deduplicate treatment courses and append the valid ones that are not already stored."""
    table = TREATMENT_RESULT
    with warehouse.transaction() as tx:
        tx.declare(table)
        unprocessed_df = COURSE_LOAD.unseen(
            tx, treatment_result_df.select(*table.columns)
        )
        validated_df = validate_rows(
            unprocessed_df, table, tx.or_else(parent_source), in_bulk=True
        )
        courses_df = validated_df.groupBy(validated_df.columns).agg(
            count("*").alias("copies")
        )
        accepted_df = COURSE_LOAD.record(
            tx, courses_df.select(*table.columns, "copies", "verdict")
        )
        tx.append(
            table.name,
            accepted_df.join(tx.read(table.name), list(table.key), "left_anti"),
        )


def get_reload_ledger(table: Table) -> Ledger:
    """Return the ledger of a table's last reload. Its journal maps each new key to ``old_<key>``."""
    return Ledger(f"{table.name}_reload", f"old_{table.key[0]}")


def reload_table(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    restart_keys: bool = False,
    parent_source: TableSource | None = None,
    clock: Clock = None,
) -> None:
    """Truncate a table and reload the valid rows, generating new keys in the order of the old ones.

    Keys continue from the table's counter, so they are never reused. With ``restart_keys``, the
    table is dropped and recreated, and keys restart at 1.
    """
    ledger = get_reload_ledger(table)
    with warehouse.transaction() as tx:
        if restart_keys:
            tx.drop(table.name)
        tx.declare(table)
        tx.truncate(table.name)
        renamed_df = df.withColumnRenamed(table.key[0], ledger.id_column)
        validated_df = validate_rows(
            renamed_df, table, tx.or_else(parent_source), clock, in_bulk=True
        )
        ledger.reset(tx)
        ledger.load_under_new_keys(tx, table, validated_df, order=[ledger.id_column])
