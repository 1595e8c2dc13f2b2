"""Loaders for medical history, whose status column must never be written to disk in plaintext."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    posexplode,
)

from wardflow.functions.crypto import Cipher, row_context, encrypt_columns
from wardflow.functions.text import truncate_utf8
from wardflow.integrity.rules import TOO_LONG, is_accepted, validate_rows
from wardflow.operators.picking import filter_not_null, max_row_per_key
from wardflow.schema import MEDICAL_HISTORY, STATUS_BYTES
from wardflow.sources.extract import TableSource
from wardflow.sources.warehouse import Snapshot, Warehouse

HISTORY_QUARANTINE = "medical_history_load_quarantine"

_STATUS_COLUMN = "current_condition"
_COPIES_AT_ONCE = 4096


def decrypt_status(cipher: Cipher) -> Column:
    """Decrypt a stored status, returning null if the encryption key or row context does not match."""
    return cipher.try_decrypt(col(_STATUS_COLUMN), row_context(MEDICAL_HISTORY))


def require_matching_encryption_key(tables: Snapshot, cipher: Cipher) -> None:
    """Raise if the stored history uses a different key, so that one key can always decrypt it all."""
    if tables.locations(MEDICAL_HISTORY.name):
        sample_df = filter_not_null(
            tables.read(MEDICAL_HISTORY.name), _STATUS_COLUMN
        ).limit(1)
        if not sample_df.where(decrypt_status(cipher).isNull()).isEmpty():
            raise ValueError("the stored history is encrypted under another key")


def encrypt_history(medical_history: DataFrame, cipher: Cipher) -> DataFrame:
    """Truncate the status to ``STATUS_BYTES`` and encrypt it, leaving other columns unchanged.

    Exact duplicate rows share one ciphertext, so they can be deduplicated without the key.
    """
    ciphertext = cipher.encrypt(
        truncate_utf8(col(_STATUS_COLUMN), STATUS_BYTES), row_context(MEDICAL_HISTORY)
    )
    return _encrypt_once_per_distinct_row(medical_history, ciphertext)


def overwrite_history(
    warehouse: Warehouse, medical_history: DataFrame, cipher: Cipher
) -> None:
    """Overwrite the stored history with these rows, encrypted by ``encrypt_history``."""
    with warehouse.transaction() as tx:
        tx.declare(MEDICAL_HISTORY)
        tx.replace(MEDICAL_HISTORY.name, encrypt_history(medical_history, cipher))


def load_history(
    warehouse: Warehouse,
    medical_history: DataFrame,
    cipher: Cipher,
    parents: TableSource | None = None,
) -> None:
    """Upsert the latest valid record per patient and condition, keeping other stored records.

    The status is validated before encryption. If it exceeds the length limit only because of
    padding, it is truncated rather than rejected. Rejected rows are quarantined without their status.
    """
    table = MEDICAL_HISTORY
    with warehouse.transaction() as tx:
        tx.declare(table)
        require_matching_encryption_key(tx, cipher)
        validated_df = validate_rows(
            medical_history, table, tx.or_else(parents), waive=[TOO_LONG], in_bulk=True
        )
        accepted_df = validated_df.where(is_accepted()).drop("verdict")
        latest_df = max_row_per_key(
            accepted_df, table.key, by=["start_date", "end_date", _STATUS_COLUMN]
        )
        tx.patch(table.name, encrypt_columns(latest_df, table, cipher), table.key)
        tx.replace(
            HISTORY_QUARANTINE, validated_df.where(~is_accepted()).drop(_STATUS_COLUMN)
        )


def rotate_key(warehouse: Warehouse, old_cipher: Cipher, new_cipher: Cipher) -> None:
    """Re-encrypt every table that has a status column with a new key, in a single commit.

    This includes rejected, superseded and archived history. The operation is idempotent. If
    neither key decrypts a value, the job fails and all tables are left unchanged.
    """
    if new_cipher.has_key_of(old_cipher):
        raise ValueError("the new key must differ from the old one")
    context = row_context(MEDICAL_HISTORY)
    ciphertext = new_cipher.encrypt(
        coalesce(
            decrypt_status(old_cipher), new_cipher.decrypt(col(_STATUS_COLUMN), context)
        ),
        context,
    )
    with warehouse.transaction() as tx:
        for name in tx.tables():
            if _STATUS_COLUMN in tx.schema(name).names:
                tx.replace(
                    name, _encrypt_once_per_distinct_row(tx.read(name), ciphertext)
                )


def reencrypt_for_new_patient(
    rows: DataFrame, former_patient_id: str, cipher: Cipher | None
) -> DataFrame:
    """Re-encrypt the status of reassigned history rows, binding it to their new ``patient_id``."""
    if cipher is None:
        raise ValueError(
            "medical history cannot be moved to another patient without its key"
        )
    former_context = row_context(MEDICAL_HISTORY, patient_id=former_patient_id)
    status = cipher.decrypt(col(_STATUS_COLUMN), former_context)
    return _encrypt_once_per_distinct_row(
        rows, cipher.encrypt(status, row_context(MEDICAL_HISTORY))
    )


def _encrypt_once_per_distinct_row(rows: DataFrame, ciphertext: Column) -> DataFrame:
    """Set the status to ``ciphertext``, evaluated once per distinct row and shared by duplicates."""
    status = col(_STATUS_COLUMN)
    row_count = col("_copies")
    distinct_df = rows.groupBy(rows.columns).agg(count("*").alias("_copies"))
    chunks = array_repeat(status, ceil(row_count / _COPIES_AT_ONCE).cast("int"))
    remaining = row_count - col("_bundle").cast("long") * _COPIES_AT_ONCE
    chunk_size = least(remaining, lit(_COPIES_AT_ONCE))
    return (
        distinct_df.withColumn(_STATUS_COLUMN, ciphertext)
        .select("*", posexplode(chunks).alias("_bundle", "_shared"))
        .withColumn(
            _STATUS_COLUMN, explode(array_repeat("_shared", chunk_size.cast("int")))
        )
        .select(rows.columns)
    )
