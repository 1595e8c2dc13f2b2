"""AES-128 encryption for text columns that keeps the key out of query plans."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aes_decrypt, aes_encrypt, col, expr, try_aes_decrypt

from wardflow.functions.text import truncate_utf8
from wardflow.schema import Table

KEY_BYTES = 16


def new_key() -> bytes:
    """Generate a random AES-128 key."""
    return secrets.token_bytes(KEY_BYTES)


class Cipher:
    """AES-GCM cipher with a random nonce per value, so equal plaintexts encrypt differently.

    An optional ``context`` is used as additional authenticated data (AAD). It is not stored with
    the ciphertext, and the same context must be supplied to decrypt the value.

    Spark prints literals in plans, error messages and event logs. To avoid leaking the key, it is
    held in a single-row in-memory relation, whose contents are never printed.
    """

    def __init__(self, spark: SparkSession, key: bytes) -> None:
        if len(key) != KEY_BYTES:
            raise ValueError(f"an AES-128 key has {KEY_BYTES} bytes, not {len(key)}")
        self._key = spark.sql("VALUES (unhex(?))", args=[key.hex()])
        self._digest = hashlib.sha256(key).digest()

    def has_key_of(self, other: Cipher) -> bool:
        return secrets.compare_digest(self._digest, other._digest)

    def encrypt(self, plaintext: Column, context: Column | None = None) -> Column:
        """Encrypt a string or binary column, preserving nulls."""
        return aes_encrypt(plaintext.cast("binary"), self._key.scalar(), aad=context)

    def decrypt(self, ciphertext: Column, context: Column | None = None) -> Column:
        """Decrypt a column to a string. The job fails if the key or context does not match."""
        return aes_decrypt(ciphertext, self._key.scalar(), aad=context).cast("string")

    def try_decrypt(self, ciphertext: Column, context: Column | None = None) -> Column:
        """Like ``decrypt``, but return null if decryption fails."""
        return try_aes_decrypt(ciphertext, self._key.scalar(), aad=context).cast(
            "string"
        )


def row_context(table: Table, **overrides: str) -> Column:
    """Build the AAD that binds a ciphertext to its table and its row's unencrypted columns.

    Decryption fails if a status is copied to another patient or condition, or if its dates are
    altered on disk. ``overrides`` maps column names to the SQL expressions to read instead.
    """
    unencrypted_cols = [field.name for field in table.fields if not field.encrypted]
    values_sql = ", ".join(
        f"coalesce(CAST({overrides.get(c, c)} AS STRING), '')" for c in unencrypted_cols
    )
    return expr(f"CAST(concat_ws('|', '{table.name}', {values_sql}) AS BINARY)")


def encrypt_columns(df: DataFrame, table: Table, cipher: Cipher | None) -> DataFrame:
    """Truncate the table's sensitive columns, if any, to their byte limits and encrypt them."""
    for field in table.fields:
        if field.encrypted and field.name in df.columns:
            if cipher is None:
                raise ValueError(
                    f"{table.name}.{field.name} cannot be written without a key"
                )
            plaintext = truncate_utf8(col(field.name), field.max_bytes)
            df = df.withColumn(
                field.name, cipher.encrypt(plaintext, row_context(table))
            )
    return df


def decrypt_columns(df: DataFrame, table: Table, cipher: Cipher | None) -> DataFrame:
    """Decrypt the table's sensitive columns if a cipher is provided."""
    for field in table.fields:
        if field.encrypted and cipher:
            plaintext = cipher.decrypt(col(field.name), row_context(table))
            df = df.withColumn(field.name, plaintext)
    return df
