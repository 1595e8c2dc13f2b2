"""Tracking of the input rows that a loader has accepted or quarantined."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from wardflow.integrity.rules import is_accepted
from wardflow.operators.joins import anti_join, union_all
from wardflow.operators.numbering import number_rows
from wardflow.schema import Table
from wardflow.sources.extract import TableSource
from wardflow.sources.warehouse import Transaction


@dataclass(frozen=True)
class Ledger:
    """A journal table of accepted input rows and a quarantine table of rejected ones.

    Both are committed in the same transaction as the load. A loader that filters its input with
    ``unseen`` therefore processes each row exactly once, even if the input is replayed.
    """

    name: str
    id_column: str

    @property
    def journal(self) -> str:
        return f"{self.name}_journal"

    @property
    def quarantine(self) -> str:
        return f"{self.name}_quarantine"

    def create(self, tx: Transaction, schema: StructType) -> None:
        for name in (self.journal, self.quarantine):
            tx.create(name, schema, by=self.id_column)

    def outcomes(self, source: TableSource) -> DataFrame:
        """Return every row processed so far, with its verdict."""
        return union_all([source.read(self.journal), source.read(self.quarantine)])

    def unseen(self, tx: Transaction, df: DataFrame) -> DataFrame:
        if not tx.has(self.journal):
            return df
        return anti_join(df, self.outcomes(tx.near(df)), self.id_column)

    def record(self, tx: Transaction, validated_df: DataFrame) -> DataFrame:
        """Write each row to the journal or quarantine, and return the accepted rows as written."""
        self.create(tx, validated_df.schema)
        target_table = when(is_accepted(), self.journal).otherwise(self.quarantine)
        return tx.route(validated_df, target_table, [self.journal, self.quarantine])[
            self.journal
        ]

    def load_under_new_keys(
        self,
        tx: Transaction,
        table: Table,
        validated_df: DataFrame,
        order: Sequence[str],
    ) -> None:
        """Record all rows, and append the accepted ones with the table's next keys, in ``order``."""
        tx.declare(table)
        (key_column,) = table.key
        numbered_df = number_rows(
            validated_df,
            [~is_accepted(), *order],
            key_column,
            after=tx.last_key(table.name),
        )
        keyed_df = numbered_df.withColumn(
            key_column, when(is_accepted(), col(key_column))
        )
        tx.append(table.name, self.record(tx, keyed_df))

    def reset(self, tx: Transaction) -> None:
        """Drop the journal and quarantine, for loaders that overwrite rather than append."""
        tx.drop(self.journal)
        tx.drop(self.quarantine)
