"""Look up a small number of rows in a large stored table without a full scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import anti_join, semi_join, union_all
from wardflow.operators.picking import prefilter_by_ids
from wardflow.schema import ID, Table
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Snapshot


def prefilter_stored_rows(
    snapshot: Snapshot, table: Table, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows that match ``keys_df`` on the ``on`` columns.

    Keys above the table's high-water mark are skipped. Partitions are pruned if ``on`` includes the
    partition column. The ids or their ranges are then pushed down to Parquet, which skips row
    groups using the key's Bloom filter and pages using min/max statistics.
    """
    keys_df = snapshot.up_to_last_key(table.name, keys_df.select(*on))
    stored_df = snapshot.near(keys_df).read(table.name)
    candidate_columns = [table.single_key, table.partition_column, *on]
    id_columns = [
        name
        for name in candidate_columns
        if name in on and table.field(name).type == ID
    ]
    return (
        prefilter_by_ids(stored_df, keys_df, id_columns[0])
        if id_columns and snapshot.locations(table.name)
        else stored_df
    )


def lookup_by_key(snapshot: Snapshot, table: Table, keys_df: DataFrame) -> DataFrame:
    """Return the stored rows whose single-column key is in ``keys_df``.

    ``keys_df`` may also include the partition column, which is only a hint for which partitions to
    read first. Keys not found there are looked up in the remaining partitions, unless they are
    above the table's high-water mark.
    """
    key = table.single_key
    hinted_partitions = snapshot.partitions_of(table.name, keys_df)
    matched_df = semi_join(snapshot.read(table.name, hinted_partitions), keys_df, key)
    other_partitions = snapshot.partitions(table.name).keys() - hinted_partitions
    if not other_partitions:
        return matched_df
    matched_df = materialize(matched_df)
    candidate_keys = snapshot.up_to_last_key(table.name, keys_df.select(key))
    missing_keys = materialize(anti_join(candidate_keys, matched_df, key))
    if missing_keys.isEmpty():
        return matched_df
    remaining_df = snapshot.read(table.name, other_partitions)
    if len(other_partitions) > len(hinted_partitions):
        # Computing key ranges takes several jobs, so it only pays off if most of the table remains.
        remaining_df = prefilter_by_ids(remaining_df, missing_keys, key)
    return union_all([matched_df, semi_join(remaining_df, missing_keys, key)])
