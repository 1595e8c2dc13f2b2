"""Exactly-once sink that applies streaming micro-batches to the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardflow.operators.joins import skew_join
from wardflow.session import configure_planner
from wardflow.sources.files import Folder
from wardflow.sources.scratch import scratch_scope
from wardflow.sources.warehouse import Transaction, Warehouse

# Every batch adds a directory to the partitions it appends to. Compact above this threshold.
MAX_FOLDERS = 12


def start_transactional_sink(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``apply_batch`` on each micro-batch in its own transaction.

    The transaction also records the batch id, so batches replayed after a restart are skipped.
    ``every`` is the trigger interval, such as ``"1 minute"``. If it is omitted, the query processes
    all available data and stops.
    """
    last_batch_key = f"{name}_last_batch"
    checkpoint = f"_streams/{name}"
    has_run = last_batch_key in warehouse.snapshot().notes
    if has_run and not Folder(warehouse.spark, warehouse.root).exists(checkpoint):
        raise RuntimeError(
            f"{checkpoint} is gone, so new batches would be mistaken for replays"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), warehouse.transaction() as tx:
            if batch_id > tx.notes.get(last_batch_key, -1):
                base_snapshot = warehouse.snapshot(tx.version)
                apply_batch(tx, batch_df)
                for table in tx.tables():
                    if tx.locations(table) != base_snapshot.locations(table):
                        tx.compact(table, beyond=MAX_FOLDERS)
                tx.notes[last_batch_key] = batch_id

    # Batches run in a cloned session that captures its configuration when the query starts.
    configure_planner(stream_df.sparkSession)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{warehouse.root}/{checkpoint}")
        .trigger(**trigger)
        .start()
    )


def exclude_existing_rows(
    batch_df: DataFrame, existing_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the batch rows whose id is not in ``existing_df``, which must have unique ids.

    The lookup is limited to the batch's id range. When ids increase over time, this lets the scan
    skip nearly all historical data.
    """
    if not existing_df.inputFiles():
        return batch_df
    min_id, max_id = batch_df.agg(F.min(id_column), F.max(id_column)).first()
    in_range_df = existing_df.where(col(id_column).between(min_id, max_id))
    return skew_join(batch_df, in_range_df, id_column, "left_anti")


def deduplicate_and_log(
    tx: Transaction, log_table: str, batch_df: DataFrame, id_column: str
) -> DataFrame:
    """Append unseen rows to the log and return them. Rows sharing an id must be identical."""
    tx.create(log_table, batch_df.schema, by=id_column)
    return tx.append(
        log_table,
        exclude_existing_rows(
            batch_df, tx.near(batch_df).read(log_table), id_column
        ).distinct(),
    )
