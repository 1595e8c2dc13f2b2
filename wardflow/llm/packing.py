"""Pack documents into training sequences, splitting only those that exceed the capacity.

Spark tokenizes the texts and builds a histogram of piece lengths, with one entry per possible
length. The packing plan is computed from that histogram. Pieces are then numbered in length order.
A piece's row number alone determines its position in the plan, so even the most common length is
distributed across all tasks.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from wardflow.llm.corpus import settled, select_texts
from wardflow.llm.patterns import PackingLayout, plan_sequences
from wardflow.llm.tasks import map_slices, ship_library
from wardflow.llm.tokenizing import encoder_for
from wardflow.llm.words import RaggedArray
from wardflow.operators.joins import skew_join
from wardflow.operators.numbering import number_rows
from wardflow.sources.scratch import materialize

# Use large slices because the encoder scans its entire word cache once per slice.
_SLICE_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_token_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Return the pieces from ``tokenize`` with ``ids_crc32``, ``sequence_id`` and ``offset`` added.

    If ``keep_ids`` is false, only the plan is returned and no tokens are materialized or shuffled.
    """
    pieces = tokenize(docs, tokenizer_path, capacity, eos_token_id)
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    if not keep_ids:
        return place_pieces(pieces.drop("ids"), capacity)
    materialized = materialize(pieces.withColumn("row", monotonically_increasing_id()))
    placements = place_pieces(materialized.drop("ids"), capacity)
    return skew_join(placements, materialized.select("row", "ids"), "row").drop("row")


def tokenize(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian 32-bit token ids. Each text is tokenized in full and followed by
    ``eos_token_id``, so a null or empty text yields only that token. Only documents longer than
    ``capacity`` are split, into full pieces and a remainder. Every row is treated as a document,
    including duplicates and rows with a null id. The tokenizer file is read on the driver;
    executors do not need it.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids = encoder_for(tokenizer_bc.value).encode(batch["text"])
        ids_with_eos = RaggedArray.of_sizes(
            np.insert(ids.values, ids.bounds[1:], eos_token_id), ids.sizes + 1
        )
        pieces, doc_indices, starts = ids_with_eos.cut(capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": starts // capacity,
            "start": starts,
            "length": pieces.sizes,
            "ids": pieces.to_binary(),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        select_texts(docs), tokenize_batch, schema, max_bytes=_SLICE_BYTES
    )


@settled
def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    Every ``length`` must be between 1 and ``capacity``. Ties on length are broken by the remaining
    columns. Empty input returns no rows.
    """
    ship_library(pieces.sparkSession)
    nested = pieces.drop("sequence_id", "offset").select(
        "length", struct("*").alias("row")
    )
    materialized = materialize(nested)
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in materialized.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces are not 1 to {capacity} tokens long")
        histogram[length] = count

    numbered = number_rows(materialized, ["length", "row"], "number", after=-1)
    placements = numbered.withColumn(
        "place", _global_token_offset(plan_sequences(histogram), capacity)
    )
    sequence_id = call_function("div", col("place"), lit(capacity)).alias("sequence_id")
    return placements.select(
        "row.*", sequence_id, (col("place") % capacity).alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _global_token_offset(layouts: list[PackingLayout], capacity: int) -> Column:
    """Return a column mapping a piece's ``number`` to its token offset across all sequences."""
    parts, layout_offset = [], 0
    for layout in layouts:
        offset = 0
        for length, counts in layout.parts:
            parts.append(
                (length, layout_offset + offset, counts, counts * layout.repeats)
            )
            offset += length * counts
        layout_offset += layout.repeats * capacity
    lengths, start_offsets, counts, sizes = (
        np.array(sorted(parts), np.int64).reshape(-1, 4).T
    )
    start_rows = np.cumsum(sizes) - sizes

    def compute_offsets(row_numbers: pa.Array) -> pa.Array:
        part = np.searchsorted(start_rows, row_numbers.to_numpy(), side="right") - 1
        repeat, slot = np.divmod(
            row_numbers.to_numpy() - start_rows[part], counts[part]
        )
        return pa.array(start_offsets[part] + repeat * capacity + slot * lengths[part])

    return arrow_udf(compute_offsets, "long")("number")
