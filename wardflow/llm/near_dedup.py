"""Exact Jaccard self-join on word shingles, using pigeonhole filtering on parity sketches.

1. Documents with identical shingle sets form an equivalence class represented by its lowest id.
2. Matching documents must share a minimum number of sketch blocks in a size band (see ``parity``).
   A global block count prunes documents that share fewer with the entire corpus, as most do.
3. The remaining candidates are joined on their rarest blocks, using just enough to miss no match
   (prefix filtering). This avoids joining on blocks from common passages wherever possible.
4. Documents that share a block are not expanded into pairs. They are grouped by a common neighbour
   and split into cells of bounded size. Each task compares one or two cells, first by sketch
   Hamming distance and then exactly. For connected components, ``circles`` selects the cells to
   compare. To list all matching pairs, the cells of all groups that share a block are compared.

No step caps its output, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardflow.llm.census import count_shared_keys
from wardflow.llm.circles import find_verified_components
from wardflow.llm.corpus import (
    semi_join_by_id,
    anti_join_by_id,
    deduplicate_by_id,
    settled,
    select_texts,
    drop_documents,
)
from wardflow.llm.parity import SimilarityRule, Tile, compute_band_sketches
from wardflow.llm.tasks import arrow_schema, map_slices
from wardflow.llm.words import RaggedArray, mix64
from wardflow.operators.joins import skew_join
from wardflow.sources.scratch import materialize

# Target number of documents per cell. A cell has fewer if they reach the shingle target first.
_CELL_DOCUMENTS = 512
_SHINGLES_PER_CELL = 1 << 19
_EDGES_SCHEMA = "a long, b long, intersection long, union long"


@settled
def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for each document.

    ``component_id`` is the lowest id in the connected component, and ``class_id`` is the lowest id
    with the same shingle set. Null texts and texts without words never match. Rows are
    deduplicated by id and rows with a null id are excluded (see ``deduplicate_by_id``). Empty
    input returns no rows.
    """
    join = _SketchJoin.of(docs, rule)

    def find_edges(members: pa.Table) -> dict:
        return Tile(members, rule).spanning_links()

    verified = find_verified_components(
        join.keys.drop("team"), join.sets, rule.percent, find_edges
    )
    components = verified.toDF("class_id", "lowest")
    return skew_join(join.classes, components, "class_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("lowest", "class_id").alias("component_id"),
        "class_id",
    )


@settled
def similar_pairs(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return matching id pairs ``a`` < ``b`` with their ``intersection`` and ``union`` sizes.

    Each equivalence class is represented by its lowest id, which is paired once with every other
    member and once with every matching class. Nulls, empty texts and duplicate ids are handled as
    in ``near_duplicate_groups``.
    """
    join = _SketchJoin.of(docs, rule)
    duplicates = join.classes.where(col("doc_id") != col("class_id"))
    return join.all_links().union(
        duplicates.select("class_id", "doc_id", "n_shingles", "n_shingles")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row per component (the lowest id) and any null-id rows, with all columns."""
    groups = near_duplicate_groups(docs, rule)
    return drop_documents(docs, groups.where(col("doc_id") != col("component_id")))


@dataclass(frozen=True)
class _SketchJoin:
    """Materialized intermediate results of the self-join, up to join key generation.

    ``classes`` covers all documents. ``sets`` holds the ``shingles`` of the candidate documents,
    and ``keys`` holds their join keys.
    """

    rule: SimilarityRule
    classes: DataFrame
    sets: DataFrame
    keys: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, rule: SimilarityRule) -> _SketchJoin:
        texts = select_texts(deduplicate_by_id(docs))
        classes = _classes(texts, rule)
        sets = _build_shingle_sets(
            semi_join_by_id(texts, _find_candidates(texts, classes, rule)), rule
        )
        return cls(rule, classes, sets, _build_join_keys(sets, rule))

    def all_links(self) -> DataFrame:
        """Find all matching pairs within each group and between groups that share a join key."""
        rule = self.rule
        schema = arrow_schema(_EDGES_SCHEMA)
        cells = _assign_cells(self.keys)

        def compare_tile(members: pa.Table) -> pa.Table:
            return pa.table(Tile(members, rule).all_links(), schema)

        cell_keys = skew_join(self.keys.select("key", "doc_id"), cells, "doc_id")
        group_keys = cell_keys.select("key", "team", "parts").distinct()
        group_pairs = skew_join(
            group_keys, group_keys.toDF("key", "other", "other_parts"), "key"
        )
        tiles = _build_tiles(
            group_pairs.where(col("team") <= col("other")).drop("key").distinct()
        )
        assignments = skew_join(cells, tiles, ["team", "part"]).select(
            "doc_id", "tile", "side"
        )
        return (
            skew_join(assignments, self.sets, "doc_id")
            .groupBy("tile")
            .applyInArrow(compare_tile, _EDGES_SCHEMA)
        )


def _classes(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each document's class, key count (``keys``) and minimum key overlap (``needed``)."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        sets = rule.sets(batch["text"])
        key_counts = np.zeros(len(sets), np.int64)
        min_overlap = sets.sizes + 1
        for band in compute_band_sketches(sets, rule):
            key_counts[band.rows] += band.keys.sizes
            min_overlap[band.rows] = np.minimum(min_overlap[band.rows], band.needed)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "digest": sets.sums(mix64(sets.values)).view(np.int64),
            "second_digest": sets.sums(mix64(~sets.values)).view(np.int64),
            "keys": key_counts,
            "needed": min_overlap,
        }

    columns = ("doc_id", "n_shingles", "digest", "second_digest", "keys", "needed")
    signatures = materialize(
        map_slices(
            texts,
            compute_batch_signatures,
            ", ".join(f"{name} long" for name in columns),
        )
    )
    digest_columns = ["digest", "second_digest"]
    duplicate_classes = (
        signatures.where(col("n_shingles") > 0)
        .groupBy(digest_columns)
        .agg(F.min("doc_id").alias("class_id"), count("*").alias("members"))
        .where(col("members") > 1)
    )
    classes = skew_join(signatures, duplicate_classes, digest_columns, "left").drop(
        "members", *digest_columns
    )
    return materialize(classes.withColumn("class_id", coalesce("class_id", "doc_id")))


def _find_candidates(
    texts: DataFrame, classes: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the class representatives that share enough blocks with others to possibly match."""

    def extract_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for band in compute_band_sketches(rule.sets(batch["text"]), rule):
            ids = batch["doc_id"].to_numpy()[band.rows]
            yield band.keys.values, np.repeat(ids, band.keys.sizes)

    is_representative = col("doc_id") == col("class_id")
    representatives = classes.where(is_representative)
    unique_texts = anti_join_by_id(texts, classes.where(~is_representative))
    counts = count_shared_keys(
        unique_texts, extract_keys, representatives.agg(F.sum("keys")).first()[0] or 0
    )
    return skew_join(representatives, counts, "doc_id").where(
        col("shared") >= col("needed")
    )


def _build_shingle_sets(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "shingles": rule.sets(batch["text"]).to_binary(),
        }

    return materialize(map_slices(texts, encode_batch, "doc_id long, shingles binary"))


def _build_join_keys(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the join keys with their document count (``holders``) and group id (``team``).

    Matching documents share at least ``needed`` blocks, so prefix filtering can drop each
    document's ``needed - 1`` most frequent ones: both sides still keep their rarest shared block.
    Blocks that occur in exactly the same documents, as many do for near-duplicates, are merged
    into a single ``key``.
    """

    def explode_blocks(batch: pa.RecordBatch) -> dict:
        batch_sets = RaggedArray.from_binary(batch["shingles"], np.uint64)
        ids, chunks = batch["doc_id"].to_numpy(), []
        for band in compute_band_sketches(batch_sets, rule):
            metadata = np.array(
                [ids[band.rows], batch_sets.sizes[band.rows], band.bands, band.needed]
            )
            metadata_per_key = np.repeat(metadata, band.keys.sizes, axis=1)
            chunks.append(
                np.vstack([metadata_per_key, band.keys.values.view(np.int64)])
            )
        return dict(zip(columns, np.hstack(chunks), strict=True))

    columns = ("doc_id", "size", "band", "needed", "key")
    blocks = map_slices(
        sets, explode_blocks, ", ".join(f"{name} long" for name in columns), "shingles"
    )
    shared_keys = blocks.groupBy("key").count().where(col("count") > 1)
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("count"), "key"
    )
    ranked = skew_join(blocks, shared_keys, "key").withColumn(
        "place", row_number().over(frequency_window)
    )
    prefix_keys = materialize(
        ranked.where(col("place") >= col("needed")).select("doc_id", "size", "key")
    )
    id_hash = xxhash64("doc_id")
    key_stats = prefix_keys.groupBy("key").agg(
        bit_xor(id_hash).alias("all"),
        F.min(id_hash).alias("team"),
        count("*").alias("holders"),
    )
    join_keys = skew_join(prefix_keys, key_stats.where(col("holders") > 1), "key")
    return materialize(join_keys.drop("key").withColumnRenamed("all", "key").distinct())


def _assign_cells(keys: DataFrame) -> DataFrame:
    """Assign each document to a group (``team``) and a hash partition (``part`` of ``parts``)."""
    load = greatest(F.max("size") / _SHINGLES_PER_CELL, lit(1 / _CELL_DOCUMENTS))
    doc_groups = keys.groupBy("doc_id").agg(
        F.min("team").alias("team"), load.alias("load")
    )
    cell_counts = doc_groups.groupBy("team").agg(ceil(F.sum("load")).alias("parts"))
    part = pmod(xxhash64("team", "doc_id"), "parts").alias("part")
    return materialize(
        skew_join(doc_groups, cell_counts, "team").select(
            "doc_id", "team", "parts", part
        )
    )


def _build_tiles(group_pairs: DataFrame) -> DataFrame:
    """Expand group pairs into cell pairs, with a ``tile`` id per pair and a ``side`` per cell."""
    is_same_group = col("team") == col("other")
    part = col("part")
    other_part = col("other_part")
    min_other_part = when(is_same_group, part).otherwise(0)
    cell_pairs = (
        group_pairs.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .withColumn("part", part.cast("long"))
        .withColumn(
            "other_part", explode(sequence(min_other_part, col("other_parts") - 1))
        )
    )

    def build_cell(group_column: str, cell: Column, side: int) -> Column:
        return struct(
            col(group_column).alias("team"), cell.alias("part"), lit(side).alias("side")
        )

    cells = when(
        is_same_group & (part == other_part), array(build_cell("team", part, 0))
    ).otherwise(array(build_cell("team", part, 1), build_cell("other", other_part, 2)))
    tile_id = struct("team", "part", "other", "other_part").cast("string").alias("tile")
    return cell_pairs.select(tile_id, inline(cells))
