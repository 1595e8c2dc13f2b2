"""Near-duplicate removal using MinHash LSH, with exact verification on the full shingle sets.

1. A single pass computes each document's shingle set digest and the band keys of its fast
   similarity sketch (see ``sketching``). Documents with identical sets form an equivalence class
   represented by its lowest id, so exact duplicates cannot skew the buckets.
2. Classes that share a band key are candidates. Only their texts are shingled a second time.
3. Buckets are verified exactly, regardless of size (see ``circles``).

There are no false positives. A match is missed only if the two sketches share no band. With the
default settings, the false negative rate is one in seven million at the threshold and lower above.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode

from wardflow.llm.circles import filter_shared_buckets, find_verified_components
from wardflow.llm.corpus import (
    semi_join_by_id,
    deduplicate_by_id,
    settled,
    select_texts,
    drop_documents,
)
from wardflow.llm.parity import SimilarityRule
from wardflow.llm.sketching import Banding
from wardflow.llm.tasks import map_slices
from wardflow.llm.words import RaggedArray, mix64
from wardflow.operators.joins import skew_join
from wardflow.sources.scratch import materialize

DEFAULT_SIMILARITY = SimilarityRule(shingle_words=4, percent=80)

_SIGNATURES_SCHEMA = (
    "doc_id long, size long, digest long, second_digest long, keys array<long>"
)
_DIGEST_COLUMNS = ["digest", "second_digest"]
# Maximum number of membership matrix entries multiplied at once.
_MAX_MATRIX_ENTRIES = 1 << 22


@settled
def minhash_groups(
    docs: DataFrame,
    rule: SimilarityRule = DEFAULT_SIMILARITY,
    banding: Banding | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the lowest id in the connected component, and only that document is kept.
    The default banding is derived from the rule's threshold.

    Null texts and texts without words have no shingles and never match. Texts are not truncated.
    Rows are deduplicated by id and rows with a null id are excluded (see ``deduplicate_by_id``).
    Other columns are ignored. Empty input returns no rows.
    """
    texts = select_texts(deduplicate_by_id(docs))
    signatures = materialize(
        _compute_signatures(texts, rule, banding or Banding.for_threshold(rule.percent))
    )
    non_empty = signatures.where(col("size") > 0)
    duplicates = materialize(_copies(non_empty))

    representatives = skew_join(non_empty, duplicates, "doc_id", "left_anti")
    buckets = filter_shared_buckets(
        representatives.select("doc_id", "size", explode("keys").alias("key"))
    )
    sets = materialize(_sets(semi_join_by_id(texts, buckets), rule))
    find_edges = partial(_find_spanning_edges, percent=rule.percent)
    components = find_verified_components(buckets, sets, rule.percent, find_edges).toDF(
        "class_id", "lowest"
    )

    classes = skew_join(
        signatures.select("doc_id", "size"), duplicates, "doc_id", "left"
    )
    classes = classes.withColumn("class_id", coalesce("class_id", "doc_id"))
    component_id = coalesce("lowest", "class_id")
    return skew_join(classes, components, "class_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_minhash_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = DEFAULT_SIMILARITY,
    banding: Banding | None = None,
) -> DataFrame:
    """Keep one row per component (the lowest id) and any null-id rows, with all columns."""
    return drop_documents(docs, minhash_groups(docs, rule, banding).where(~col("kept")))


def _compute_signatures(
    texts: DataFrame, rule: SimilarityRule, banding: Banding
) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        sets = rule.sets(batch["text"])
        band_keys = banding.keys(sets).view(np.int64).ravel()
        return {
            "doc_id": batch["doc_id"],
            "size": sets.sizes,
            "digest": sets.sums(mix64(sets.values)).view(np.int64),
            "second_digest": sets.sums(mix64(~sets.values)).view(np.int64),
            "keys": pa.FixedSizeListArray.from_arrays(band_keys, banding.bands),
        }

    return map_slices(texts, compute_batch_signatures, _SIGNATURES_SCHEMA)


def _copies(signatures: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for documents with the same shingle set as a lower id."""
    classes = signatures.groupBy(_DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("class_id"), count("*").alias("members")
    )
    members = skew_join(signatures, classes.where(col("members") > 1), _DIGEST_COLUMNS)
    return members.where(col("doc_id") != col("class_id")).select("doc_id", "class_id")


def _sets(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "shingles": rule.sets(batch["text"]).to_binary(),
        }

    return map_slices(texts, encode_batch, "doc_id long, shingles binary")


def _find_spanning_edges(members: pa.Table, percent: int) -> dict:
    """Compare a cell's sets exactly and return edges to each connected component's first member."""
    ids = members["doc_id"].to_numpy()
    sets = RaggedArray.from_binary(members["shingles"], np.uint64)
    intersections = _intersection_sizes(sets)
    adjacency = 100 * intersections >= percent * (
        sets.sizes[:, None] + sets.sizes - intersections
    )
    np.fill_diagonal(adjacency, False)
    roots = np.arange(len(ids))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    is_non_root = roots != np.arange(len(ids))
    return {"a": ids[is_non_root], "b": ids[roots[is_non_root]]}


def _intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the membership matrix by its transpose.

    Only the off-diagonal entries are valid.
    """
    order = np.argsort(sets.values)
    sorted_values = sets.values[order]
    is_repeat = np.append(False, sorted_values[1:] == sorted_values[:-1])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    rows = sets.owners[order][is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_width = _MAX_MATRIX_ENTRIES // len(sets)
    for start in range(0, n_columns, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        membership = np.zeros(
            (len(sets), min(chunk_width, n_columns - start)), np.float32
        )
        membership[rows[chunk], columns[chunk] - start] = 1
        intersections += (membership @ membership.T).astype(np.int64)
    return intersections
