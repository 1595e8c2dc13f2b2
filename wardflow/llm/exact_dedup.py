"""Exact deduplication using polynomial fingerprints computed per chunk.

The fingerprint of bytes ``b`` is the sum of ``b[i] * base**i`` modulo a prime. A chunk at byte
offset ``n`` contributes its own fingerprint times ``base**n``, so the chunks of a large document
can be hashed in separate tasks and summed. Fingerprints only identify candidate duplicates: each
candidate is then verified, chunk by chunk, against the document being retained.
"""

from __future__ import annotations

from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, octet_length, replace, struct

from wardflow.llm.corpus import (
    semi_join_by_id,
    deduplicate_by_id,
    settled,
    select_texts,
    drop_documents,
)
from wardflow.llm.tasks import map_slices
from wardflow.llm.words import WHITE_SPACE, RaggedArray
from wardflow.operators.joins import anti_join, semi_join, skew_join, union_all
from wardflow.sources.scratch import materialize

CHUNK_BYTES = 1 << 16
# One (base, modulus) pair per polynomial hash. Each modulus is a prime below 2**31.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_664_525_011, 2_147_483_629))

# Summing the terms of a larger chunk could overflow 64 bits.
_MAX_CHUNK_BYTES = 1 << 24

Polynomials = tuple[tuple[int, int], ...]


def normalize_text(text: Column, ignored: str = WHITE_SPACE) -> Column:
    """Remove the ``ignored`` characters and return the text as UTF-8 bytes."""
    return reduce(lambda acc, char: replace(acc, lit(char)), ignored, text).cast(
        "binary"
    )


@settled
def exact_duplicates(
    docs: DataFrame,
    ignored: str = WHITE_SPACE,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Texts are duplicates if they differ only in ``ignored`` characters. Each group retains the text
    with the most characters, with ties broken by lowest id. Null, empty and blank texts are equal.
    Rows that share an id count as one document and rows with a null id are excluded (see
    ``deduplicate_by_id``). Empty input returns no rows.
    """
    texts = select_texts(deduplicate_by_id(docs))
    candidates = _with_candidate_keep_ids(
        materialize(fingerprints(texts, ignored, chunk_bytes, polynomials))
    )
    texts_to_verify = semi_join_by_id(texts, candidates.where(col("claimants") > 1))
    chunks = materialize(
        _split_into_chunks(_to_single_chunks(texts_to_verify, ignored), chunk_bytes)
    )

    # Regroup hash collisions among themselves until every text matches its retained document.
    verified = []
    while not (
        collisions := materialize(_find_hash_collisions(candidates, chunks))
    ).isEmpty():
        verified.append(anti_join(candidates, collisions, "doc_id"))
        candidates = _with_candidate_keep_ids(
            semi_join(candidates, collisions, "doc_id")
        )

    members = union_all([*verified, candidates]).select("doc_id", "keep_id")
    sizes = members.groupBy("keep_id").agg(count("*").alias("group_size"))
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    return skew_join(members, sizes, "keep_id").select(
        "doc_id", "keep_id", "group_size", is_kept
    )


def drop_exact_duplicates(docs: DataFrame, ignored: str = WHITE_SPACE) -> DataFrame:
    """Return the deduplicated documents with all columns. Rows with a null id are retained."""
    return drop_documents(docs, exact_duplicates(docs, ignored).where(~col("kept")))


def fingerprints(
    docs: DataFrame,
    ignored: str = WHITE_SPACE,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Polynomials = POLYNOMIALS,
) -> DataFrame:
    """Return ``chars`` and a chunk-size-independent ``fingerprint`` for each unique ``doc_id``."""
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"a chunk has 1 to {_MAX_CHUNK_BYTES} bytes")
    texts = select_texts(docs)
    is_large = octet_length("text") > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        _to_single_chunks(texts.where(is_large), ignored), chunk_bytes
    )
    chunks = union_all(
        [
            _to_single_chunks(texts.where(~is_large), ignored),
            large_doc_chunks.repartition("doc_id", "position"),
        ]
    )
    term_cols = [f"term_{i}" for i in range(len(polynomials))]
    schema = ", ".join(
        f"{name} long" for name in ("doc_id", "chars", "size", *term_cols)
    )
    chunk_hashes = map_slices(
        chunks, partial(_compute_shifted_hashes, polynomials), schema, "content"
    )
    term_sums = [
        (F.sum(term_col) % modulus).alias(term_col)
        for term_col, (_, modulus) in zip(term_cols, polynomials, strict=True)
    ]
    fingerprint = struct(F.sum("size").alias("size"), *term_sums).alias("fingerprint")
    return chunk_hashes.groupBy("doc_id").agg(
        F.max("chars").alias("chars"), fingerprint
    )


def _to_single_chunks(texts: DataFrame, ignored: str) -> DataFrame:
    """Normalize each text and return it as a single chunk."""
    return texts.select(
        "doc_id",
        length("text").cast("long").alias("chars"),
        lit(0).cast("long").alias("position"),
        normalize_text(col("text"), ignored).alias("content"),
    )


def _split_into_chunks(contents: DataFrame, chunk_bytes: int) -> DataFrame:
    def split_batch(batch: pa.RecordBatch) -> dict:
        chunks, row_indices, offsets = RaggedArray.from_binary(
            batch["content"], np.uint8
        ).cut(chunk_bytes)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "chars": batch["chars"].take(row_indices),
            "position": offsets,
            "content": chunks.to_binary(),
        }

    schema = "doc_id long, chars long, position long, content binary"
    return map_slices(contents, split_batch, schema, "content")


def _compute_shifted_hashes(polynomials: Polynomials, batch: pa.RecordBatch) -> dict:
    chunks = RaggedArray.from_binary(batch["content"], np.uint8)
    coefficients = RaggedArray(chunks.values.astype(np.int64), chunks.bounds)
    spans = list(zip(batch["position"].to_pylist(), chunks.sizes.tolist(), strict=True))
    columns = {"doc_id": batch["doc_id"], "chars": batch["chars"], "size": chunks.sizes}
    for i, (base, modulus) in enumerate(polynomials):
        powers = _modular_powers(base, modulus, int(chunks.sizes.max()).bit_length())
        columns[f"term_{i}"] = [
            int(coefficients[chunk_index].dot(powers[:size]))
            * pow(base, offset, modulus)
            % modulus
            for chunk_index, (offset, size) in enumerate(spans)
        ]
    return columns


@cache
def _modular_powers(base: int, modulus: int, doublings: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    for _ in range(doublings):
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), modulus) % modulus]
        )
    return powers


def _with_candidate_keep_ids(fingerprints_df: DataFrame) -> DataFrame:
    """Add each fingerprint's candidate ``keep_id`` and document count (``claimants``)."""
    keep_id = F.min(struct(-col("chars"), "doc_id"))["doc_id"].alias("keep_id")
    groups = fingerprints_df.groupBy("fingerprint").agg(
        keep_id, count("*").alias("claimants")
    )
    candidates = fingerprints_df.select("doc_id", "chars", "fingerprint")
    return materialize(skew_join(candidates, groups, "fingerprint"))


def _find_hash_collisions(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the ids of documents that differ from their ``keep_id`` document in any chunk.

    Chunks stream through a skew join, which Spark splits when a ``keep_id`` has many duplicates.
    """
    duplicates = candidates.where(col("doc_id") != col("keep_id")).select(
        "doc_id", "keep_id"
    )
    chunks = chunks.select("doc_id", "position", "content")
    originals = chunks.toDF("keep_id", "position", "original")
    pairs = skew_join(
        skew_join(chunks, duplicates, "doc_id"), originals, ["keep_id", "position"]
    )
    return pairs.where(col("content") != col("original")).select("doc_id").distinct()
