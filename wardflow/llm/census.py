"""Count, for each document, how many of its keys occur anywhere else in the corpus.

There is about one key per word of the corpus, and nearly all are unique. To reduce shuffle size,
keys are packed as 32-bit residues under a bucket number that encodes further bits. Keys that
collide on those bits count as shared: a count may be slightly too high, but is never too low.

The bucket count grows with the corpus, until a task would emit a single key per bucket. Keys are
then shuffled in two stages, first to a coarse bucket and then to their final one, so that packed
rows stay large. Neither path misses a shared key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, xxhash64

from wardflow.llm.tasks import ship_library, split_batches
from wardflow.llm.words import HashIndex, RaggedArray, mix64

KeyExtractor = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]

_KEYS_PER_BUCKET = 1 << 19
_KEYS_PER_SHIPMENT = 1 << 20
# With more buckets than this, per-row overhead would dominate the size of the packed rows.
_MAX_DIRECT_BUCKETS = 1 << 14
_PACKED_KEYS_SCHEMA = "bucket long, residues binary, owners binary"


def count_shared_keys(
    texts: DataFrame, extract_keys: KeyExtractor, total_keys: int
) -> DataFrame:
    """Return ``doc_id`` and its number of ``shared`` keys, for the documents that have any.

    ``extract_keys`` maps a batch of texts to arrays of 64-bit keys and their document ids.
    """
    ship_library(texts.sparkSession)
    num_buckets = total_keys // _KEYS_PER_BUCKET + 1
    if num_buckets <= _MAX_DIRECT_BUCKETS:
        packed = _extract_packed_keys(texts, extract_keys, num_buckets, np.uint32)
    else:
        num_coarse = isqrt(num_buckets)
        num_splits = total_keys // (num_coarse * _KEYS_PER_SHIPMENT) + 1
        packed = _repartition_packed_keys(
            _extract_packed_keys(texts, extract_keys, num_coarse, np.uint64),
            num_splits,
            num_buckets,
        )
    doc_ids = packed.groupBy("bucket").applyInArrow(
        _find_docs_with_shared_keys, "doc_id long"
    )
    return doc_ids.groupBy("doc_id").agg(count("*").alias("shared"))


def _extract_packed_keys(
    texts: DataFrame, extract_keys: KeyExtractor, num_buckets: int, width: type
) -> DataFrame:
    """Extract the texts' keys and pack them by bucket, truncated to the integer type ``width``."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches, "text"):
            buffer.extend(extract_keys(batch))
            if sum(len(keys) for keys, _ in buffer) >= _KEYS_PER_SHIPMENT:
                yield _pack_keys(buffer, num_buckets, width)
                buffer = []
        if buffer:
            yield _pack_keys(buffer, num_buckets, width)

    # Sort the rows because a retried task must produce the same batches.
    return texts.sortWithinPartitions("doc_id").mapInArrow(
        pack_partition, _PACKED_KEYS_SCHEMA
    )


def _repartition_packed_keys(
    coarse_packed: DataFrame, num_splits: int, num_buckets: int
) -> DataFrame:
    """Repack 64-bit keys into final buckets. Each split of a coarse bucket gets about one batch."""

    def repack(parcels: pa.Table) -> pa.Table:
        keys, doc_ids = _unpack_keys(parcels, np.uint64)
        order = np.argsort(doc_ids)
        return pa.table(
            _pack_keys([(keys[order], doc_ids[order])], num_buckets, np.uint32)
        )

    salted = coarse_packed.withColumn(
        "depot", pmod(xxhash64("residues"), lit(num_splits))
    )
    return salted.groupBy("bucket", "depot").applyInArrow(repack, _PACKED_KEYS_SCHEMA)


def _pack_keys(
    chunks: list[tuple[np.ndarray, np.ndarray]], num_buckets: int, width: type
) -> pa.RecordBatch:
    keys, doc_ids = map(np.concatenate, zip(*chunks, strict=True))
    _salt_frequent_keys(keys, salt=mix64(doc_ids[:1].view(np.uint64)))
    bucket_ids = ((keys >> 32) * np.uint64(num_buckets) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, sizes = np.unique(bucket_ids[order], return_counts=True)
    residues = RaggedArray.of_sizes(keys[order].astype(width), sizes)
    ids = RaggedArray.of_sizes(doc_ids[order], sizes)
    compressor = zstandard.ZstdCompressor(level=1)
    deltas = [compressor.compress(np.diff(ids[i], prepend=0)) for i in range(len(ids))]
    return pa.record_batch(
        {
            "bucket": used_buckets.astype(np.int64),
            "residues": residues.to_binary(),
            "owners": deltas,
        }
    )


def _unpack_keys(parcels: pa.Table, width: type) -> tuple[np.ndarray, np.ndarray]:
    deltas = map(zstandard.ZstdDecompressor().decompress, parcels["owners"].to_pylist())
    doc_ids = np.concatenate(
        [np.frombuffer(chunk, np.int64).cumsum() for chunk in deltas]
    )
    return RaggedArray.from_binary(parcels["residues"], width).values, doc_ids


def _salt_frequent_keys(keys: np.ndarray, salt: np.ndarray) -> None:
    """Salt, in place, all but two occurrences of each key seen four or more times in a batch.

    They all get the same salt, so the original and the salted key both still count as shared,
    while a hot key no longer skews its original bucket.
    """
    sorted_keys = np.sort(keys)
    hot_key_ids = HashIndex(
        np.unique(sorted_keys[3:][sorted_keys[3:] == sorted_keys[:-3]])
    ).find(keys)
    positions = np.flatnonzero(hot_key_ids >= 0)
    positions = positions[np.argsort(hot_key_ids[positions], kind="stable")]
    to_salt = positions[2:][hot_key_ids[positions[2:]] == hot_key_ids[positions[:-2]]]
    keys[to_salt] = mix64(keys[to_salt] ^ salt)


def _find_docs_with_shared_keys(parcels: pa.Table) -> pa.Table:
    residues, doc_ids = _unpack_keys(parcels, np.uint32)
    sorted_entries = np.sort(
        residues.astype(np.uint64) << 32 | np.arange(len(doc_ids), dtype=np.uint64)
    )
    same_as_next = np.append(
        sorted_entries[1:] >> 32 == sorted_entries[:-1] >> 32, False
    )
    shared = sorted_entries[same_as_next | np.roll(same_as_next, 1)]
    return pa.table({"doc_id": doc_ids[shared.astype(np.uint32)]})
