"""Detect benchmark items in training documents, using SimHash windows and exact verification.

Items are grouped into size classes 25% apart. For each class a window of about that size slides
over every document with a stride of a few words. Items are indexed at every offset, so wherever a
copy starts, some document window aligns with an item window. All fingerprints within the Hamming
radius are retrieved, and each candidate is verified by the fraction of the item's shingle weight
found in the item-sized span around it. Phrases that many items share get a low weight.

An edit in the middle of a copy affects all its item-sized windows, so short windows, which fit
between edits, are indexed too. Each break in a copy removes at least four of its five-word
shingles, so a copy that retains three quarters of them has ten consecutive intact words, which
contain a short window at any alignment. Case, punctuation and spacing differences are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from wardflow.llm.corpus import coalesce_to_empty, settled, select_texts
from wardflow.llm.screening import ShingleFilter
from wardflow.llm.simhash import HammingIndex, WindowHasher
from wardflow.llm.tasks import map_slices
from wardflow.llm.words import (
    HashIndex,
    RaggedArray,
    WordSpans,
    mix64,
    ranges,
    hash_windows,
    shingles,
)
from wardflow.operators.joins import anti_join, skew_join, union_all
from wardflow.sources.scratch import materialize

_LEAKS_SCHEMA = (
    "doc_id long, text_hash long, item_id long, first_word long, similarity double"
)
_WINDOW_BATCH_SIZE = 1 << 13
_SHINGLE_BATCH_SIZE = 1 << 20
# The length of a short window in shingles, and its stride in words.
_SHORT_SHINGLES = 4
_SHORT_STRIDE = 3


@dataclass(frozen=True)
class MatchConfig:
    """Settings that decide when a document span counts as a copy of a benchmark item.

    ``radius`` is the maximum Hamming distance, out of 64 bits, for a candidate window. Up to 3, a
    window is indexed once per Hamming block. Beyond that the index grows steeply, which is only
    worthwhile with a ``min_similarity`` well below the default.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")


@settled
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each leak's ``doc_id``, ``item_id``, and best ``first_word`` and ``similarity``.

    ``benchmark`` has ``item_id`` and ``text``. It is indexed and broadcast in blocks of about
    ``block_bytes``. The documents are read once and not shuffled: with several blocks, only the
    candidate texts selected by a ``ShingleFilter`` of the whole benchmark are searched. The result
    does not depend on the block size.

    Items with the same text are reported under their lowest id. Null texts and texts without
    words match nothing, and an item shorter than a shingle must occur in full. Ties between spans
    go to the earliest. Each row is searched independently, and ``text_hash`` distinguishes rows
    with null or duplicate ids. If either table is empty, so is the result.
    """
    item_texts = benchmark.select(
        col("item_id").cast("long"), coalesce_to_empty("text")
    )
    items = materialize(
        item_texts.groupBy("text").agg(F.min("item_id").alias("item_id"))
    )
    count, total_bytes = items.agg(F.count("*"), F.sum(octet_length("text"))).first()
    num_blocks = max(1, -(-(total_bytes or 0) // block_bytes))
    items = items.withColumn("block", pmod(xxhash64("text"), lit(num_blocks)))
    common_shingles = materialize(_find_common_shingles(items, matching.shingle_words))

    def iter_blocks() -> Iterator[tuple[pa.Table, pa.Table]]:
        for block in range(num_blocks):
            in_block = col("block") == block
            yield items.where(in_block).toArrow(), common_shingles.where(
                in_block
            ).toArrow()

    texts = select_texts(docs).select("*", _text_hash())
    if num_blocks > 1:
        prefilter = ShingleFilter(total_bytes)
        for block in iter_blocks():
            _add_to_prefilter(prefilter, *block, count, matching)
        texts = _prefilter_texts(texts, prefilter)
    return union_all(
        _search(texts, ItemIndex(*block, count, matching)) for block in iter_blocks()
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag, matched item count and best similarity.

    Rows with the same id are aggregated, and rows with a null id are dropped.
    """
    leaks = (
        find_leaks(docs, benchmark, matching)
        .groupBy("doc_id", "item_id")
        .max("similarity")
    )
    summary = (
        leaks.toDF("doc_id", "item_id", "best")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), F.max("best").alias("similarity"))
    )
    ids = select_texts(docs).select("doc_id").dropna().distinct()
    joined = skew_join(ids, summary, "doc_id", "left").fillna(0)
    contaminated = (col("n_items") > 0).alias("contaminated")
    return joined.select("doc_id", contaminated, "n_items", "similarity")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return uncontaminated rows unchanged. Rows with duplicate or null ids are checked by text."""
    keyed = docs.select(
        struct(col("doc_id").cast("long").alias("doc_id"), _text_hash()).alias("key"),
        struct("*").alias("row"),
    )
    leaks = find_leaks(docs, benchmark, matching)
    contaminated_keys = leaks.select(struct("doc_id", "text_hash").alias("key"))
    return anti_join(keyed, contaminated_keys, "key").select("row.*")


def _text_hash() -> Column:
    return xxhash64(coalesce_to_empty("text")).alias("text_hash")


def _find_common_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return, per ``block``, its shingles found in several ``items`` of the whole benchmark."""

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        ngrams = shingles(WordSpans.folded(batch["text"]).hashes(), width).distinct()
        return {
            "block": batch["block"].take(ngrams.owners),
            "shingle": ngrams.values.view(np.int64),
        }

    block_counts = (
        map_slices(items, explode_shingles, "block long, shingle long")
        .groupBy("block", "shingle")
        .count()
    )
    with_totals = block_counts.withColumn(
        "items", F.sum("count").over(Window.partitionBy("shingle"))
    )
    return with_totals.where(col("items") > 1).drop("count")


def _compute_shingle_weights(
    words: RaggedArray, common_shingles: pa.Table, count: int, width: int
) -> tuple[RaggedArray, np.ndarray]:
    """Return each item's distinct shingles and their IDF weights over ``count`` items."""
    ngrams = shingles(words, width).distinct()
    common_shingles = common_shingles.sort_by("shingle")
    shared = common_shingles["shingle"].to_numpy()
    frequencies = np.ones(len(ngrams.values))
    is_shared = np.isin(ngrams.values.view(np.int64), shared)
    positions = np.searchsorted(shared, ngrams.values.view(np.int64)[is_shared])
    frequencies[is_shared] = common_shingles["items"].to_numpy()[positions]
    # Round to whole numbers so that totals do not depend on summation order.
    return ngrams, np.ceil(1000 * np.log1p(count / frequencies))


def _insertion_margin(lengths: np.ndarray) -> np.ndarray:
    """Return half the number of words that insertions may add to a copy of an item."""
    return lengths // 8


def _add_to_prefilter(
    prefilter: ShingleFilter,
    items: pa.Table,
    common_shingles: pa.Table,
    count: int,
    matching: MatchConfig,
) -> None:
    """Add a block's shingles to the prefilter, with the minimum hits a verified span can have."""
    words = WordSpans.folded(items["text"].combine_chunks()).hashes()
    words = words.take(np.flatnonzero(words.sizes))
    ngrams, weights = _compute_shingle_weights(
        words, common_shingles, count, matching.shingle_words
    )
    max_weights = np.maximum.reduceat(weights, ngrams.bounds[:-1])
    min_hits = (matching.min_similarity * ngrams.sums(weights) // max_weights).astype(
        np.int64
    )
    widths = np.minimum(words.sizes, matching.shingle_words)
    prefilter.add(ngrams.values)
    prefilter.expect(
        widths,
        np.maximum(min_hits, 1),
        words.sizes + 2 * _insertion_margin(words.sizes) - widths + 1,
    )


def _prefilter_texts(texts: DataFrame, prefilter: ShingleFilter) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(prefilter)

    def filter_batch(batch: pa.RecordBatch) -> dict:
        filtered = batch.filter(
            broadcast_filter.value.suspects(WordSpans.folded(batch["text"]).hashes())
        )
        return dict(zip(filtered.column_names, filtered.columns, strict=True))

    candidates = materialize(
        map_slices(texts, filter_batch, "doc_id long, text string, text_hash long")
    )
    broadcast_filter.destroy()
    return candidates


def _search(texts: DataFrame, index: ItemIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)

    def search_batch(batch: pa.RecordBatch) -> dict:
        rows, item_ids, first_words, similarities = broadcast_index.value.search(
            batch["text"]
        )
        return {
            "doc_id": batch["doc_id"].take(rows),
            "text_hash": batch["text_hash"].take(rows),
            "item_id": item_ids,
            "first_word": first_words,
            "similarity": similarities,
        }

    leaks = materialize(map_slices(texts, search_batch, _LEAKS_SCHEMA))
    broadcast_index.destroy()
    return leaks


@dataclass(frozen=True)
class _SizeClass:
    """The indexed windows of one size, with each window's item and its offset in that item."""

    window: int
    stride: int
    items: np.ndarray
    offsets: np.ndarray
    index: HammingIndex


def _size_class_lower_bounds(max_length: int, shingle_words: int) -> list[int]:
    """Return each size class's minimum word count. Each length below a shingle is its own class."""
    bounds = [1]
    while bounds[-1] <= max_length:
        bounds.append(
            bounds[-1] + 1 if bounds[-1] < shingle_words else -(-bounds[-1] * 5 // 4)
        )
    return bounds


class ItemIndex:
    """Index of the window fingerprints and weighted shingles of one block of benchmark items."""

    def __init__(
        self,
        items: pa.Table,
        common_shingles: pa.Table,
        count: int,
        matching: MatchConfig,
    ) -> None:
        self._matching = matching
        self._ids = items["item_id"].combine_chunks()
        words = WordSpans.folded(items["text"].combine_chunks())
        self._lengths = np.diff(words.bounds)
        hasher = WindowHasher(words, int(self._lengths.max(initial=1)))
        self._classes = list(self._size_classes(hasher))

        ngrams, weights = _compute_shingle_weights(
            hasher.words, common_shingles, count, matching.shingle_words
        )
        self._total_weights = ngrams.sums(weights)
        keys = _pair_keys(ngrams.values, ngrams.owners)
        order = np.argsort(keys)
        self._shingles = HashIndex(keys[order])
        self._weights = weights[order]

    def _size_classes(self, hasher: WindowHasher) -> Iterator[_SizeClass]:
        bounds = _size_class_lower_bounds(
            self._lengths.max(initial=0), self._matching.shingle_words
        )
        for lower, upper in zip(bounds, bounds[1:], strict=False):
            members = np.flatnonzero((self._lengths >= lower) & (self._lengths < upper))
            if len(members):
                stride = max(1, lower // 5)
                yield self._windows(hasher, members, lower - stride + 1, stride)
        short_window = self._matching.shingle_words + _SHORT_SHINGLES - 1
        if len(members := np.flatnonzero(self._lengths >= short_window)):
            yield self._windows(hasher, members, short_window, _SHORT_STRIDE)

    def _windows(
        self, hasher: WindowHasher, members: np.ndarray, window: int, stride: int
    ) -> _SizeClass:
        counts = self._lengths[members] - window + 1
        items = np.repeat(members, counts)
        offsets = ranges(np.zeros_like(counts), counts)
        starts = hasher.words.bounds[items] + offsets
        chunks = np.split(
            starts, range(_WINDOW_BATCH_SIZE, len(starts), _WINDOW_BATCH_SIZE)
        )
        fingerprints = np.concatenate(
            [hasher.fingerprints(chunk, chunk + window) for chunk in chunks]
        )
        # Deduplicate identical windows in highly repetitive items, keeping the first.
        dedup_keys = _pair_keys(fingerprints, items * stride + offsets % stride)
        first_indices = np.unique(dedup_keys, return_index=True)[1]
        locations = items[first_indices].astype(np.int32), offsets[
            first_indices
        ].astype(np.int32)
        index = HammingIndex(fingerprints[first_indices], self._matching.radius)
        return _SizeClass(window, stride, *locations, index)

    def search(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Return the row, item id, first word and similarity of the best span per text and item."""
        max_window = max((size.window for size in self._classes), default=1)
        hasher = WindowHasher(WordSpans.folded(texts), max_window)
        spans = [np.zeros((0, 3), np.int64)]
        scores = [np.zeros(0)]
        for size in self._classes:
            for candidates in self._candidates(hasher, size):
                scores_by_shift = [
                    self._similarities(hasher.words, *candidates.T, shift)
                    for shift in (-1, 0, 1)
                ]
                similarities = np.max(scores_by_shift, axis=0)
                is_match = similarities >= self._matching.min_similarity
                spans.append(candidates[is_match])
                scores.append(similarities[is_match])
        (rows, items, starts), scores = np.concatenate(spans).T, np.concatenate(scores)
        order = np.lexsort((starts, -scores, items, rows))
        best = order[
            np.unique((rows * len(self._ids) + items)[order], return_index=True)[1]
        ]
        return (
            rows[best],
            self._ids.take(items[best]),
            np.maximum(starts[best], 0),
            scores[best],
        )

    def _candidates(
        self, hasher: WindowHasher, size: _SizeClass
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidates: row, item, and word offset at which the item would start."""
        words = hasher.words
        window_counts = -(-np.maximum(words.sizes - size.window, 0) // size.stride) + (
            words.sizes > 0
        )
        rows = np.repeat(np.arange(len(words)), window_counts)
        offsets = size.stride * ranges(np.zeros_like(window_counts), window_counts)
        for batch_start in range(0, len(rows), _WINDOW_BATCH_SIZE):
            batch_rows, batch_offsets = (
                array[batch_start : batch_start + _WINDOW_BATCH_SIZE]
                for array in (rows, offsets)
            )
            starts = words.bounds[batch_rows] + batch_offsets
            ends = np.minimum(starts + size.window, words.bounds[batch_rows + 1])
            query_idx, match_idx = size.index.within_radius(
                hasher.fingerprints(starts, ends)
            )
            if len(query_idx):
                aligned = [
                    batch_rows[query_idx],
                    size.items[match_idx],
                    batch_offsets[query_idx] - size.offsets[match_idx],
                ]
                candidates = np.unique(np.column_stack(aligned), axis=0)
                batch_ids = (
                    np.cumsum(self._lengths[candidates[:, 1]]) // _SHINGLE_BATCH_SIZE
                )
                yield from np.split(candidates, np.flatnonzero(np.diff(batch_ids)) + 1)

    def _similarities(
        self,
        words: RaggedArray,
        rows: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        shift: int,
    ) -> np.ndarray:
        """Return the fraction of each item's shingle weight in its span, padded for insertions.

        ``shift`` puts the padding before the item (-1), on both sides (0), or after it (1).
        """
        lengths = self._lengths[items]
        width = min(self._matching.shingle_words, lengths[0])
        span_starts = np.maximum(starts + (shift - 1) * _insertion_margin(lengths), 0)
        span_ends = np.minimum(
            starts + lengths + (shift + 1) * _insertion_margin(lengths),
            words.sizes[rows],
        )
        counts = np.maximum(span_ends - span_starts - width + 1, 0)
        span_ids = np.repeat(np.arange(len(rows)), counts)
        ngrams = hash_windows(
            words.values, ranges(words.bounds[rows] + span_starts, counts), width
        )
        positions = self._shingles.find(_pair_keys(ngrams, items[span_ids]))
        hits = np.unique((span_ids * len(self._weights) + positions)[positions >= 0])
        span_ids, positions = np.divmod(hits, len(self._weights))
        return (
            np.bincount(span_ids, self._weights[positions], len(rows))
            / self._total_weights[items]
        )


def _pair_keys(hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return hashes ^ mix64(numbers.astype(np.uint64))
