"""Partition documents into shards of equal byte size and similar metadata using a k-d tree.

Each tree node covers a range of shards. It is split on the metadata column with the widest spread,
at the weighted median that gives each half bytes in proportion to its shard count. Reads filtered
by language or source then touch few shards. Only DataFrame functions are used, texts are read once,
and only the tree itself, at most one row per shard, is collected to the driver.

Duplicate texts are treated as one point. If a duplicate group straddles a median, the whole group
is assigned to a half with enough capacity and the median of the remaining points is recomputed.
This keeps duplicates co-located and shards balanced. A group is split only if neither half fits it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    col,
    concat,
    crc32,
    get,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wardflow.functions.logic import collection_literal
from wardflow.llm.corpus import coalesce_to_empty, settled, workspace
from wardflow.operators.joins import anti_join, semi_join, skew_join, union_all
from wardflow.operators.numbering import number_rows
from wardflow.session import run_concurrently
from wardflow.sources.scratch import materialize

# Bytes stored per document in addition to its text, for the id.
ROW_OVERHEAD = 8

_KEY_BITS = 62
_BINS = 4096
# Accept a split that misses its median by less than this fraction of a shard.
_BALANCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class _Axis:
    """A metadata column encoded as sort keys: the value's rank followed by tie-breaker bits."""

    values: int

    @property
    def tie_bits(self) -> int:
        return _KEY_BITS - self.values.bit_length()

    def width(self, low: int, high: int) -> float:
        """Return the fraction of the column's distinct values that lies between two keys."""
        return ((high >> self.tie_bits) - (low >> self.tie_bits)) / self.values


@dataclass(frozen=True)
class _SplitSearch:
    """Search state for a split located ``wanted`` bytes into the key range ``low`` to ``high``.

    If ``group`` is set to a duplicate group's key, the range refers to that group's member keys.
    """

    low: int
    high: int
    wanted: int
    group: int | None = None


@dataclass
class _Split:
    """A node split. Points at or above (``key``, ``member``) go to the upper half.

    Groups in ``down`` or ``up`` are pinned to the lower or upper half regardless of their key.
    ``rooms`` holds the remaining byte capacity of the lower and upper halves for all other points.
    """

    axis: int
    span: tuple[int, int]
    rooms: list[int]
    key: int = 0
    member: int = 0
    down: list[int] = field(default_factory=list)
    up: list[int] = field(default_factory=list)

    def begin(self) -> _SplitSearch | None:
        """Start a search over the unpinned points, or finalize the split if one half is full."""
        if min(self.rooms) > 0:
            return _SplitSearch(*self.span, self.rooms[0])
        self.key = self.span[0] if self.rooms[0] <= 0 else self.span[1] + 1
        return None

    def settle(
        self, search: _SplitSearch, size: int, is_group: bool, slack: float
    ) -> _SplitSearch | None:
        """Resolve the point containing the median. Return the next search, or None when done."""
        nearer_half = int(2 * search.wanted < size)
        boundary = search.low + 1 - nearer_half
        if search.group is not None:
            self.key, self.member = search.group, boundary
            return None
        if not is_group or min(search.wanted, size - search.wanted) <= slack:
            self.key = boundary
            return None
        for half in (nearer_half, 1 - nearer_half):
            if size <= self.rooms[half] + slack:
                (self.up if half else self.down).append(search.low)
                self.rooms[half] -= size
                return self.begin()
        return _SplitSearch(0, 1 << _KEY_BITS, search.wanted, group=search.low)


@settled
def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 256 << 20,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    Slots are consecutive from 0 within a shard. If ``shards`` is omitted, it is derived from
    ``target_bytes``. Ties on every dimension are broken by a hash. Duplicate texts use the metadata
    of their lowest id and share a shard, unless they fit in neither half of a split.

    Null text is treated as empty, and null metadata sorts first. Duplicate rows and rows with null
    ids each get a slot. Texts are never split, so one that is larger than a shard leaves other
    shards smaller or empty. Empty input returns no rows.
    """
    if (shards is not None and shards < 1) or target_bytes < 1 or not dimensions:
        raise ValueError(
            "sharding needs a dimension and a positive number and size of shards"
        )
    metadata = [
        col(name).alias(f"value_{axis}") for axis, name in enumerate(dimensions)
    ]
    rows = materialize(
        docs.select(
            *_row_identity_columns(),
            xxhash64(coalesce_to_empty("text").cast("binary")).alias("text_hash"),
            struct("doc_id", *metadata).alias("metadata"),
        )
    )
    total_bytes = rows.agg(F.sum("size")).first()[0] or 1
    shards = shards or -(-total_bytes // target_bytes)
    points, axes = _add_axis_keys(_with_group_metadata(rows), len(dimensions))

    # Map each node, identified by its first shard, to its shard count.
    points, nodes = points.withColumn("shard", lit(0)), {0: shards}
    while nodes := {node: count for node, count in nodes.items() if count > 1}:
        points = _split_nodes(
            points, nodes, axes, slack=_BALANCE_TOLERANCE * total_bytes / shards
        )
        upper_nodes = {
            node + count // 2: count - count // 2 for node, count in nodes.items()
        }
        nodes = {node: count // 2 for node, count in nodes.items()} | upper_nodes
    return _with_slots(points.select("doc_id", "size", "text_crc32", "shard"))


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write each row once, as a ``document`` struct, to its assigned ``shard=<n>`` partition.

    ``assignment`` must have been computed from ``docs``. Rows with the same id and text, including
    null ids, are matched one-to-one with their slots. A large shard is written by multiple tasks,
    and reading its files in name order preserves ``slot`` order.
    """
    keyed_docs = docs.select(
        struct(*_row_identity_columns()).alias("key"), struct("*").alias("document")
    )
    join_key = struct("doc_id", "size", "text_crc32").alias("key")
    slots = assignment.select(join_key, "shard", "slot")
    with workspace(docs.sparkSession):
        duplicate_keys = materialize(
            slots.groupBy("key").count().where(col("count") > 1)
        )
        matched = [
            skew_join(keyed_docs, anti_join(slots, duplicate_keys, "key"), "key")
        ]
        if not duplicate_keys.isEmpty():
            matched.append(
                _match_rows_to_slots(
                    *(
                        semi_join(df, duplicate_keys, "key")
                        for df in (keyed_docs, slots)
                    )
                )
            )
        ordered = (
            union_all(matched)
            .select("shard", "slot", "document")
            .orderBy("shard", "slot")
        )
        ordered.write.partitionBy("shard").parquet(output_dir)


def _row_identity_columns() -> list[Column]:
    """Return the columns that identify a row in a shard assignment."""
    content = coalesce_to_empty("text").cast("binary")
    size = length(content).cast("long") + ROW_OVERHEAD
    return [col("doc_id"), size.alias("size"), crc32(content).alias("text_crc32")]


def _match_rows_to_slots(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """Join rows one-to-one to slots within each ``key``, for any number of duplicates."""
    with_tiebreaker = materialize(rows.withColumn("tie", monotonically_increasing_id()))
    numbered = number_rows(with_tiebreaker, ["key", "tie"], "turn")
    return numbered.join(
        number_rows(slots, ["key", "shard", "slot"], "turn"), ["key", "turn"]
    )


def _with_group_metadata(rows: DataFrame) -> DataFrame:
    """Give duplicate texts the same metadata and ``tie``, plus a ``member`` key per document."""
    groups = rows.groupBy("text_hash").agg(F.min("metadata").alias("metadata"))
    grouped = skew_join(rows.drop("metadata"), groups, "text_hash")
    member = shiftrightunsigned(xxhash64("doc_id"), 64 - _KEY_BITS)
    return materialize(grouped.withColumns({"tie": col("text_hash"), "member": member}))


def _add_axis_keys(rows: DataFrame, num_axes: int) -> tuple[DataFrame, list[_Axis]]:
    """Add a sort key per dimension. Ranking makes strings and numbers of any scale comparable."""

    def get_axis_value(axis: int) -> Column:
        # Wrap the value in a struct to make the join null-safe.
        return struct(f"metadata.value_{axis}").alias("value")

    def rank_axis_values(axis: int) -> tuple[DataFrame, _Axis]:
        ranks = number_rows(
            rows.select(get_axis_value(axis)).distinct(), ["value"], "rank", after=-1
        )
        return ranks, _Axis(ranks.count())

    rankings = run_concurrently(rows.sparkSession, rank_axis_values, range(num_axes))
    points = rows
    for idx, (ranks, axis) in enumerate(rankings):
        key = shiftleft("rank", axis.tie_bits) + shiftrightunsigned(
            "tie", 64 - axis.tie_bits
        )
        points = skew_join(
            points.withColumn("value", get_axis_value(idx)), ranks, "value"
        )
        points = points.withColumn(f"key_{idx}", key).drop("value", "rank")
    pruned = points.drop("metadata", "text_hash", "tie")
    return materialize(pruned), [axis for _, axis in rankings]


def _split_nodes(
    points: DataFrame, nodes: dict[int, int], axes: list[_Axis], slack: float
) -> DataFrame:
    """Split every node at one tree level, moving the points above each split to the upper half."""
    splits = _plan_splits_on_widest_axes(points, nodes, axes)
    _find_weighted_medians(points, splits, len(axes), slack)
    split, key = _split_for_row(splits), col("key")
    is_above = (key > split["key"]) | (
        (key == split["key"]) & (col("member") >= split["member"])
    )
    in_upper = array_contains(split["up"], key) | (
        is_above & ~array_contains(split["down"], key)
    )
    upper_node = _lookup_by_shard(
        {node: node + count // 2 for node, count in nodes.items()}, "int"
    )
    keyed = points.withColumn("key", _key_for_axis(split["axis"], len(axes)))
    reassigned = keyed.withColumn(
        "shard", when(in_upper, upper_node).otherwise(col("shard"))
    )
    return materialize(reassigned.drop("key"))


def _plan_splits_on_widest_axes(
    points: DataFrame, nodes: dict[int, int], axes: list[_Axis]
) -> dict[int, _Split]:
    spans = [
        array(F.min(f"key_{axis}"), F.max(f"key_{axis}")) for axis in range(len(axes))
    ]
    splits = {}
    for node, size, bounds in (
        points.groupBy("shard").agg(F.sum("size"), array(*spans)).collect()
    ):
        if node in nodes:
            widths = [
                axis.width(*span) for axis, span in zip(axes, bounds, strict=True)
            ]
            widest = widths.index(max(widths))
            lower_bytes = size * (nodes[node] // 2) // nodes[node]
            splits[node] = _Split(
                widest, tuple(bounds[widest]), [lower_bytes, size - lower_bytes]
            )
    return splits


def _find_weighted_medians(
    points: DataFrame, splits: dict[int, _Split], num_axes: int, slack: float
) -> None:
    """Find each node's weighted median and update ``splits`` in place.

    Each pass builds a histogram of bytes per node and narrows the search to the bin containing the
    median. Aggregation is map-side, so even the root's points are never sorted or collected.
    """
    searches = {node: split.begin() for node, split in splits.items()}
    while searches := {node: search for node, search in searches.items() if search}:
        schema = "struct<low: long, high: long, wanted: long, group: long>"
        search = _lookup_by_shard(
            {node: asdict(state) for node, state in searches.items()}, schema
        )
        split, key, value = _split_for_row(splits), col("key"), col("value")
        low = search["low"]
        high = search["high"]
        group = search["group"]
        bin_width = call_function("div", high - low, lit(_BINS)) + 1
        histogram = (
            points.withColumn("key", _key_for_axis(split["axis"], num_axes))
            .withColumn(
                "value", when(group.isNull(), key).when(key == group, col("member"))
            )
            .where(value.between(low, high))
            .where(~array_contains(concat(split["down"], split["up"]), key))
            .groupBy("shard", call_function("div", value - low, bin_width).alias("bin"))
            .agg(
                F.sum("size").alias("size"),
                array(F.min(value), F.max(value)).alias("ends"),
                (F.min("member") < F.max("member")).alias("several"),
            )
        )
        bin_offset = F.sum("size").over(
            Window.partitionBy("shard").orderBy("bin")
        ) - col("size")
        with_offsets = histogram.withColumn("wanted", search["wanted"] - bin_offset)
        median_bins = with_offsets.where(
            (col("wanted") >= 0) & (col("wanted") < col("size"))
        )

        prev_searches, searches = searches, {}
        for (
            node,
            _,
            size,
            (min_key, max_key),
            is_group,
            target_offset,
        ) in median_bins.collect():
            next_search = replace(
                prev_searches[node], low=min_key, high=max_key, wanted=target_offset
            )
            if min_key == max_key:
                next_search = splits[node].settle(next_search, size, is_group, slack)
            searches[node] = next_search


def _split_for_row(splits: dict[int, _Split]) -> Column:
    schema = (
        "struct<axis: int, key: long, member: long, down: array<long>, up: array<long>>"
    )
    return _lookup_by_shard(
        {node: asdict(split) for node, split in splits.items()}, schema
    )


def _with_slots(rows: DataFrame) -> DataFrame:
    numbered = number_rows(rows, ["shard", "doc_id", "size", "text_crc32"], "slot")
    shard_offsets = dict(numbered.groupBy("shard").agg(F.min("slot")).collect())
    return numbered.withColumn(
        "slot", col("slot") - _lookup_by_shard(shard_offsets, "long")
    )


def _key_for_axis(axis: Column, num_axes: int) -> Column:
    return get(array(*(f"key_{idx}" for idx in range(num_axes))), axis)


def _lookup_by_shard(values: dict[int, object], data_type: str) -> Column:
    """Look up the value for the row's shard, returning null if there is none."""
    lookup = [values.get(shard) for shard in range(max(values, default=0) + 1)]
    return get(collection_literal(lookup, f"array<{data_type}>"), col("shard"))
