"""Exact verification of candidate buckets, without enumerating candidate pairs.

Each bucket's best-connected member is its hub, and buckets with the same hub form a hub group.
Every candidate pair lies within a group, and a shingle set is shuffled per group, not per bucket.

1. A task compares the sets of one group. A group too large for that is split into cells, with the
   hub replicated to each. This connects a dense group of any size with linear work.
2. A split group that still spans several components may have missed edges between its cells. Its
   members are bucketed again by their rarest shingles, an exact prefix filter (see
   ``_bucket_by_rare_shingles``). This prunes documents that only share a passage or a template.
   The rest are compared one pair of cells at a time.

So only documents that are near the threshold, differ in no rare shingle and stay unconnected cost
quadratic work, and even then a task holds at most two cells.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from wardflow.llm.id_filter import might_contain
from wardflow.llm.tasks import arrow_schema, map_slices
from wardflow.llm.words import RaggedArray
from wardflow.operators.graph import connected_components
from wardflow.operators.joins import skew_join
from wardflow.sources.scratch import materialize

# Maps ``doc_id`` and ``shingles`` to enough edges ``a``, ``b`` to connect all matching documents.
Linker = Callable[[pa.Table], dict]

# A cell holds about this many documents, or fewer if they reach the shingle limit first.
_CELL_DOCUMENTS = 512
_SHINGLES_PER_CELL = 1 << 19
_EDGE_SCHEMA = "a long, b long"


def filter_shared_buckets(buckets: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with its count as ``holders``."""
    sizes = buckets.groupBy("key").agg(count("*").alias("holders"))
    shared_keys = materialize(sizes.where(col("holders") > 1))
    prefiltered = buckets.where(might_contain(col("key"), shared_keys.select("key")))
    return materialize(skew_join(prefiltered, shared_keys, "key"))


def find_verified_components(
    buckets: DataFrame, shingle_sets: DataFrame, percent: int, linker: Linker
) -> DataFrame:
    """Return each linked ``node`` with the lowest id of its ``component``, which itself has no row.

    ``buckets`` has ``key``, ``holders``, ``doc_id`` and the set's ``size``. ``shingle_sets`` has
    ``doc_id`` and the sorted 64-bit ``shingles``. Any two documents that share a key and whose
    Jaccard similarity is at least ``percent`` end up in the same component.
    """
    edge_schema = arrow_schema(_EDGE_SCHEMA)

    def link_tile(members: pa.Table) -> pa.Table:
        return pa.table(linker(members), edge_schema)

    def find_edges(assignments: DataFrame, doc_shingles: DataFrame) -> DataFrame:
        joined = skew_join(
            materialize(assignments),
            doc_shingles.select("doc_id", "shingles"),
            "doc_id",
        )
        return joined.groupBy("hub", "tile").applyInArrow(link_tile, _EDGE_SCHEMA)

    members = materialize(
        _with_hubs(buckets).select("hub", "doc_id", "size").distinct()
    )
    cells = materialize(_split_groups(members, ["hub"]))
    with_hub = explode(array("doc_id", "hub")).alias("doc_id")
    assignments = cells.select("hub", col("part").alias("tile"), with_hub).distinct()
    components = connected_components(find_edges(assignments, shingle_sets))

    unresolved = materialize(
        _find_unresolved_members(cells.where(col("parts") > 1), components)
    )
    if unresolved.isEmpty():
        return components
    unresolved_sets = materialize(skew_join(shingle_sets, unresolved, "doc_id"))
    rare_buckets = _bucket_by_rare_shingles(unresolved_sets, percent)
    if rare_buckets.isEmpty():
        return components
    extra_edges = find_edges(_all_seats(rare_buckets), unresolved_sets)
    return connected_components(components.toDF("a", "b").union(extra_edges))


def _with_hubs(buckets: DataFrame) -> DataFrame:
    """Add each bucket's ``hub``: the member whose buckets have the largest total size."""
    degrees = buckets.groupBy("doc_id").agg(F.sum("holders").alias("company"))
    with_degrees = skew_join(buckets.select("key", "doc_id"), degrees, "doc_id")
    hubs = with_degrees.groupBy("key").agg(
        F.max(struct("company", "doc_id"))["doc_id"].alias("hub")
    )
    return skew_join(buckets, hubs, "key")


def _cell_load() -> Column:
    """Return the fraction of a cell that a set fills, capped so that any two sets fit."""
    fraction = greatest(col("size") / _SHINGLES_PER_CELL, lit(1 / _CELL_DOCUMENTS))
    return least(fraction, lit(0.5))


def _split_groups(members: DataFrame, group: list[str]) -> DataFrame:
    """Hash-partition each group, adding its number of ``parts`` and each member's ``part``."""
    part_counts = members.groupBy(group).agg(ceil(F.sum(_cell_load())).alias("parts"))
    part = pmod(xxhash64("hub", "doc_id"), "parts")
    return skew_join(members, part_counts, group).withColumn("part", part)


def _spans_components() -> Column:
    return F.min("component") < F.max("component")


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component`` for members of hub groups spanning several components."""
    joined = skew_join(members, components.toDF("doc_id", "lowest"), "doc_id", "left")
    labelled = joined.withColumn("component", coalesce("lowest", "doc_id"))
    unresolved_hubs = (
        labelled.groupBy("hub").agg(_spans_components().alias("mixed")).where("mixed")
    )
    return (
        skew_join(labelled, unresolved_hubs, "hub")
        .select("doc_id", "component")
        .distinct()
    )


def _bucket_by_rare_shingles(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Bucket sets by single shingles so that every matching cross-component pair shares a bucket.

    This is prefix filtering. Take the rarest shingle that two sets share. Their other shared
    shingles are more frequent, so its rank in a set, most frequent first, bounds their overlap.
    That in turn gives ``reach``, the size of the largest set that could match. A shingle is kept
    only if some set containing it is within that size. A ``guest`` is probe-only: it can match
    only smaller sets, so two probe-only entries cannot match each other.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingles = RaggedArray.from_binary(batch["shingles"], np.int64)
        columns = {
            "doc_id": batch["doc_id"],
            "component": batch["component"],
            "size": shingles.sizes,
        }
        repeated = {
            name: np.repeat(values, shingles.sizes) for name, values in columns.items()
        }
        return repeated | {"key": shingles.values}

    postings = map_slices(
        shingle_sets,
        explode_shingles,
        "doc_id long, component long, size long, key long",
        "shingles",
    )
    spans_components = _spans_components().alias("mixed")
    frequencies = postings.groupBy("key").agg(
        count("*").alias("count"), spans_components
    )
    size = col("size")
    max_match_size = col("reach")
    max_overlap = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("count"), "key")
    )
    max_size_sum = call_function(
        "div", max_overlap.cast("long") * (100 + percent), lit(percent)
    )
    prefixes = materialize(
        skew_join(postings, frequencies.where("mixed"), "key")
        .select(
            "key", "doc_id", "component", "size", (max_size_sum - size).alias("reach")
        )
        .where(100 * max_match_size >= percent * size)
    )

    min_sizes = prefixes.groupBy("key").agg(F.min(size).alias("smallest"))
    candidates = skew_join(prefixes, min_sizes, "key").where(
        max_match_size >= col("smallest")
    )
    candidates = materialize(
        candidates.withColumn("guest", max_match_size < size).drop("reach", "smallest")
    )
    bucket_stats = candidates.groupBy("key").agg(
        count("*").alias("holders"),
        (_spans_components() & ~bool_and("guest")).alias("useful"),
    )
    return materialize(skew_join(candidates, bucket_stats.where("useful"), "key"))


def _all_seats(buckets: DataFrame) -> DataFrame:
    """Assign each hub group's members so that any two that may form a new edge share a ``tile``.

    A large group is split into subgroups (``camp``): probe-only members apart from the others, and
    each sizable component by itself. Two cells are paired unless both are probe-only or both hold
    the same single component.
    """
    members = materialize(
        _with_hubs(buckets)
        .groupBy("hub", "doc_id", "component", "size")
        .agg(bool_and("guest").alias("guest"))
    )
    loads = members.groupBy("hub", "component").agg(F.sum(_cell_load()).alias("load"))
    hub_groups = loads.groupBy("hub").agg((F.sum("load") > 1).alias("large"))
    is_large = col("large")
    subgroup = struct(
        when(is_large & (col("load") >= 0.25), col("component")).alias("component"),
        (is_large & col("guest")).alias("guests"),
    )
    with_loads = skew_join(
        skew_join(members, loads, ["hub", "component"]), hub_groups, "hub"
    )
    with_subgroups = materialize(
        with_loads.select("hub", "doc_id", "size", subgroup.alias("camp"))
    )
    cell = struct("camp.component", "camp.guests", "part").alias("cell")
    cells = materialize(
        _split_groups(with_subgroups, ["hub", "camp"]).select("hub", "doc_id", cell)
    )

    distinct_cells = cells.select("hub", col("cell").alias("one")).distinct()
    left, right = col("one"), col("other")
    same_component = coalesce(left["component"] == right["component"], lit(False))
    cell_pairs = skew_join(
        distinct_cells, distinct_cells.toDF("hub", "other"), "hub"
    ).where((left <= right) & ~same_component & ~(left["guests"] & right["guests"]))
    tiles = cell_pairs.select(
        "hub",
        struct(left, right).cast("string").alias("tile"),
        explode(array_distinct(array(left, right))).alias("cell"),
    )
    return skew_join(cells, tiles, ["hub", "cell"]).select("hub", "tile", "doc_id")
