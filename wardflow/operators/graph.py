"""Iterative graph operators that materialize intermediate results to truncate lineage.

Loops run until convergence, except PageRank, which runs a fixed number of iterations.

Members are linked through shared groups, given as ``member`` and ``group`` columns. Groups are
never expanded into pairwise edges, so the cost of a group is linear in its row count.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, nullif, struct, when

from wardflow.operators.joins import semi_join, skew_join, union_all
from wardflow.sources.scratch import materialize

# A search that exceeds this many hops is on a long chain, so it starts using pointer jumping.
_HOPS_BEFORE_DOUBLING = 10
_ITERATIONS_PER_WRITE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``, given edges ``a``, ``b``.

    The minimum nodes themselves are omitted. Uses the alternating large-star/small-star algorithm
    (Kiveris et al., 2014), which converges in few iterations even on long chains.
    """
    high = col("high")
    low = col("low")
    least = col("least")
    non_loops = edges.where(col("a") != col("b"))
    ordered = non_loops.select(
        greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    links = materialize(ordered.distinct())
    while True:
        large_star_mins = links.groupBy(high.alias("low")).agg(
            F.min(low).alias("least")
        )
        large_star = skew_join(links, large_star_mins, "low", "left").select(
            high, coalesce(least, low).alias("low"), least.isNotNull().alias("moved")
        )
        small_star_mins = large_star.groupBy(high).agg(F.min(low).alias("least"))
        small_star = skew_join(large_star, small_star_mins, "high").select(
            when(low == least, high).otherwise(low).alias("high"),
            least.alias("low"),
            (col("moved") | (low != least)).alias("moved"),
        )
        links = materialize(
            small_star.groupBy(high, low).agg(F.max("moved").alias("moved"))
        )
        if links.where("moved").isEmpty():
            return links.select(high.alias("node"), low.alias("component"))


def cluster_members(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``cluster`` and counts of its ``members`` and ``groups``.

    The cluster ID is its minimum member ID. Only groups that share a member go through connected
    components, and these are usually a small fraction of all groups.
    """
    components = connected_components(_build_group_edges(memberships))
    primary_groups = _assign_primary_groups(memberships).withColumnRenamed(
        "home", "node"
    )
    member_components = materialize(
        skew_join(primary_groups, components, "node", "left").select(
            "member", coalesce("component", "node").alias("component")
        )
    )
    cluster_stats = (
        union_all([member_components, components])
        .groupBy("component")
        .agg(
            F.min("member").alias("cluster"),
            F.count("member").alias("members"),
            (F.count("node") + 1).alias("groups"),
        )
    )
    return skew_join(member_components, cluster_stats, "component").drop("component")


def _assign_primary_groups(memberships: DataFrame) -> DataFrame:
    """Return each member's minimum group ID as ``home`` and flag members of multiple groups."""
    return memberships.groupBy("member").agg(
        F.min("group").alias("home"),
        (F.min("group") < F.max("group")).alias("has_others"),
    )


def _build_group_edges(memberships: DataFrame) -> DataFrame:
    """Build edges ``a``, ``b`` from each member's primary group to their other groups."""
    links = skew_join(
        memberships, _assign_primary_groups(memberships).where("has_others"), "member"
    )
    return (
        links.where(col("home") != col("group")).select("home", "group").toDF("a", "b")
    )


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable ``member``.

    Ties go to the lowest source ID. Both inputs must be deduplicated. The breadth-first search runs
    over groups and propagates only through members of multiple groups; all other members are
    labelled from their group at the end.
    """
    multi_group_members = _assign_primary_groups(memberships).where("has_others")
    bridges = materialize(semi_join(memberships, multi_group_members, "member"))
    origins = sources.select(
        "member", lit(0).alias("hops"), col("member").alias("source")
    )

    seeds = _nearest(skew_join(memberships, origins, "member"), "group")
    frontier = materialize(seeds)
    frontiers, jumps = [frontier], None
    for step in count(1):
        if frontier.isEmpty():
            break
        visited = union_all(frontiers)
        bridge_hops = _nearest(
            _increment_hops(skew_join(bridges, frontier, "group")), "member"
        )
        candidates = [skew_join(bridges, bridge_hops, "member")]
        if step > _HOPS_BEFORE_DOUBLING:
            jumps = _double_jumps(bridges, jumps)
            group_hops = _nearest(visited, "group").withColumnRenamed("group", "origin")
            jump_targets = skew_join(jumps, group_hops, "origin")
            candidates.append(
                jump_targets.withColumn("hops", col("hops") + col("length"))
            )
        # Materialize only improved groups. Visited rows win ties, as their null flag sorts first.
        flagged_candidates = union_all(candidates).withColumn("improved", lit(True))
        best = _nearest(union_all([visited, flagged_candidates]), "group", "improved")
        frontier = materialize(best.where("improved").drop("improved"))
        if len(frontiers) > _ITERATIONS_PER_WRITE:
            frontiers = [materialize(_nearest(visited, "group"))]
        frontiers.append(frontier)

    group_hops = _nearest(union_all(frontiers), "group")
    member_hops = _increment_hops(skew_join(memberships, group_hops, "group"))
    return _nearest(union_all([origins, member_hops]), "member")


def _nearest(candidates: DataFrame, node: str, *extra: str) -> DataFrame:
    best = candidates.groupBy(node).agg(
        F.min(struct("hops", "source", *extra)).alias("_best")
    )
    return best.select(node, "_best.*")


def _increment_hops(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("hops", col("hops") + 1)


def _double_jumps(bridges: DataFrame, jumps: DataFrame | None) -> DataFrame:
    """Double the length of the walks in ``jumps``, or fall back to one-hop walks between groups.

    A walk starts at ``origin``, steps first to ``via`` and ends at ``group``, with ``onward`` as
    its next hop. Walks follow real edges, so they never underestimate a distance, and single-hop
    steps correct any overestimate.
    """
    if jumps is not None:
        next_jumps = jumps.select(
            col("origin").alias("group"),
            col("via").alias("onward"),
            struct("group", "onward").alias("_end"),
        )
        doubled = skew_join(jumps, next_jumps, ["group", "onward"]).select(
            "origin", "via", "_end.*", (col("length") * 2).alias("length")
        )
        # A walk longer than the edge count must contain a cycle.
        bounded_jumps = materialize(doubled.where(col("length") <= bridges.count()))
        if not bounded_jumps.isEmpty():
            return bounded_jumps

    links = _build_group_edges(bridges)
    edges = union_all(
        [links.toDF("origin", "via"), links.toDF("via", "origin")]
    ).distinct()
    non_leaf_groups = edges.groupBy("via").count().where(col("count") > 1)
    next_hop_candidates = (
        semi_join(edges, non_leaf_groups, "via")
        .groupBy(col("origin").alias("via"))
        .agg(F.min("via").alias("one_way"), F.max("via").alias("other_way"))
    )
    next_hop = coalesce(nullif("one_way", "origin"), nullif("other_way", "origin"))
    walks = skew_join(edges, next_hop_candidates, "via").select(
        "origin",
        "via",
        col("via").alias("group"),
        next_hop.alias("onward"),
        lit(1).cast("long").alias("length"),
    )
    return materialize(walks)


def find_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent`` in a forest.

    Uses pointer jumping, so a chain of n nodes takes O(log n) iterations.
    """
    paths = links.select("node", col("parent").alias("root"), lit(1).alias("depth"))
    while True:
        jumps = paths.select(
            col("node").alias("root"), struct("root", "depth").alias("above")
        )
        paths = materialize(
            skew_join(paths, jumps, "root", "left").select(
                "node",
                coalesce("above.root", "root").alias("root"),
                (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
                col("above").isNotNull().alias("moved"),
            )
        )
        if paths.where("moved").isEmpty():
            return paths.drop("moved")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank for each ``node`` over edges ``source``, ``target``, ``weight``.

    Dangling nodes (those without outgoing edges) distribute their score uniformly over all nodes.
    A virtual pool node accumulates those scores, so each iteration is one join and one aggregation,
    with no totals to collect to the driver in between.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))
    transitions = materialize(_build_transition_matrix(nodes, edges, node_count))
    from_pool = col("from_pool")
    scores = transitions.where(from_pool).select(
        "node", "is_pool", col("share").alias("score")
    )
    # Transitions from the pool are uniform over all nodes, so they also carry the teleport term.
    contribution = damping * col("score") + when(from_pool, 1 - damping).otherwise(0.0)
    for iteration in range(1, iterations + 1):
        source_scores = scores.toDF("source", "from_pool", "score")
        scores = (
            skew_join(transitions, source_scores, ["source", "from_pool"])
            .groupBy("node", "is_pool")
            .agg(F.sum(col("share") * contribution).alias("score"))
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            scores = materialize(scores)
    return scores.where(~col("is_pool")).drop("is_pool")


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, size: int
) -> DataFrame:
    """Compute the share of each source's score that each node and the pool receive per iteration."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_shares = skew_join(edges, out_weights, "source").select(
        "source",
        lit(False).alias("from_pool"),
        col("target").alias("node"),
        (col("weight") / col("outgoing")).alias("share"),
    )
    uniform_shares = nodes.select(
        lit(0).alias("source"),
        lit(True).alias("from_pool"),
        "node",
        lit(1 / size).alias("share"),
    )
    to_nodes = union_all([edge_shares, uniform_shares]).withColumn(
        "is_pool", lit(False)
    )
    dangling_share = when(col("outgoing").isNull(), col("share")).otherwise(0.0)
    to_pool = (
        skew_join(
            to_nodes, out_weights.withColumnRenamed("source", "node"), "node", "left"
        )
        .groupBy("source", "from_pool")
        .agg(F.sum(dangling_share).alias("share"))
        .where(col("from_pool") | (col("share") > 0))
        .withColumns({"node": lit(0), "is_pool": lit(True)})
    )
    return union_all([to_nodes, to_pool])
