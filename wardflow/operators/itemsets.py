"""Frequent itemset mining, with an additional support count for flagged holders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    size,
    sort_array,
)

from wardflow.operators.joins import skew_join, union_all
from wardflow.sources.scratch import materialize


def find_frequent_itemsets(
    holder_items: DataFrame, flagged: DataFrame, min_holders: int
) -> DataFrame:
    """Find all itemsets of two or more items with a support count of at least ``min_holders``.

    ``holder_items`` has distinct ``holder`` and ``item`` pairs, and ``flagged`` distinct holders.
    Returns the sorted ``items``, their number of ``holders``, and how many are ``flagged``.

    Identical baskets are collapsed into one weighted row. Infrequent items are pruned first, and
    each iteration extends only the frequent itemsets by one item.
    """
    frequent_items = (
        holder_items.groupBy("item").count().where(col("count") >= min_holders)
    )
    baskets = (
        skew_join(holder_items, frequent_items, "item", "left_semi")
        .groupBy("holder")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .where(size("rest") > 1)
        .join(flagged.withColumn("_flag", lit(True)), "holder", "left")
        .groupBy("rest")
        .agg(count("*").alias("holders"), count("_flag").alias("flagged"))
    )
    prefixes = _extend_itemsets(
        materialize(baskets).withColumn("items", F.slice("rest", 1, 0))
    )
    frequent_itemsets = []
    while True:
        candidates = _extend_itemsets(prefixes)
        support_counts = candidates.groupBy("items").agg(
            F.sum("holders").alias("holders"), F.sum("flagged").alias("flagged")
        )
        frequent_itemsets.append(
            materialize(support_counts.where(col("holders") >= min_holders))
        )
        if frequent_itemsets[-1].isEmpty():
            return union_all(frequent_itemsets)
        extendable = candidates.where(size("rest") > 0)
        prefixes = materialize(
            skew_join(extendable, frequent_itemsets[-1], "items", "left_semi")
        )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by each item in ``rest``, leaving only the later items in ``rest``."""
    exploded = itemsets.select("*", posexplode("rest").alias("_index", "_item"))
    return exploded.select(
        array_append("items", col("_item")).alias("items"),
        F.slice("rest", col("_index") + 2, size("rest")).alias("rest"),
        "holders",
        "flagged",
    )
