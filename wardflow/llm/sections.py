"""Group a host's pages into sections, so that rare layouts are frequent within their section."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    struct,
    substring_index,
)

from wardflow.operators.joins import semi_join, skew_join, union_all
from wardflow.sources.scratch import materialize


def assign_sections(outlines: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Return each distinct page's outline once per ``section`` that it belongs to.

    The top-level section is the host. Pages with an element found in less than ``min_share`` of a
    section form a subsection, whose name is prefixed with its parent's. Sections thus shrink by
    that factor at each level, so the depth is at most logarithmic in the host's page count.
    """
    levels = [materialize(outlines.withColumn("section", col("host")))]
    while not (
        subsections := materialize(
            _split_by_rare_elements(levels[-1], min_pages, min_share)
        )
    ).isEmpty():
        levels.append(subsections)
    return union_all(levels)


def extract_host(section_col: str) -> Column:
    return substring_index(section_col, "/", 1).alias("host")


def _split_by_rare_elements(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return pages with rare elements, each assigned to the subsection of its most frequent one."""

    def find_recurring_groups(df: DataFrame, *keys: str) -> DataFrame:
        # Count duplicates of an article once, or their text would be mistaken for a template.
        counts = count("*").alias("support"), count_distinct("story").alias("stories")
        return df.groupBy(*keys).agg(*counts).where(col("stories") >= min_pages)

    start_tags = F.filter("terms", lambda term: term["token"] == term["role"])
    roles = outlines.select(
        "section", "page", "story", explode(start_tags["role"]).alias("role")
    )
    sizes = outlines.groupBy("section").count()
    role_counts = skew_join(
        find_recurring_groups(roles, "section", "role"), sizes, "section"
    )
    rare_roles = role_counts.where(col("support") < min(min_share, 1) * col("count"))
    most_frequent_role = F.max(struct("support", "role"))["role"]
    assigned = materialize(
        skew_join(roles, materialize(rare_roles), ["section", "role"])
        .groupBy("section", "page", "story")
        .agg(
            concat_ws("/", "section", most_frequent_role.cast("string")).alias("inner")
        )
    )
    assigned = semi_join(
        assigned, find_recurring_groups(assigned, "inner"), "inner"
    ).drop("story")
    subsection_outlines = outlines.join(assigned, ["section", "page"])
    return subsection_outlines.withColumn("section", col("inner")).drop("inner")
