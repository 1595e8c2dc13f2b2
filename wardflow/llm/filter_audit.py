"""Measure the overlap of up to five filters and what each removes under every ordering.

No ordering is actually executed. The rows remaining after a step depend only on the subset of
filters applied so far, so 32 counts per part and label (see ``survival``) cover all 120 orderings.
Each task pre-aggregates these counts before the shuffle, so a skewed part adds no extra cost.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    expr,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
)

from wardflow.functions.logic import collection_literal
from wardflow.llm.corpus import coalesce_to_empty
from wardflow.llm.survival import MAX_FILTERS, positional_popcounts, survival_bitmask
from wardflow.llm.tasks import arrow_schema, ship_library
from wardflow.llm.words import RaggedArray
from wardflow.operators.joins import skew_join
from wardflow.sources.scratch import materialize

# Columns added by ``apply_screening_filters``. Each is true if the document fails that filter.
FILTER_NAMES = ("too_short", "repetitive", "shouting", "has_symbols", "is_copy")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#$%&*|]"
_PARTIAL_COUNTS_SCHEMA = "part string, counts array<long>"


def apply_screening_filters(
    docs: DataFrame,
    carry: Sequence[str] = (),
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_capital_percent: int = 5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``carry`` columns and a flag per filter in ``FILTER_NAMES``.

    A text is ``too_short`` below ``min_words``, ``repetitive`` if too few words are distinct,
    ``shouting`` if too many code points are A to Z, and ``has_symbols`` if it contains any of
    ``#$%&*|``. ``is_copy`` is set if a row with a lower id has the same text, compared by SHA-256.

    Null text is treated as empty. Texts of any length are read once, in full, and never shuffled.
    Rows with a null id are excluded from duplicate detection. Repeated rows get the same flags.
    """
    text, words = F.col("text"), F.col("words")
    passthrough = struct(F.col("doc_id"), *carry).alias("kept")
    tokenized = docs.select(passthrough, coalesce_to_empty("text")).withColumn(
        "words", regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    )
    num_words, num_distinct = (
        size(col).cast("long") for col in (words, array_distinct(words))
    )
    num_capitals = regexp_count(text, lit("[A-Z]")).cast("long")
    flagged = materialize(
        tokenized.select(
            "kept",
            (num_words < min_words).alias("too_short"),
            (100 * num_distinct < min_distinct_percent * num_words).alias("repetitive"),
            (
                100 * num_capitals > max_capital_percent * length(text).cast("long")
            ).alias("shouting"),
            text.rlike(_SYMBOL_PATTERN).alias("has_symbols"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    doc_id = F.col("kept.doc_id")
    id_ranges = flagged.groupBy("digest").agg(
        F.min(doc_id).alias("first"), F.max(doc_id).alias("last")
    )
    duplicate_groups = id_ranges.where(F.col("first") < F.col("last"))
    is_copy = coalesce(doc_id > F.col("first"), lit(False))
    result = skew_join(flagged, duplicate_groups, "digest", "left").withColumn(
        "is_copy", is_copy
    )
    return result.select("kept.*", *FILTER_NAMES)


def count_survivors_by_subset(
    rows: DataFrame,
    part: Column,
    failures: Sequence[Column],
    labels: Sequence[Column] = (),
) -> DataFrame:
    """Count the rows passing each filter subset per ``part``, as the nested array ``survivors``.

    The first inner array covers all rows, and each subsequent one covers the rows matching a label.
    Entry ``s`` counts the rows that pass every filter whose index is a set bit of ``s``.
    """
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(failures)}"
        )
    num_subsets = 1 << len(failures)
    schema = arrow_schema(_PARTIAL_COUNTS_SCHEMA)
    class_cols = [f"class_{i}" for i in range(len(labels) + 1)]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            part_indices = parts.indices.to_numpy()
            order = np.argsort(part_indices, kind="stable")
            sorted_masks = batch["word"].to_numpy()[order].astype(np.uint32)
            masks_by_part = RaggedArray.of_sizes(
                sorted_masks, np.bincount(part_indices)
            )
            class_masks = (
                masks_by_part.where(np.asarray(batch[name])[order])
                for name in class_cols
            )
            counts = np.hstack(
                [positional_popcounts(masks)[:, :num_subsets] for masks in class_masks]
            )
            count_lists = pa.FixedSizeListArray.from_arrays(
                counts.ravel(), counts.shape[1]
            )
            yield pa.RecordBatch.from_pydict(
                {"part": parts.dictionary, "counts": count_lists}, schema
            )

    ship_library(rows.sparkSession)
    class_flags = [coalesce(label, lit(False)) for label in (lit(True), *labels)]
    masks_df = rows.select(
        coalesce(part.cast("string"), lit("")), survival_bitmask(failures), *class_flags
    )
    partial_counts = masks_df.toDF("part", "word", *class_cols).mapInArrow(
        count_partition, _PARTIAL_COUNTS_SCHEMA
    )
    sums = [expr(f"sum(counts[{i}])") for i in range(len(class_cols) * num_subsets)]
    class_counts = [
        array(sums[start : start + num_subsets])
        for start in range(0, len(sums), num_subsets)
    ]
    return partial_counts.groupBy("part").agg(array(class_counts).alias("survivors"))


def audit_filter_orders(
    rows: DataFrame,
    part: Column,
    failures: Mapping[str, Column],
    labels: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step``, with its ``filter`` and counts.

    ``failures`` maps each filter name to its failure condition. ``filter_order`` is the names
    joined by ``separator``, and steps are numbered from 1. The row counts are:

    - ``kept`` and ``removed``: rows remaining after the step, and rows removed by it;
    - ``redundant``: rows that fail this filter but were removed earlier;
    - ``unique_fails``: rows that fail only this filter;
    - ``<label>_lost`` for each of the ``labels``: rows matching the label that this step removes;
    - ``shapley``: rows this filter removes, summed over all orderings. Divide by the number of
      orderings to get the filter's Shapley value, its share of all removed rows.

    A null part is treated as the empty string and a null condition as false. Duplicate rows are
    each counted. Only the columns the arguments reference are read. Empty input returns no rows.
    """
    names, labels = list(failures), labels or {}
    subset_counts = count_survivors_by_subset(
        rows, part, list(failures.values()), list(labels.values())
    )
    totals = F.col("survivors")[0]
    full_mask = (1 << len(names)) - 1
    shapley_sums = array(
        [_removed_in_all_orders(i, len(names)) for i in range(len(names))]
    )
    steps = subset_counts.withColumn("shares", shapley_sums).select(
        "*", inline(_permutation_steps(names, separator))
    )

    prior_mask = F.col("earlier")
    filter_bit = F.col("own")

    def count_removed(survivors: Column, applied_mask: Column | int) -> Column:
        return survivors[applied_mask] - survivors[filter_bit + applied_mask]

    lost_cols = [
        count_removed(F.col("survivors")[i], prior_mask).alias(f"{label}_lost")
        for i, label in enumerate(labels, 1)
    ]
    return steps.select(
        "part",
        "filter_order",
        "step",
        totals[prior_mask + filter_bit].alias("kept"),
        count_removed(totals, prior_mask).alias("removed"),
        (count_removed(totals, 0) - count_removed(totals, prior_mask)).alias(
            "redundant"
        ),
        count_removed(totals, full_mask - filter_bit).alias("unique_fails"),
        *lost_cols,
        F.col("shares")[F.col("place")].alias("shapley"),
        "filter",
    )


def _permutation_steps(names: Sequence[str], separator: str) -> Column:
    """Build an array of every ordering's steps, with ``own`` and ``earlier`` as filter bitmasks."""
    steps = []
    for order in permutations(range(len(names))):
        order_name = separator.join(names[i] for i in order)
        prefix_masks = list(accumulate((1 << i for i in order), initial=0))
        for step_index, i in enumerate(order):
            step = {
                "filter_order": order_name,
                "step": step_index + 1,
                "filter": names[i],
            }
            steps.append(
                step | {"place": i, "own": 1 << i, "earlier": prefix_masks[step_index]}
            )
    fields = (
        "filter_order string, step int, filter string, place int, own int, earlier int"
    )
    return collection_literal(steps, f"array<struct<{fields}>>")


def _removed_in_all_orders(filter_index: int, num_filters: int) -> Column:
    """Sum a filter's removals after each subset of the others, weighted by number of orderings."""
    filter_bit, terms = 1 << filter_index, []
    for mask in range(1 << num_filters):
        if not mask & filter_bit:
            weight = factorial(mask.bit_count()) * factorial(
                num_filters - 1 - mask.bit_count()
            )
            terms.append(
                f"{weight} * (survivors[0][{mask}] - survivors[0][{mask | filter_bit}])"
            )
    return expr(" + ".join(terms))
