"""Bounded-size summaries of ``treatment_result``, the largest table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
)

from wardflow.facts import distinct_courses
from wardflow.functions.time import elapsed_hours, month_start
from wardflow.operators.joins import union_all
from wardflow.operators.picking import filter_not_null
from wardflow.sources.warehouse import Warehouse

PATIENT_SKETCHES = "treated_patient_sketch"

# 2^14 registers: at most 16 KiB per sketch, with a standard error below 1%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def update_patient_sketches(
    warehouse: Warehouse, treatment_result: DataFrame
) -> DataFrame:
    """Merge courses into the stored HyperLogLog sketches of patients per treatment and month.

    Sketch updates are idempotent, so the input may overlap with earlier batches.
    """
    group_cols = ["treatment_id", "month_start"]
    sketches = (
        filter_not_null(treatment_result, "treatment_id", "patient_id", "start_date")
        .withColumn("month_start", month_start("start_date"))
        .groupBy(*group_cols)
        .agg(hll_sketch_agg("patient_id", _SKETCH_BITS).alias("patients"))
    )
    with warehouse.transaction() as tx:
        if tx.has(PATIENT_SKETCHES):
            combined = union_all([sketches, tx.read(PATIENT_SKETCHES)])
            sketches = combined.groupBy(*group_cols).agg(
                hll_union_agg("patients").alias("patients")
            )
        return tx.replace(PATIENT_SKETCHES, sketches)


def patients_treated(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct patient counts per treatment."""
    running_window = Window.partitionBy("treatment_id").orderBy("month_start")
    return sketches.select(
        "treatment_id",
        "month_start",
        _estimate_distinct_count(col("patients")).alias("month_patients"),
        _estimate_distinct_count(hll_union_agg("patients").over(running_window)).alias(
            "patients_to_date"
        ),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the cardinality of a sketch.

    An unmerged sketch's estimate depends on input order, so union it with itself first.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def course_quantiles(treatment_result: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 duration in hours of completed courses per treatment."""
    start = col("start_date")
    end = col("end_date")
    completed = filter_not_null(treatment_result, "treatment_id").where(end >= start)
    courses = distinct_courses(
        completed, "treatment_id", elapsed_hours(start, end).alias("hours")
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "hours", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return courses.groupBy("treatment_id").agg(
        count("*").alias("courses"),
        *[quantiles[index].alias(f"p{p}_hours") for index, p in enumerate(percentiles)],
    )


def busiest_pairs(treatment_result: DataFrame, support_divisor: int = 500) -> DataFrame:
    """Find physician-treatment pairs with at least ``1 / support_divisor`` of all courses.

    Deduplicating redelivered courses already requires a shuffle. Counting pairs after that is
    cheap, so the counts are exact rather than approximate.
    """
    pair_cols = ["physician_id", "treatment_id"]
    counts = (
        distinct_courses(filter_not_null(treatment_result, *pair_cols), *pair_cols)
        .groupBy(*pair_cols)
        .count()
    )
    total_courses = counts.agg(F.sum("count")).scalar()
    heavy_hitters = counts.where(col("count") * support_divisor >= total_courses)
    return heavy_hitters.withColumnRenamed("count", "estimated_courses")
