"""Patient segmentation by pre-existing conditions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wardflow.facts import patient_conditions
from wardflow.functions.logic import collection_literal
from wardflow.operators.joins import semi_join
from wardflow.sources.extract import catalog_entries
from wardflow.sources.scratch import materialize
from wardflow.sources.warehouse import Warehouse

# Centroid table: the prevalence (``share``) of each condition in each segment, omitting zeros.
SEGMENT_MEANS = "patient_segment_mean"

# A segment's sparse mean vector, keyed by condition id. Its size is bounded by the catalog.
Centroid = dict[int, float]


def segment_patients(
    warehouse: Warehouse,
    medical_history: DataFrame,
    care_catalog: DataFrame,
    num_segments: int = 6,
) -> DataFrame:
    """Cluster patients by k-means on binary condition vectors, and store the centroids.

    Returns each patient's segment and squared distance to its centroid. Random initialisation
    wastes segments on outliers when vectors are this sparse, so centroids are seeded at the zero
    vector and at each of the most common conditions. This gives tighter, deterministic segments.
    """
    catalog_conditions = catalog_entries(
        care_catalog, "condition", "medical_condition_id"
    )
    patients = materialize(
        semi_join(
            patient_conditions(medical_history),
            catalog_conditions,
            "medical_condition_id",
        )
        .groupBy("patient_id")
        .agg(sort_array(collect_list("medical_condition_id")).alias("held"))
    )
    condition_counts = (
        patients.select(explode("held").alias("id")).groupBy("id").count()
    )
    most_common = condition_counts.orderBy(desc("count"), "id").take(num_segments - 1)
    centroids: dict[int, Centroid] = dict(
        enumerate([{}, *({row.id: 1.0} for row in most_common)])
    )

    # Each iteration reduces the error, so centroids repeat only at convergence.
    seen_centroids = []
    while centroids not in seen_centroids:
        seen_centroids.append(centroids)
        distances = [
            struct(_squared_distance(mean), lit(n).alias("n"))
            for n, mean in centroids.items()
        ]
        assigned = patients.withColumn("segment", array_min(array(*distances))["n"])
        centroids = {segment: {} for segment in centroids} | _compute_centroids(
            assigned
        )

    with warehouse.transaction() as tx:
        tx.replace(SEGMENT_MEANS, _centroids_to_df(warehouse.spark, centroids))
    distance_cases = [
        when(col("segment") == n, _squared_distance(mean))
        for n, mean in centroids.items()
    ]
    return assigned.select(
        "patient_id",
        size("held").alias("conditions"),
        "segment",
        greatest(coalesce(*distance_cases), lit(0.0)).alias("squared_distance"),
    )


def _squared_distance(centroid: Centroid) -> Column:
    """Compute the squared Euclidean distance from a patient's condition vector to ``centroid``.

    For a binary vector x, |x - m|^2 equals |m|^2 plus 1 - 2 * m[i] for each condition i in x.
    """
    shares = collection_literal(centroid, "map<string,double>")
    squared_norm = math.fsum(share**2 for share in centroid.values())

    def add_condition_term(acc: Column, condition: Column) -> Column:
        return acc + 1 - 2 * zeroifnull(shares[condition.cast("string")])

    return aggregate("held", lit(squared_norm), add_condition_term)


def _compute_centroids(assigned: DataFrame) -> dict[int, Centroid]:
    """Compute each non-empty segment's centroid, collecting one row per segment and condition."""
    exploded = assigned.select("segment", posexplode("held").alias("place", "id"))
    totals = exploded.groupBy("segment", "id").agg(
        F.count("*"), count_if(col("place") == 0)
    )
    sizes = Counter()
    condition_counts = defaultdict(dict)
    for segment, condition, count, first_condition_count in totals.collect():
        sizes[segment] += first_condition_count
        condition_counts[segment][condition] = count
    return {
        segment: {
            condition: count / sizes[segment] for condition, count in counts.items()
        }
        for segment, counts in condition_counts.items()
    }


def _centroids_to_df(spark: SparkSession, centroids: dict[int, Centroid]) -> DataFrame:
    records = [
        {"segment": segment, "medical_condition_id": condition, "share": share}
        for segment, centroid in centroids.items()
        for condition, share in centroid.items()
    ]
    schema = "array<struct<segment: int, medical_condition_id: bigint, share: double>>"
    return spark.range(1, numPartitions=1).select(
        inline(collection_literal(records, schema))
    )
