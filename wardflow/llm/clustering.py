"""K-means on embeddings in integer arithmetic, so that the clusters are deterministic.

Vectors are quantised once and stored as bit planes (see ``bitplanes``), a quarter of their size as
floats. Each iteration is one scan of that table. Tasks compute partial sums per cluster, so skewed
cluster sizes add no cost, and only the centroids are ever collected or sent to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, posexplode, sha2, size

from wardflow.functions.logic import collection_literal
from wardflow.llm import bitplanes
from wardflow.llm.corpus import settled
from wardflow.llm.tasks import arrow_schema, map_slices, split_batches
from wardflow.sources.scratch import materialize

# Planes of about a thousand vectors, so their products with the centroids fit in the CPU cache.
_SLICE_BYTES = 1 << 16
_CLUSTER_TOTALS_SCHEMA = "cluster int, totals array<long>"


@settled
def cluster_embeddings(
    embeddings: DataFrame,
    clusters: int,
    iterations: int,
    dimensions: int = 64,
    scale: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Assign each valid row of ``vec_id`` and ``embedding`` to a ``cluster``, with fit metrics.

    A component ``x`` is quantised to ``floor(scale * x)``. The initial centroids are the vectors
    with the lowest SHA-256 of ``<seed>:<vec_id>``, in that order. Each iteration assigns every
    vector to the nearest centroid, breaking ties by lowest cluster id, and updates each non-empty
    cluster's centroid to the floor of its mean. A final assignment gives the result: ``vec_id``,
    ``cluster``, the squared ``distance``, its sums ``cluster_inertia`` and ``inertia``, and the
    ``centroid``.

    An embedding is dropped if it is null, its length differs from ``dimensions``, or it has a null
    or non-finite component. Duplicate rows each count, and rows with a null id are picked last as
    initial centroids. With fewer vectors than clusters each vector seeds one, and with none the
    result is empty. Other columns are ignored. Components large enough to overflow a 64-bit
    distance (over 700,000 with the defaults) fail the job with an error asking for a lower scale.
    """
    if clusters < 1 or dimensions < 1 or iterations < 0:
        raise ValueError(
            "clustering needs a cluster, a dimension and zero or more iterations"
        )
    vectors = materialize(_quantise_embeddings(embeddings, dimensions, scale))
    centroids = _init_centroids(vectors, clusters, dimensions, seed)
    for _ in range(iterations):
        updated = centroids.moved_to_means(vectors)
        if np.array_equal(updated.points, centroids.points):
            break
        centroids = updated

    assigned = materialize(centroids.assign(vectors))
    distance_sums = dict(assigned.groupBy("cluster").sum("distance").collect())
    inertias = [
        distance_sums.get(cluster, 0) for cluster in range(len(centroids.points))
    ]
    cluster = col("cluster")
    return assigned.withColumns(
        {
            "cluster_inertia": collection_literal(inertias, "array<long>")[cluster],
            "inertia": lit(sum(inertias)).cast("long"),
            "centroid": collection_literal(
                centroids.points.tolist(), "array<array<long>>"
            )[cluster],
        }
    )


@dataclass(frozen=True)
class _Centroids:
    """Integer centroid coordinates, one row per cluster."""

    points: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        def assign_batch(batch: pa.RecordBatch) -> dict:
            planes = self._planes_in(batch)
            nearest, partial_distances = self._nearest(planes)
            distances = bitplanes.squared_norms(planes) + partial_distances
            return {
                "vec_id": batch["vec_id"],
                "cluster": nearest,
                "distance": distances,
            }

        schema = "vec_id long, cluster int, distance long"
        return map_slices(vectors, assign_batch, schema, "planes", _SLICE_BYTES)

    def moved_to_means(self, vectors: DataFrame) -> _Centroids:
        (num_clusters, dimensions), schema = self.points.shape, arrow_schema(
            _CLUSTER_TOTALS_SCHEMA
        )

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros_like(self.points)
            sizes = np.zeros(num_clusters, np.int64)
            for batch in split_batches(batches, "planes", _SLICE_BYTES):
                planes = self._planes_in(batch)
                nearest, _ = self._nearest(planes)
                np.add.at(sums, nearest, bitplanes.from_planes(planes, dimensions))
                sizes += np.bincount(nearest, minlength=num_clusters)
            non_empty = np.flatnonzero(sizes)
            totals = np.column_stack([sums, sizes])[non_empty].tolist()
            yield pa.RecordBatch.from_pydict(
                {"cluster": non_empty, "totals": totals}, schema
            )

        partial_sums = vectors.select("planes").mapInArrow(
            sum_partition, _CLUSTER_TOTALS_SCHEMA
        )
        exploded = partial_sums.select(
            "cluster", posexplode("totals").alias("place", "total")
        )
        exact_sum = F.sum(col("total").cast("decimal(28,0)"))
        totals = np.zeros((num_clusters, dimensions + 1), object)
        for cluster, position, total in (
            exploded.groupBy("cluster", "place").agg(exact_sum).collect()
        ):
            totals[cluster, position] = int(total)
        points = self.points.copy()
        non_empty = totals[:, -1] > 0
        points[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
        return _Centroids(points)

    def _planes_in(self, batch: pa.RecordBatch) -> np.ndarray:
        return bitplanes.planes_from_binary(batch["planes"], self.points.shape[1])

    def _nearest(self, planes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest cluster, and its squared distance minus its squared norm."""
        centroid_planes = bitplanes.to_planes(self.points)
        partial_distances = bitplanes.squared_norms(centroid_planes)[
            :, None
        ] - 2 * bitplanes.dot_products(planes, centroid_planes)
        return partial_distances.argmin(axis=0), partial_distances.min(axis=0)


def _quantise_embeddings(
    embeddings: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    """Quantise the valid embeddings, returning ``vec_id`` and bit ``planes``."""
    max_magnitude = isqrt(np.iinfo(np.int64).max // dimensions) // 2

    def quantise_batch(batch: pa.RecordBatch) -> dict:
        components = (
            pc.list_flatten(batch["embedding"]).cast(pa.float64()).fill_null(np.nan)
        )
        vectors = components.to_numpy().reshape(-1, dimensions)
        is_valid = np.isfinite(vectors).all(axis=1)
        if np.abs(vectors[is_valid]).max(initial=0) >= max_magnitude / scale:
            raise ValueError(f"components this large need a lower scale than {scale}")
        planes = bitplanes.to_planes(
            np.floor(scale * vectors[is_valid]).astype(np.int64)
        )
        return {
            "vec_id": batch["vec_id"].filter(is_valid),
            "planes": bitplanes.planes_to_binary(planes),
        }

    filtered = embeddings.select(col("vec_id").cast("long"), "embedding").where(
        size("embedding") == dimensions
    )
    return map_slices(
        filtered, quantise_batch, "vec_id long, planes binary", "embedding"
    )


def _init_centroids(
    vectors: DataFrame, clusters: int, dimensions: int, seed: int
) -> _Centroids:
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sampled = (
        vectors.orderBy(sort_key.asc_nulls_last(), "planes")
        .select("planes")
        .take(clusters)
    )
    encoded = pa.array([bytes(row.planes) for row in sampled], pa.binary())
    planes = bitplanes.planes_from_binary(encoded, dimensions)
    return _Centroids(bitplanes.from_planes(planes, dimensions))
