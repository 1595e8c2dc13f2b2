from __future__ import annotations

import math
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import fetch_sql_rows, with_clashing_columns
from tests.support import assert_same_rows, create_df, rows_of
from wardflow.llm import bitplanes, queries
from wardflow.llm.clustering import cluster_embeddings


def create_embeddings_df(spark, rows):
    rows = create_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)
    return with_clashing_columns(
        rows.selectExpr("*", "1 cluster", "2 planes", "3 distance")
    )


def reference_k_means(rows, clusters, iterations, dimensions=64, seed=0):
    def is_valid(vector) -> bool:
        has_expected_length = vector is not None and len(vector) == dimensions
        return has_expected_length and all(
            x is not None and math.isfinite(x) for x in vector
        )

    ids = [vec_id for vec_id, vector in rows if is_valid(vector)]
    points = np.array(
        [[math.floor(256 * x) for x in row[1]] for row in rows if is_valid(row[1])]
    )
    sort_keys = [
        (vec_id is None, sha256(f"{seed}:{vec_id}".encode()).hexdigest())
        for vec_id in ids
    ]
    centroids = points[sorted(range(len(ids)), key=sort_keys.__getitem__)[:clusters]]
    for remaining in range(iterations, -1, -1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels, min_distances = distances.argmin(axis=1), distances.min(axis=1)
        for cluster in set(labels) if remaining else ():
            centroids[cluster] = points[labels == cluster].sum(axis=0) // sum(
                labels == cluster
            )
    return [
        (
            vec_id,
            label,
            distance,
            min_distances[labels == label].sum(),
            min_distances.sum(),
            centroids[label].tolist(),
        )
        for vec_id, label, distance in zip(ids, labels, min_distances, strict=True)
    ]


def test_job_matches_reference_k_means(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    rows = list(zip(table["vec_id"], table["embedding"], strict=True))
    expected = reference_k_means(rows, clusters=40, iterations=5, seed=2)
    digests = [
        sha256(",".join(map(str, row[-1])).encode()).hexdigest() for row in expected
    ]
    result_df = queries.embedding_clusters(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert_same_rows(
        result_df,
        [(*row[:-1], digest) for row, digest in zip(expected, digests, strict=True)],
    )
    assert_same_rows(
        result_df, fetch_sql_rows(sample_dir, queries.EMBEDDING_CLUSTERS_SQL)
    )


def test_handles_edge_case_rows_ties_and_skew(spark, as_on_a_cluster):
    rng = Random(3)
    vectors = [
        [rng.uniform(-scale, scale) for _ in range(64)] for scale in [0.01, 1, 900] * 40
    ]
    vectors += [[0.25] * 64] * 90 + [[0.0] * 64, [-0.0] * 64, [-1e-30] * 64]
    vectors += [None, [], [1.0] * 63, [1.0] * 65]
    vectors += [
        [invalid, *[0.5] * 63] for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    rows = [*enumerate(vectors, start=-3), (5, vectors[8]), (None, vectors[1])]
    result_df = cluster_embeddings(
        create_embeddings_df(spark, rows), clusters=12, iterations=4
    )
    assert_same_rows(result_df, reference_k_means(rows, 12, 4))


def test_handles_few_vectors_custom_dimensions_and_no_valid_input(spark):
    rows = [(1, [1.0, -1.0, 0.0]), (2, [1.0, -1.0, 0.0]), (3, [-0.3, 0.0, 7.0])]
    result_df = cluster_embeddings(
        create_embeddings_df(spark, rows), clusters=40, iterations=2, dimensions=3
    )
    assert_same_rows(result_df, reference_k_means(rows, 40, 2, dimensions=3))
    for invalid_rows in ([], [(1, [math.nan] * 64)]):
        assert (
            rows_of(cluster_embeddings(create_embeddings_df(spark, invalid_rows), 4, 2))
            == []
        )


def test_distance_overflow_raises_error(spark):
    with pytest.raises(Exception, match="lower scale"):
        cluster_embeddings(create_embeddings_df(spark, [(1, [1e30] * 64)]), 4, 2)


@settings(deadline=None)
@given(
    st.integers(0, 26),
    st.integers(0, 26),
    st.sampled_from([1, 63, 64, 65, 200]),
    st.randoms(),
)
def test_bitplanes_give_exact_dot_products_and_round_trip(
    bits, other_bits, dimensions, rng
):
    def make_vectors(bit_width: int) -> np.ndarray:
        numpy_rng = np.random.default_rng(rng.getrandbits(32))
        return numpy_rng.integers(-(1 << bit_width), 1 << bit_width, (5, dimensions))

    vectors = make_vectors(bits)
    other_vectors = make_vectors(other_bits)
    planes = bitplanes.to_planes(vectors)
    other_planes = bitplanes.to_planes(other_vectors)
    assert np.array_equal(
        bitplanes.dot_products(planes, other_planes), other_vectors @ vectors.T
    )
    assert np.array_equal(bitplanes.squared_norms(planes), (vectors**2).sum(axis=1))

    encoded = pa.concat_arrays(
        [bitplanes.planes_to_binary(p) for p in (planes, other_planes)]
    )
    decoded = bitplanes.planes_from_binary(encoded, dimensions)
    assert np.array_equal(
        bitplanes.from_planes(decoded, dimensions), np.vstack([vectors, other_vectors])
    )
