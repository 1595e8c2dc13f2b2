"""Bit-plane encoding of integer vectors, with exact dot products using bitwise AND and popcount.

Plane ``b`` holds bit ``b`` of every component, packed 64 components per word. Values use two's
complement, so plane ``b`` has weight ``2**b``, negated for the last (sign) plane. The dot product of
two vectors is the sum, over all pairs of their planes, of both weights times the popcount of the
planes' bitwise AND.

Plane arrays have shape (vectors, planes, words).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wardflow.llm.words import RaggedArray

_WORD_BITS = 64


def count_packed_words(dimensions: int) -> int:
    return -(-dimensions // _WORD_BITS)


def to_planes(vectors: np.ndarray) -> np.ndarray:
    """Encode integer row vectors using the fewest bit planes that fit every component."""
    num_vectors, dimensions = vectors.shape
    bit_depth = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    planes = np.zeros(
        (num_vectors, bit_depth, 8 * count_packed_words(dimensions)), np.uint8
    )
    for plane in range(bit_depth):
        packed = np.packbits(
            (vectors >> plane & 1).astype(bool), axis=1, bitorder="little"
        )
        planes[:, plane, : packed.shape[1]] = packed
    return planes.view("<u8")


def from_planes(planes: np.ndarray, dimensions: int) -> np.ndarray:
    """Decode bit planes into integer row vectors."""
    vectors = np.zeros((len(planes), dimensions), np.int64)
    for plane, weight in enumerate(_weights(planes)):
        packed = np.ascontiguousarray(planes[:, plane]).view(np.uint8)
        vectors += weight * np.unpackbits(
            packed, axis=1, count=dimensions, bitorder="little"
        )
    return vectors


def planes_to_binary(planes: np.ndarray) -> pa.Array:
    num_vectors, bit_depth, num_words = planes.shape
    return RaggedArray.of_sizes(
        planes.reshape(-1), np.full(num_vectors, bit_depth * num_words)
    ).to_binary()


def planes_from_binary(column: pa.Array, dimensions: int) -> np.ndarray:
    """Deserialize bit planes, sign-extending vectors to a common bit depth to preserve values."""
    packed = RaggedArray.from_binary(column, np.uint64)
    num_words = count_packed_words(dimensions)
    bit_depths = packed.sizes // num_words
    plane_indices = np.minimum(
        np.arange(bit_depths.max(initial=1)), bit_depths[:, None] - 1
    )
    return packed.values.reshape(-1, num_words)[
        packed.bounds[:-1, None] // num_words + plane_indices
    ]


def squared_norms(planes: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector."""
    weights = _weights(planes)
    popcounts = np.bitwise_count(planes[:, :, None] & planes[:, None]).sum(
        axis=3, dtype=np.int64
    )
    return popcounts @ weights @ weights


def dot_products(planes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return dot products with shape (queries, vectors) for a small batch of ``queries``."""
    columns = np.ascontiguousarray(planes.transpose(1, 2, 0))
    products = np.zeros((len(queries), len(planes)), np.int64)
    for plane, weight in enumerate(_weights(planes)):
        for query_plane, query_weight in enumerate(_weights(queries)):
            for word, column in enumerate(columns[plane]):
                popcounts = np.bitwise_count(
                    queries[:, query_plane, word, None] & column
                )
                products += weight * query_weight * popcounts
    return products


def _weights(planes: np.ndarray) -> np.ndarray:
    weights = np.int64(1) << np.arange(planes.shape[1])
    weights[-1] = -weights[-1]
    return weights
