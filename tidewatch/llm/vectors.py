"""Embedding validation, L2 normalisation and spherical k-means."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exists, forall, isnotnull, lit, size, when

from tidewatch.llm.sampling import bounded_sample
from tidewatch.llm.tiles import STEP_ROWS

# Maximum number of matrix product entries held in memory at once.
MAX_PRODUCT_ENTRIES = 2**21

# Target limit on the total number of vector components in a block.
MAX_BLOCK_COMPONENTS = 2**22


@dataclass(frozen=True)
class Vectors:
    """Validated ``rows`` of ``vec_id`` and ``vector``, with a ``count`` of valid rows. Invalid rows have a null vector."""

    rows: DataFrame
    width: int
    count: int

    @classmethod
    def of(cls, embeddings: DataFrame, width: int | None = None) -> Vectors:
        """Read and validate the ``vec_id`` and ``embedding`` columns.

        A row is valid if it has a non-null id and a non-zero vector of ``width`` finite components.
        ``width`` defaults to the most common dimension, with ties going to the largest.
        """
        vector = col("embedding")
        is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
            vector, lambda x: x != 0
        )
        is_valid &= isnotnull("vec_id") & (
            lit(True) if width is None else size(vector) == width
        )
        width_counts = (
            embeddings.where(is_valid).groupBy(size(vector).alias("width")).count()
        )
        width, count = width_counts.orderBy(desc("count"), desc("width")).first() or (
            width or 1,
            0,
        )
        valid_vector = when(is_valid & (size(vector) == width), vector)
        return cls(
            embeddings.select(col("vec_id").cast("long"), valid_vector.alias("vector")),
            width,
            count,
        )

    @property
    def usable(self) -> DataFrame:
        return self.rows.where(isnotnull("vector"))

    def sample(self, max_rows: int, seed: int) -> pa.Table:
        """Sample up to ``max_rows`` valid rows, returning at least one if any exist."""
        sampled = bounded_sample(self.usable, self.count, max_rows, seed).toArrow()
        return (
            sampled
            if len(sampled)
            else self.usable.orderBy("vec_id", "vector").limit(1).toArrow()
        )


def choose_block_rows(target_rows: float, width: int) -> int:
    """Choose a tile block size near ``target_rows``. Larger blocks reduce shuffle volume but must fit in memory."""
    return max(min(int(target_rows), MAX_BLOCK_COMPONENTS // width), STEP_ROWS)


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert valid vectors to a float64 matrix with unit-length rows."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(-1, width)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return normalise_rows(np.ldexp(matrix, -exponents))


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def iter_block_products(left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
    """Yield ``left @ right.T`` in row blocks of bounded size."""
    block_rows = max(MAX_PRODUCT_ENTRIES // max(len(right), 1), 1)
    for start in range(0, len(left), block_rows):
        yield left[start : start + block_rows] @ right.T


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            similarities.argmax(axis=1)
            for similarities in iter_block_products(points, centroids)
        ]
    )


def spherical_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator, num_iterations: int = 12
) -> np.ndarray:
    """Fit up to ``k`` centroids to unit-length ``points``. Each is the mean direction of its assigned points."""
    centroids = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(num_iterations if len(centroids) > 1 else 0):
        labels = find_nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        _, cluster_starts = np.unique(labels[order], return_index=True)
        centroids = normalise_rows(np.add.reduceat(points[order], cluster_starts))
    return centroids
