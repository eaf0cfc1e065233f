"""Utilities for converting vectors to NumPy matrices and running k-means on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit, pmod, xxhash64

_KMEANS_ITERATIONS = 8
_POINT_BATCH_SIZE = 1024


def is_finite(vector: Column) -> Column:
    """Check that the vector and all its components are non-null and finite. Never returns null."""
    return coalesce(
        forall(vector, lambda value: F.abs(value) < float("inf")), lit(False)
    )


def as_matrix(
    vectors: Sequence[np.ndarray], width: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padded to `width`."""
    matrix = np.zeros((len(vectors), width), dtype)
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector
    return matrix


def sample_vectors(df: DataFrame, row_count: int, limit: int) -> Sequence[np.ndarray]:
    """Collect a hash-based sample of at most `limit` distinct `vector` values from `row_count` rows."""
    bucket = pmod(xxhash64("vector"), lit(max(row_count, 1)))
    sample_df = (
        df.select("vector")
        .filter(bucket < limit)
        .distinct()
        .orderBy(bucket, "vector")
        .limit(limit)
    )
    return sample_df.toArrow()["vector"].to_numpy()


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with one row per point and one column per centroid."""
    return np.maximum(
        squared_norms(points)[:, None]
        - 2 * points @ centres.T
        + squared_norms(centres),
        0,
    )


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    half_squared_norms = squared_norms(centres) / 2
    batches = np.split(points, range(_POINT_BATCH_SIZE, len(points), _POINT_BATCH_SIZE))
    return np.concatenate(
        [(batch @ centres.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def kmeans(points: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit between one and `max_clusters` centroids. `points` must already be in random order."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centres = points[:max_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = nearest(points, centres)
        order = np.argsort(assignments, kind="stable")
        _, starts, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centres = np.add.reduceat(points[order], starts) / sizes[:, None]
    return centres
