"""Exact search for the largest inner products, on a pivot-distance index (iDistance: Jagadish et al., 2005).

Each vector is keyed by its nearest pivot and its distance from it. By the triangle inequality, a vector in an
annulus around a pivot is at least as far from a query as the annulus is, and that bounds their inner product.
A query first searches its own pivot, from the nearest annulus outwards. It then visits only the pivots and annuli
whose bound reaches its k-th score so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    transform,
    when,
)

from listenlake.llm.common.frames import stored, stored_result
from listenlake.llm.common.tasks import batch_by_size, map_groups, map_rows
from listenlake.llm.common.tiles import split_tile_sides, assign_tiles
from listenlake.llm.common.vectors import (
    as_matrix,
    is_finite,
    kmeans,
    nearest,
    sample_vectors,
    squared_distances,
    squared_norms,
)
from listenlake.operators.ordering import top_k_per_group

_NO_SCORE = -(2**63)
_MAX_SCORE = 2**63 - 1
_FLOAT64_EXACT_LIMIT = 2.0**52

_SAMPLES_PER_PIVOT = 8
_ANNULI_PER_TILE = 8
_VECTOR_BATCH_SIZE = 256

# Bounds are raised by this share of the squared lengths that they are computed from, to outweigh rounding.
_ROUNDING_TOLERANCE = 1e-6


def quantize(vector: Column | str, scale: int) -> Column:
    """floor(scale * x) for each component; null if the vector or any component is null, not finite or too large."""
    scaled = transform(vector, lambda value: value.cast("double") * scale)
    fits = is_finite(scaled) & forall(scaled, lambda value: F.abs(value) < 2.0**62)
    return when(fits, transform(scaled, lambda value: floor(value)))


@stored_result
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_size: int = 32_768,
    tile_rows: int = 4096,
) -> DataFrame:
    """Each query's `k` highest inner products: `query_id`, `rank` (from 1), `match_id` and `score`.

    Vectors hold integers (see `quantize`), and shorter ones are padded with zeros. Ties go to the smaller id. A
    candidate with the query's id is skipped, and a query with fewer than `k` candidates gets them all. A row takes
    no part if its id, its vector or a component is null. Every other row counts by itself: a repeated query is
    answered twice, and a repeated candidate may take two ranks. A score beyond 64 bits counts as ±(2^63 - 1).

    Pivots are fitted on at most `sample_size` vectors, which allow an eighth as many, and all rows are indexed.
    That and `tile_rows`, which bounds a task's memory, affect only the speed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points = stored(_select_valid_vectors(candidates, id_column, vector_column))
    count, dimensions = points.agg(F.count("*"), F.max(size("vector"))).first()
    sample = as_matrix(sample_vectors(points, count, sample_size), dimensions or 1)
    index = PivotIndex(
        kmeans(
            sample,
            math.ceil(min(2 * count / tile_rows, sample_size / _SAMPLES_PER_PIVOT)),
        ),
        k,
    )

    ddl = "id long, vector array<long>, pivot int, radius double, norm double"
    node = monotonically_increasing_id()
    points = stored(map_rows(points, index.key, ddl).withColumn("node", node))
    asked = stored(
        map_rows(
            _select_valid_vectors(queries, id_column, vector_column), index.key, ddl
        ).withColumn("node", node)
    )

    def search(visits: DataFrame) -> DataFrame:
        visits = visits.select("node", "id", "vector", "pivot", "floor")
        seats = assign_tiles(visits, points, ["pivot"], share=lit(1 / tile_rows))
        return map_groups(
            seats,
            ["pivot", "tile"],
            index.search,
            "node long, query_id long, match_id long, score long",
        )

    def best(matches: DataFrame) -> DataFrame:
        return top_k_per_group(matches, "node", k, desc("score"), col("match_id"))

    nearby = stored(best(search(asked.withColumn("floor", lit(_NO_SCORE)))))
    floors = asked.join(
        nearby.filter(col("position") == k).select("node", "score"), "node", "left"
    )
    floors = floors.withColumn("floor", coalesce("score", lit(_NO_SCORE)))
    ddl = "node long, id long, vector array<long>, floor long, pivots array<int>"
    routes = stored(
        map_rows(floors, partial(index.route, _compute_pivot_bounds(points)), ddl)
    )
    matches = nearby.drop("position").unionByName(
        search(routes.withColumn("pivot", explode("pivots")))
    )
    return best(matches).select(
        "query_id", col("position").alias("rank"), "match_id", "score"
    )


class Annuli(NamedTuple):
    """Parallel arrays: each annulus's pivot, its inner and outer radius, and the length of its longest vector."""

    pivots: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    pivots: np.ndarray
    k: int

    def key(self, rows: Iterator) -> Iterator[tuple]:
        """Add the nearest pivot, the distance to it and the length. Components that no candidate has score nothing."""
        width = self.pivots.shape[1]
        for batch in batch_by_size(rows, _VECTOR_BATCH_SIZE):
            vectors = as_matrix([row.vector[:width] for row in batch], width, np.int64)
            points = vectors.astype(float)
            owners = nearest(points, self.pivots)
            radii = np.sqrt(squared_norms(points - self.pivots[owners]))
            norms = np.sqrt(squared_norms(points))
            yield from zip(
                [row.id for row in batch],
                vectors,
                owners.tolist(),
                radii.tolist(),
                norms.tolist(),
            )

    def bounds(
        self, queries: np.ndarray, annuli: Annuli
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each query and annulus, the least distance and the highest inner product that are possible."""
        centres = self.pivots[annuli.pivots]
        own = squared_norms(queries)[:, None]
        to_pivot = np.sqrt(squared_distances(queries, centres))
        gaps = np.maximum(
            np.maximum(annuli.inner - to_pivot, to_pivot - annuli.outer), 0
        )
        by_distance = (own + annuli.longest**2 - gaps**2) / 2
        by_direction = queries @ centres.T + np.sqrt(own) * annuli.outer
        allowance = _ROUNDING_TOLERANCE * (
            own + annuli.longest**2 + squared_norms(centres)
        )
        return gaps, np.maximum(
            np.minimum(by_distance, by_direction) + allowance, _NO_SCORE
        )

    def route(self, extents: Annuli, queries: Iterator) -> Iterator[tuple]:
        """The other pivots whose vectors could still reach each query's floor."""
        for batch in batch_by_size(queries, _VECTOR_BATCH_SIZE):
            _, ceilings = self.bounds(
                np.array([row.vector for row in batch], float), extents
            )
            for row, ceiling in zip(batch, ceilings):
                promising = (ceiling >= row.floor) & (extents.pivots != row.pivot)
                yield row.node, row.id, row.vector, row.floor, extents.pivots[promising]

    def search(self, tiles: Iterator[list]) -> Iterator[tuple]:
        """Each query's best matches in a tile, as far as they reach its floor."""
        for tile in tiles:
            queries, points = split_tile_sides(tile)
            if not queries or not points:
                continue
            points.sort(key=lambda row: row.radius)
            fields = zip(
                *[(row.id, row.vector, row.radius, row.norm) for row in points]
            )
            count = min(_ANNULI_PER_TILE, len(points))
            ids, vectors, radii, norms = (
                np.array_split(np.array(values), count) for values in fields
            )
            extents = [
                (points[0].pivot, radius[0], radius[-1], norm.max())
                for radius, norm in zip(radii, norms)
            ]
            for batch in batch_by_size(queries, _VECTOR_BATCH_SIZE):
                hits = list(
                    self._expand(
                        batch, Annuli(*map(np.array, zip(*extents))), ids, vectors
                    )
                )
                if hits:
                    yield from self._best(batch, *map(np.concatenate, zip(*hits)))

    def _expand(
        self, queries: list, annuli: Annuli, ids: list, vectors: list
    ) -> Iterator[tuple]:
        """Visit annuli from the nearest outwards. Yields query numbers, ids and scores that were in the top k."""
        asked = np.array([row.vector for row in queries])
        own_ids = np.array([row.id for row in queries])
        gaps, ceilings = self.bounds(asked.astype(float), annuli)
        top = np.repeat([[row.floor] for row in queries], self.k, axis=1)
        for next_annuli in np.argsort(gaps, axis=1).T:
            for annulus in np.unique(next_annuli):
                visitors = np.flatnonzero(
                    (next_annuli == annulus) & (ceilings[:, annulus] >= top[:, 0])
                )
                if not len(visitors):
                    continue
                scores = _inner_products(asked[visitors], vectors[annulus])
                scores[own_ids[visitors, None] == ids[annulus]] = _NO_SCORE
                top[visitors] = np.partition(
                    np.hstack([top[visitors], scores]), -self.k
                )[:, -self.k :]
                rows, columns = np.nonzero(
                    scores >= np.maximum(top[visitors, :1], _NO_SCORE + 1)
                )
                yield visitors[rows], ids[annulus][columns], scores[rows, columns]
            ceilings[np.arange(len(queries)), next_annuli] = -np.inf
            if (ceilings < top[:, :1]).all():
                return

    def _best(
        self, queries: list, askers: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> Iterator[tuple]:
        order = np.lexsort((ids, -scores, askers))
        order = order[
            np.arange(len(order)) - askers[order].searchsorted(askers[order]) < self.k
        ]
        for asker, match_id, score in zip(
            askers[order].tolist(), ids[order].tolist(), scores[order].tolist()
        ):
            yield queries[asker].node, queries[asker].id, match_id, score


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = rows.select(
        col(id_column).cast("long"), col(vector_column).cast("array<long>")
    ).toDF("id", "vector")
    return rows.filter(
        col("id").isNotNull() & forall("vector", lambda value: value.isNotNull())
    )


def _compute_pivot_bounds(points: DataFrame) -> Annuli:
    """One annulus for each pivot, around all its vectors."""
    extents = points.groupBy("pivot").agg(
        F.min("radius"), F.max("radius"), F.max("norm")
    )
    return Annuli(*[column.to_numpy() for column in extents.toArrow().columns])


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact either way; doubles are much faster where no sum can exceed their precision."""
    a = queries.astype(float)
    b = vectors.astype(float)
    if np.abs(a).sum(axis=1).max() * np.abs(b).max() < _FLOAT64_EXACT_LIMIT:
        return (a @ b.T).astype(np.int64)
    return (
        (queries.astype(object) @ vectors.astype(object).T)
        .clip(-_MAX_SCORE, _MAX_SCORE)
        .astype(np.int64)
    )
