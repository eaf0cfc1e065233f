"""Group near-duplicate embeddings using an inverted file with product quantisation (IVF-PQ; Jégou et al., 2011).

Each unit vector is assigned to the inverted list of its nearest coarse centroid, and its residual is encoded as one
byte per subspace. Every vector then probes the lists that could contain a neighbour, estimates its distance to their
members from lookup tables, and computes exact cosine similarity for the remaining candidates. Both pruning steps
follow from the triangle inequality, so a poorly fitted index increases runtime but does not reduce recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    size,
)

from listenlake.llm.common.components import (
    connected_components,
    label_components,
    membership_columns,
)
from listenlake.llm.common.frames import (
    hash_key_columns,
    stored,
    stored_result,
    restore_input_columns,
    wrapped,
)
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
from listenlake.operators.joins import join_lookups, required

_HASH_KEY_COLUMNS = ["key_a", "key_b"]
_INVERTED_LIST_COLUMNS = ["label", "cell"]

_SUBSPACE_DIM = 8
_CODEBOOK_SIZE = 256
_SAMPLES_PER_CENTROID = 8
_SAMPLES_PER_CODE = 32
_VECTOR_BATCH_SIZE = 256

# Margin added to distance bounds, far larger than any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ProductQuantizer:
    """An IVF-PQ model: coarse centroids, one codebook per residual subspace, and a cosine similarity threshold."""

    centres: np.ndarray
    codebooks: list[np.ndarray]
    threshold: float

    @classmethod
    def fit(
        cls,
        sample: Sequence[np.ndarray],
        dimensions: int,
        n_lists: int,
        threshold: float,
    ) -> ProductQuantizer:
        n_subspaces = math.ceil(dimensions / _SUBSPACE_DIM)
        points = _l2_normalize(_rescale_vectors(sample, n_subspaces * _SUBSPACE_DIM))
        centres = kmeans(points, n_lists)
        points = points[: _CODEBOOK_SIZE * _SAMPLES_PER_CODE]
        residuals = points - centres[nearest(points, centres)]
        return cls(
            centres,
            [
                kmeans(subvectors, _CODEBOOK_SIZE)
                for subvectors in np.hsplit(residuals, n_subspaces)
            ],
            threshold,
        )

    @property
    def radius(self) -> float:
        """The Euclidean distance between unit vectors at the similarity threshold, plus the rounding tolerance."""
        return math.sqrt(2 - 2 * self.threshold) + _ROUNDING_TOLERANCE

    def index(self, rows: Iterator) -> Iterator[tuple]:
        """Yield each node with its inverted list, the lists to probe, its PQ codes and its quantisation error.

        The boundary between two Voronoi cells separates their members, so one of any two neighbours across it lies
        within half the radius of it. A vector therefore only needs to probe across boundaries within that distance.
        """
        for batch in batch_by_size(rows, _VECTOR_BATCH_SIZE):
            points = _l2_normalize(self._matrix(batch))
            distances = squared_distances(points, self.centres)
            cells = distances.argmin(axis=1)
            centre_distances = (
                np.sqrt(squared_distances(self.centres[cells], self.centres))
                + _ROUNDING_TOLERANCE
            )
            probe_mask = (
                distances - distances.min(axis=1, keepdims=True)
                <= self.radius * centre_distances
            )
            residuals = points - self.centres[cells]
            codes = list(
                map(nearest, np.hsplit(residuals, len(self.codebooks)), self.codebooks)
            )
            decoded = np.hstack(
                [codebook[code] for codebook, code in zip(self.codebooks, codes)]
            )
            errors, codes = np.sqrt(squared_norms(residuals - decoded)), np.stack(
                codes, axis=1
            ).astype(np.uint8)
            for row, cell, probes, code, error in zip(
                batch, cells.tolist(), probe_mask, codes, errors.tolist()
            ):
                yield row.node, cell, np.flatnonzero(probes).astype(
                    np.int32
                ), code.tobytes(), error

    def link(self, tiles: Iterator[list]) -> Iterator[tuple]:
        """Yield each matched node per tile with its id, its link count and the smallest connected id in that tile."""
        for tile in tiles:
            queries, members = split_tile_sides(tile)
            if not queries or not members:
                continue
            query_vectors = self._matrix(queries)
            candidate_mask = self._may_be_close(
                _l2_normalize(query_vectors), members
            ) & _pair_ownership_mask(queries, members)
            candidate_indices = np.flatnonzero(candidate_mask.any(axis=0))
            members = [members[index] for index in candidate_indices]
            member_vectors = self._matrix(members)
            similarities = (
                query_vectors
                @ member_vectors.T
                / np.sqrt(
                    np.outer(
                        squared_norms(query_vectors), squared_norms(member_vectors)
                    )
                )
            )
            adjacency = candidate_mask[:, candidate_indices] & (
                similarities >= self.threshold
            )
            if adjacency.any():
                yield from _summarize_tile_edges(queries, members, adjacency)

    def _may_be_close(self, query_vectors: np.ndarray, members: list) -> np.ndarray:
        """Return a mask of candidate pairs using asymmetric distance computation (one lookup table per subspace)."""
        codes = np.frombuffer(b"".join(row.codes for row in members), np.uint8).reshape(
            len(members), -1
        )
        residuals = np.hsplit(
            query_vectors - self.centres[members[0].cell], len(self.codebooks)
        )
        distance_tables = map(squared_distances, self.codebooks, residuals)
        estimates = sum(table[code] for table, code in zip(distance_tables, codes.T))
        return (
            estimates.T <= (self.radius + np.array([row.error for row in members])) ** 2
        )

    def _matrix(self, rows: list) -> np.ndarray:
        return _rescale_vectors([row.vector for row in rows], self.centres.shape[1])


def group_similar_vectors(
    rows: DataFrame,
    *,
    threshold: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    sample_size: int = 32_768,
    tile_rows: int = 1024,
) -> DataFrame:
    """Link and group vectors with cosine similarity of at least `threshold`, within each label if one is given.

    Adds `n_links` (the number of other directly linked rows), `component_id` (the smallest id in the connected
    component) and `kept` (whether the row has that id). Shorter vectors are zero-padded. A row has no links if its id
    or label is null, or if its vector is null, zero or has a null, infinite or NaN component. Duplicate rows link to
    each other, and rows that share an id form a single graph node.

    The index covers all rows but is fitted on at most `sample_size` vectors, with up to `sample_size / 8` inverted
    lists. `tile_rows` bounds per-task memory. Both parameters affect only performance, not the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    row_id = col(id_column).cast("long")
    label = col(label_column) if label_column else lit(0)
    is_float32 = rows.select(vector_column).dtypes[0][1] == "array<float>"
    vector = col(vector_column).cast("array<float>" if is_float32 else "array<double>")
    is_valid = (
        row_id.isNotNull()
        & label.isNotNull()
        & is_finite(vector)
        & exists(vector, lambda value: value != 0)
    )
    rows = wrapped(rows, id=row_id, label=label, vector=vector, usable=is_valid)
    rows = rows.withColumns(hash_key_columns("usable", "label", "vector"))
    vectors = rows.filter("usable").select(*_HASH_KEY_COLUMNS, "id", "label", "vector")
    joined = rows.join(
        _compute_components(vectors, threshold, sample_size, tile_rows),
        [*_HASH_KEY_COLUMNS, "id"],
        "left",
    )
    return restore_input_columns(
        joined, n_links=coalesce("n_links", lit(0)), **membership_columns("id")
    )


@stored_result
def _compute_components(
    rows: DataFrame, threshold: float, sample_size: int, tile_rows: int
) -> DataFrame:
    """Compute `n_links` and `component` for each key and id. Identical vectors are deduplicated before the search."""
    first_values = [first(name).alias(name) for name in ("label", "vector")]
    nodes = rows.groupBy(*_HASH_KEY_COLUMNS).agg(
        *first_values, F.min("id").alias("id"), F.count("*").alias("copies")
    )
    nodes = stored(nodes.withColumn("node", monotonically_increasing_id()))
    matches = _search(
        nodes, _fit_quantizer(nodes, threshold, sample_size, tile_rows), tile_rows
    )

    degrees = nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    degrees = stored(
        degrees.select(
            *_HASH_KEY_COLUMNS, col("id").alias("root"), n_links.alias("n_links")
        )
    )
    linked = required(degrees.filter(col("n_links") > 0), *_HASH_KEY_COLUMNS)
    linked = stored(
        join_lookups(rows.select(*_HASH_KEY_COLUMNS, "id"), linked).distinct()
    )
    components = connected_components(
        linked.select("id", "root").union(matches.select("id", "root"))
    )
    return linked.join(components, "id").drop("root")


def _fit_quantizer(
    nodes: DataFrame, threshold: float, sample_size: int, tile_rows: int
) -> ProductQuantizer:
    """Fit a quantizer sized so that each inverted list of the largest label fills about half a tile."""
    label_stats = nodes.groupBy("label").agg(
        F.count("*").alias("size"), F.max(size("vector")).alias("dimensions")
    )
    n_nodes, max_label_size, dimensions = (
        label_stats.agg(F.sum("size"), F.max("size"), F.max("dimensions"))
        .fillna(1)
        .first()
    )
    n_lists = math.ceil(
        min(2 * max_label_size / tile_rows, sample_size / _SAMPLES_PER_CENTROID)
    )
    return ProductQuantizer.fit(
        sample_vectors(nodes, n_nodes, sample_size), dimensions, n_lists, threshold
    )


@stored_result
def _search(nodes: DataFrame, quantizer: ProductQuantizer, tile_rows: int) -> DataFrame:
    ddl = "node long, home int, probes array<int>, codes binary, error double"
    indexed = stored(
        map_rows(nodes.select("node", "vector"), quantizer.index, ddl).join(
            nodes, "node"
        )
    )
    common_columns = ["label", "node", "id", "copies", "vector"]
    queries = indexed.select(*common_columns, "home", explode("probes").alias("cell"))
    members = indexed.select(
        *common_columns, col("home").alias("cell"), "probes", "codes", "error"
    )
    tiled_df = assign_tiles(
        queries, members, _INVERTED_LIST_COLUMNS, share=lit(1 / tile_rows)
    )
    return map_groups(
        tiled_df,
        [*_INVERTED_LIST_COLUMNS, "tile"],
        quantizer.link,
        "node long, id long, links long, root long",
    )


def _pair_ownership_mask(queries: list, members: list) -> np.ndarray:
    """Return a mask that counts each pair once. If both probe each other's list, the smaller node is the query."""
    query_cells, cell_indices = np.unique(
        [row.home for row in queries], return_inverse=True
    )
    probes = np.concatenate([row.probes for row in members])
    member_indices = np.repeat(
        np.arange(len(members)), [len(row.probes) for row in members]
    )
    is_query_cell = np.isin(probes, query_cells)
    has_reverse_probe = np.zeros((len(query_cells), len(members)), bool)
    has_reverse_probe[
        query_cells.searchsorted(probes[is_query_cell]), member_indices[is_query_cell]
    ] = True
    return ~has_reverse_probe[cell_indices] | np.less.outer(
        [row.node for row in queries], [row.node for row in members]
    )


def _summarize_tile_edges(
    queries: list, members: list, adjacency: np.ndarray
) -> Iterator[tuple]:
    """Aggregate a tile's edges to one row per node on each side instead of one per pair."""
    query_indices, member_indices = np.nonzero(adjacency)
    ids, roots = label_components(
        np.array([row.id for row in queries])[query_indices],
        np.array([row.id for row in members])[member_indices],
    )
    root_by_id = dict(zip(ids.tolist(), roots.tolist()))
    for rows, other_rows, matrix in (
        (queries, members, adjacency),
        (members, queries, adjacency.T),
    ):
        link_counts = matrix @ np.array([row.copies for row in other_rows])
        yield from (
            (row.node, row.id, count, root_by_id[row.id])
            for row, count in zip(rows, link_counts.tolist())
            if count
        )


def _rescale_vectors(vectors: Sequence[np.ndarray], width: int) -> np.ndarray:
    """Scale each vector by a power of two so squaring can't overflow or underflow. Preserves cosine similarity."""
    matrix = as_matrix(vectors, width)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.sqrt(squared_norms(matrix))[:, None]
