"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from listenlake.llm.common.frames import stored, stored_result
from listenlake.llm.common.tasks import map_rows
from listenlake.operators.joins import join_lookups, optional, required


def connected_components(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each `id` in the two-column edge list `links` with its `component`, the smallest reachable id.

    Each iteration merges every node with a neighbour, reducing the node count by at least a constant factor. Once
    at most `links_per_task` edges remain between merged nodes, a single task resolves them. `links` is
    scanned several times, so it should be materialized.
    """
    return _contract_graph(links.toDF("a", "b"), links_per_task, depth=0)


def membership_columns(row_id: str) -> dict[str, Column]:
    """Build `component_id` and `kept` for rows joined to their `component`. Unmatched rows are singletons."""
    component = coalesce("component", row_id)
    return {"component_id": component, "kept": component.eqNullSafe(col(row_id))}


def label_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node reachable from each."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoint_indices, 2)
    parents = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return nodes, nodes[parents]


@stored_result
def _contract_graph(links: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    node_mapping_df = stored(_merge_neighbours(links, depth))
    endpoint_lookups = [
        required(node_mapping_df.toDF(endpoint, f"merged_{endpoint}"), endpoint)
        for endpoint in ("a", "b")
    ]
    remaining_edges_df = stored(
        join_lookups(links, *endpoint_lookups, row_id=["a", "b"])
        .select(
            least("merged_a", "merged_b").alias("a"),
            greatest("merged_a", "merged_b").alias("b"),
        )
        .filter(col("a") != col("b"))
        .distinct()
    )
    num_edges = remaining_edges_df.count()
    if num_edges == 0:
        return node_mapping_df.toDF("id", "component")
    if num_edges > links_per_task:
        labels_df = _contract_graph(remaining_edges_df, links_per_task, depth + 1)
    else:
        labels_df = stored(
            map_rows(
                remaining_edges_df.coalesce(1),
                _resolve_components_locally,
                "id long, component long",
            )
        )
    labelled_df = join_lookups(
        node_mapping_df, optional(labels_df.toDF("merged", "component"), "merged")
    )
    return labelled_df.select("id", coalesce("component", "merged").alias("component"))


def _merge_neighbours(links: DataFrame, depth: int) -> DataFrame:
    """Assign each `id` a parent (itself or a neighbour) and set `merged` to the smallest id with that parent.

    The first iteration selects the smallest id, which collapses a group of duplicates in one step. Later iterations
    select by hash, because a chain of ascending ids would otherwise shrink by only one node per iteration.
    """
    neighbours_df = links.select(explode(array("a", "b")).alias("id"), "a", "b")
    if depth == 0:
        return neighbours_df.groupBy("id").agg(F.min(least("a", "b")).alias("merged"))
    candidates_df = neighbours_df.select("id", explode(array("a", "b")).alias("pick"))
    parents_df = stored(
        candidates_df.groupBy("id").agg(
            min_by("pick", xxhash64(lit(depth), "pick")).alias("pick")
        )
    )
    representatives_df = parents_df.groupBy("pick").agg(F.min("id").alias("merged"))
    return join_lookups(parents_df, required(representatives_df, "pick")).select(
        "id", "merged"
    )


def _resolve_components_locally(links: Iterator) -> Iterable[tuple[int, int]]:
    nodes, labels = label_components(*np.fromiter(links, np.dtype((np.int64, 2))).T)
    return zip(nodes.tolist(), labels.tolist())
