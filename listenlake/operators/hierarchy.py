"""Resolve parent-child hierarchies of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from listenlake.operators.joins import (
    fits_broadcast,
    select_with_join_key,
    join_lookups,
    optional,
)
from listenlake.operators.merge import union_all
from listenlake.session import materialize

_ROOTED = "rooted"
_CLIMBING = "climbing"
_LOST = "lost"


def resolve_roots(nodes_df: DataFrame) -> DataFrame:
    """Map nodes (id, parent_id) to (id, root_id, depth). A missing ancestor or cycle gives a null root and depth.

    Uses pointer doubling: each iteration advances unresolved nodes to their ancestor's ancestor, so depth d
    takes about log2(d) iterations, and only unresolved nodes are rewritten. As long as any of them can reach
    a root, at least one does in every iteration, so the loop stops after an iteration in which none does.
    """
    is_root = col("parent_id").isNull()
    frontier_df = nodes_df.select(
        "id",
        coalesce("parent_id", "id").alias("ancestor"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("steps"),
        when(is_root, _ROOTED).otherwise(_CLIMBING).alias("state"),
    )
    state = col("state")
    finished_dfs = []
    while not frontier_df.filter(state == _ROOTED).isEmpty():
        finished_dfs.append(frontier_df.filter(state != _CLIMBING))
        unresolved_df = frontier_df.filter(state == _CLIMBING)
        frontier_df = materialize(
            _jump_pointers(unresolved_df, union_all([*finished_dfs, unresolved_df]))
        )
    return union_all([*finished_dfs, frontier_df]).select(
        "id",
        when(state == _ROOTED, col("ancestor")).alias("root_id"),
        when(state == _ROOTED, col("steps")).cast("int").alias("depth"),
    )


def _jump_pointers(unresolved_df: DataFrame, all_nodes_df: DataFrame) -> DataFrame:
    ancestors_df = select_with_join_key(
        all_nodes_df,
        "ancestor",
        next_ancestor="ancestor",
        more_steps="steps",
        next_state="state",
    )
    ancestor_keys_df = unresolved_df.select("ancestor")
    if fits_broadcast(ancestor_keys_df) and not fits_broadcast(ancestors_df):
        # Few nodes remain in later iterations, so a broadcast semi join avoids shuffling the rest.
        ancestors_df = ancestors_df.join(
            broadcast(ancestor_keys_df), "ancestor", "left_semi"
        )
    return join_lookups(unresolved_df, optional(ancestors_df, "ancestor")).select(
        "id",
        col("next_ancestor").alias("ancestor"),
        (col("steps") + col("more_steps")).alias("steps"),
        coalesce("next_state", lit(_LOST)).alias("state"),
    )
