"""Partition a per-key cross join into tiles of bounded size without materialising the row pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from listenlake.llm.common.frames import stored
from listenlake.operators.joins import join_lookups, optional


def assign_tiles(
    left: DataFrame, right: DataFrame, keys: Sequence[str], share: Column
) -> DataFrame:
    """Union both sides, adding `is_left` and `tile` so each left/right pair within a key shares exactly one tile.

    `share` is the fraction of a tile's per-side capacity that a row uses. An oversized side is hash-partitioned into
    blocks on `node`, which identifies its rows, and each block is replicated for every block of the other side.
    """
    is_left = col("is_left")
    combined_df = left.withColumn("is_left", lit(True)).unionByName(
        right.withColumn("is_left", lit(False)), allowMissingColumns=True
    )
    block_counts = combined_df.groupBy(*keys).agg(
        ceil(F.sum(when(is_left, share))).alias("left_blocks"),
        ceil(F.sum(when(~is_left, share))).alias("right_blocks"),
    )
    block_counts = stored(
        block_counts.filter(greatest("left_blocks", "right_blocks") > 1)
    )
    height = coalesce("left_blocks", lit(1))
    width = coalesce("right_blocks", lit(1))
    grid_row = pmod(xxhash64("node"), height)
    grid_column = pmod(xxhash64("node"), width)
    left_tiles = sequence(grid_row * width, (grid_row + 1) * width - 1)
    right_tiles = sequence(grid_column, height * width - 1, width)
    return join_lookups(
        combined_df, optional(block_counts, *keys), row_id="node"
    ).select(
        *combined_df.columns,
        explode(when(is_left, left_tiles).otherwise(right_tiles)).alias("tile"),
    )


def split_tile_sides(tile: list) -> tuple[list, list]:
    """Split a tile into its left and right rows."""
    return [row for row in tile if row.is_left], [
        row for row in tile if not row.is_left
    ]
