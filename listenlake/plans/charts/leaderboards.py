"""Chart leaderboards computed from score set, add and transfer operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from listenlake.functions.predicates import is_true
from listenlake.operators.joins import join_lookups, optional, materialize_if_large
from listenlake.operators.ordering import (
    descending,
    group_size,
    row_number,
    top_k_per_group,
    with_window_measures,
)
from listenlake.sources.change_log import extract_score_writes
from listenlake.sources.lake import Lake, read_table

ENTRY_KEY = ["board", "track_id"]
SCORE_TYPE = "decimal(28,6)"


def chart_leaderboards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each entry's score, zero-based rank and board size. Ties are broken by descending track id.

    Writes the scores to `chart_scores` and each board's top three entries to `chart_leaders`.
    """
    lake = Lake(spark, out_dir)
    writes = materialize_if_large(
        extract_score_writes(read_table(spark, data_dir, "change_log"))
    )
    scores = lake.table("chart_scores").replace(compute_final_scores(writes)).read()
    lake.table("chart_leaders").replace(get_top_entries(scores))
    ranked = with_window_measures(
        scores,
        by=["board"],
        order=[-col("score"), descending("track_id")],
        position=row_number(),
        board_size=group_size(),
    )
    return ranked.select(
        *ENTRY_KEY, "score", (col("position") - 1).alias("board_rank"), "board_size"
    )


def compute_final_scores(writes: DataFrame) -> DataFrame:
    """Sum each entry's latest set, if any, and subsequent increments. Returns (board, track_id, score)."""
    latest_sets = (
        writes.filter(col("op") == "set")
        .groupBy(*ENTRY_KEY)
        .agg(F.max("seq").alias("set_seq"))
    )
    return (
        join_lookups(writes, optional(latest_sets, *ENTRY_KEY), row_id="seq")
        .filter(~is_true(col("seq") < col("set_seq")))
        .groupBy(*ENTRY_KEY)
        .agg(F.sum("score").cast(SCORE_TYPE).alias("score"))
    )


def get_top_entries(
    scores: DataFrame, k: int = 3, within: str | None = None
) -> DataFrame:
    """Return the top `k` entries by score per board, optionally also grouped by the column `within`."""
    extra_keys = [within] if within else []
    entries = scores.select(*ENTRY_KEY, "score", *extra_keys)
    return top_k_per_group(
        entries, ["board", *extra_keys], k, desc("score"), desc("track_id")
    )
