"""Incrementally maintain chart scores from set and add operations that may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.predicates import is_one_of, is_true
from listenlake.operators.joins import join_lookups, required
from listenlake.plans.charts.leaderboards import ENTRY_KEY, SCORE_TYPE, get_top_entries
from listenlake.session import materialize
from listenlake.sources.change_log import filter_changes, extract_score_writes
from listenlake.sources.lake import Lake, Table
from listenlake.streaming.feeds import follow
from listenlake.streaming.state import (
    compact_if_due,
    replace_rows_by_key,
    is_batch_committed,
    id_range,
    collect_partition_values,
)

_JOURNAL_SCHEMA = "seq bigint, op string, board string, track_id bigint, score decimal(18,6), batch_id bigint"


def maintain_chart_scores(
    lake: Lake, log_feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the scores and `chart_leaders`. Read the scores with `chart_scores`.

    Each write is journaled once. A batch scans the journal only from the batch's minimum `seq` onward, to
    deduplicate writes and replay the adds that follow a late set. Scores are partitioned by track id range,
    and only the affected partitions are read, rewritten and ranked.
    """
    journal = lake.table("chart_journal", sort_by=["seq"])
    scores = _scores_table(lake)
    if not scores.exists:
        journal.empty(_JOURNAL_SCHEMA)
        scores.empty(
            f"board string, track_id bigint, score {SCORE_TYPE}, last_seq bigint, set_seq bigint"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (min_seq,) = batch_df.agg(F.min("seq")).first()
        is_recent = col("seq") >= min_seq
        if not is_batch_committed(journal, batch_id):
            new_writes = extract_score_writes(batch_df).join(
                journal.read().filter(is_recent), "seq", "left_anti"
            )
            journal.append(
                new_writes.withColumn("batch_id", lit(batch_id).cast("bigint")),
                batch_id=batch_id,
            )
        affected_partitions = collect_partition_values(
            extract_score_writes(batch_df), scores.partition_by
        )
        if not is_batch_committed(scores, batch_id):
            recent_writes = (
                journal.read()
                .filter(is_recent)
                .withColumn("is_new", col("batch_id") == batch_id)
            )
            updated_scores = materialize(
                _compute_updated_scores(
                    scores.read_partitions(affected_partitions), recent_writes
                )
            )
            replace_rows_by_key(
                scores,
                updated_scores.select(*ENTRY_KEY),
                updated_scores,
                batch_id=batch_id,
            )
        _refresh_top_entries(lake, scores, affected_partitions)
        compact_if_due(journal, lambda df: df.repartitionByRange("seq"))

    return follow(
        filter_changes(log_feed, "track_scores"),
        lake,
        "chart_scores",
        process_batch,
        every,
    )


def chart_scores(lake: Lake) -> DataFrame:
    """Return (board, track_id, score, last_seq) as of the last committed batch."""
    return _scores_table(lake).read().drop("set_seq")


def _compute_updated_scores(
    current_scores: DataFrame, recent_writes: DataFrame
) -> DataFrame:
    """Compute scores for entries with new writes. A newer set resets the score; otherwise adds increment it."""
    affected_entries = (
        recent_writes.filter("is_new")
        .groupBy(*ENTRY_KEY)
        .agg(
            F.max("seq").alias("new_seq"),
            F.max(when(col("op") == "set", col("seq"))).alias("new_set_seq"),
        )
    )
    set_seq = greatest("set_seq", "new_set_seq")
    is_reset = ~set_seq.eqNullSafe(col("set_seq"))
    entries = materialize(
        affected_entries.join(
            current_scores.join(affected_entries, ENTRY_KEY, "left_semi"),
            ENTRY_KEY,
            "left",
        ).select(
            *ENTRY_KEY,
            when(~is_reset, col("score")).alias("carried"),
            greatest("last_seq", "new_seq").alias("last_seq"),
            set_seq.alias("set_seq"),
            is_reset.alias("starts_over"),
        )
    )
    score_deltas = (
        join_lookups(recent_writes, required(entries, *ENTRY_KEY), row_id="seq")
        .filter(
            (col("is_new") | col("starts_over")) & ~is_true(col("seq") < col("set_seq"))
        )
        .groupBy(*ENTRY_KEY)
        .agg(F.sum("score").alias("gained"))
    )
    score = (coalesce("carried", lit(0)) + coalesce("gained", lit(0))).cast(SCORE_TYPE)
    return entries.join(score_deltas, ENTRY_KEY, "left").select(
        *ENTRY_KEY, score.alias("score"), "last_seq", "set_seq"
    )


def _refresh_top_entries(
    lake: Lake, scores: Table, affected_partitions: set[int]
) -> None:
    """Rebuild `chart_leaders` from the top entries per id range, which are stored in `chart_contenders`.

    A board's overall top entries are a subset of these, so only the affected ranges need re-ranking.
    """
    candidates_table = lake.table("chart_contenders")
    candidates = get_top_entries(
        scores.read_partitions(affected_partitions).withColumn(
            "id_range", scores.partition_by
        ),
        within="id_range",
    )
    if candidates_table.exists:
        candidates = candidates.unionByName(
            candidates_table.read().filter(~is_one_of("id_range", affected_partitions))
        )
    lake.table("chart_leaders").replace(
        get_top_entries(candidates_table.replace(candidates).read())
    )


def _scores_table(lake: Lake) -> Table:
    return lake.table(
        "live_chart_scores", partition_by=id_range("track_id"), sort_by=ENTRY_KEY
    )
