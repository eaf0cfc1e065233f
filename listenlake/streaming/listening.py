"""Incrementally maintain the daily mart and listening sessions from a stream of listens."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, explode
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.dates import MICROSECOND, to_micros
from listenlake.functions.numbers import floor_to
from listenlake.operators.timeseries import merge_sessions, build_partial_sessions
from listenlake.plans.warehouse.facts import LISTEN_COLUMNS, clustered, fact_table
from listenlake.plans.warehouse.mart import refresh_mart
from listenlake.session import materialize
from listenlake.sources.lake import Lake
from listenlake.streaming.feeds import follow
from listenlake.streaming.state import (
    compact_if_due,
    replace_rows_by_key,
    is_batch_committed,
)

SESSION_GAP = timedelta(minutes=30)
_SESSION_TABLE = "listening_sessions"
_SESSION_SCHEMA = "user_id bigint, started_at timestamp_ntz, expires_at timestamp_ntz, events bigint, expiry_micros bigint"


def maintain_daily_mart(
    lake: Lake, listen_feed: DataFrame, tracks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `fact_listening` and `mart_daily_listens`.

    Days with late-arriving listens are recomputed. Listens whose id is already stored are skipped, which
    handles both duplicate deliveries and replayed batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        refresh_mart(lake, batch_df, tracks)
        # The next refresh treats compacted facts as new, which only causes their days to be recomputed.
        compact_if_due(fact_table(lake), clustered)

    return follow(
        listen_feed.select(*LISTEN_COLUMNS), lake, "daily_mart", process_batch, every
    )


def maintain_sessions(
    lake: Lake,
    listen_feed: DataFrame,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
    partition_span: timedelta = timedelta(days=1),
) -> StreamingQuery:
    """Start a stream that sessionizes each user's listens at most `gap` apart. Read with `listening_sessions`.

    A late listen may extend an existing session or merge two. Sessions are partitioned by expiry time. Those that
    expired before a batch's earliest listen are skipped, and only changed partitions are rewritten.
    Choose `partition_span` so that each batch affects few partitions; it is fixed at table creation.
    """
    if not lake.table(_SESSION_TABLE).exists:
        lake.table(_SESSION_TABLE).empty(
            _SESSION_SCHEMA, span_micros=partition_span // MICROSECOND
        )
    span_micros = lake.table(_SESSION_TABLE).notes["span_micros"]
    partition_expr = floor_to(to_micros(col("expires_at")), span_micros)
    sessions = lake.table(
        _SESSION_TABLE, partition_by=partition_expr, sort_by=["expiry_micros"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(sessions, batch_id):
            return
        partial_sessions = materialize(
            build_partial_sessions(batch_df, key="user_id", time="listened_at", gap=gap)
        )
        (min_start_micros,) = partial_sessions.agg(
            to_micros(F.min("started_at"))
        ).first()
        if min_start_micros is None:
            return
        candidate_sessions = (
            sessions.read_partitions(
                start
                for start in sessions.partition_values()
                if int(start) + span_micros > min_start_micros
            )
            .filter(col("expiry_micros") >= min_start_micros)
            .join(partial_sessions.select("user_id").distinct(), "user_id", "left_semi")
            .withColumn("stored_expiry", col("expires_at"))
        )
        merged_sessions = merge_sessions(
            candidate_sessions.unionByName(partial_sessions, allowMissingColumns=True),
            "user_id",
            bool_or(col("stored_expiry").isNull()).alias("has_new_listens"),
            collect_list("stored_expiry").alias("replaces"),
        )
        changed_sessions = materialize(
            merged_sessions.filter("has_new_listens").drop("has_new_listens")
        )
        delete_keys = changed_sessions.select(
            "user_id", explode("replaces").alias("expires_at")
        )
        new_rows = changed_sessions.drop("replaces").withColumn(
            "expiry_micros", to_micros(col("expires_at"))
        )
        replace_rows_by_key(sessions, delete_keys, new_rows, batch_id=batch_id)

    return follow(
        listen_feed.select("user_id", "listened_at").dropna(),
        lake,
        "sessions",
        process_batch,
        every,
    )


def listening_sessions(lake: Lake) -> DataFrame:
    """Return (user_id, started_at, expires_at, listens) for all sessions, including open ones."""
    return (
        lake.read(_SESSION_TABLE)
        .drop("expiry_micros")
        .withColumnRenamed("events", "listens")
    )
