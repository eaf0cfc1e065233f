"""Watermarked streams for live dashboards. State is bounded; rows later than `lateness` are left out.

They return streaming DataFrames for any sink. In append mode each window or session is emitted once, when
the watermark has passed it. Watermarks need zoned timestamps, so times are read in the session's zone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, session_window

from listenlake.streaming.listening import SESSION_GAP
from listenlake.streaming.rates import CALL_KEY, compute_window_rates


def live_write_rates(log_feed: DataFrame, lateness: str) -> DataFrame:
    """Statements per second for each kind of write, in sliding windows."""
    return compute_window_rates(
        _with_watermark(
            log_feed.select(*CALL_KEY), "changed_at", lateness
        ).dropDuplicates()
    )


def expired_sessions(
    listen_feed: DataFrame, lateness: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Each listening session, once `gap` has passed since its last listen."""
    session = session_window("listened_at", f"{gap.total_seconds():f} seconds").alias(
        "session"
    )
    listens = _with_watermark(
        listen_feed.select("user_id", "listened_at").dropna(), "listened_at", lateness
    )
    counted = listens.groupBy("user_id", session).agg(count("*").alias("listens"))
    return counted.select(
        "user_id",
        col("session.start").alias("started_at"),
        col("session.end").alias("expires_at"),
        "listens",
    )


def _with_watermark(feed: DataFrame, time: str, lateness: str) -> DataFrame:
    return feed.withColumn(time, col(time).cast("timestamp")).withWatermark(
        time, lateness
    )
