"""The change log: a single CDC feed for all tables, which may contain duplicate or late-arriving events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    coalesce,
    col,
    lit,
    when,
)

from listenlake.functions.predicates import is_true

TRACK_FIELDS = ("title", "duration_seconds", "mood", "play_count")
USER_FIELDS = ("email", "username", "country")
ID_COLUMNS = ("user_id", "track_id", "artist_id", "comment_id", "subscription_id")


def filter_changes(change_log: DataFrame, table_name: str, *ops: str) -> DataFrame:
    """Filter the change log to one table and, if any are given, to the operations in `ops`."""
    changes = change_log.filter(col("table_name") == table_name)
    return changes.filter(col("op").isin(*ops)) if ops else changes


def sets_field(field: str) -> Column:
    """Return whether the change sets this field of `new_row`, including setting it to null."""
    return is_true(array_contains("set_columns", field))


def extract_track_changes(change_log: DataFrame) -> DataFrame:
    """Return track changes as (seq, op, id, set_columns, fields). Only inserts set `artist_id`."""
    set_columns = array_intersect(
        coalesce("set_columns", array()), lit(list(TRACK_FIELDS))
    )
    return filter_changes(change_log, "tracks").select(
        "seq",
        "op",
        col("track_id").alias("id"),
        when(col("op") == "insert", array_append(set_columns, "artist_id"))
        .otherwise(set_columns)
        .alias("set_columns"),
        "artist_id",
        *[f"new_row.{field}" for field in TRACK_FIELDS],
    )


def extract_user_changes(change_log: DataFrame) -> DataFrame:
    """Return user changes as (seq, changed_at, op, id, set_columns, fields)."""
    fields = [f"new_row.{field}" for field in USER_FIELDS]
    return filter_changes(change_log, "users").select(
        "seq", "changed_at", "op", col("user_id").alias("id"), "set_columns", *fields
    )


def extract_score_writes(change_log: DataFrame) -> DataFrame:
    """Return deduplicated `set` and `add` writes to chart scores as (seq, op, board, track_id, score)."""
    writes = filter_changes(change_log, "track_scores", "set", "add")
    return (
        writes.select("seq", "op", "new_row.board", "track_id", "new_row.score")
        .dropna()
        .distinct()
    )
