"""Maintenance jobs for comments, follows and likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from listenlake.functions.predicates import is_true
from listenlake.operators.changes import filter_after_last_truncate
from listenlake.operators.joins import (
    absent_from,
    select_with_join_key,
    join_lookups,
    optional,
    required,
)
from listenlake.operators.merge import select_new_records, with_sequential_ids
from listenlake.plans.maintenance.tracks import (
    DELETED_TRACKS,
    MAX_LIKES,
    classify_delete_requests,
)
from listenlake.schemas import TRACK_COMMENTS
from listenlake.session import materialize
from listenlake.sources.change_log import filter_changes
from listenlake.sources.lake import Lake, read_table, read_tables


def add_comments_if_absent(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the requested comments, skipping duplicates on (user_id, track_id, content).

    Returns the inserted comments, which get sequential ids in request order. When the job reads from and
    writes to the same lake, they are appended without rewriting existing comments.

    Null keys never match, so a rerun can't deduplicate a request containing a null by value. To stay idempotent,
    the job first writes `comment_requests`, which maps each request to the comment it created.
    """
    lake = Lake(spark, out_dir)
    comments, log = read_tables(spark, data_dir, "track_comments", "change_log")
    requests = filter_changes(log, "track_comments", "insert").select(
        "seq",
        "user_id",
        "track_id",
        "new_row.content",
        col("changed_at").alias("created_at"),
    )
    requests_table = lake.table("comment_requests")
    if requests_table.exists:
        processed = requests_table.read().join(
            comments, ["id", "created_at"], "left_semi"
        )
        requests = requests.join(processed, "seq", "left_anti")
    to_insert = materialize(
        select_new_records(
            comments, requests, ["user_id", "track_id", "content"], position="seq"
        )
    )
    inserted = materialize(
        with_sequential_ids(to_insert, "id", order="seq", after=comments)
    )
    requests_table.append(inserted.select("seq", "id", "created_at"))
    new_rows = inserted.drop("seq").withColumn(
        "status", lit(TRACK_COMMENTS["status"].default)
    )
    if lake.holds("track_comments", data_dir):
        lake.table("track_comments").append(new_rows.to(comments.schema))
    else:
        lake.table("track_comments").replace(
            comments.unionByName(new_rows, allowMissingColumns=True)
        )
    return inserted.select("seq", "id", "user_id", "track_id", "content", "created_at")


def archive_deleted_comments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move comments with a delete request to `deleted_comments`. Deletes don't cascade to replies.

    The archive is written first and skips existing rows, so an interrupted run neither loses nor duplicates data.
    Returns the archive.
    """
    lake = Lake(spark, out_dir)
    comments, log = read_tables(spark, data_dir, "track_comments", "change_log")
    requests = _get_first_deletes(log, "track_comments", "comment_id")
    archived = select_with_join_key(
        comments.join(requests, "id"),
        "comment_id",
        "user_id",
        "track_id",
        "content",
        "deleted_at",
    )
    archive = lake.table("deleted_comments").append_new(archived, "comment_id")
    lake.table("track_comments").replace(comments.join(requests, "id", "left_anti"))
    return archive.read()


def archive_likes_of_deleted_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_likes: int = MAX_LIKES,
) -> DataFrame:
    """Move the likes of tracks deleted by `guard_track_deletes` to `deleted_likes`, adding the track title.

    The two jobs may run in either order, and protected tracks keep their likes. As with comments, the archive
    is written first. Returns the archive.
    """
    lake = Lake(spark, out_dir)
    deleted_tracks_table = Lake(spark, data_dir).table(DELETED_TRACKS)
    likes, tracks, log = read_tables(
        spark, data_dir, "track_likes", "tracks", "change_log"
    )
    if deleted_tracks_table.exists:
        tracks = tracks.select("id", "title").union(
            deleted_tracks_table.read().join(tracks, "id", "left_anti")
        )
    accepted_deletes = classify_delete_requests(log, tracks, likes, max_likes).filter(
        col("verdict") == "deleted"
    )
    delete_times = select_with_join_key(
        _get_first_deletes(log, "tracks", "track_id"), "track_id", "deleted_at"
    )
    deleted_tracks = materialize(
        accepted_deletes.join(delete_times, "track_id").select(
            "track_id", "title", "deleted_at"
        )
    )
    deleted_likes = join_lookups(likes, required(deleted_tracks, "track_id"))
    archived = select_with_join_key(
        deleted_likes, "like_id", "user_id", "track_id", "title", "deleted_at"
    )
    archive = lake.table("deleted_likes").append_new(archived, "like_id")
    lake.table("track_likes").replace(
        join_lookups(likes, absent_from(deleted_tracks, "track_id")).select(
            *likes.columns
        )
    )
    return archive.read()


def apply_follow_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the user-to-artist `follows` table from the follow and unfollow requests in the change log."""
    follows = get_current_follows(read_table(spark, data_dir, "change_log"))
    return Lake(spark, out_dir).table("follows").replace(follows).read()


def get_current_follows(log: DataFrame) -> DataFrame:
    """Return (seq, user_id, artist_id, created_at) for each user-artist pair's first insert after its last delete.

    Null keys never match, so each insert with one null id is a separate follow that only a truncate removes.
    """
    key_columns = ["user_id", "artist_id"]
    requests = filter_after_last_truncate(filter_changes(log, "artist_follows"))
    inserts = (
        requests.filter(col("op") == "insert")
        .dropna("all", subset=key_columns)
        .select("seq", *key_columns, "changed_at")
        .distinct()
    )
    unfollows = (
        requests.filter(col("op") == "delete")
        .groupBy(*key_columns)
        .agg(F.max("seq").alias("unfollowed"))
    )
    active_inserts = join_lookups(
        inserts, optional(unfollows, *key_columns), row_id="seq", costly=True
    ).filter(~is_true(col("seq") < col("unfollowed")))
    null_key_group = when(
        col("user_id").isNull() | col("artist_id").isNull(), col("seq")
    )
    first_inserts = active_inserts.groupBy(*key_columns, null_key_group).agg(
        F.min("seq").alias("seq"), min_by("changed_at", "seq").alias("created_at")
    )
    return first_inserts.select("seq", *key_columns, "created_at")


def _get_first_deletes(log: DataFrame, table_name: str, id_column: str) -> DataFrame:
    """Return (id, deleted_at) for each row's earliest delete request."""
    requests = filter_changes(log, table_name, "delete").groupBy(
        col(id_column).alias("id")
    )
    return requests.agg(min_by("changed_at", "seq").alias("deleted_at"))
