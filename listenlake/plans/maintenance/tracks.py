"""Maintenance jobs for the track catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, hour, max_by, when

from listenlake.functions.predicates import is_true
from listenlake.operators.changes import apply_changes
from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    optional,
    present_in,
    with_child_count,
)
from listenlake.schemas import TRACKS
from listenlake.session import materialize, run_concurrently
from listenlake.sources.change_log import (
    filter_changes,
    sets_field,
    extract_track_changes,
)
from listenlake.sources.lake import Lake, read_tables

# A track with more likes than this is protected from deletion.
MAX_LIKES = 10
DELETED_TRACKS = "deleted_tracks"


def apply_track_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change log to `tracks` without validation. Replaying the log is idempotent.

    The stored table has all columns plus `last_seq`, the sequence number of the last change applied to each row.
    """
    tracks, log = read_tables(spark, data_dir, "tracks", "change_log")
    current = apply_changes(
        tracks.drop("last_seq"), extract_track_changes(log), TRACKS.constant_defaults
    )
    stored = Lake(spark, out_dir).table("tracks").replace(current).read()
    return stored.select(
        "id", "title", "duration_seconds", "artist_id", "mood", "play_count", "last_seq"
    )


def update_track_durations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply each track's latest valid duration update and quarantine negative or null ones.

    Returns every track's old and new duration with its counts of accepted and rejected requests.
    """
    lake = Lake(spark, out_dir)
    tracks, log = read_tables(spark, data_dir, "tracks", "change_log")
    requests = (
        filter_changes(log, "tracks", "update")
        .filter(sets_field("duration_seconds"))
        .select("seq", "track_id", "new_row.duration_seconds")
        .distinct()
    )
    is_valid = is_true(col("duration_seconds") >= 0)
    per_track = requests.groupBy(col("track_id").alias("id")).agg(
        max_by("duration_seconds", when(is_valid, col("seq"))).alias("corrected"),
        count_if(is_valid).alias("accepted"),
        count_if(~is_valid).alias("rejected"),
    )
    updated = tracks.join(per_track, "id", "left").withColumn(
        "new_seconds", coalesce("corrected", "duration_seconds")
    )
    rejected = join_lookups(
        requests.filter(~is_valid),
        present_in(select_with_join_key(tracks, "track_id"), "track_id"),
        row_id="seq",
    )
    lake.quarantine("duration_updates").replace(rejected)
    lake.table("tracks").replace(
        updated.withColumn("duration_seconds", col("new_seconds")).select(
            *tracks.columns
        )
    )
    return updated.fillna(0, ["accepted", "rejected"]).select(
        col("id").alias("track_id"),
        col("duration_seconds").alias("old_seconds"),
        "new_seconds",
        "accepted",
        "rejected",
    )


def guard_track_deletes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_likes: int = MAX_LIKES,
) -> DataFrame:
    """Delete the requested tracks unless they have more than `max_likes` likes. Returns each request's outcome.

    The ids and titles of the deleted tracks are archived in `deleted_tracks`.
    """
    lake = Lake(spark, out_dir)
    log, tracks, likes = read_tables(
        spark, data_dir, "change_log", "tracks", "track_likes"
    )
    outcomes = materialize(classify_delete_requests(log, tracks, likes, max_likes))
    deleted = outcomes.filter(col("verdict") == "deleted").select(
        col("track_id").alias("id"), "title"
    )
    outcomes = outcomes.drop("title")
    lake.quarantine("track_deletes").replace(
        outcomes.filter(col("verdict") == "blocked")
    )
    lake.table(DELETED_TRACKS).append_new(deleted, "id")
    lake.table("tracks").replace(tracks.join(deleted, "id", "left_anti"))
    return outcomes


def classify_delete_requests(
    log: DataFrame, tracks: DataFrame, likes: DataFrame, max_likes: int
) -> DataFrame:
    """Classify track delete requests as absent, blocked or deleted. Returns (track_id, title, like_count, verdict)."""
    requested_ids = (
        filter_changes(log, "tracks", "delete").select("track_id").dropna().distinct()
    )
    outcome = (
        when(col("stored_id").isNull(), "absent")
        .when(col("like_count") > max_likes, "blocked")
        .otherwise("deleted")
    )
    return (
        with_child_count(requested_ids, likes, "track_id", "like_count")
        .join(
            select_with_join_key(tracks, "track_id", "title", stored_id="id"),
            "track_id",
            "left",
        )
        .select("track_id", "title", "like_count", outcome.alias("verdict"))
    )


def admit_new_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_hour: int = 9,
    last_hour: int = 17,
) -> DataFrame:
    """Accept and log track inserts made during business hours, adding a like from each track's artist account.

    `track_log` and `artist_likes` are deduplicated on the insert's `seq`, so reruns are idempotent.
    """
    lake = Lake(spark, out_dir)
    log, artists = read_tables(spark, data_dir, "change_log", "artists")
    inserts = (
        filter_changes(log, "tracks", "insert")
        .filter(col("track_id").isNotNull())
        .select("seq", "track_id", "new_row.title", "changed_at", "artist_id")
        .distinct()
    )
    in_business_hours = hour("changed_at").between(first_hour, last_hour)
    account_lookup = optional(
        select_with_join_key(artists, "artist_id", "user_id"), "artist_id"
    )
    classified = materialize(
        join_lookups(inserts, account_lookup, row_id="seq", costly=True).select(
            "seq",
            "track_id",
            "title",
            "changed_at",
            in_business_hours.alias("accepted"),
            when(in_business_hours, col("user_id")).alias("like_user_id"),
        )
    )
    created_at = col("changed_at").alias("created_at")
    log_entries = classified.filter("accepted").select(
        "seq", "track_id", "title", created_at
    )
    likes = classified.select(
        "seq", col("like_user_id").alias("user_id"), "track_id", created_at
    ).dropna()
    run_concurrently(
        spark,
        lambda: lake.table("track_log").append_new(log_entries, "seq"),
        lambda: lake.table("artist_likes").append_new(likes, "seq"),
        lambda: lake.quarantine("track_inserts").append_new(
            classified.filter(~col("accepted")), "seq"
        ),
    )
    return classified
