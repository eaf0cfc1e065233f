"""Reports on listening activity: totals, sequences and album progress."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    asc,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    size,
    transform,
    when,
)

from listenlake.functions.numbers import safe_divide
from listenlake.functions.predicates import is_true, range_length
from listenlake.operators import ordering
from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    join_lookups_with_hot_keys,
    optional,
    required,
    with_child_count,
)
from listenlake.operators.ordering import nulls_last, top, with_window_measures
from listenlake.operators.timeseries import centered_mean
from listenlake.session import materialize
from listenlake.sources.lake import read_table, read_tables

# Maximum number of an album's track positions collected into one array.
_SECTION_PLACES = 1024


def get_most_active_users(
    users: DataFrame, activity: DataFrame, count_name: str, k: int
) -> DataFrame:
    """Return the top `k` known users by row count in `activity`, breaking ties by ascending user ID."""
    counts = activity.groupBy("user_id").agg(count("*").alias(count_name))
    users_with_counts = select_with_join_key(users, "user_id", "username").join(
        counts, "user_id"
    )
    return top(users_with_counts, k, desc(count_name), asc("user_id"))


def heaviest_listeners(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top `k` users by listen count."""
    users, listens = read_tables(spark, data_dir, "users", "listening_history")
    return get_most_active_users(users, listens, "listens", k)


def user_listening_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listen count on known tracks, total and per-listen full track duration, and like count."""
    users, listens, tracks, likes = read_tables(
        spark, data_dir, "users", "listening_history", "tracks", "track_likes"
    )
    listen_stats = (
        join_lookups(
            listens,
            required(
                select_with_join_key(tracks, "track_id", "duration_seconds"), "track_id"
            ),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("listen_count"),
            F.sum("duration_seconds").alias("total_seconds"),
        )
    )
    totals = (
        select_with_join_key(users, "user_id")
        .join(listen_stats, "user_id", "left")
        .fillna(0, ["listen_count", "total_seconds"])
        .withColumn(
            "seconds_per_listen", safe_divide(col("total_seconds"), col("listen_count"))
        )
    )
    return with_child_count(totals, likes, "user_id", "like_count")


def listens_with_track_and_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listen with the username, the track title and whether the user likes the track."""
    listens, tracks, users, likes = read_tables(
        spark, data_dir, "listening_history", "tracks", "users", "track_likes"
    )
    liked_pairs = likes.select(
        "user_id", "track_id", lit(True).alias("liked")
    ).distinct()
    enriched = join_lookups_with_hot_keys(
        listens,
        optional(select_with_join_key(users, "user_id", "username"), "user_id"),
        optional(liked_pairs, "user_id", "track_id"),
        optional(select_with_join_key(tracks, "track_id", "title"), "track_id"),
    )
    return select_with_join_key(
        enriched, "listening_id", "user_id", "track_id", "username", "title", "liked"
    ).withColumn("liked", is_true(col("liked")))


def user_listen_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's listens by timestamp, nulls last, and add the user's latest listen timestamp."""
    listens = read_table(spark, data_dir, "listening_history").filter(
        col("user_id").isNotNull()
    )
    return with_window_measures(
        select_with_join_key(listens, "listening_id", "user_id", "listened_at"),
        by=["user_id"],
        order=[*nulls_last("listened_at"), "listening_id"],
        listen_number=ordering.row_number(),
        last_listened_at=ordering.group_max("listened_at"),
    )


def listen_length_centered_avg(
    spark: SparkSession, data_dir: str, *, hours: int = 24
) -> DataFrame:
    """Return each timestamped listen's duration and the mean over all listens within `hours` before and after."""
    durations = read_table(spark, data_dir, "listening_history").select(
        col("id").alias("listening_id"),
        "listened_at",
        range_length(col("listen_duration")).alias("seconds"),
    )
    half_window = timedelta(hours=hours)
    return centered_mean(
        durations,
        row_id="listening_id",
        time="listened_at",
        value="seconds",
        reach=half_window,
        name="mean_seconds",
    )


def unheard_album_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played and unplayed track counts and the next track for each user's partially played albums.

    Avoids joining users to every track of an album. The first unplayed position is either 1 or directly follows
    a played one, so each listen yields only the next position as a candidate. For a completed album that
    position is out of range and the join drops the row.
    """
    listens, tracks = read_tables(spark, data_dir, "listening_history", "tracks")
    track_positions = materialize(
        with_window_measures(
            select_with_join_key(
                tracks.filter(col("album_id").isNotNull()), "track_id", "album_id"
            ),
            by=["album_id"],
            order=["track_id"],
            place=ordering.row_number(),
            album_size=ordering.group_size(),
        )
    )
    progress = _compute_album_progress(
        join_lookups(
            listens.filter(col("user_id").isNotNull()),
            required(track_positions, "track_id"),
        )
    )
    next_track_lookup = track_positions.withColumnRenamed("track_id", "next_track_id")
    unplayed_count = (col("album_size") - col("heard_tracks")).alias("unheard_tracks")
    return join_lookups(
        progress, required(next_track_lookup, "album_id", "place"), row_id="user_id"
    ).select("user_id", "album_id", "heard_tracks", unplayed_count, "next_track_id")


def _compute_album_progress(played: DataFrame) -> DataFrame:
    """Return the played track count (`heard_tracks`) and first unplayed position (`place`) per user and album.

    Listens are deduplicated before their positions are collected, because that aggregation sorts its entire input.
    To bound the array size, very long albums are split into sections whose partial aggregates are then merged.
    """

    def find_first_gap(candidates: Column, played_positions: Column) -> Column:
        return array_min(array_except(candidates, played_positions)).alias("gap")

    section = when(
        col("album_size") > _SECTION_PLACES, floor(col("place") / _SECTION_PLACES)
    )
    distinct_listens = played.select(
        "album_id", section.alias("section"), "place", "user_id"
    ).distinct()
    played_positions = collect_list("place")
    summaries = materialize(
        distinct_listens.groupBy("album_id", "section", "user_id").agg(
            size(played_positions).cast("bigint").alias("heard_tracks"),
            array_min(played_positions).alias("first_heard"),
            find_first_gap(
                transform(played_positions, lambda position: position + 1),
                played_positions,
            ),
        )
    )
    unsplit_summaries = summaries.filter(col("section").isNull()).drop("section")
    merged_summaries = (
        summaries.filter(col("section").isNotNull())
        .groupBy("album_id", "user_id")
        .agg(
            F.sum("heard_tracks").alias("heard_tracks"),
            F.min("first_heard").alias("first_heard"),
            find_first_gap(collect_list("gap"), collect_list("first_heard")),
        )
    )
    first_unplayed = when(col("first_heard") > 1, 1).otherwise(col("gap"))
    return unsplit_summaries.unionByName(merged_summaries).select(
        "album_id", "user_id", "heard_tracks", first_unplayed.alias("place")
    )
