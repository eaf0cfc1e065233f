"""Reports on likes, comments, follows and playlists, and their overlap with listening activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct

from listenlake.functions.dates import subtract_months, timestamp
from listenlake.operators.grouping import flag_set_membership
from listenlake.operators.hierarchy import resolve_roots
from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    optional,
    present_in,
    required,
    join_children,
    with_child_count,
)
from listenlake.operators.subqueries import exceeds_bound, upper_bound
from listenlake.plans.audience.listening import get_most_active_users
from listenlake.plans.loading.tables import get_latest_playlists, stage_playlists
from listenlake.plans.maintenance.social import get_current_follows
from listenlake.schemas import EXPORT_TIME
from listenlake.sources.lake import read_table, read_tables


def user_track_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played or liked user-track pairs, flagging those played and also liked or commented on."""
    listens, likes, comments = read_tables(
        spark, data_dir, "listening_history", "track_likes", "track_comments"
    )
    played = col("played")
    liked = col("liked")
    commented = col("commented")
    user_tracks = flag_set_membership(
        ["user_id", "track_id"], played=listens, liked=likes, commented=comments
    )
    return user_tracks.filter(played | liked).select(
        "user_id",
        "track_id",
        (played & liked).alias("played_and_liked"),
        (played & commented).alias("played_and_commented"),
    )


def artists_heard_and_discussed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each user, the artists whose tracks they have both played and commented on."""
    users, artists, tracks, listens, comments = read_tables(
        spark,
        data_dir,
        "users",
        "artists",
        "tracks",
        "listening_history",
        "track_comments",
    )
    artist_lookup = required(
        select_with_join_key(tracks, "track_id", "artist_id"), "track_id"
    )
    key_columns = ["user_id", "artist_id"]
    user_artists = flag_set_membership(
        key_columns,
        heard=join_lookups(listens, artist_lookup),
        discussed=join_lookups(comments, artist_lookup),
    )
    enriched = join_lookups(
        user_artists.filter(col("heard") & col("discussed")),
        required(select_with_join_key(users, "user_id", "username"), "user_id"),
        required(
            select_with_join_key(artists, "artist_id", artist_name="name"), "artist_id"
        ),
        row_id=key_columns,
        costly=True,
    )
    return enriched.select(*key_columns, "username", "artist_name")


def listeners_without_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with at least one listen and no likes."""
    users, listens, likes = read_tables(
        spark, data_dir, "users", "listening_history", "track_likes"
    )
    users_without_likes = flag_set_membership(
        ["user_id"], listened=listens, liked=likes
    ).filter(~col("liked"))
    return select_with_join_key(users, "user_id", "username").join(
        users_without_likes, "user_id", "left_semi"
    )


def liked_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich likes with the username and track title, dropping likes with no matching user or track."""
    users, likes, tracks = read_tables(
        spark, data_dir, "users", "track_likes", "tracks"
    )
    enriched = join_lookups(
        likes,
        required(select_with_join_key(users, "user_id", "username"), "user_id"),
        required(select_with_join_key(tracks, "track_id", "title"), "track_id"),
    )
    return select_with_join_key(
        enriched, "like_id", "user_id", "username", "track_id", "title", "created_at"
    )


def keen_likers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose like count is at least the mean among users with likes."""
    users, likes = read_tables(spark, data_dir, "users", "track_likes")
    counts = likes.groupBy("user_id").agg(count("*").alias("like_count"))
    users_with_likes = select_with_join_key(users, "user_id", "username").join(
        counts, "user_id"
    )
    return users_with_likes.filter(
        col("like_count") >= users_with_likes.agg(avg("like_count")).scalar()
    )


def album_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct liked tracks per album and user, for users who like at least one of the album's tracks."""
    users, likes, tracks = read_tables(
        spark, data_dir, "users", "track_likes", "tracks"
    )
    album_tracks = select_with_join_key(
        tracks.filter(col("album_id").isNotNull()), "track_id", "album_id"
    )
    return (
        join_lookups(
            likes,
            required(album_tracks, "track_id"),
            required(select_with_join_key(users, "user_id", "username"), "user_id"),
        )
        .groupBy("album_id", "user_id", "username")
        .agg(count_distinct("track_id").alias("liked_tracks"))
    )


def top_recent_commenters(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORT_TIME, k: int = 10
) -> DataFrame:
    """Return the top `k` users by comment count from one calendar month before `as_of` until `as_of`, exclusive."""
    users, comments = read_tables(spark, data_dir, "users", "track_comments")
    created_at = col("created_at")
    as_of_ts = timestamp(as_of)
    recent_comments = comments.filter(
        (created_at >= subtract_months(as_of_ts, 1)) & (created_at < as_of_ts)
    )
    return get_most_active_users(users, recent_comments, "comment_count", k)


def users_with_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join users to their comments. A user without comments gets one row."""
    users, comments = read_tables(spark, data_dir, "users", "track_comments")
    comment_details = select_with_join_key(comments, "comment_id", "user_id", "content")
    joined = join_children(
        select_with_join_key(users, "user_id", "username"),
        comment_details,
        "user_id",
        row_id="comment_id",
    )
    return joined.select("user_id", "comment_id", "username", "content")


def comments_after_all_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments created after all of their author's likes, including those by authors with no likes."""
    comments, likes = read_tables(spark, data_dir, "track_comments", "track_likes")
    last_likes = likes.groupBy("user_id").agg(
        upper_bound("created_at").alias("last_like")
    )
    later_comments = join_lookups(comments, optional(last_likes, "user_id")).filter(
        exceeds_bound(col("created_at"), col("last_like"))
    )
    return select_with_join_key(
        later_comments,
        "comment_id",
        "user_id",
        "created_at",
        last_like_at="last_like.value",
    )


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's root, depth and thread size; null if its reply chain has a missing parent or a cycle."""
    resolved_comments = resolve_roots(read_table(spark, data_dir, "track_comments"))
    thread_sizes = resolved_comments.groupBy("root_id").agg(
        count("*").alias("thread_size")
    )
    return select_with_join_key(
        join_lookups(resolved_comments, optional(thread_sizes, "root_id")),
        "comment_id",
        "root_id",
        "depth",
        "thread_size",
    )


def artist_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's followers after applying all follow requests in the change log."""
    artists, change_log = read_tables(spark, data_dir, "artists", "change_log")
    follows = get_current_follows(change_log).dropna(subset="user_id")
    return with_child_count(
        select_with_join_key(artists, "artist_id", artist_name="name"),
        follows,
        "artist_id",
        "follower_count",
    )


def unplayed_tracks_of_followed_artists(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return tracks with no listens whose artist has at least one follower."""
    tracks, listens, change_log = read_tables(
        spark, data_dir, "tracks", "listening_history", "change_log"
    )
    follower_counts = (
        get_current_follows(change_log)
        .dropna(subset="user_id")
        .groupBy("artist_id")
        .agg(count("*").alias("follower_count"))
    )
    followed_artist_tracks = join_lookups(
        tracks, required(follower_counts, "artist_id")
    )
    return select_with_join_key(
        followed_artist_tracks, "track_id", "title", "artist_id", "follower_count"
    ).join(listens.select("track_id").distinct(), "track_id", "left_anti")


def user_playlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's playlists ingested from `load_records`."""
    users, load_records = read_tables(spark, data_dir, "users", "load_records")
    playlists = get_latest_playlists(stage_playlists(load_records))
    return with_child_count(
        select_with_join_key(users, "user_id", "username"),
        playlists,
        "user_id",
        "playlist_count",
    )


def subscriber_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested playlists owned by users on a known subscription plan, with the owner's username."""
    users, plans, load_records = read_tables(
        spark, data_dir, "users", "subscriptions", "load_records"
    )
    subscribers = join_lookups(
        users,
        present_in(select_with_join_key(plans, "subscription_id"), "subscription_id"),
    )
    playlists_with_owner = join_lookups(
        get_latest_playlists(stage_playlists(load_records)),
        required(select_with_join_key(subscribers, "user_id", "username"), "user_id"),
        costly=True,
    )
    return select_with_join_key(
        playlists_with_owner, "playlist_id", "title", "is_public", "user_id", "username"
    )
