"""The four dimensions of the listening star schema, using natural keys from the operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listenlake.functions.dates import calendar_columns
from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    optional,
    required,
)
from listenlake.sources.lake import read_table, read_tables


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar attributes for every date with a listen or a user signup."""
    listens, users = read_tables(spark, data_dir, "listening_history", "users")
    days = listens.select(col("listened_at").cast("date").alias("day")).union(
        users.select("date_joined")
    )
    return (
        days.filter(col("day").isNotNull())
        .distinct()
        .select(*calendar_columns(col("day")))
    )


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users with their subscription plan name, which is null if the plan is missing or unknown."""
    users, plans = read_tables(spark, data_dir, "users", "subscriptions")
    plan_names = select_with_join_key(
        plans, "subscription_id", subscription_name="name"
    )
    enriched_users = join_lookups(users, optional(plan_names, "subscription_id"))
    return select_with_join_key(
        enriched_users,
        "user_id",
        "username",
        "country",
        "subscription_name",
        "date_joined",
    )


def dim_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tracks with the track artist's name and the album title, each null if unmatched."""
    tracks, artists, albums = read_tables(
        spark, data_dir, "tracks", "artists", "albums"
    )
    enriched_tracks = join_lookups(
        tracks,
        optional(
            select_with_join_key(artists, "artist_id", artist_name="name"), "artist_id"
        ),
        optional(
            select_with_join_key(albums, "album_id", album_title="title"), "album_id"
        ),
    )
    return select_with_join_key(
        enriched_tracks,
        "track_id",
        "title",
        "artist_name",
        "album_title",
        "duration_seconds",
        "genre_id",
        "mood",
    )


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and name of every genre."""
    return select_with_join_key(
        read_table(spark, data_dir, "genres"), "genre_id", genre_name="name"
    )


def tracks_with_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks with their genre name, dropping those with no matching genre."""
    tracks = join_lookups(
        read_table(spark, data_dir, "tracks"),
        required(dim_genre(spark, data_dir), "genre_id"),
    )
    return select_with_join_key(tracks, "track_id", "title", "artist_id", "genre_name")
