"""Artist-level and album-level catalog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    optional,
    materialize_if_large,
    join_children,
    with_child_count,
)
from listenlake.operators.ordering import nulls_last
from listenlake.operators.subqueries import above_mean, below_any, equals_single_row
from listenlake.sources.lake import read_tables


def artist_catalog_stats(
    spark: SparkSession, data_dir: str, *, big_album_tracks: int = 5
) -> DataFrame:
    """Return each artist's track count, album count and shortest track duration.

    `has_big_album` flags artists with an album of more than `big_album_tracks` tracks.
    """
    artists, albums, tracks = read_tables(
        spark, data_dir, "artists", "albums", "tracks"
    )
    track_stats = tracks.groupBy("artist_id").agg(
        count("*").alias("track_count"),
        F.min("duration_seconds").alias("shortest_seconds"),
    )
    album_stats = (
        with_child_count(
            select_with_join_key(albums, "album_id", "artist_id"),
            tracks,
            "album_id",
            "size",
        )
        .groupBy("artist_id")
        .agg(
            count("*").alias("album_count"),
            (F.max("size") > big_album_tracks).alias("has_big_album"),
        )
    )
    return (
        _names(artists)
        .join(track_stats, "artist_id", "left")
        .join(album_stats, "artist_id", "left")
        .fillna({"track_count": 0, "album_count": 0, "has_big_album": False})
        .select(
            "artist_id",
            "artist_name",
            "track_count",
            "album_count",
            "shortest_seconds",
            "has_big_album",
        )
    )


def artists_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists whose mean track duration or album count is above average.

    Duration is averaged over all tracks, and album count over artists with at least one album.
    """
    artists, albums, tracks = read_tables(
        spark, data_dir, "artists", "albums", "tracks"
    )
    album_counts = with_child_count(_names(artists), albums, "artist_id", "album_count")
    mean_durations = tracks.groupBy("artist_id").agg(
        avg("duration_seconds").alias("mean_seconds")
    )
    artists_with_albums = album_counts.filter(col("album_count") > 0)
    return (
        album_counts.join(mean_durations, "artist_id", "left")
        .select(
            "artist_id",
            "artist_name",
            "mean_seconds",
            "album_count",
            above_mean(col("mean_seconds"), tracks, "duration_seconds").alias(
                "long_tracks"
            ),
            above_mean(col("album_count"), artists_with_albums, "album_count").alias(
                "many_albums"
            ),
        )
        .filter(col("long_tracks") | col("many_albums"))
    )


def artist_first_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album with its artist's first album by release date. Artists without albums get one row."""
    artists, albums = read_tables(spark, data_dir, "artists", "albums")
    first_album = F.min(struct(*nulls_last("release_date"), "id", "title"))
    first_albums = albums.groupBy("artist_id").agg(
        first_album["id"].alias("first_album_id"),
        first_album["title"].alias("first_album_title"),
    )
    artist_albums = join_children(
        _names(artists).join(first_albums, "artist_id", "left"),
        select_with_join_key(albums, "album_id", "artist_id", "release_date"),
        "artist_id",
        row_id="album_id",
    )
    return artist_albums.select(
        "artist_id",
        "album_id",
        "artist_name",
        "release_date",
        "first_album_id",
        "first_album_title",
    )


def artist_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every artist with the username of their linked account, if any. Most artists have none."""
    artists, users = read_tables(spark, data_dir, "artists", "users")
    joined = join_lookups(
        artists, optional(select_with_join_key(users, "user_id", "username"), "user_id")
    )
    return joined.select(
        col("id").alias("artist_id"),
        col("name").alias("artist_name"),
        "user_id",
        "username",
    )


def artist_origins(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor_id: int = 1,
    country: str = "RU",
    home_users: int = 3,
) -> DataFrame:
    """Return each artist's country and start year with three comparison flags.

    `has_home_audience`: more than `home_users` users live in the artist's country.
    `before_any_from_country`: the artist started before at least one artist from `country`.
    `peer_of_anchor`: the artist has the same country and start year as artist `anchor_id`.
    """
    artists, users = read_tables(spark, data_dir, "artists", "users")
    users_per_country = materialize_if_large(
        users.groupBy("country").agg(count("*").alias("residents"))
    )
    artists_from_country = artists.filter(col("country") == country)
    flagged = join_lookups(artists, optional(users_per_country, "country")).select(
        col("id").alias("artist_id"),
        col("name").alias("artist_name"),
        "country",
        "start_year",
        (col("residents") > home_users).alias("has_home_audience"),
        below_any(col("start_year"), artists_from_country, "start_year").alias(
            "before_any_from_country"
        ),
        equals_single_row(
            artists.filter(col("id") == anchor_id), ["country", "start_year"]
        ).alias("peer_of_anchor"),
    )
    return flagged.fillna(False)


def _names(artists: DataFrame) -> DataFrame:
    return select_with_join_key(artists, "artist_id", artist_name="name")
