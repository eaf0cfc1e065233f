"""Reports on albums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from listenlake.functions.predicates import is_true
from listenlake.operators.grouping import sorted_concat
from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    required,
    materialize_if_large,
    join_children,
    with_child_count,
)
from listenlake.operators.subqueries import above_all, below_any, equals_single_row
from listenlake.plans.catalog.genres import filter_by_genre
from listenlake.sources.lake import read_tables


def album_tracklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sorted, comma-separated track titles, track count, and total and maximum duration per album title."""
    albums, tracks = read_tables(spark, data_dir, "albums", "tracks")
    enriched = join_lookups(
        tracks,
        required(
            select_with_join_key(albums, "album_id", album_title="title"), "album_id"
        ),
    )
    album_tracks = materialize_if_large(
        enriched.select("album_title", "title", "duration_seconds")
    )
    totals = album_tracks.groupBy("album_title").agg(
        count("*").alias("track_count"),
        F.sum("duration_seconds").alias("total_seconds"),
        F.max("duration_seconds").alias("longest_seconds"),
    )
    tracklists = sorted_concat(
        album_tracks,
        key="album_title",
        value="title",
        separator=", ",
        name="track_titles",
    )
    return totals.join(tracklists, "album_title")


def albums_with_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of albums and tracks, with each album's track count."""
    albums, tracks = read_tables(spark, data_dir, "albums", "tracks")
    albums_with_counts = with_child_count(
        select_with_join_key(albums, "album_id", known_id="id", album_title="title"),
        tracks,
        "album_id",
        "album_size",
    )
    joined = join_children(
        albums_with_counts,
        select_with_join_key(tracks, "track_id", "album_id", "title"),
        "album_id",
        row_id="track_id",
        orphans=True,
    )
    return joined.select(
        col("known_id").alias("album_id"),
        "track_id",
        "album_title",
        "title",
        "album_size",
    )


def album_comparisons(
    spark: SparkSession,
    data_dir: str,
    *,
    artist_id: int = 2,
    genre: str = "Rock",
    anchor_id: int = 2,
) -> DataFrame:
    """Return each album with flags comparing it to other albums.

    `after_all_by_artist`: released after all albums by `artist_id`. `before_any_of_genre`: released before at
    least one album in `genre`. `like_anchor`: same artist and genre as album `anchor_id`, including that album.
    """
    albums, genres = read_tables(spark, data_dir, "albums", "genres")
    release_date = col("release_date")
    artist_albums = albums.filter(col("artist_id") == artist_id)
    anchor_album = albums.filter(col("id") == anchor_id)
    return albums.select(
        col("id").alias("album_id"),
        "title",
        release_date,
        above_all(release_date, artist_albums, "release_date").alias(
            "after_all_by_artist"
        ),
        below_any(
            release_date, filter_by_genre(albums, genres, genre), "release_date"
        ).alias("before_any_of_genre"),
        is_true(equals_single_row(anchor_album, ["artist_id", "genre_id"])).alias(
            "like_anchor"
        ),
    )
