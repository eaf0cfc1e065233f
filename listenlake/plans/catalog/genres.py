"""Track aggregates by genre, artist and album. Grouping is by name, so identical names share a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, nullif, when

from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    present_in,
    required,
)
from listenlake.operators.subqueries import above_mean
from listenlake.sources.lake import read_table, read_tables

# Maps each track dimension to its lookup table and name column.
_DIMENSION_NAME_COLUMNS = {
    "genre": ("genres", "name"),
    "artist": ("artists", "name"),
    "album": ("albums", "title"),
}


def filter_by_genre(df: DataFrame, genres: DataFrame, genre_name: str) -> DataFrame:
    """Filter tracks or albums by an exact match on genre name."""
    return join_lookups(
        df,
        present_in(
            select_with_join_key(genres.filter(col("name") == genre_name), "genre_id"),
            "genre_id",
        ),
    )


def genre_tracks(
    spark: SparkSession, data_dir: str, *, genre: str = "Rock"
) -> DataFrame:
    """Return the tracks in the given genre."""
    tracks, genres = read_tables(spark, data_dir, "tracks", "genres")
    return select_with_join_key(
        filter_by_genre(tracks, genres, genre), "track_id", "title", "duration_seconds"
    )


def long_track_genres(
    spark: SparkSession, data_dir: str, *, seconds: int = 200
) -> DataFrame:
    """Return genres whose mean track duration exceeds `seconds`, flagging above-average track counts."""
    genre_stats = (
        _aggregate_tracks_by_dimensions(spark, data_dir, "genre")
        .groupBy(col("genre").alias("genre_name"))
        .agg(
            F.sum("tracks").alias("track_count"),
            (F.sum("seconds") / F.sum("timed")).alias("mean_seconds"),
        )
    )
    is_above_mean_size = above_mean(col("track_count"), genre_stats, "track_count")
    return genre_stats.filter(col("mean_seconds") > seconds).withColumn(
        "above_mean_size", is_above_mean_size
    )


def track_count_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of two track count reports: by artist and by album, and by genre and by artist."""

    def build_report(first_dim: str, second_dim: str) -> DataFrame:
        grouped_by = when(grouping(first_dim) == 0, first_dim).otherwise(second_dim)
        return (
            _aggregate_tracks_by_dimensions(spark, data_dir, first_dim, second_dim)
            .groupingSets([[first_dim], [second_dim]], first_dim, second_dim)
            .agg(grouped_by.alias("grouped_by"), F.sum("tracks").alias("track_count"))
            .select(
                lit(f"{first_dim}_{second_dim}").alias("report"),
                "grouped_by",
                coalesce(first_dim, second_dim).alias("name"),
                "track_count",
            )
        )

    return build_report("artist", "album").union(build_report("genre", "artist"))


def genre_artist_duration_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track count and total duration by genre and artist, with genre subtotals and a grand total."""
    return _rollup_track_totals(spark, data_dir, "genre", "artist").withColumnsRenamed(
        {"genre": "genre_name", "artist": "artist_name"}
    )


def artist_album_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track count and total duration by artist and album, with artist subtotals and a grand total."""
    return _rollup_track_totals(spark, data_dir, "artist", "album").withColumnsRenamed(
        {"artist": "artist_name", "album": "album_title"}
    )


def _rollup_track_totals(
    spark: SparkSession, data_dir: str, outer_dim: str, inner_dim: str
) -> DataFrame:
    level = (
        when(grouping(inner_dim) == 0, inner_dim)
        .when(grouping(outer_dim) == 0, outer_dim)
        .otherwise("total")
    )
    return (
        _aggregate_tracks_by_dimensions(spark, data_dir, outer_dim, inner_dim)
        .rollup(outer_dim, inner_dim)
        .agg(
            level.alias("level"),
            F.sum("tracks").alias("track_count"),
            F.sum("seconds").alias("total_seconds"),
        )
        .select("level", outer_dim, inner_dim, "track_count", "total_seconds")
    )


def _aggregate_tracks_by_dimensions(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> DataFrame:
    """Aggregate tracks by dimension keys and join each dimension's name, dropping unmatched keys."""
    join_keys = [f"{dimension}_id" for dimension in dimensions]
    totals = (
        read_table(spark, data_dir, "tracks")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("tracks"),
            nullif(count("duration_seconds"), lit(0)).alias("timed"),
            F.sum("duration_seconds").alias("seconds"),
        )
    )
    lookups = []
    for dimension, key in zip(dimensions, join_keys):
        table, column = _DIMENSION_NAME_COLUMNS[dimension]
        lookups.append(
            required(
                select_with_join_key(
                    read_table(spark, data_dir, table), key, **{dimension: column}
                ),
                key,
            )
        )
    return join_lookups(totals, *lookups, row_id=join_keys, costly=True)
