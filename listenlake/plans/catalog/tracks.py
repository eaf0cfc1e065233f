"""Track-level catalog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from listenlake.operators import ordering
from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    required,
    materialize_if_large,
    join_children,
    with_child_count,
)
from listenlake.operators.ordering import descending, nulls_last, with_window_measures
from listenlake.operators.subqueries import (
    above_all,
    above_any,
    above_max,
    above_mean,
    equals_single_row,
)
from listenlake.plans.catalog.genres import filter_by_genre
from listenlake.session import materialize
from listenlake.sources.lake import read_table, read_tables


def track_length_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize tracks by duration and flag those longer than the mean, the Rock maximum, or any/all Pop tracks."""
    tracks, genres = read_tables(spark, data_dir, "tracks", "genres")
    rock_tracks = filter_by_genre(tracks, genres, "Rock")
    pop_tracks = filter_by_genre(tracks, genres, "Pop")
    duration = col("duration_seconds")
    return tracks.select(
        col("id").alias("track_id"),
        when(duration < 180, "short")
        .when(duration <= 300, "medium")
        .otherwise("long")
        .alias("length_category"),
        above_mean(duration, tracks, "duration_seconds").alias("above_mean"),
        above_max(duration, rock_tracks, "duration_seconds").alias("above_rock_max"),
        above_any(duration, pop_tracks, "duration_seconds").alias(
            "longer_than_any_pop"
        ),
        above_all(duration, pop_tracks, "duration_seconds").alias(
            "longer_than_all_pop"
        ),
    )


def track_length_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's row number, dense rank, lag/lead values and position within its album, by duration."""
    tracks = select_with_join_key(
        read_table(spark, data_dir, "tracks"),
        "track_id",
        "duration_seconds",
        "album_id",
    )
    sort_keys = [*nulls_last("duration_seconds"), "track_id"]
    catalog_ranked = with_window_measures(
        tracks,
        order=sort_keys,
        position=ordering.row_number(),
        length_rank=ordering.dense_rank("duration_seconds"),
        previous_seconds=ordering.lag("duration_seconds"),
        next_track_id=ordering.lead("track_id"),
    )
    album_ranked = with_window_measures(
        materialize_if_large(catalog_ranked),
        by=["album_id"],
        order=sort_keys,
        profile=tracks,
        album_position=ordering.row_number(),
        album_size=ordering.group_size(),
    )
    duration = col("duration_seconds").cast("bigint")
    prev_duration = col("previous_seconds").cast("bigint")
    has_album = col("album_id").isNotNull()
    return album_ranked.select(
        "track_id",
        "duration_seconds",
        "position",
        "length_rank",
        (duration - prev_duration).alias("diff_from_previous"),
        coalesce(duration + prev_duration, duration, prev_duration).alias(
            "sum_with_previous"
        ),
        "next_track_id",
        when(has_album, col("album_position")).alias("album_position"),
        when(has_album, col("album_size")).alias("album_size"),
    )


def track_like_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every track by like count. Ties share a rank, so only the distinct counts are ranked."""
    tracks, likes = read_tables(spark, data_dir, "tracks", "track_likes")
    like_counts = materialize_if_large(
        with_child_count(
            select_with_join_key(tracks, "track_id", "title"),
            likes,
            "track_id",
            "like_count",
        )
    )
    tie_counts = materialize(
        like_counts.groupBy("like_count").agg(count("*").alias("tied"))
    )
    ranks = with_window_measures(
        tie_counts,
        order=[descending("like_count")],
        so_far=ordering.running_sum("tied"),
    ).select("like_count", (col("so_far") - col("tied") + 1).alias("like_rank"))
    ranked = join_lookups(like_counts, required(ranks, "like_count"), row_id="track_id")
    return ranked.select("track_id", "title", "like_count", "like_rank")


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks with both likes and listens, numbered by descending listen count, then like count."""
    tracks, likes, listens = read_tables(
        spark, data_dir, "tracks", "track_likes", "listening_history"
    )
    track_stats = (
        select_with_join_key(tracks, "track_id", "title")
        .join(likes.groupBy("track_id").agg(count("*").alias("like_count")), "track_id")
        .join(
            listens.groupBy("track_id").agg(count("*").alias("listen_count")),
            "track_id",
        )
    )
    sort_keys = [descending("listen_count"), descending("like_count"), "track_id"]
    return with_window_measures(
        materialize(track_stats), order=sort_keys, position=ordering.row_number()
    )


def tracks_matching_anchor(
    spark: SparkSession, data_dir: str, *, anchor_id: int = 1
) -> DataFrame:
    """Return the other tracks with the same artist and genre as track `anchor_id`."""
    tracks = read_table(spark, data_dir, "tracks")
    is_anchor = col("id") == anchor_id
    matches = tracks.filter(
        ~is_anchor
        & equals_single_row(tracks.filter(is_anchor), ["artist_id", "genre_id"])
    )
    return select_with_join_key(matches, "track_id", "title", "artist_id", "genre_id")


def tracks_with_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of tracks and comments, with each track's comment count."""
    tracks, comments = read_tables(spark, data_dir, "tracks", "track_comments")
    comment_counts = with_child_count(
        select_with_join_key(tracks, "track_id", "title", known_id="id"),
        comments,
        "track_id",
        "track_comment_count",
    )
    comment_details = select_with_join_key(
        comments, "comment_id", "track_id", "content", "created_at"
    )
    return join_children(
        comment_counts, comment_details, "track_id", row_id="comment_id", orphans=True
    ).select(
        col("known_id").alias("track_id"),
        "comment_id",
        "title",
        "content",
        "created_at",
        "track_comment_count",
    )
