"""Listening reports.

The first four count resolved listens: those with a timestamp and a matching user, track and genre.
Each joins only the lookups it needs to the listens, and aggregates before joining descriptive attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    date_sub,
    desc,
    unix_date,
    weekday,
)

from listenlake.functions.numbers import percentage, ratio
from listenlake.operators.joins import (
    Lookup,
    select_with_join_key,
    join_lookups,
    optional,
    present_in,
    required,
)
from listenlake.operators.ordering import top
from listenlake.operators.timeseries import with_overlapping_time_buckets
from listenlake.plans.warehouse.dimensions import dim_user, tracks_with_genre
from listenlake.plans.warehouse.facts import clean_listens
from listenlake.sources.lake import Lake, read_table, read_tables


def top_tracks(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the `k` most played tracks, grouped by title, artist name and genre name to combine reissues."""
    tracks = tracks_with_genre(spark, data_dir)
    listens, users = read_tables(spark, data_dir, "listening_history", "users")
    play_counts = (
        join_lookups(clean_listens(listens), _known_user_lookup(users))
        .groupBy("track_id")
        .agg(count("*").alias("listens"))
    )
    artists = select_with_join_key(
        read_table(spark, data_dir, "artists"), "artist_id", artist_name="name"
    )
    enriched = join_lookups(
        tracks, optional(artists, "artist_id"), row_id="track_id"
    ).join(play_counts, "track_id")
    group_columns = ("title", "artist_name", "genre_name")
    totals = enriched.groupBy(*group_columns).agg(F.sum("listens").alias("listens"))
    return top(
        totals, k, desc("listens"), *[asc_nulls_last(name) for name in group_columns]
    )


def genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens and exact distinct listeners per genre name."""
    listens, users = read_tables(spark, data_dir, "listening_history", "users")
    genres = tracks_with_genre(spark, data_dir).select("track_id", "genre_name")
    per_listener = (
        join_lookups(clean_listens(listens), required(genres, "track_id"))
        .groupBy("genre_name", "user_id")
        .agg(count("*").alias("listens"))
    )
    resolved = join_lookups(
        per_listener, _known_user_lookup(users), row_id="genre_name", costly=True
    )
    return resolved.groupBy("genre_name").agg(
        F.sum("listens").alias("listens"), count("*").alias("unique_listeners")
    )


def segment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listeners, listens, listens per listener and completion rate by country and subscription name."""
    listens = clean_listens(read_table(spark, data_dir, "listening_history"))
    per_user = (
        join_lookups(
            listens, present_in(tracks_with_genre(spark, data_dir), "track_id")
        )
        .groupBy("user_id")
        .agg(count("*").alias("listens"), count_if("completed").alias("completed"))
    )
    return (
        per_user.join(dim_user(spark, data_dir), "user_id")
        .groupBy("country", "subscription_name")
        .agg(
            count("*").alias("users"),
            F.sum("listens").alias("total_listens"),
            ratio(F.sum("listens"), count("*")).alias("avg_listens_per_user"),
            percentage(F.sum("completed"), F.sum("listens")).alias("completion_pct"),
        )
    )


def device_platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens by device and platform. Nulls appear as 'unknown' but aren't merged with a stored 'unknown'."""
    listens, users = read_tables(spark, data_dir, "listening_history", "users")
    has_genre = present_in(tracks_with_genre(spark, data_dir), "track_id")
    resolved = join_lookups(
        clean_listens(listens), has_genre, _known_user_lookup(users)
    )
    counts = resolved.groupBy("device", "platform").agg(count("*").alias("listens"))
    return counts.fillna("unknown", ["device", "platform"])


def daily_listens_trailing(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Count listens per date, with a rolling sum over that date and the preceding `days` calendar days."""
    daily = (
        read_table(spark, data_dir, "listening_history")
        .filter(col("listened_at").isNotNull())
        .groupBy(col("listened_at").cast("date").alias("listen_date"))
        .agg(count("*").alias("listens"))
    )
    window = Window.partitionBy("_stretch").orderBy("_time").rangeBetween(-days, 0)
    return (
        with_overlapping_time_buckets(daily, unix_date("listen_date"), days)
        .withColumn("listens_trailing", F.sum("listens").over(window))
        .filter("_own")
        .select("listen_date", "listens", "listens_trailing")
    )


def weekly_new_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the report of sign-ups per week, Monday to Sunday."""
    date_joined = col("date_joined")
    weekly_signups = (
        read_table(spark, data_dir, "users")
        .filter(date_joined.isNotNull())
        .groupBy(date_sub(date_joined, weekday(date_joined)).alias("week_start"))
        .agg(count("*").alias("new_users"))
    )
    return Lake(spark, out_dir).table("weekly_new_users").replace(weekly_signups).read()


def _known_user_lookup(users: DataFrame) -> Lookup:
    return present_in(select_with_join_key(users, "user_id"), "user_id")
