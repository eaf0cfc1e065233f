"""Range-, list- and hash-partitioned copies of listens, tracks and likes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from listenlake.functions.dates import timestamp
from listenlake.operators.constraints import split_by_rules
from listenlake.operators.joins import select_with_join_key, join_lookups, optional
from listenlake.operators.merge import union_all
from listenlake.schemas import EXPORT_TIME, LISTENING_HISTORY, Rule, not_null
from listenlake.session import run_concurrently
from listenlake.sources.lake import Lake, read_table, read_tables
from listenlake.sources.layouts import (
    ByHash,
    ByList,
    ByRange,
    ByYear,
    read_between,
    read_equal,
    write_partitioned,
)

LISTENS_BY_YEAR = ByYear("listened_at", "partition_year")
LIKES_BY_USER = ByHash("user_id", "partition_no", count=4)
TRACKS_BY_GENRE = ByList(
    "genre_name",
    "partition_name",
    # Genre names with a dedicated partition.
    lists={
        "rock": ["Rock", "rock"],
        "pop": ["Pop", "pop"],
        "hiphop": ["Hip-Hop", "hip-hop"],
        "jazz": ["Jazz", "jazz"],
    },
    default="other",
)

_USER_AND_TRACK_REQUIRED = (not_null("user_id"), not_null("track_id"))


def partition_listens_by_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = 2023,
    last_year: int = 2025,
) -> DataFrame:
    """Rebuild `listens_by_year` from the given years, quarantining listens with a null user or track id."""
    lake = Lake(spark, out_dir)
    start = timestamp(datetime(first_year, 1, 1))
    end = timestamp(datetime(last_year + 1, 1, 1))
    data_columns = (
        "user_id",
        "track_id",
        "listened_at",
        "device",
        "platform",
        "completed",
        "quality",
    )
    listens_in_range = (
        read_table(spark, data_dir, "listening_history")
        .filter((col("listened_at") >= start) & (col("listened_at") < end))
        .select("id", *data_columns)
    )
    valid_listens, invalid_listens = split_by_rules(
        listens_in_range, _USER_AND_TRACK_REQUIRED
    )
    lake.quarantine("listens_by_year").replace(invalid_listens)
    listens_with_defaults = valid_listens.fillna(LISTENING_HISTORY.constant_defaults)
    table = write_partitioned(
        lake, "listens_by_year", listens_with_defaults, LISTENS_BY_YEAR
    )
    return table.read().select("id", "partition_year", *data_columns)


def partition_tracks_by_genre(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild `tracks_by_genre`. A track without a known genre gets the genre name 'Other'."""
    data_columns = (
        "genre_name",
        "title",
        "duration_seconds",
        "artist_id",
        "album_id",
        "play_count",
        "mood",
    )
    tracks = _read_tracks_with_genre_name(spark, data_dir, "genre_name").fillna(
        "Other", ["genre_name"]
    )
    table = write_partitioned(
        Lake(spark, out_dir),
        "tracks_by_genre",
        tracks.select("id", *data_columns),
        TRACKS_BY_GENRE,
    )
    return table.read().select("id", "partition_name", *data_columns)


def partition_likes_by_user(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    load_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Rebuild `likes_by_user`, quarantining likes with a null user or track id. `created_at` defaults to `load_time`."""
    lake = Lake(spark, out_dir)
    valid_likes, invalid_likes = split_by_rules(
        read_table(spark, data_dir, "track_likes"), _USER_AND_TRACK_REQUIRED
    )
    lake.quarantine("likes_by_user").replace(invalid_likes)
    timestamped_likes = valid_likes.withColumn(
        "created_at", coalesce("created_at", timestamp(load_time))
    )
    return write_partitioned(
        lake, "likes_by_user", timestamped_likes, LIKES_BY_USER
    ).read()


def pruned_partition_reads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = 2024,
    genre: str = "Rock",
    user_id: int = 7,
) -> DataFrame:
    """Write partitioned copies of all listens, tracks and likes, and run a lookup on each, pruned to one partition."""
    lake = Lake(spark, out_dir)
    all_listens, all_likes = read_tables(
        spark, data_dir, "listening_history", "track_likes"
    )
    all_tracks = _read_tracks_with_genre_name(spark, data_dir, "genre_name")
    listens, tracks, likes = run_concurrently(
        spark,
        lambda: write_partitioned(
            lake, "partitioned/listening_history", all_listens, LISTENS_BY_YEAR
        ),
        lambda: write_partitioned(
            lake, "partitioned/tracks", all_tracks, TRACKS_BY_GENRE
        ),
        lambda: write_partitioned(
            lake, "partitioned/track_likes", all_likes, LIKES_BY_USER
        ),
    )
    results = {
        f"year_{year}": read_between(
            listens, datetime(year, 1, 1), datetime(year + 1, 1, 1)
        ),
        f"genre_{genre.lower()}": read_equal(tracks, genre).withColumn(
            "track_id", col("id")
        ),
        f"user_{user_id}": read_equal(likes, user_id),
    }
    return union_all(
        df.select(lit(name).alias("lookup"), col("id").alias("row_id"), "track_id")
        for name, df in results.items()
    )


def shard_tracks_by_id(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, shards: int = 2
) -> DataFrame:
    """Shard tracks into equal id ranges from 1 to the maximum id, and read the shards back as one table.

    The bounds are stored with `track_shards`, so `read_equal` and `read_between` scan only the shards that
    can contain the requested ids. Tracks outside every shard's range are quarantined.
    """
    lake = Lake(spark, out_dir)
    max_id = max(
        read_table(spark, data_dir, "tracks").agg(F.max("id")).first()[0] or 0, 0
    )
    layout = ByRange(
        "id", "shard", bounds=[max_id * i // shards + 1 for i in range(shards + 1)]
    )
    data_columns = (
        "title",
        "duration_seconds",
        "artist_id",
        "album_id",
        "genre",
        "play_count",
        "mood",
    )
    tracks = _read_tracks_with_genre_name(spark, data_dir, "genre").select(
        "id", *data_columns
    )
    valid_tracks, out_of_range_tracks = split_by_rules(
        tracks, [Rule("no_shard", f"id < {layout.bounds[0]}")]
    )
    lake.quarantine("track_shards").replace(out_of_range_tracks)
    return (
        write_partitioned(lake, "track_shards", valid_tracks, layout)
        .read()
        .select("id", "shard", *data_columns)
    )


def _read_tracks_with_genre_name(
    spark: SparkSession, data_dir: str, genre_column: str
) -> DataFrame:
    tracks, genres = read_tables(spark, data_dir, "tracks", "genres")
    return join_lookups(
        tracks,
        optional(
            select_with_join_key(genres, "genre_id", **{genre_column: "name"}),
            "genre_id",
        ),
    )
