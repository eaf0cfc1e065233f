"""Clustered file layouts used in place of indexes, and table storage statistics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from listenlake.operators.merge import union_all
from listenlake.session import run_concurrently
from listenlake.sources.lake import Lake, Table, read_table
from listenlake.sources.layouts import write_sorted


def clustered_track_lookups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster tracks by play count, with Bloom filters on `artist_id`, and run four lookups.

    Each lookup runs as a separate scan so that its predicate can be pushed down for data skipping.
    """
    tracks = read_table(spark, data_dir, "tracks")
    lake = Lake(spark, out_dir)
    clustered_tracks = write_sorted(
        lake, "tracks_clustered", tracks, ["play_count", "id"], bloom=["artist_id"]
    ).read()
    lookups = {
        "most_played": col("play_count") > 9_000_000,
        "short": col("duration_seconds") < 120,
        "title_60": col("title").endswith("60"),
        "artist_1": col("artist_id") == 1,
    }
    output_columns = (
        col("id").alias("track_id"),
        "title",
        "duration_seconds",
        "play_count",
    )
    return union_all(
        clustered_tracks.filter(condition).select(
            lit(name).alias("lookup"), *output_columns
        )
        for name, condition in lookups.items()
    )


def table_footprint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write compressed columnar copies of the large tables and report their row, file and byte counts."""
    lake = Lake(spark, out_dir)

    def write_and_measure(name: str) -> DataFrame:
        table = lake.table(f"columnar/{name}", options={"compression": "zstd"})
        stats = compute_storage_stats(table.replace(read_table(spark, data_dir, name)))
        return stats.select(lit(name).alias("table_name"), "*")

    table_names = ("listening_history", "tracks", "track_comments")
    return union_all(
        run_concurrently(
            spark, *[partial(write_and_measure, name) for name in table_names]
        )
    )


def compute_storage_stats(table: Table) -> DataFrame:
    """Return one row with a table's row_count, file_count and stored_bytes, using only file metadata."""
    files = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table.folders())
    )
    file_stats = files.agg(
        count("*").alias("file_count"),
        coalesce(F.sum("length"), lit(0)).alias("stored_bytes"),
    )
    return file_stats.select(
        table.read().agg(count("*")).scalar().alias("row_count"), "*"
    )
