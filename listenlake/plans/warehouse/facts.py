"""The listening fact table: one row per listen with a timestamp and a known track."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from listenlake.functions.dates import date_key, month_key
from listenlake.operators.joins import select_with_join_key, join_lookups, required
from listenlake.schemas import LISTENING_HISTORY
from listenlake.sources.lake import Lake, Table, read_tables

# Source columns needed to build the fact table.
LISTEN_COLUMNS = (
    "id",
    "user_id",
    "track_id",
    "listened_at",
    "device",
    "platform",
    "quality",
    "completed",
)

_FACT_SORT_COLUMNS = ("date_key", "genre_id", "user_id", "listening_id")


def clean_listens(listens: DataFrame) -> DataFrame:
    """Drop listens without a timestamp and fill null `quality` and `completed` values with their defaults."""
    timestamped_listens = listens.select(*LISTEN_COLUMNS).filter(
        col("listened_at").isNotNull()
    )
    return timestamped_listens.fillna(LISTENING_HISTORY.constant_defaults)


def listen_measures() -> list[Column | str]:
    """Return the measures and non-key attributes of a listening fact."""
    completed_count = col("completed").cast("int").alias("completed_count")
    return [
        "device",
        "platform",
        "quality",
        "completed",
        lit(1).alias("listen_count"),
        completed_count,
    ]


def build_listening_facts(
    listens: DataFrame, tracks: DataFrame, costly: bool = False
) -> DataFrame:
    """Build facts with natural keys, keeping null or unknown users and genres. See `join_lookups` for `costly`."""
    track_genres = select_with_join_key(tracks, "track_id", "genre_id")
    matched_listens = join_lookups(
        clean_listens(listens), required(track_genres, "track_id"), costly=costly
    )
    return matched_listens.select(
        col("id").alias("listening_id"),
        month_key("listened_at").alias("month_key"),
        date_key("listened_at").alias("date_key"),
        "user_id",
        "track_id",
        "genre_id",
        "listened_at",
        *listen_measures(),
    )


def fact_table(lake: Lake) -> Table:
    return lake.table(
        "fact_listening", partition_by="month_key", sort_by=_FACT_SORT_COLUMNS
    )


def clustered(facts: DataFrame) -> DataFrame:
    """Rebalance facts by month. AQE splits skewed partitions evenly at runtime, without a sampling pass."""
    return facts.hint("rebalance", "month_key")


def fact_listening_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild `fact_listening`, partitioned by month with each file sorted by date, genre, user and id."""
    facts = build_listening_facts(
        *read_tables(spark, data_dir, "listening_history", "tracks")
    )
    return fact_table(Lake(spark, out_dir)).replace(clustered(facts)).read()
