"""Inserts into the genres table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, length, lit, posexplode, struct

from listenlake.functions.json import parse_json_objects
from listenlake.operators.merge import with_sequential_ids
from listenlake.schemas import GENRES
from listenlake.session import materialize
from listenlake.sources.lake import Lake, read_tables


def add_delivered_genres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the names from the delivered JSON genre files into `genres`, skipping existing names."""
    genres, delivery = read_tables(spark, data_dir, "genres", "load_records")
    return add_genres(Lake(spark, out_dir), genres, extract_genre_names(delivery))


def extract_genre_names(delivery: DataFrame) -> DataFrame:
    """Return (name, position) for each object in the JSON genre files whose name is a string."""
    files = delivery.filter((col("table_name") == GENRES.name) & col("header").isNull())
    objects = files.select(
        "record_id",
        posexplode(parse_json_objects(col("body"))).alias("item_no", "members"),
    )
    members = objects.select(
        struct("record_id", "item_no").alias("position"), inline("members")
    )
    names = members.filter((col("key") == "name") & (col("type") == "string"))
    return names.select(col("text").alias("name"), "position")


def add_genres(lake: Lake, genres: DataFrame, requests: DataFrame) -> DataFrame:
    """Write `genres`, adding each new name in `requests` (name, position) that is within the length limit.

    Names are matched exactly. New genres get sequential ids in order of first request, so a rerun adds no
    rows and changes no ids. Returns every genre with `is_new` and the number of `requests` for its name.
    """
    first_position = F.min("position").alias("position")
    request_counts = materialize(
        requests.groupBy("name").agg(first_position, count("*").alias("requests"))
    )
    is_valid_length = length("name") <= GENRES["name"].max_length
    new_names = materialize(
        request_counts.filter(is_valid_length).join(genres, "name", "left_anti")
    )
    new_genres = with_sequential_ids(new_names, "id", order="position", after=genres)
    stored_genres = (
        lake.table(GENRES.name)
        .replace(genres.unionByName(new_genres.select(*genres.columns)))
        .read()
    )

    totals = dict(
        request_counts.groupBy(is_valid_length).agg(F.sum("requests")).collect()
    )
    added_count = new_names.count()
    metrics = {
        "added": added_count,
        "already_present": totals.get(True, 0) - added_count,
        "refused": totals.get(False, 0),
    }
    lake.report("add_genres", metrics)
    return (
        stored_genres.join(
            new_names.select("name", lit(True).alias("is_new")), "name", "left"
        )
        .join(request_counts, "name", "left")
        .fillna({"is_new": False, "requests": 0})
        .select("id", "name", "is_new", "requests")
    )
