"""Search by JSON values, arrays and date ranges. Each job evaluates all its searches in a single scan."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    flatten,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from listenlake.functions.json import json_contains, parse_json_members
from listenlake.functions.predicates import (
    has_all,
    has_any,
    has_only,
    range_contains,
    range_overlaps,
)
from listenlake.sources.lake import Lake, read_table
from listenlake.sources.layouts import write_sorted


def run_searches(
    df: DataFrame, searches: Mapping[str, Column], *output_columns: Column | str
) -> DataFrame:
    """Return one row per input row and matching search, with the `search` name and `output_columns`."""
    matched_searches = array(
        *[when(condition, name) for name, condition in searches.items()]
    )
    return df.select(explode(matched_searches).alias("search"), *output_columns).filter(
        col("search").isNotNull()
    )


def user_segment_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by country, username prefix, JSON preference and favourite genres."""
    country = col("country")
    favorite_genres = col("favorite_genres")
    searches = {
        "country_us": country == "US",
        "name_prefix": col("username").startswith("user_1")
        & country.isin("US", "UK", "DE"),
        "lang_ja": json_contains(col("preferences"), {"lang": "ja"}),
        "genres_1_5": has_any(favorite_genres, [1, 5]),
    }
    output_columns = (
        col("id").alias("user_id"),
        "username",
        get(favorite_genres, 0).alias("first_genre_id"),
    )
    return run_searches(read_table(spark, data_dir, "users"), searches, *output_columns)


def track_attribute_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search tracks by typed JSON metadata and tags."""
    tags = col("tags")
    searches = {
        "explicit": json_contains(col("metadata"), {"explicit": True}),
        "has_rock": has_all(tags, ["rock"]),
        "has_rock_and_live": has_all(tags, ["rock", "live"]),
        "only_rock_or_live": has_only(tags, ["rock", "live"]),
    }
    return run_searches(
        read_table(spark, data_dir, "tracks"),
        searches,
        col("id").alias("track_id"),
        "title",
    )


def subscription_period_search(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = date(2024, 2, 25),
    span_days: int = 3,
) -> DataFrame:
    """Find users whose subscription is active on `day` or overlaps the `span_days` days starting on `day`."""
    period = col("subscription_period")
    searches = {
        "active_on": range_contains(period, day),
        "overlaps": range_overlaps(period, day, day + timedelta(days=span_days)),
    }
    candidates = read_table(spark, data_dir, "users").filter(
        searches["active_on"] | searches["overlaps"]
    )
    bounds = (period["lo"].alias("period_start"), period["hi"].alias("period_end"))
    return run_searches(
        candidates, searches, col("id").alias("user_id"), "username", *bounds
    )


def attribute_postings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write `track_attribute_index`, an inverted index of track tags and string, boolean and integer metadata.

    Postings are deduplicated within each track's row, so sorting the index is the only shuffle.
    """

    def build_posting(attribute: Column, value_type: Column, value: Column) -> Column:
        return struct(
            attribute.alias("attribute"),
            value_type.alias("value_type"),
            value.alias("value"),
        )

    tags = transform(
        array_distinct("tags"),
        lambda tag: build_posting(lit("tag"), lit("string"), tag),
    )
    metadata = transform(
        parse_json_members(col("metadata")),
        lambda member: build_posting(
            concat(lit("metadata."), member["key"]), member["type"], member["text"]
        ),
    )
    postings = (
        read_table(spark, data_dir, "tracks")
        .select(
            inline(flatten(array_compact(array(tags, metadata)))),
            col("id").alias("track_id"),
        )
        .filter(
            col("value").isNotNull()
            & col("value_type").isin("string", "boolean", "integer")
        )
    )
    sort_columns = ["attribute", "value", "track_id"]
    return write_sorted(
        Lake(spark, out_dir), "track_attribute_index", postings, sort_columns
    ).read()
