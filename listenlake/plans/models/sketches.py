"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    month,
    percentile_approx,
    year,
)

from listenlake.functions.predicates import range_length
from listenlake.operators.joins import join_lookups, required
from listenlake.plans.warehouse.dimensions import tracks_with_genre
from listenlake.sources.lake import Lake, read_table

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_genre_listeners(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch of listeners per genre name and month, and roll them up into estimates per period."""
    listens = read_table(spark, data_dir, "listening_history").dropna(
        subset=["user_id", "listened_at"]
    )
    genres = tracks_with_genre(spark, data_dir).select("track_id", "genre_name")
    sketches = (
        join_lookups(listens, required(genres, "track_id"))
        .groupBy(
            "genre_name",
            year("listened_at").alias("year"),
            month("listened_at").alias("month"),
        )
        .agg(
            count("*").alias("listens"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("listeners"),
        )
    )
    return estimate_listeners_by_period(
        Lake(spark, out_dir).table("genre_listener_sketches").replace(sketches).read()
    )


def estimate_listeners_by_period(sketches: DataFrame) -> DataFrame:
    """Return exact listen counts and estimated distinct listeners per genre for each month, each year and 'all'."""
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    merged = hll_union_agg("listeners")
    # The estimate of a sketch that has never been merged also depends on input order. Union the sketch
    # with itself so that the estimate depends only on the set of listeners.
    estimate = hll_sketch_estimate(hll_union(merged, merged))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("genre_name", "period")
        .agg(F.sum("listens").alias("listens"), estimate.alias("approx_listeners"))
    )


def approx_listen_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of seconds played per platform."""
    quantiles = percentile_approx(
        "seconds", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_table(spark, data_dir, "listening_history")
        .select("platform", range_length(col("listen_duration")).alias("seconds"))
        .filter(col("seconds").isNotNull())
        .groupBy("platform")
        .agg(
            count("*").alias("listens"),
            *[quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )
