"""Search the listening history by location and playback range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col

from listenlake.functions.predicates import (
    Point,
    distance,
    is_located,
    range_overlaps,
    within_radius,
)
from listenlake.operators.joins import select_with_join_key
from listenlake.operators.ordering import top
from listenlake.sources.lake import read_table

# Longitude and latitude of the default centre, Moscow.
_X, _Y = 37.6173, 55.7558


def listen_range_overlap(
    spark: SparkSession, data_dir: str, *, start: int = 580, end: int = 600
) -> DataFrame:
    """Return listens whose playback range overlaps [start, end), in seconds."""
    listens = read_table(spark, data_dir, "listening_history")
    overlapping = listens.filter(range_overlaps(col("listen_duration"), start, end))
    return select_with_join_key(
        overlapping,
        "listening_id",
        "user_id",
        "listen_duration.lo",
        "listen_duration.hi",
    )


def listens_within_radius(
    spark: SparkSession,
    data_dir: str,
    *,
    x: float = _X,
    y: float = _Y,
    radius: float = 5.0,
) -> DataFrame:
    """Return listens within `radius` (inclusive) of a point, with their Euclidean distance from it."""
    listens = read_table(spark, data_dir, "listening_history")
    return _with_distance(
        listens.filter(within_radius(col("location"), (x, y), radius)), (x, y)
    )


def nearest_listens(
    spark: SparkSession, data_dir: str, *, x: float = _X, y: float = _Y, k: int = 10
) -> DataFrame:
    """Return the `k` listens nearest to a point. Each task keeps only its local top `k`, avoiding a global sort."""
    geotagged_listens = read_table(spark, data_dir, "listening_history").filter(
        is_located(col("location"))
    )
    return top(
        _with_distance(geotagged_listens, (x, y)),
        k,
        asc("distance"),
        asc("listening_id"),
    )


def _with_distance(listens: DataFrame, centre: Point) -> DataFrame:
    listens_with_distance = listens.withColumn(
        "distance", distance(col("location"), centre)
    )
    return select_with_join_key(
        listens_with_distance,
        "listening_id",
        "user_id",
        "location.x",
        "location.y",
        "distance",
    )
