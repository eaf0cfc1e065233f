"""A copy of the listening history clustered for data skipping on location and playback range queries.

Listens are sorted by the minute in which playback ended, then Z-ordered by location. Each file and row group thus
covers a small bounding box and a narrow playback range, so scans can skip most of them using Parquet statistics.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    floor,
    format_string,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from listenlake.functions.predicates import (
    Point,
    distance,
    is_located,
    range_overlaps,
    within_radius,
)
from listenlake.operators.merge import union_all
from listenlake.operators.ordering import top_k_per_group
from listenlake.sources.lake import Lake
from listenlake.sources.layouts import get_or_build_sorted_table

# (longitude, latitude) of Moscow, the origin and a point in the South Pacific.
_DEFAULT_CENTRES = ((37.6173, 55.7558), (0.0, 0.0), (-150.0, -60.0))

_GRID_BITS = 16
_LAST_MINUTE = 15

# Radii that the k-nearest-neighbour search tries in order until it finds at least k listens.
_KNN_SEARCH_RADII = (0.05, 0.5, 4.0, 16.0, 64.0)


def clustered_listen_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    centres: Sequence[Point] = _DEFAULT_CENTRES,
    radius: float = 5.0,
    k: int = 10,
    start: int = 580,
    end: int = 600,
) -> DataFrame:
    """Run radius and `k`-nearest lookups for each centre, and find listens whose playback overlaps [start, end).

    All lookups read `listens_clustered`, which is built if it is missing from `out_dir` or the history has changed.
    """
    listens = get_clustered_listens(Lake(spark, out_dir), Lake(spark, data_dir))
    radius_matches = _find_within_radius(
        listens, centres, dict.fromkeys(range(len(centres)), radius)
    )
    overlapping = listens.filter(range_overlaps(col("listen_duration"), start, end))
    results = [
        radius_matches.withColumn(
            "lookup", format_string("circle_%d", col("centre") + 1)
        ),
        _find_k_nearest(listens, centres, k).withColumn(
            "lookup", format_string("nearest_%d", col("centre") + 1)
        ),
        overlapping.withColumns(
            {"lookup": lit("overlap"), "distance": lit(None).cast("double")}
        ),
    ]
    return union_all(
        df.select("lookup", col("id").alias("listening_id"), "user_id", "distance")
        for df in results
    )


def get_clustered_listens(lake: Lake, source: Lake) -> DataFrame:
    """Get or build the clustered listens. `place` holds only finite locations, as NaN invalidates row group stats."""
    source_version = source.stamp("listening_history")
    location = col("location")
    playback_range = col("listen_duration")
    minute = greatest(
        least(floor(playback_range["hi"] / 60), lit(_LAST_MINUTE)), lit(0)
    )
    listens = (
        source.read("listening_history")
        .withColumns(
            {
                "place": when(is_located(location), location),
                "minute": when(playback_range.isNotNull(), minute),
            }
        )
        .withColumns(
            {
                "column": _quantize_coordinate(col("place.x"), 180),
                "line": _quantize_coordinate(col("place.y"), 90),
            }
        )
        .withColumn("cell", _interleave_bits(col("column"), col("line")))
        .drop("column", "line")
    )
    return get_or_build_sorted_table(
        lake, "listens_clustered", listens, ["minute", "cell", "id"], source_version
    ).read()


def _find_within_radius(
    listens: DataFrame, centres: Sequence[Point], radii: dict[int, float]
) -> DataFrame:
    """Return (id, user_id, centre, distance) matches in one scan. `radii` maps centre indexes to search radii."""
    place = col("place")
    predicates = {
        centre_index: (
            within_radius(place, centres[centre_index], radius)
            if radius < math.inf
            else place.isNotNull()
        )
        for centre_index, radius in radii.items()
    }
    match_structs = [
        when(
            predicate, struct(lit(centre_index), distance(place, centres[centre_index]))
        )
        for centre_index, predicate in predicates.items()
    ]
    matches = array_compact(
        array(*match_structs).cast("array<struct<centre: int, distance: double>>")
    )
    return listens.filter(reduce(or_, predicates.values(), lit(False))).select(
        "id", "user_id", inline(matches)
    )


def _find_k_nearest(listens: DataFrame, centres: Sequence[Point], k: int) -> DataFrame:
    """Find each centre's `k` nearest listens, widening the radius until it has `k` or falling back to a full scan."""
    radii = dict.fromkeys(range(len(centres)), math.inf)
    for radius in _KNN_SEARCH_RADII:
        pending_radii = {
            centre_index: radius
            for centre_index in radii
            if radii[centre_index] == math.inf
        }
        if not pending_radii:
            break
        counts = (
            _find_within_radius(listens, centres, pending_radii)
            .groupBy("centre")
            .count()
            .collect()
        )
        radii |= {centre_index: radius for centre_index, count in counts if count >= k}
    return top_k_per_group(
        _find_within_radius(listens, centres, radii),
        "centre",
        k,
        asc("distance"),
        asc("id"),
    )


def _quantize_coordinate(coordinate: Column, limit: int) -> Column:
    """Map a coordinate in [-limit, limit] to a grid index, clamping out-of-range values."""
    normalized = least(greatest(coordinate / (2 * limit) + 0.5, lit(0.0)), lit(1.0))
    return when(coordinate.isNotNull(), floor(normalized * (2**_GRID_BITS - 1)))


def _interleave_bits(x: Column, y: Column) -> Column:
    return sum(
        (x.bitwiseAND(2**bit) * 2 + y.bitwiseAND(2**bit)) * 2**bit
        for bit in range(_GRID_BITS)
    )
