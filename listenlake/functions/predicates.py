"""Predicates on arrays, half-open ranges and points, written to allow Parquet predicate pushdown."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_size,
    coalesce,
    expr,
    hypot,
    lit,
    when,
)

Point = tuple[float, float]


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_one_of(column: str, values: Collection[int]) -> Column:
    """Build an IN predicate for a long list. Unlike `isin`, this sends all literals to Spark in one call."""
    in_list = ", ".join(f"{value:d}" for value in values)
    return expr(f"`{column}` IN ({in_list})") if values else lit(False)


def has_all(array_col: Column, values: Sequence) -> Column:
    """Check whether the array contains all of the given values."""
    return reduce(
        and_,
        [is_true(array_contains(array_col, value)) for value in values],
        array_col.isNotNull(),
    )


def has_any(array_col: Column, values: Sequence) -> Column:
    """Check whether the array contains any of the given values."""
    return reduce(
        or_, [is_true(array_contains(array_col, value)) for value in values], lit(False)
    )


def has_only(array_col: Column, allowed: Sequence) -> Column:
    """Check whether every element is allowed. True for an empty array; false for a null element or array."""
    return is_true(array_size(reduce(array_remove, allowed, array_col)) == 0)


def range_contains(range_col: Column, value: object) -> Column:
    """Check whether the range [lo, hi) contains the value. A null bound is unbounded; a null range returns false."""
    lo, hi = range_col["lo"], range_col["hi"]
    return (
        range_col.isNotNull()
        & (lo.isNull() | (lo <= value))
        & (hi.isNull() | (hi > value))
    )


def range_overlaps(range_col: Column, start: object, end: object) -> Column:
    """Check whether the range overlaps [start, end). Empty and adjacent ranges don't overlap."""
    lo, hi = range_col["lo"], range_col["hi"]
    both_non_empty = (lo.isNull() | hi.isNull() | (lo < hi)) & (lit(start) < lit(end))
    return (
        range_col.isNotNull()
        & (lo.isNull() | (lo < end))
        & (hi.isNull() | (hi > start))
        & both_non_empty
    )


def range_length(range_col: Column) -> Column:
    """Return the number of integers in the range: 0 if it is empty, null if it is null or unbounded."""
    length = range_col["hi"].cast("bigint") - range_col["lo"]
    return when(length < 0, 0).otherwise(length)


def is_located(point: Column) -> Column:
    """Check whether both coordinates are finite."""
    return (F.abs(point["x"]) < float("inf")) & (F.abs(point["y"]) < float("inf"))


def distance(point: Column, centre: Point) -> Column:
    """Return the planar Euclidean distance in coordinate units."""
    return hypot(point["x"] - centre[0], point["y"] - centre[1])


def within_radius(point: Column, centre: Point, radius: float) -> Column:
    """Check whether the point is within `radius` of `centre`, inclusive.

    The bounding box filter is pushed down to the scan. The box is padded slightly so that floating-point
    error at its edges can't exclude a matching point.
    """
    x, y = centre
    padded_radius = radius + 1e-9 * (abs(x) + abs(y) + radius)
    in_bbox = point["x"].between(x - padded_radius, x + padded_radius) & point[
        "y"
    ].between(y - padded_radius, y + padded_radius)
    return in_bbox & (distance(point, centre) <= radius)
