"""Predicates that compare a value with a set of values using SQL ALL and ANY semantics, without a join.

The set is aggregated to one row in a scalar subquery. The results are true or false, never null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct, when

from listenlake.functions.predicates import is_true


def above_mean(value: Column, df: DataFrame, column: str) -> Column:
    """Check whether `value` exceeds the mean of the column's non-null values."""
    return is_true(value > df.agg(avg(column)).scalar())


def above_max(value: Column, df: DataFrame, column: str) -> Column:
    """Check whether `value` exceeds the column's largest non-null value; false if there is none."""
    return is_true(value > df.agg(F.max(column)).scalar())


def above_any(value: Column, df: DataFrame, column: str) -> Column:
    """Evaluate `value > ANY (column)`."""
    return is_true(value > df.agg(F.min(column)).scalar())


def below_any(value: Column, df: DataFrame, column: str) -> Column:
    """Evaluate `value < ANY (column)`."""
    return is_true(value < df.agg(F.max(column)).scalar())


def above_all(value: Column, df: DataFrame, column: str) -> Column:
    """Evaluate `value > ALL (column)`: true for an empty set, even if `value` is null; false if the set has a null."""
    return exceeds_bound(value, df.agg(upper_bound(column)).scalar())


def upper_bound(column: str) -> Column:
    """Build the aggregate used by `exceeds_bound`. Group and join it back for a correlated ALL subquery."""
    max_value = when(count(column) == count("*"), F.max(column))
    return when(count("*") > 0, struct(max_value.alias("value")))


def exceeds_bound(value: Column, bound: Column) -> Column:
    """Check whether `value` exceeds all values aggregated by `upper_bound`. A null bound means an empty set."""
    return bound.isNull() | is_true(value > bound["value"])


def equals_single_row(reference_df: DataFrame, columns: Sequence[str]) -> Column:
    """Check whether `columns` equal those of the single row in `reference_df`. Nulls or a missing row never match."""
    reference_row = reference_df.select(struct(*columns)).scalar()
    return reduce(and_, [col(name) == reference_row[name] for name in columns])
