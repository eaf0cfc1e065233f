"""Data integrity checks: row-level rules, unique keys, foreign keys and table reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat_ws,
    count,
    expr,
    lit,
    nullif,
    struct,
    when,
)

from listenlake.functions.dates import timestamp
from listenlake.functions.predicates import is_true
from listenlake.operators.joins import (
    join_lookups,
    optional,
    required,
    materialize_if_large,
)
from listenlake.schemas import LOAD_TIME, Field, Rule


class RejectedRowsError(ValueError):
    """Raised when a strict job finds invalid rows, before any output is written."""


def raise_if_rejected(rejected_df: DataFrame, description: str) -> None:
    """Raise `RejectedRowsError` with an example row if `rejected_df` is not empty."""
    example = rejected_df.first()
    if example is not None:
        raise RejectedRowsError(
            f"{description} rejected, for example {example.asDict()}"
        )


def default_value(field: Field, load_time: datetime) -> Column:
    """Return the default value for a column that a write omits."""
    return (
        timestamp(load_time)
        if field.default is LOAD_TIME
        else lit(field.default).cast(field.type)
    )


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Return the names of the rules that the row violates. As in SQL, a check on a null value passes."""
    rule_names = [when(expr(rule.broken_when), rule.name) for rule in rules]
    return array_compact(array(*rule_names).cast("array<string>"))


def split_by_rules(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and rejected rows, adding a `broken_rules` column to the rejected rows."""
    is_invalid = expr(" OR ".join(f"({rule.broken_when})" for rule in rules) or "false")
    valid_df = df.filter(~is_true(is_invalid))
    return valid_df, df.filter(is_invalid).withColumn(
        "broken_rules", broken_rules(rules)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return (id, first_id, copies) for every row with a duplicate key. Keys containing a null are ignored."""
    non_null_df = df.select("id", *keys).dropna(subset=list(keys))
    key_counts_df = non_null_df.groupBy(*keys).agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    duplicates_df = materialize_if_large(key_counts_df.filter(col("copies") > 1))
    return join_lookups(non_null_df, required(duplicates_df, *keys)).select(
        "id", "first_id", "copies"
    )


def with_foreign_key_violations(
    df: DataFrame,
    parent_tables: Mapping[str, DataFrame],
    row_id: str | Sequence[str] = "id",
) -> DataFrame:
    """Add `dangling`, an array of (column_name, missing_id) for non-null foreign keys with no parent row."""
    match_flags = {column: f"_has_{column}" for column in parent_tables}
    lookups = [
        optional(
            parent_df.select(
                col("id").alias(column), lit(True).alias(match_flags[column])
            ),
            column,
        )
        for column, parent_df in parent_tables.items()
    ]
    violations = [
        when(
            col(column).isNotNull() & col(match_flags[column]).isNull(),
            struct(lit(column).alias("column_name"), col(column).alias("missing_id")),
        )
        for column in parent_tables
    ]
    dangling = array_compact(
        array(*violations).cast("array<struct<column_name:string,missing_id:bigint>>")
    )
    return join_lookups(df, *lookups, row_id=row_id).select(
        *df.columns, dangling.alias("dangling")
    )


def reconcile_tables(
    left_df: DataFrame,
    right_df: DataFrame,
    columns: Sequence[str],
    *,
    sides: tuple[str, str],
    right_has: str | None = None,
) -> DataFrame:
    """Compare two copies of a table, labeled by `sides`, and return (id, outcome, differing) for every id.

    Comparisons are null-safe. If given, `right_has` names an array column listing the columns present in
    each right-side row, and only those are compared.
    """
    present_columns = col(right_has) if right_has else lit(list(columns))
    joined_df = left_df.select("id", struct(*columns).alias("a")).join(
        right_df.select(
            "id", struct(*columns).alias("b"), present_columns.alias("carried")
        ),
        "id",
        "full",
    )
    a, b = col("a"), col("b")
    mismatches = [
        when(array_contains("carried", name) & ~a[name].eqNullSafe(b[name]), name)
        for name in columns
    ]
    differing = when(
        a.isNotNull() & b.isNotNull(), nullif(concat_ws(",", *mismatches), lit(""))
    )
    outcome = (
        when(b.isNull(), f"only_in_{sides[0]}")
        .when(a.isNull(), f"only_in_{sides[1]}")
        .when(differing.isNull(), "equal")
        .otherwise("different")
    )
    return joined_df.select(
        "id", outcome.alias("outcome"), differing.alias("differing")
    )
