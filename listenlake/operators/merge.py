"""Merge partial updates into a table.

An update sets some columns and leaves the rest unchanged; an explicit null counts as a value. Each supplied
value is therefore wrapped in a struct with the update's position as its first field. The `max` of those structs
gives the latest value. This needs no window, is unaffected by duplicates and is partially aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from listenlake.operators.joins import join_lookups, required, materialize_if_large
from listenlake.operators.ordering import row_number, with_window_measures
from listenlake.session import materialize


def versioned_value(
    position: Column | str, value: Column | str, supplied: Column
) -> Column:
    """Return struct(at, value) if the update supplies the value, otherwise null."""
    version, value = (
        col(column) if isinstance(column, str) else column
        for column in (position, value)
    )
    return when(supplied, struct(version.alias("at"), value.alias("value")))


def value_or_fallback(versioned: Column, fallback: Column) -> Column:
    """Return the value in a `versioned_value` struct, even if null, or `fallback` if the struct itself is null."""
    return when(versioned.isNotNull(), versioned["value"]).otherwise(fallback)


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    *,
    position: Column,
    supplied: Column,
    defaults: Mapping[str, object],
    key: str = "id",
) -> DataFrame:
    """Upsert the batch into the target and return the result with an `action` of inserted, updated or kept.

    `supplied` is the array of column names that a batch row sets. If a key appears more than once, each column
    takes the value supplied at the highest `position`. Inserted rows use `defaults` for omitted columns.
    """
    update_columns = [
        name for name in target_df.columns if name in batch_df.columns and name != key
    ]
    latest_values = [
        F.max(versioned_value(position, name, array_contains(supplied, name))).alias(
            name
        )
        for name in update_columns
    ]
    updates_df = batch_df.groupBy(key).agg(struct(*latest_values).alias("_written"))
    merged_df = target_df.withColumn("_stored", lit(True)).join(updates_df, key, "full")
    update = col("_written")
    in_target = col("_stored")

    def merge_column(name: str) -> Column:
        fallback = when(in_target, col(name)).otherwise(lit(defaults.get(name)))
        return (
            value_or_fallback(update[name], fallback)
            if name in update_columns
            else fallback
        )

    action = (
        when(in_target.isNull(), "inserted")
        .when(update.isNull(), "kept")
        .otherwise("updated")
    )
    merged_columns = [
        col(key) if name == key else merge_column(name).alias(name)
        for name in target_df.columns
    ]
    return merged_df.select(*merged_columns, action.alias("action"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], position: Column | str
) -> DataFrame:
    """Return the row with the highest `position` for each key."""
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), position).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def select_new_records(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], *, position: str
) -> DataFrame:
    """Return the deduplicated batch rows to insert: the earliest row for each key not in the target.

    Nulls never match, so every distinct row with a null in its key is inserted. If the batch is small
    enough to broadcast, the target is scanned but not shuffled.
    """
    value_columns = [name for name in batch_df.columns if name not in keys]
    has_null_key = reduce(or_, [col(key).isNull() for key in keys])
    deduped_df = materialize_if_large(
        batch_df.groupBy(*keys, when(has_null_key, col(position)))
        .agg(min_by(struct(*value_columns), position).alias("_row"))
        .select(*keys, "_row.*")
    )
    matched_df = join_lookups(
        target_df.select("id", *keys),
        required(deduped_df.select(*keys, position), *keys),
    )
    return deduped_df.join(
        matched_df.select(position).distinct(), position, "left_anti"
    ).select(*batch_df.columns)


def with_sequential_ids(
    df: DataFrame, id_column: str, *, order: str, after: DataFrame | None = None
) -> DataFrame:
    """Add gapless sequential ids as `id_column`, continuing from that column's maximum in `after` if given."""
    numbered_df = with_window_measures(df, order=[order], **{id_column: row_number()})
    if after is None:
        return numbered_df
    return numbered_df.withColumn(
        id_column,
        col(id_column) + coalesce(after.agg(F.max(id_column)).scalar(), lit(0)),
    )


def merge_dimension(
    target_df: DataFrame | None,
    source_df: DataFrame,
    natural_key: str,
    surrogate_key: str,
) -> DataFrame:
    """Merge `source_df` into a Type 1 slowly changing dimension (no history).

    Matched members take the source attributes, and members missing from the source are retained unchanged.
    Existing surrogate keys never change, and new members get the next sequential keys.
    """
    if target_df is None:
        return with_sequential_ids(source_df, surrogate_key, order=natural_key).select(
            surrogate_key, *source_df.columns
        )
    updated_df = source_df.join(
        target_df.select(natural_key, surrogate_key), natural_key
    )
    retained_df = target_df.join(source_df, natural_key, "left_anti")
    new_df = materialize(source_df.join(target_df, natural_key, "left_anti"))
    inserted_df = with_sequential_ids(
        new_df, surrogate_key, order=natural_key, after=target_df
    )
    return union_all([updated_df, retained_df, inserted_df]).select(
        surrogate_key, *source_df.columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
