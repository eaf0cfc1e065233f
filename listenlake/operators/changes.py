"""Apply an ordered change data capture (CDC) log of inserts, partial updates, deletes and truncates.

The log is aggregated rather than replayed row by row. A key's final state depends only on its last insert or
delete and the last write to each column, all of which are max aggregations. A key's changes therefore reduce to
one small summary regardless of order or duplicates, and summaries from different batches merge the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit, struct, when

from listenlake.functions.predicates import is_true
from listenlake.operators.merge import value_or_fallback, versioned_value


def get_last_truncate(changes: DataFrame) -> DataFrame:
    """Return a single row with the `seq` of the last truncate, which is null if there is none."""
    return changes.filter(col("op") == "truncate").agg(F.max("seq").alias("seq"))


def filter_after_last_truncate(changes: DataFrame) -> DataFrame:
    """Drop the changes at or before the last truncate, if any."""
    return changes.filter(~is_true(col("seq") <= get_last_truncate(changes).scalar()))


def summarize_changes(
    changes: DataFrame, fields: Sequence[str], defaults: Mapping[str, object]
) -> DataFrame:
    """Aggregate changes (seq, op, id, set_columns and the fields) into one summary per id.

    `reset` is the last insert (true) or delete (false), `last_seq` is the last insert or update, and `written` holds
    the last write to each field. An insert writes every field, using `defaults` for those not in `set_columns`.
    """
    op = col("op")
    is_insert = op == "insert"
    is_update = op == "update"

    def get_last_write(name: str) -> Column:
        is_set = is_true(array_contains("set_columns", name))
        value = when(is_set, col(name)).otherwise(lit(defaults.get(name)))
        return F.max(
            versioned_value("seq", value, is_insert | (is_update & is_set))
        ).alias(name)

    return (
        changes.filter(col("id").isNotNull() & op.isin("insert", "update", "delete"))
        .groupBy("id")
        .agg(
            F.max(versioned_value("seq", is_insert, ~is_update)).alias("reset"),
            F.max(when(is_insert | is_update, col("seq"))).alias("last_seq"),
            struct(*[get_last_write(name) for name in fields]).alias("written"),
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each id's summaries into one, equivalent to summarizing all of their changes together."""
    fields = summaries.schema["written"].dataType.names
    return summaries.groupBy("id").agg(
        F.max("reset").alias("reset"),
        F.max("last_seq").alias("last_seq"),
        struct(*[F.max(col("written")[name]).alias(name) for name in fields]).alias(
            "written"
        ),
    )


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, defaults: Mapping[str, object]
) -> DataFrame:
    """Apply all changes to the snapshot and add `last_seq`, the `seq` of the last change applied to each row.

    An insert replaces the entire row, and an update to a row that doesn't exist at that point is a no-op.
    """
    fields = [
        name for name in snapshot.columns if name in changes.columns and name != "id"
    ]
    summaries = summarize_changes(filter_after_last_truncate(changes), fields, defaults)
    base_rows = snapshot.filter(get_last_truncate(changes).scalar().isNull())
    joined = base_rows.withColumn("_stored", lit(True)).join(summaries, "id", "full")

    def resolve_value(name: str) -> Column:
        fallback = when(col("reset").isNull(), col(name)).otherwise(
            lit(defaults.get(name))
        )
        return (
            value_or_fallback(col("written")[name], fallback)
            if name in fields
            else fallback
        )

    output_columns = [
        col("id") if name == "id" else resolve_value(name).alias(name)
        for name in snapshot.columns
    ]
    return joined.filter(value_or_fallback(col("reset"), col("_stored"))).select(
        *output_columns, "last_seq"
    )
