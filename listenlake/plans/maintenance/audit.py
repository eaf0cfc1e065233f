"""Audit logs derived from the change log.

Changes may arrive late or be duplicated, within or across runs. Each job therefore keeps a deduplicated
journal of all changes and uses it to recompute the log entries affected by a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit

from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    present_in,
    required,
)
from listenlake.operators.merge import value_or_fallback, versioned_value
from listenlake.operators.ordering import lag, with_window_measures
from listenlake.session import materialize
from listenlake.sources.change_log import ID_COLUMNS, filter_changes, sets_field
from listenlake.sources.lake import Lake, Table, read_table, read_tables


def audit_price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply subscription price updates and record those that change a price in `price_log`.

    The journal also stores each subscription's price before its first update. Late-arriving updates are
    ordered by `seq`, which corrects the `old_price` of the following update. Returns the price log.
    """
    lake = Lake(spark, out_dir)
    subscriptions, change_log = read_tables(
        spark, data_dir, "subscriptions", "change_log"
    )
    journal = lake.table("price_updates")
    initial_prices = select_with_join_key(
        subscriptions, "subscription_id", first_price="price"
    )
    if journal.exists:
        journaled_prices = (
            journal.read()
            .select(*initial_prices.columns)
            .distinct()
            .join(initial_prices, "subscription_id", "left_semi")
        )
        initial_prices = journaled_prices.union(
            initial_prices.join(journaled_prices, "subscription_id", "left_anti")
        )
    incoming_updates = (
        filter_changes(change_log, "subscriptions", "update")
        .filter(sets_field("price"))
        .select(
            "seq",
            "subscription_id",
            col("new_row.price").alias("new_price"),
            "changed_at",
        )
        .distinct()
    )
    journal.append_new(
        join_lookups(
            incoming_updates,
            required(initial_prices, "subscription_id"),
            row_id="seq",
            costly=True,
        ),
        "seq",
    )

    affected_lookup = present_in(
        incoming_updates.select("subscription_id").distinct(), "subscription_id"
    )
    updates = materialize(join_lookups(journal.read(), affected_lookup, row_id="seq"))
    updates = updates.withColumn(
        "write", versioned_value("seq", "new_price", lit(True))
    )
    changes = (
        with_window_measures(
            updates, by=["subscription_id"], order=["seq"], previous=lag("write")
        )
        .withColumn("old_price", value_or_fallback(col("previous"), col("first_price")))
        .filter(~col("old_price").eqNullSafe(col("new_price")))
        .select("seq", "subscription_id", "old_price", "new_price", "changed_at")
    )
    price_log = _upsert_log_entries(
        lake.table("price_log"), changes, judged=updates.select("seq")
    )

    latest_writes = updates.groupBy(col("subscription_id").alias("id")).agg(
        F.max("write").alias("write")
    )
    repriced = subscriptions.join(latest_writes, "id", "left").withColumn(
        "price", value_or_fallback(col("write"), col("price"))
    )
    lake.table("subscriptions").replace(repriced.drop("write"))
    return price_log.read()


def audit_write_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, recent: int = 50
) -> DataFrame:
    """Record every insert or update statement in `statement_log`, even if it affected no rows.

    A statement whose rows arrive over several runs is recounted in each. Returns the log with the latest
    `recent` statements flagged as `is_recent`.
    """
    lake = Lake(spark, out_dir)
    statement_key = ["batch_id", "table_name", "op"]
    writes = (
        read_table(spark, data_dir, "change_log")
        .filter(col("op").isin("insert", "update"))
        .select(
            "seq",
            *statement_key,
            "changed_at",
            coalesce(*ID_COLUMNS).isNotNull().alias("touched"),
        )
    )
    incoming_keys = writes.select(*statement_key).distinct()
    statements = (
        lake.table("statement_rows")
        .append_new(writes.distinct(), "seq")
        .read()
        .groupBy(*statement_key)
        .agg(
            F.min("changed_at").alias("logged_at"),
            count_if("touched").alias("rows_touched"),
        )
        .join(incoming_keys, statement_key, "left_semi")
    )
    statement_log = _upsert_log_entries(
        lake.table("statement_log"), statements, judged=incoming_keys
    ).read()
    latest = statement_log.orderBy(
        desc("logged_at"), desc("batch_id"), "table_name", "op"
    ).limit(recent)
    recent_flags = latest.select(*statement_key, lit(True).alias("is_recent"))
    return statement_log.join(recent_flags, statement_key, "left").fillna(
        False, ["is_recent"]
    )


def _upsert_log_entries(log: Table, entries: DataFrame, judged: DataFrame) -> Table:
    """Replace the log's rows for the keys in `judged` with `entries`.

    Appends where possible, and rewrites the log only if an existing entry was changed or removed.
    """
    if not log.exists:
        return log.append(entries)
    entries = materialize(entries)
    key_columns = judged.columns
    if (
        log.read()
        .join(judged, key_columns, "left_semi")
        .select(*entries.columns)
        .subtract(entries)
        .isEmpty()
    ):
        return log.append_new(entries, key_columns)
    return log.replace(
        entries.unionByName(log.read().join(judged, key_columns, "left_anti"))
    )
