"""Maintenance jobs that validate user writes and propagate user deletes to child tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from listenlake.operators.constraints import raise_if_rejected
from listenlake.operators.joins import select_with_join_key, join_lookups, optional
from listenlake.operators.merge import union_all
from listenlake.schemas import EXPORTED_SCHEMAS
from listenlake.session import materialize, run_concurrently
from listenlake.sources.change_log import (
    filter_changes,
    sets_field,
    extract_user_changes,
)
from listenlake.sources.lake import Lake, read_table, read_tables


def screen_user_writes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate each requested user insert and update independently against the stored users.

    Inserts require a username and an unused id, and any email must contain an @. Usernames are immutable.
    With `strict`, any rejection fails the job before anything is written.
    """
    lake = Lake(spark, out_dir)
    log, users = read_tables(spark, data_dir, "change_log", "users")
    requests = (
        extract_user_changes(log)
        .filter(col("op").isin("insert", "update") & col("id").isNotNull())
        .distinct()
    )
    username = col("username")
    stored_name = col("stored_name")
    insert_error = (
        when(sets_field("email") & ~col("email").contains("@"), "bad_email")
        .when(~sets_field("username") | username.isNull(), "username_missing")
        .when(stored_name.isNotNull(), "id_taken")
    )
    update_error = when(stored_name.isNull(), "unknown_user").when(
        sets_field("username") & ~username.eqNullSafe(stored_name), "username_changed"
    )
    validation_error = when(col("op") == "insert", insert_error).otherwise(update_error)
    classified = materialize(
        join_lookups(
            requests,
            optional(select_with_join_key(users, "id", stored_name="username"), "id"),
            row_id="seq",
            costly=True,
        )
        .select(
            *requests.columns,
            coalesce(validation_error, lit("accepted")).alias("verdict"),
        )
        .withColumnRenamed("id", "user_id")
    )
    is_accepted = col("verdict") == "accepted"
    outcomes = classified.select("seq", "op", "user_id", "verdict")
    if strict:
        raise_if_rejected(outcomes.filter(~is_accepted), "user writes")
    lake.quarantine("user_writes").replace(classified.filter(~is_accepted))
    lake.table("accepted/user_writes").replace(
        classified.filter(is_accepted).drop("verdict")
    )
    return outcomes


def propagate_user_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested users and set `user_id` to null on their artists, listens, likes and comments.

    `users` is written last, so an interrupted run leaves no orphaned rows and a rerun can still
    find the users to delete. Returns the rows whose `user_id` was set to null.
    """
    lake = Lake(spark, out_dir)
    users, log = read_tables(spark, data_dir, "users", "change_log")
    requested_ids = (
        filter_changes(log, "users", "delete")
        .select(col("user_id").alias("id"))
        .distinct()
    )
    deleted_ids = materialize(users.select("id").join(requested_ids, "id", "left_semi"))
    deleted_user_lookup = optional(
        select_with_join_key(deleted_ids, "user_id", former_user_id="id"), "user_id"
    )
    former_user_id = col("former_user_id")

    def nullify_user_ids(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        joined = join_lookups(df, deleted_user_lookup)
        nullified = joined.withColumn(
            "user_id", when(former_user_id.isNull(), col("user_id"))
        )
        lake.table(table_name).replace(nullified.select(*df.columns))
        return joined.filter(former_user_id.isNotNull()).select(
            lit(table_name).alias("table_name"),
            col("id").alias("row_id"),
            former_user_id,
        )

    child_tables = [
        table.name
        for table in EXPORTED_SCHEMAS
        if any(key.parent == "users" for key in table.foreign_keys)
    ]
    affected_rows = run_concurrently(
        spark, *[partial(nullify_user_ids, name) for name in child_tables]
    )
    lake.table("users").replace(users.join(deleted_ids, "id", "left_anti"))
    return union_all(affected_rows)
