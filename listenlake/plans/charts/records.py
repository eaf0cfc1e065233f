"""Simulated key-value cache state for each user: a profile record and a session key with a TTL."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from listenlake.functions.dates import timestamp
from listenlake.functions.predicates import is_true
from listenlake.operators.joins import select_with_join_key
from listenlake.operators.merge import versioned_value
from listenlake.schemas import EXPORT_TIME
from listenlake.sources.change_log import USER_FIELDS, sets_field, extract_user_changes
from listenlake.sources.lake import read_table, read_tables

# Sentinel TTL for a key that doesn't exist.
_MISSING_KEY_TTL = -2


def latest_user_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest field values since their last delete. Inserts and updates both act as upserts."""
    is_upsert = col("op").isin("insert", "update")
    latest_writes = (
        extract_user_changes(read_table(spark, data_dir, "change_log"))
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max(when(col("op") == "delete", col("seq"))).alias("deleted_seq"),
            *[
                F.max(versioned_value("seq", name, is_upsert & sets_field(name))).alias(
                    name
                )
                for name in USER_FIELDS
            ],
        )
    )
    active_writes = {
        name: when(~is_true(col(name)["at"] < col("deleted_seq")), col(name))
        for name in USER_FIELDS
    }
    records = latest_writes.select(
        concat(lit("user:"), col("id")).alias("record_key"),
        *[write["value"].alias(name) for name, write in active_writes.items()],
        sum(write.isNotNull().cast("int") for write in active_writes.values()).alias(
            "field_count"
        ),
    )
    return records.filter(col("field_count") > 0)


def session_key_expiry(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPORT_TIME,
    lifetime_days: int = 30,
) -> DataFrame:
    """Return whether each user's session key is active at `as_of`, with its value and TTL in whole seconds.

    Each listen sets the key's value to its device and resets the TTL. Listens outside the TTL window are
    filtered out before the shuffle.
    """
    users, listens = read_tables(spark, data_dir, "users", "listening_history")
    expiry_cutoff = timestamp(as_of - timedelta(days=lifetime_days))
    active_keys = (
        listens.filter(col("listened_at").between(expiry_cutoff, timestamp(as_of)))
        .groupBy("user_id")
        .agg(F.max(struct("listened_at", "id", "device")).alias("write"))
    )
    ttl_seconds = (col("write.listened_at") - expiry_cutoff).cast("bigint")
    return (
        select_with_join_key(users, "user_id")
        .join(active_keys, "user_id", "left")
        .select(
            "user_id",
            col("write").isNotNull().alias("is_live"),
            col("write.device").alias("value"),
            coalesce(ttl_seconds, lit(_MISSING_KEY_TTL)).alias("ttl_seconds"),
        )
    )
