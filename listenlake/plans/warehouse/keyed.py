"""Incrementally loaded star schema with surrogate keys. Keys and facts are immutable once written."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from listenlake.functions.dates import date_key
from listenlake.functions.predicates import is_true
from listenlake.operators.joins import join_lookups, required
from listenlake.operators.merge import (
    merge_dimension,
    value_or_fallback,
    versioned_value,
    with_sequential_ids,
)
from listenlake.plans.warehouse.dimensions import (
    dim_date,
    dim_genre,
    dim_track,
    dim_user,
)
from listenlake.plans.warehouse.facts import listen_measures, clean_listens
from listenlake.session import materialize, run_concurrently
from listenlake.sources.change_log import sets_field, extract_user_changes
from listenlake.sources.lake import Lake, read_table

_DIMENSION_NAMES = ("user", "track", "genre")
_TRACKED_USER_FIELDS = ("username", "country")


def star_schema_keyed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the star schema under `star/`: the dimensions, then one fact per listen that matches all of them.

    A rerun overwrites dimension attributes (SCD Type 1), preserves surrogate keys and appends only facts with new ids.
    Returns the stored facts with the natural keys joined in from the dimensions.
    """
    lake = Lake(spark, out_dir)
    load_star(lake, data_dir)
    surrogate_keys = [f"{dim_name}_key" for dim_name in _DIMENSION_NAMES]
    natural_keys = [f"{dim_name}_id" for dim_name in _DIMENSION_NAMES]
    dimensions = [lake.read(f"star/dim_{dim_name}") for dim_name in _DIMENSION_NAMES]
    lookups = [
        required(dimension.select(key, natural_key), key)
        for dimension, key, natural_key in zip(dimensions, surrogate_keys, natural_keys)
    ]
    facts_with_ids = join_lookups(
        lake.read("star/fact_listening"), *lookups, row_id="listening_id"
    )
    key_columns = ["listening_id", "date_key", *surrogate_keys, *natural_keys]
    return facts_with_ids.select(
        *key_columns, *facts_with_ids.drop(*key_columns).columns
    )


def load_star(lake: Lake, data_dir: str) -> None:
    """Incrementally load the four dimensions and the fact table under `star/` from the operational tables."""
    spark = lake.spark

    def load_date_dimension() -> DataFrame:
        return (
            lake.table("star/dim_date")
            .append_new(dim_date(spark, data_dir), "date_key")
            .read()
        )

    def load_dimension(
        dim_name: str, build_dimension: Callable[[SparkSession, str], DataFrame]
    ) -> DataFrame:
        table = lake.table(f"star/dim_{dim_name}")
        existing = table.read() if table.exists else None
        return table.replace(
            merge_dimension(
                existing,
                build_dimension(spark, data_dir),
                f"{dim_name}_id",
                f"{dim_name}_key",
            )
        ).read()

    _, users, tracks, genres = run_concurrently(
        spark,
        load_date_dimension,
        partial(load_dimension, "user", dim_user),
        partial(load_dimension, "track", dim_track),
        partial(load_dimension, "genre", dim_genre),
    )
    user_keys = users.select("user_key", "user_id")
    genre_keys = genres.select("genre_key", "genre_id")
    tracks_with_genre = join_lookups(
        tracks, required(genre_keys, "genre_id"), row_id="track_id"
    )
    matched_listens = join_lookups(
        clean_listens(read_table(spark, data_dir, "listening_history")),
        required(
            tracks_with_genre.select("track_id", "track_key", "genre_key"), "track_id"
        ),
        required(user_keys, "user_id"),
    )
    surrogate_keys = ("user_key", "track_key", "genre_key")
    facts = matched_listens.select(
        col("id").alias("listening_id"),
        date_key("listened_at").alias("date_key"),
        *surrogate_keys,
        *listen_measures(),
    )
    lake.table("star/fact_listening").append_new(facts, "listening_id")


def refresh_dim_user(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the change log into `dim_user_current`, running an initial load if the table does not exist.

    Usernames and countries are overwritten, existing keys are kept and new users get the next keys. Deletes are ignored.
    """
    table = Lake(spark, out_dir).table("dim_user_current")
    if not table.exists:
        initial_load = with_sequential_ids(
            dim_user(spark, data_dir), "user_key", order="user_id"
        )
        table.replace(initial_load.withColumn("added_seq", lit(None).cast("bigint")))
    table.replace(
        merge_user_changes(table.read(), read_table(spark, data_dir, "change_log"))
    )
    return table.read().select(
        "user_id",
        "user_key",
        "username",
        "country",
        "subscription_name",
        "date_joined",
        col("added_seq").isNotNull().alias("is_new"),
    )


def merge_user_changes(dimension: DataFrame, change_log: DataFrame) -> DataFrame:
    """Apply inserts and updates from the change log to the user dimension.

    Each new row stores its insert's sequence number in `added_seq`. Earlier updates had no row to match, so they
    are also ignored when the same log is replayed, which keeps the merge idempotent.
    """
    upserts = extract_user_changes(change_log).filter(
        col("op").isin("insert", "update") & col("id").isNotNull()
    )
    latest_values = [
        F.max(versioned_value("seq", name, sets_field(name))).alias(name)
        for name in _TRACKED_USER_FIELDS
    ]
    changes_by_user = materialize(
        upserts.groupBy(col("id").alias("user_id")).agg(
            F.min(
                versioned_value(
                    "seq", col("changed_at").cast("date"), col("op") == "insert"
                )
            ).alias("inserted"),
            struct(*latest_values).alias("written"),
        )
    )
    new_users = (
        changes_by_user.filter(col("inserted").isNotNull())
        .select(
            "user_id",
            col("inserted.at").alias("added_seq"),
            col("inserted.value").alias("date_joined"),
        )
        .join(dimension, "user_id", "left_anti")
    )
    new_users_with_keys = with_sequential_ids(
        materialize(new_users), "user_key", order="user_id", after=dimension
    )
    all_users = dimension.unionByName(new_users_with_keys, allowMissingColumns=True)

    def get_current_value(name: str) -> Column:
        latest_change = col("written")[name]
        return value_or_fallback(
            when(~is_true(latest_change["at"] < col("added_seq")), latest_change),
            col(name),
        )

    merged = all_users.join(
        changes_by_user.select("user_id", "written"), "user_id", "left"
    )
    return merged.withColumns(
        {name: get_current_value(name) for name in _TRACKED_USER_FIELDS}
    ).select(*dimension.columns)
