"""Normalization of repeated and multi-valued user attributes into separate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    optional,
    present_in,
    join_children,
)
from listenlake.operators.merge import with_sequential_ids
from listenlake.session import materialize, run_concurrently
from listenlake.sources.lake import Lake, read_tables


def normalize_user_attributes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a country lookup, users with a `country_id` foreign key, and user devices under `normalized/`.

    Devices come from listening history. Returns the join of the three tables, one row per user and device.
    """
    lake = Lake(spark, out_dir)
    users, listens = read_tables(spark, data_dir, "users", "listening_history")

    def normalize_countries() -> DataFrame:
        country_names = materialize(users.select("country").dropna().distinct())
        countries_with_ids = with_sequential_ids(
            country_names, "country_id", order="country"
        )
        countries = (
            lake.table("normalized/countries").replace(countries_with_ids).read()
        )
        columns = [
            "country_id" if name == "country" else name for name in users.columns
        ]
        users_table = lake.table("normalized/users").replace(
            join_lookups(users, optional(countries, "country")).select(columns)
        )
        return join_lookups(users_table.read(), optional(countries, "country_id"))

    def normalize_devices() -> DataFrame:
        user_devices = listens.select("user_id", "device").dropna().distinct()
        matched_devices = join_lookups(
            user_devices,
            present_in(select_with_join_key(users, "user_id"), "user_id"),
            row_id="device",
            costly=True,
        )
        return lake.table("normalized/user_devices").replace(matched_devices).read()

    users_with_country, devices = run_concurrently(
        spark, normalize_countries, normalize_devices
    )
    user_details = select_with_join_key(
        users_with_country, "user_id", "username", "country_id", "country"
    )
    joined = join_children(user_details, devices, "user_id", row_id="device")
    return joined.select("user_id", "device", "username", "country_id", "country")
