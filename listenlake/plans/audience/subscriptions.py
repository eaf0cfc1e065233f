"""Reports on users by subscription plan, country and tenure."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from listenlake.functions.dates import month_start
from listenlake.functions.numbers import percentage
from listenlake.functions.predicates import is_true
from listenlake.operators.grouping import build_report_grid
from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    optional,
    required,
    with_child_count,
)
from listenlake.operators.subqueries import equals_single_row
from listenlake.schemas import EXPORT_TIME
from listenlake.sources.lake import read_table, read_tables


def user_subscription_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user as paid or free, and flag whether their plan's price exceeds the mean plan price."""
    users, plans = read_tables(spark, data_dir, "users", "subscriptions")
    price = col("price")
    price_stats = plans.agg(
        struct(F.sum(price).alias("sum"), count(price).alias("count"))
    ).scalar()
    return join_lookups(
        users, optional(_select_plan_columns(plans), "subscription_id")
    ).select(
        col("id").alias("user_id"),
        "username",
        "subscription_name",
        price,
        when(price > 0, "paid").otherwise("free").alias("status"),
        is_true(price * price_stats["count"] > price_stats["sum"]).alias(
            "above_mean_price"
        ),
    )


def country_plan_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user count, revenue and the country's mean plan price per country and plan, including empty cells."""
    users, subscriptions = read_tables(spark, data_dir, "users", "subscriptions")
    plans = _select_plan_columns(subscriptions)
    counts = users.groupBy("country", "subscription_id").agg(
        count("*").alias("user_count")
    )
    revenue = col("user_count") * col("price")
    priced_user_count = F.sum(when(col("price").isNotNull(), col("user_count")))
    countries = (
        join_lookups(
            counts, optional(plans, "subscription_id"), row_id="country", costly=True
        )
        .groupBy("country")
        .agg(
            (F.sum(revenue).cast("double") / priced_user_count).alias(
                "country_mean_price"
            )
        )
    )
    # A struct join key is null-safe, so rows with a null country also match.
    join_key = struct("country", "subscription_id").alias("cell")
    return (
        build_report_grid(countries, plans, "subscription_id")
        .select("*", join_key)
        .join(counts.select(join_key, "user_count"), "cell", "left")
        .fillna(0, ["user_count"])
        .select(
            "country",
            "subscription_id",
            "subscription_name",
            "user_count",
            revenue.cast("decimal(20,2)").alias("revenue"),
            "country_mean_price",
        )
    )


def genre_plan_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens per genre and listener's subscription plan, including empty cells."""
    listens, users, tracks, genres, plans = read_tables(
        spark,
        data_dir,
        "listening_history",
        "users",
        "tracks",
        "genres",
        "subscriptions",
    )
    key_columns = ["genre_id", "subscription_id"]
    counts = (
        join_lookups(
            listens,
            required(select_with_join_key(tracks, "track_id", "genre_id"), "track_id"),
            required(
                select_with_join_key(users, "user_id", "subscription_id"), "user_id"
            ),
        )
        .groupBy(*key_columns)
        .agg(count("*").alias("listens"))
    )
    grid = build_report_grid(
        select_with_join_key(genres, "genre_id", genre_name="name"),
        _select_plan_columns(plans),
        "subscription_id",
    )
    grid_with_counts = grid.join(counts, key_columns, "left").fillna(0, ["listens"])
    return grid_with_counts.select(
        *key_columns, "genre_name", "subscription_name", "listens"
    )


def plan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user count and revenue per plan, with the minimum, mean and maximum price across all plans."""
    users, plans = read_tables(spark, data_dir, "users", "subscriptions")
    price_stats = struct(
        F.min("price").alias("lowest_price"),
        try_divide(F.sum("price").cast("double"), count("price")).alias("mean_price"),
        F.max("price").alias("highest_price"),
    )
    return (
        with_child_count(
            _select_plan_columns(plans), users, "subscription_id", "user_count"
        )
        .withColumn("revenue", (col("user_count") * col("price")).cast("decimal(20,2)"))
        .withColumn("all_plans", plans.agg(price_stats).scalar())
        .select("*", "all_plans.*")
        .drop("all_plans")
    )


def users_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per country, sorted by descending count. Null countries form their own group."""
    counts = (
        read_table(spark, data_dir, "users")
        .groupBy("country")
        .agg(count("*").alias("user_count"))
    )
    return counts.orderBy(desc("user_count"), asc_nulls_last("country"))


def users_in_artist_country(
    spark: SparkSession, data_dir: str, *, artist_id: int = 1
) -> DataFrame:
    """Return users in the same country as the given artist."""
    users, artists = read_tables(spark, data_dir, "users", "artists")
    same_country_users = users.filter(
        equals_single_row(artists.filter(col("id") == artist_id), ["country"])
    )
    return select_with_join_key(same_country_users, "user_id", "username", "country")


def months_since_signup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Build a date spine for cohort reports: one row per user and calendar month from signup through `as_of`."""
    signup_date = col("date_joined")
    last_month_index = (
        (as_of.year - year(signup_date)) * 12 + as_of.month - F.month(signup_date)
    )
    month = add_months(month_start(signup_date), "month_index")
    return (
        read_table(spark, data_dir, "users")
        .filter(signup_date <= as_of.date())
        .withColumn("month_index", explode(sequence(lit(0), last_month_index)))
        .select(col("id").alias("user_id"), month.alias("month_start"), "month_index")
    )


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, *, as_of: datetime = EXPORT_TIME
) -> DataFrame:
    """Compute listener retention per monthly signup cohort for each complete month from signup until `as_of`."""
    users, listens = read_tables(spark, data_dir, "users", "listening_history")
    as_of_month = lit(as_of.date().replace(day=1))
    cohort_month = col("cohort_month")
    user_cohorts = users.select(
        col("id").alias("user_id"),
        month_start(col("date_joined")).alias("cohort_month"),
    )
    user_cohorts = user_cohorts.filter(cohort_month < as_of_month)
    activity = (
        listens.groupBy("user_id", month_start(col("listened_at")).alias("month"))
        .agg(count("*").alias("listens"))
        .join(user_cohorts, "user_id")
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_users"), F.sum("listens").alias("listens"))
    )
    elapsed_months = (
        (year(as_of_month) - year(cohort_month)) * 12
        + F.month(as_of_month)
        - F.month(cohort_month)
    )
    retention = percentage(col("active_users"), col("cohort_users")).alias(
        "retention_pct"
    )
    return (
        user_cohorts.groupBy("cohort_month")
        .agg(count("*").alias("cohort_users"))
        .withColumn("month_index", explode(sequence(lit(0), elapsed_months - 1)))
        .withColumn("month", add_months(cohort_month, "month_index"))
        .join(activity, ["cohort_month", "month"], "left")
        .fillna(0, ["active_users", "listens"])
        .select(
            "cohort_month",
            "month_index",
            "cohort_users",
            "active_users",
            "listens",
            retention,
        )
    )


def _select_plan_columns(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.select(
        col("id").alias("subscription_id"),
        col("name").alias("subscription_name"),
        "price",
    )
