"""Dashboard metrics from scraped statement counters. Each time series is keyed by `instance` and `query_id`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, max_by, when

from listenlake.functions.dates import floor_time
from listenlake.functions.numbers import finite_or_null
from listenlake.operators.timeseries import rate_at_samples, rate_on_grid
from listenlake.sources.lake import read_table

_SERIES_KEY = ("instance", "query_id")
_SQL_VERBS = ("SELECT", "INSERT", "UPDATE", "DELETE")


def extract_sql_verb(statement: Column) -> Column:
    """Return the statement's leading SQL verb, ignoring case and leading spaces, or null if none matches."""
    return coalesce(
        *[when(statement.rlike(f"(?i)^ *{verb}"), verb) for verb in _SQL_VERBS]
    )


def statement_verb_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples, then sum calls and rows per instance, scrape and SQL verb."""
    return (
        read_table(spark, data_dir, "statement_stats")
        .select(
            *_SERIES_KEY,
            "scraped_at",
            extract_sql_verb(col("query")).alias("verb"),
            "calls",
            "rows_total",
        )
        .filter(col("verb").isNotNull())
        .distinct()
        .groupBy("instance", "scraped_at", "verb")
        .agg(F.sum("calls").alias("calls"), F.sum("rows_total").alias("rows_total"))
    )


def verb_call_rates(
    spark: SparkSession, data_dir: str, *, window_seconds: int = 30
) -> DataFrame:
    """Compute calls per second by instance and verb at each scrape, handling counter resets and missed scrapes."""
    rates = rate_at_samples(
        statement_verb_totals(spark, data_dir),
        series=["instance", "verb"],
        time="scraped_at",
        counter="calls",
        reach=timedelta(seconds=window_seconds),
        name="calls_per_second",
    )
    return rates.select("instance", "verb", "scraped_at", "calls_per_second")


def mean_cpu_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    window_seconds: int = 300,
    step_seconds: int = 15,
) -> DataFrame:
    """Compute CPU milliseconds per second over the lookback window, averaged across series on a time grid."""
    samples = read_table(spark, data_dir, "statement_stats").filter(
        finite_or_null(col("cpu_seconds")).isNotNull()
    )
    rates = rate_on_grid(
        samples,
        series=_SERIES_KEY,
        time="scraped_at",
        counter="cpu_seconds",
        reach=timedelta(seconds=window_seconds),
        step=timedelta(seconds=step_seconds),
    )
    return rates.groupBy("grid_time").agg(
        count("*").alias("series_count"),
        (avg("rate") * 1000).alias("cpu_ms_per_second"),
    )


def latest_active_sessions(
    spark: SparkSession, data_dir: str, *, step_seconds: int = 60, instances: str = "%"
) -> DataFrame:
    """Return the latest active-sessions gauge value per series and step. Empty steps are not forward-filled.

    `instances` is a LIKE pattern for the instances to include.
    """
    step_start = floor_time(col("scraped_at"), timedelta(seconds=step_seconds))
    return (
        read_table(spark, data_dir, "statement_stats")
        .filter(col("active_sessions").isNotNull() & col("instance").like(instances))
        .groupBy(*_SERIES_KEY, step_start.alias("step_start"))
        .agg(
            F.max("scraped_at").alias("sampled_at"),
            max_by("active_sessions", "scraped_at").alias("active_sessions"),
        )
    )
