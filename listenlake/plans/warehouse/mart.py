"""The daily listening mart: full rebuild and incremental refresh for late-arriving listens."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from listenlake.functions.dates import calendar_columns
from listenlake.functions.numbers import percentage
from listenlake.functions.predicates import is_one_of
from listenlake.plans.warehouse.dimensions import (
    dim_date,
    dim_genre,
    dim_track,
    dim_user,
)
from listenlake.plans.warehouse.facts import (
    clustered,
    fact_listening_monthly,
    fact_table,
    build_listening_facts,
)
from listenlake.session import materialize, run_concurrently
from listenlake.sources.lake import Lake, Table, row_counts

MART_TABLE = "mart_daily_listens"
_DIMENSIONS = {
    "dim_date": dim_date,
    "dim_user": dim_user,
    "dim_track": dim_track,
    "dim_genre": dim_genre,
}


def mart_daily_listens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the four dimensions, the fact table and the mart of daily listens, listeners and completion rate.

    Every table is fully overwritten, so the job is safe to rerun after a failure. Returns the mart.
    """
    lake = Lake(spark, out_dir)

    def rebuild_dimension(name: str) -> DataFrame:
        return lake.table(name).replace(_DIMENSIONS[name](spark, data_dir)).read()

    steps = {
        "fact_listening": partial(fact_listening_monthly, spark, data_dir, lake.root)
    }
    steps |= {name: partial(rebuild_dimension, name) for name in _DIMENSIONS}
    tables = dict(zip(steps, run_concurrently(spark, *steps.values())))
    summary = build_daily_summary(tables["fact_listening"], tables["dim_date"])
    tables[MART_TABLE] = (
        lake.table(MART_TABLE)
        .replace(summary, fact_version=fact_table(lake).version)
        .read()
    )
    lake.report(MART_TABLE, row_counts(tables))
    return tables[MART_TABLE]


def build_daily_summary(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate facts by day. The distinct count groups by day and user first, avoiding skew on busy days."""
    daily_totals = facts.groupBy("date_key").agg(
        F.sum("listen_count").alias("total_listens"),
        count_distinct("user_id").alias("unique_users"),
        percentage(F.sum("completed_count"), F.sum("listen_count")).alias(
            "completion_pct"
        ),
    )
    return daily_totals.join(dates, "date_key").select(
        "full_date",
        "day_name",
        "is_weekend",
        "total_listens",
        "unique_users",
        "completion_pct",
    )


def refresh_mart(
    lake: Lake, listens: DataFrame, tracks: DataFrame, unique_ids: bool = False
) -> DataFrame:
    """Append the `listens` not yet in the fact table and recompute only the affected days.

    The mart records the fact table version it reflects, so if a run fails between the two writes, the next
    run still detects the stale days. Set `unique_ids` to skip deduplication when the ids in `listens` are
    known to be unique. Returns the mart with each day's `added_listens`.
    """
    fact = fact_table(lake)
    mart = lake.table(MART_TABLE)
    incoming = listens if unique_ids else listens.dropDuplicates(["id"])
    if fact.exists:
        incoming = incoming.join(
            _read_stored_ids_in_range(fact, listens), "id", "left_anti"
        )
    fact.append(
        clustered(
            build_listening_facts(incoming, tracks, costly=incoming is not listens)
        )
    )

    new_facts = fact.read(after_version=mart.notes.get("fact_version", 0))
    listen_date = col("listened_at").cast("date").alias("full_date")
    added_counts = materialize(
        new_facts.groupBy(listen_date).agg(count("*").alias("added_listens"))
    )
    dates = added_counts.select(*calendar_columns(col("full_date")))
    # Collects only one key per calendar day. Literal filters enable partition and row group pruning.
    stale_days = [row.date_key for row in dates.select("date_key").collect()]
    stale_months = {date_key // 100 for date_key in stale_days}
    stale_facts = fact.read().filter(
        is_one_of("month_key", stale_months) & is_one_of("date_key", stale_days)
    )

    date_table = lake.table("dim_date")
    date_table.replace(
        dates.union(date_table.read()).distinct() if date_table.exists else dates
    )
    summary = build_daily_summary(stale_facts, dates)
    if mart.exists:
        summary = summary.unionByName(
            mart.read().join(added_counts, "full_date", "left_anti")
        )
    mart.replace(summary, fact_version=fact.version)
    return (
        mart.read().join(added_counts, "full_date", "left").fillna(0, ["added_listens"])
    )


def _read_stored_ids_in_range(fact: Table, listens: DataFrame) -> DataFrame:
    """Read the stored ids within the id range of `listens`. Ids increase over time, so older files are skipped."""
    min_id, max_id = listens.agg(F.min("id"), F.max("id")).first()
    return (
        fact.read()
        .select(col("listening_id").alias("id"))
        .filter(col("id").between(min_id, max_id))
    )
