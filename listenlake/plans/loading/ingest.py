"""Full load of delivered files into the operational tables and the downstream daily mart."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    struct,
    when,
)

from listenlake import schemas
from listenlake.operators.constraints import with_foreign_key_violations
from listenlake.operators.joins import join_lookups, optional, materialize_if_large
from listenlake.operators.merge import union_all
from listenlake.plans.storage.partitions import (
    partition_likes_by_user,
    partition_listens_by_year,
    partition_tracks_by_genre,
)
from listenlake.plans.warehouse.mart import mart_daily_listens
from listenlake.schemas import EXPORT_TIME, TableSchema
from listenlake.session import materialize, run_concurrently, transient_steps
from listenlake.sources.delivery import (
    ITEM_KEY,
    REJECT_COLUMNS,
    accepted,
    conform_to_schema,
    parse_delivery,
    item_position,
    stage_items,
)
from listenlake.sources.files import INFER_FROM_FILE_NAME, FileTables, open_delivery
from listenlake.sources.lake import Lake
from listenlake.sources.lease import exclusive_run

# Each level depends only on earlier levels, so its tables can be loaded concurrently.
_DEPENDENCY_LEVELS = (
    (schemas.SUBSCRIPTIONS, schemas.GENRES),
    (schemas.USERS,),
    (schemas.ARTISTS,),
    (schemas.ALBUMS, schemas.ARTIST_FOLLOWS),
    (schemas.TRACKS,),
    (schemas.LISTENING_HISTORY, schemas.TRACK_LIKES, schemas.TRACK_COMMENTS),
)
TARGET_SCHEMAS = tuple(schema for level in _DEPENDENCY_LEVELS for schema in level)
_REJECT_OUTCOMES = ("unreadable", "invalid", "superseded", "orphaned")
_SUMMARY_TABLE = "load_summary"


def ingest_seed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_dir: str | None = None,
    file_tables: FileTables = INFER_FROM_FILE_NAME,
    load_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Truncate and reload the ten target tables and rebuild the partitioned copies, under an exclusive lease.

    Returns each table's row count per outcome; see `load_tables`.
    """
    lake = Lake(spark, out_dir)
    with exclusive_run(lake, "ingest"):
        summary = load_tables(
            open_delivery(spark, data_dir, files_dir, file_tables), lake, load_time
        )
        run_concurrently(
            spark,
            partial(partition_listens_by_year, spark, lake.root, lake.root),
            partial(partition_tracks_by_genre, spark, lake.root, lake.root),
            partial(
                partition_likes_by_user,
                spark,
                lake.root,
                lake.root,
                load_time=load_time,
            ),
        )
    return summary


def files_to_daily_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_dir: str | None = None,
    file_tables: FileTables = INFER_FROM_FILE_NAME,
    load_time: datetime = EXPORT_TIME,
    run_id: str | None = None,
) -> DataFrame:
    """Load the delivery, then build the star schema and the daily mart from the loaded tables.

    Every stage fully overwrites its tables, so the job is idempotent and can be rerun after a failure at any
    stage. A rerun with the same `run_id` also skips the load if it already completed.
    """
    lake = Lake(spark, out_dir)
    with exclusive_run(lake, "ingest"):
        if run_id is None or lake.table(_SUMMARY_TABLE).notes.get("run_id") != run_id:
            load_tables(
                open_delivery(spark, data_dir, files_dir, file_tables),
                lake,
                load_time,
                run_id,
            )
        return mart_daily_listens(spark, lake.root, lake.root)


@transient_steps()
def load_tables(
    delivery: DataFrame, lake: Lake, load_time: datetime, run_id: str | None = None
) -> DataFrame:
    """Overwrite the operational tables with a delivery's items and return `load_summary`.

    The summary holds each table's row count per outcome and its maximum id, so later inserts can continue
    the sequence. Rejected items are written to `quarantine/delivery`.

    All data files are written before any table is modified. Tables are then truncated children first and
    published parents first to preserve referential integrity. Playlists aren't part of this load, but they
    reference the old users, so they are truncated too.
    """
    classified = classify_items(delivery, load_time)
    items = union_all(
        df.select(lit(name).alias("table_name"), "id", *REJECT_COLUMNS)
        for name, df in classified.items()
    )
    outputs = {
        schema.name: conform_to_schema(accepted(classified[schema.name]), schema)
        for schema in TARGET_SCHEMAS
    }
    outputs["quarantine/delivery"] = items.filter(col("outcome").isNotNull()).drop("id")
    outputs[_SUMMARY_TABLE] = _count_outcomes(items)
    tables = {name: lake.table(name) for name in outputs}
    publishers = run_concurrently(
        lake.spark, *[partial(tables[name].prepare, df) for name, df in outputs.items()]
    )

    lake.table(schemas.PLAYLISTS.name).empty(schemas.PLAYLISTS.ddl)
    for name, df in reversed(outputs.items()):
        if tables[name].exists:
            tables[name].empty(df.schema.toDDL())
    for publish in publishers:
        publish(run_id=run_id)
    summary = tables[_SUMMARY_TABLE].read()
    lake.report("ingest", dict(summary.select("table_name", "loaded").collect()))
    return summary


def classify_items(delivery: DataFrame, load_time: datetime) -> dict[str, DataFrame]:
    """Return each table's typed items with an `outcome` column, which is null for accepted items.

    Rejected items get the first outcome that applies: unreadable, invalid, superseded (a later valid item
    has the same unique key) or orphaned (a foreign key matches no loaded row). Rejections therefore cascade
    to child tables.

    Full rows are materialized once. The last two outcomes are computed from key columns only and joined back.
    """
    spark = delivery.sparkSession
    items = parse_delivery(delivery)
    classified: dict[str, DataFrame] = {}

    def validate_rows(schema: TableSchema) -> DataFrame:
        return materialize(stage_items(items, schema, load_time).drop("columns"))

    def validate_keys(schema: TableSchema) -> None:
        validated = _mark_orphans(
            _mark_superseded(accepted(staged[schema]), schema), schema, classified
        )
        result = struct("outcome", "reason").alias("verdict")
        rejections = materialize(
            validated.filter(col("outcome").isNotNull()).select(*ITEM_KEY, result)
        )
        outcome_columns = {
            name: coalesce(name, f"verdict.{name}") for name in ("outcome", "reason")
        }
        classified[schema.name] = (
            staged[schema]
            .join(rejections, list(ITEM_KEY), "left")
            .withColumns(outcome_columns)
        )

    staged = dict(
        zip(
            TARGET_SCHEMAS,
            run_concurrently(
                spark, *[partial(validate_rows, schema) for schema in TARGET_SCHEMAS]
            ),
        )
    )
    for level in _DEPENDENCY_LEVELS:
        run_concurrently(spark, *[partial(validate_keys, schema) for schema in level])
    return classified


def _mark_superseded(staged: DataFrame, schema: TableSchema) -> DataFrame:
    unique_columns = [field.name for field in schema.fields if field.unique]

    def find_duplicates(column: str) -> DataFrame:
        grouped = staged.filter(col(column).isNotNull()).groupBy(column)
        key_stats = grouped.agg(
            F.max(item_position()).alias(f"_last_{column}"), count("*").alias("_items")
        )
        return materialize_if_large(key_stats.filter(col("_items") > 1).drop("_items"))

    joined = join_lookups(
        staged,
        *[optional(find_duplicates(column), column) for column in unique_columns],
        row_id=ITEM_KEY,
    )
    reasons = [
        when(item_position() < col(f"_last_{column}"), f"{column}_repeated")
        for column in unique_columns
    ]
    return _mark_rejected(joined, "superseded", coalesce(*reasons)).select(
        *staged.columns
    )


def _mark_orphans(
    staged: DataFrame, schema: TableSchema, classified: dict[str, DataFrame]
) -> DataFrame:
    parents = {
        key.name: accepted(classified[key.parent])
        for key in schema.foreign_keys
        if key.parent != schema.name
    }
    if not parents:
        return staged
    validated = with_foreign_key_violations(staged, parents, row_id=ITEM_KEY)
    reason = concat(get("dangling", 0)["column_name"], lit("_unknown"))
    return _mark_rejected(validated, "orphaned", reason).drop("dangling")


def _mark_rejected(staged: DataFrame, outcome: str, reason: Column) -> DataFrame:
    """Set `outcome` on items where `reason` is not null, preserving any earlier rejection."""
    return staged.withColumns(
        {
            "outcome": coalesce("outcome", when(reason.isNotNull(), outcome)),
            "reason": coalesce("reason", reason),
        }
    )


def _count_outcomes(items: DataFrame) -> DataFrame:
    outcome = col("outcome")
    counts = items.groupBy("table_name").agg(
        *[
            count_if(outcome == rejection).alias(rejection)
            for rejection in _REJECT_OUTCOMES
        ],
        count_if(outcome.isNull()).alias("loaded"),
        F.max(when(outcome.isNull(), col("id"))).alias("max_id"),
    )
    table_names = items.sparkSession.tvf.explode(
        lit([schema.name for schema in TARGET_SCHEMAS])
    ).toDF("table_name")
    return table_names.join(counts, "table_name", "left").fillna(
        0, [*_REJECT_OUTCOMES, "loaded"]
    )
