"""Find stored rows that violate row-level rules, unique keys or foreign keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, lit

from listenlake.operators.constraints import (
    find_duplicate_keys,
    raise_if_rejected,
    split_by_rules,
    with_foreign_key_violations,
)
from listenlake.operators.merge import union_all
from listenlake.schemas import EXPORTED_SCHEMAS, SCHEMAS, TableSchema
from listenlake.session import run_concurrently
from listenlake.sources.lake import Lake, read_table

# Validation rules for each stored table, named as in `listenlake.schemas`.
ROW_RULES = {
    "users": ("email_without_at", "username_too_long"),
    "tracks": ("title_too_long", "duration_missing", "duration_negative"),
    "listening_history": ("completed_missing", "quality_missing"),
    "track_comments": ("rating_out_of_range",),
}

UNIQUE_KEYS = {
    "users": ("email",),
    "track_likes": ("user_id", "track_id"),
    "listening_history": ("user_id", "track_id", "listened_at"),
}


def check_row_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    rules: Mapping[str, Sequence[str]] = ROW_RULES,
) -> DataFrame:
    """Write each table's valid rows to `accepted/<table>` and quarantine the rest. Returns one row per violation.

    With `strict`, any violation fails the job before anything is written.
    """
    lake = Lake(spark, out_dir)
    splits = {
        name: split_by_rules(
            read_table(spark, data_dir, name),
            [SCHEMAS[name].rule(rule) for rule in rule_names],
        )
        for name, rule_names in rules.items()
    }
    if strict:
        raise_if_rejected(
            union_all(
                _explode_violations(name, rejected)
                for name, (_, rejected) in splits.items()
            ),
            "rows",
        )
    run_concurrently(
        spark,
        *[
            partial(lake.table(f"accepted/{name}").replace, accepted)
            for name, (accepted, _) in splits.items()
        ],
        *[
            partial(lake.quarantine(name).replace, rejected)
            for name, (_, rejected) in splits.items()
        ],
    )
    return union_all(
        _explode_violations(name, lake.quarantine(name).read()) for name in splits
    )


def check_unique_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Mapping[str, Sequence[str]] = UNIQUE_KEYS,
) -> DataFrame:
    """Return every row that violates a unique key, with the first id and row count of its duplicate group."""

    def check_table(table_name: str) -> DataFrame:
        return find_duplicate_keys(
            read_table(spark, data_dir, table_name), keys[table_name]
        ).select(
            lit(table_name).alias("table_name"),
            col("id").alias("row_id"),
            "first_id",
            "copies",
        )

    return union_all(map(check_table, keys))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every foreign key value in the operational tables that has no matching id in its parent table."""
    tables = {
        schema.name: read_table(spark, data_dir, schema.name)
        for schema in EXPORTED_SCHEMAS
    }

    def check_table(schema: TableSchema) -> DataFrame:
        parents = {key.name: tables[key.parent] for key in schema.foreign_keys}
        return (
            with_foreign_key_violations(
                tables[schema.name].select("id", *parents), parents
            )
            .select("id", inline("dangling"))
            .select(
                lit(schema.name).alias("table_name"),
                "column_name",
                col("id").alias("row_id"),
                "missing_id",
            )
        )

    return union_all(
        check_table(schema) for schema in EXPORTED_SCHEMAS if schema.foreign_keys
    )


def _explode_violations(table_name: str, rejected: DataFrame) -> DataFrame:
    return rejected.select(
        lit(table_name).alias("table_name"),
        col("id").alias("row_id"),
        explode("broken_rules").alias("rule"),
    )
