"""The five listening reports, built only from the stored star schema. Facts are aggregated before dimension joins."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, desc, lit

from listenlake.functions.numbers import percentage, ratio
from listenlake.operators.joins import join_lookups, required
from listenlake.operators.merge import union_all
from listenlake.operators.ordering import top
from listenlake.plans.warehouse.keyed import load_star
from listenlake.session import run_concurrently
from listenlake.sources.lake import Lake

_MEASURE_TYPES = {
    "listens": "bigint",
    "users": "bigint",
    "completion_pct": "double",
    "listens_per_user": "double",
}
_LABEL_COLUMNS = ("label_1", "label_2", "label_3")


class StarSchema(NamedTuple):
    """The tables under `star/`, each pinned to a single version."""

    fact_listening: DataFrame
    dim_date: DataFrame
    dim_user: DataFrame
    dim_track: DataFrame
    dim_genre: DataFrame


def publish_star_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    use_stored_star: bool = False,
) -> DataFrame:
    """Load the star schema, or reuse the one in `out_dir`, and write its five reports under `reports/`.

    All five are written before any is published, and each records the versions of its source tables. Returns
    their union in a common schema: the report name, up to three labels and four measures.
    """
    lake = Lake(spark, out_dir)
    if not use_stored_star:
        load_star(lake, data_dir)
    tables = {name: lake.table(f"star/{name}") for name in StarSchema._fields}
    reports = build_star_reports(
        StarSchema(*[table.read() for table in tables.values()])
    )
    writes = [
        partial(lake.table(f"reports/{name}").prepare, report)
        for name, report in reports.items()
    ]
    versions = {name: table.version for name, table in tables.items()}
    published = [
        publish(star=versions).read() for publish in run_concurrently(spark, *writes)
    ]
    return union_all(map(_to_common_schema, reports, published))


def build_star_reports(star: StarSchema, k: int = 10) -> dict[str, DataFrame]:
    """Aggregate listens by day, track (top `k`), genre, country and subscription, and device and platform."""
    listens = F.sum("listens").alias("listens")
    distinct_users = count_distinct("user_key").alias("users")
    completion_pct = percentage(F.sum("completed"), F.sum("listens")).alias(
        "completion_pct"
    )

    def aggregate_facts(*keys: str) -> DataFrame:
        sums = F.sum("listen_count").alias("listens"), F.sum("completed_count").alias(
            "completed"
        )
        return star.fact_listening.groupBy(*keys).agg(*sums)

    def aggregate_with_genre(dimension_key: str) -> DataFrame:
        genre_lookup = required(
            star.dim_genre.select("genre_key", "genre_name"), "genre_key"
        )
        return join_lookups(
            aggregate_facts("genre_key", dimension_key),
            genre_lookup,
            row_id=dimension_key,
            costly=True,
        )

    user_count = count("*").alias("users")
    daily = (
        aggregate_facts("date_key", "user_key")
        .groupBy("date_key")
        .agg(listens, user_count, completion_pct)
    )
    track_columns = ("title", "artist_name", "genre_name")
    tracks = (
        aggregate_with_genre("track_key")
        .join(star.dim_track, "track_key")
        .groupBy(*track_columns)
        .agg(listens)
    )
    segments = (
        aggregate_facts("user_key")
        .join(star.dim_user, "user_key")
        .groupBy("country", "subscription_name")
    )
    listens_per_user = ratio(F.sum("listens"), count("*")).alias("listens_per_user")
    return {
        "daily": daily.join(star.dim_date, "date_key").select(
            "full_date", "listens", "users", "completion_pct"
        ),
        "top_tracks": top(
            tracks, k, desc("listens"), *map(asc_nulls_last, track_columns)
        ),
        "genres": aggregate_with_genre("user_key")
        .groupBy("genre_name")
        .agg(listens, distinct_users),
        "segments": segments.agg(user_count, listens, listens_per_user, completion_pct),
        "devices": aggregate_facts("device", "platform")
        .drop("completed")
        .fillna("unknown", ["device", "platform"]),
    }


def _to_common_schema(name: str, report: DataFrame) -> DataFrame:
    def column_or_null(source_column: str | None, data_type: str) -> Column:
        return (
            col(source_column) if source_column in report.columns else lit(None)
        ).cast(data_type)

    source_columns = dict(
        zip(_LABEL_COLUMNS, report.drop("position", *_MEASURE_TYPES).columns)
    )
    return report.select(
        lit(name).alias("report"),
        *[
            column_or_null(source_columns.get(label), "string").alias(label)
            for label in _LABEL_COLUMNS
        ],
        *[
            column_or_null(measure, data_type).alias(measure)
            for measure, data_type in _MEASURE_TYPES.items()
        ],
    )
