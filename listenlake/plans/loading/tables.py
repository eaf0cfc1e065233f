"""Single-table load, upsert and reconciliation jobs for delivered files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listenlake.operators.constraints import reconcile_tables, raise_if_rejected
from listenlake.operators.merge import get_latest_per_key, upsert
from listenlake.schemas import EXPORT_TIME, LISTENING_HISTORY, PLAYLISTS, TRACKS
from listenlake.session import materialize
from listenlake.sources.delivery import (
    accepted,
    conform_to_schema,
    parse_csv_items,
    item_position,
    parse_json_items,
    rejected,
    stage_items,
)
from listenlake.sources.files import INFER_FROM_FILE_NAME, FileTables, open_delivery
from listenlake.sources.lake import Lake, read_table


def load_listens_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_dir: str | None = None,
    file_tables: FileTables = INFER_FROM_FILE_NAME,
    strict: bool = False,
) -> DataFrame:
    """Stage the delivered listen CSV files as typed rows in `staging/listening_history`.

    Repeated records stay and foreign keys aren't checked. Bad records are set aside; with `strict` the
    first one fails the job before anything is written.
    """
    lake = Lake(spark, out_dir)
    items = parse_csv_items(open_delivery(spark, data_dir, files_dir, file_tables))
    staged = materialize(stage_items(items, LISTENING_HISTORY, EXPORT_TIME))
    if strict:
        raise_if_rejected(rejected(staged).drop("raw"), "listen records")
    lake.quarantine("staging/listening_history").replace(rejected(staged))
    table = lake.table("staging/listening_history").replace(
        conform_to_schema(accepted(staged), LISTENING_HISTORY)
    )
    return table.read().select(
        "id",
        "user_id",
        "track_id",
        "listened_at",
        "device",
        "platform",
        "completed",
        "quality",
    )


def load_playlists_json(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_dir: str | None = None,
    file_tables: FileTables = INFER_FROM_FILE_NAME,
    load_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Overwrite `playlists` from the delivered JSON files, keeping the latest valid record per id."""
    lake = Lake(spark, out_dir)
    staged = stage_playlists(
        open_delivery(spark, data_dir, files_dir, file_tables), load_time
    )
    lake.quarantine("playlists").replace(rejected(staged))
    return lake.table("playlists").replace(get_latest_playlists(staged)).read()


def stage_playlists(
    delivery: DataFrame, load_time: datetime = EXPORT_TIME
) -> DataFrame:
    return materialize(stage_items(parse_json_items(delivery), PLAYLISTS, load_time))


def get_latest_playlists(staged: DataFrame) -> DataFrame:
    return conform_to_schema(
        get_latest_per_key(
            accepted(staged).drop("raw", "columns"), ["id"], item_position()
        ),
        PLAYLISTS,
    )


def upsert_tracks_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_dir: str | None = None,
    file_tables: FileTables = INFER_FROM_FILE_NAME,
) -> DataFrame:
    """Upsert the delivered track CSV files into `tracks`, updating only the columns present in each file.

    Records that are unreadable, or that would violate a constraint if inserted, are quarantined. Returns the
    merged tracks with the `action` applied to each.
    """
    lake = Lake(spark, out_dir)
    tracks = read_table(spark, data_dir, "tracks")
    delivery = open_delivery(spark, data_dir, files_dir, file_tables)
    staged = (
        lake.table("staging/tracks")
        .replace(stage_items(parse_csv_items(delivery), TRACKS, EXPORT_TIME))
        .read()
    )
    lake.quarantine("staging/tracks").replace(rejected(staged))
    batch = accepted(staged)
    merged = upsert(
        tracks,
        batch,
        position=item_position(),
        supplied=col("columns"),
        defaults=TRACKS.constant_defaults,
    )
    lake.table("tracks").replace(merged.drop("action"))
    return merged.drop("lyrics", "tags", "metadata")


def reconcile_track_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_dir: str | None = None,
    file_tables: FileTables = INFER_FROM_FILE_NAME,
) -> DataFrame:
    """Reconcile `tracks` against the latest readable CSV record per id, ignoring columns the record omits."""
    lake = Lake(spark, out_dir)
    tracks = read_table(spark, data_dir, "tracks")
    delivery = open_delivery(spark, data_dir, files_dir, file_tables)
    compare_columns = ("title", "duration_seconds", "genre_id", "mood")
    staged = stage_items(parse_csv_items(delivery), TRACKS, EXPORT_TIME).select(
        "id", "record_id", "outcome", "columns", *compare_columns
    )
    readable = materialize(staged).filter(
        ~col("outcome").eqNullSafe("unreadable") & col("id").isNotNull()
    )
    latest_records = get_latest_per_key(readable, ["id"], "record_id")
    findings = reconcile_tables(
        tracks,
        latest_records,
        compare_columns,
        sides=("table", "files"),
        right_has="columns",
    )
    stored_findings = lake.table("track_delivery_findings").replace(findings).read()

    counts = dict.fromkeys(("only_in_table", "only_in_files", "different", "equal"), 0)
    counts.update(stored_findings.groupBy("outcome").count().collect())
    matched_count = counts["different"] + counts["equal"]
    row_totals = {
        f"rows_in_{side}": matched_count + counts[f"only_in_{side}"]
        for side in ("table", "files")
    }
    lake.report("reconcile_track_delivery", row_totals | counts)
    return stored_findings
