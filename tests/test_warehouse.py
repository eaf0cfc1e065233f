"""Tests for the star schemas and daily mart: stored output, reruns and failure recovery."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import day, lit

from listenlake.plans.warehouse.dimensions import dim_user
from listenlake.plans.warehouse.keyed import refresh_dim_user, star_schema_keyed
from listenlake.plans.warehouse.mart import MART_TABLE, mart_daily_listens, refresh_mart
from listenlake.sources.lake import read_tables
from tests.support import (
    assert_rows_match,
    read_exported_rows,
    stopped_at,
    to_sorted_tuples,
    write_parquet_tables,
)


def listen(listening_id, listened_at, user_id=1, track_id=1, **extra_fields):
    return dict(
        id=listening_id,
        user_id=user_id,
        track_id=track_id,
        listened_at=datetime.fromisoformat(listened_at),
        **extra_fields,
    )


def test_mart_rounds_half_up(spark, tmp_path):
    listens = [
        listen(i, "2024-05-04", user_id=i // 8 or None, completed=i == 0)
        for i in range(16)
    ]
    source_dir = write_parquet_tables(
        tmp_path, tracks=[dict(id=1, title="t")], listening_history=listens
    )
    assert to_sorted_tuples(mart_daily_listens(spark, source_dir)) == [
        (date(2024, 5, 4), "Saturday", True, 16, 1, 6.3)
    ]


def test_rebuild_after_failure_writes_sorted_month_partitions_and_reports_row_counts(
    spark, awkward, lake
):
    with stopped_at(MART_TABLE):
        mart_daily_listens(spark, awkward, lake.root)
    mart_df = mart_daily_listens(spark, awkward, lake.root)

    report = lake.last_report(MART_TABLE)
    assert (
        report == {name: lake.read(name).count() for name in report}
        and len(report) == 6
    )
    assert report["fact_listening"] == mart_df.agg(F.sum("total_listens")).first()[0]
    assert report["dim_user"] == len(read_exported_rows(awkward, "users"))
    for partition_dir in lake.table("fact_listening").folders():
        for part_file in Path(partition_dir).glob("part-*"):
            rows = (
                pq.ParquetFile(part_file)
                .read(["date_key", "genre_id", "user_id", "listening_id"])
                .to_pylist()
            )
            sort_keys = [
                [(value is not None, value) for value in row.values()] for row in rows
            ]
            assert sort_keys == sorted(sort_keys)
            assert {f"month_key={row['date_key'] // 100}" for row in rows} == {
                Path(partition_dir).name
            }


@pytest.mark.parametrize("stop", ["fact_listening", MART_TABLE])
def test_refresh_after_failure_matches_full_rebuild(spark, awkward, lake, stop):
    listens_df, tracks_df = read_tables(spark, awkward, "listening_history", "tracks")
    refresh_mart(lake, listens_df.filter("id <= 1000"), tracks_df)
    with stopped_at(stop):
        refresh_mart(lake, listens_df, tracks_df)

    refreshed_df = refresh_mart(lake, listens_df.union(listens_df), tracks_df)

    assert_rows_match(
        refreshed_df.drop("added_listens"), mart_daily_listens(spark, awkward)
    )
    new_fact_count = lake.read("fact_listening").filter("listening_id > 1000").count()
    assert refreshed_df.agg(F.sum("added_listens")).first()[0] == new_fact_count
    assert (
        refresh_mart(lake, listens_df, tracks_df).filter("added_listens > 0").isEmpty()
    )


def test_refresh_recomputes_only_days_with_new_listens(spark, lake, tmp_path):
    tracks = [dict(id=1, title="t")]
    initial_listens = [listen(1, "2024-05-01"), listen(2, "2024-05-02")]
    mart_daily_listens(
        spark,
        write_parquet_tables(
            tmp_path / "a", tracks=tracks, listening_history=initial_listens
        ),
        lake.root,
    )
    mart_table = lake.table(MART_TABLE)
    mart_table.replace(
        mart_table.read().withColumn("total_listens", lit(-1).cast("bigint")),
        **mart_table.notes,
    )
    updated_dir = write_parquet_tables(
        tmp_path / "b",
        tracks=tracks,
        listening_history=[*initial_listens, listen(3, "2024-05-01")],
    )

    refreshed_df = refresh_mart(
        lake, *read_tables(spark, updated_dir, "listening_history", "tracks")
    )

    assert to_sorted_tuples(
        refreshed_df.select(day("full_date"), "total_listens", "added_listens")
    ) == [(1, 2, 1), (2, -1, 0)]


def test_fact_surrogate_keys_resolve_to_source_ids(spark, data_dir, lake):
    facts_df = star_schema_keyed(spark, data_dir, lake.root)
    user_ids, genre_ids = (
        {row["id"] for row in read_exported_rows(data_dir, name)}
        for name in ("users", "genres")
    )
    genre_by_track = {
        track["id"]: track["genre_id"]
        for track in read_exported_rows(data_dir, "tracks")
    }
    expected = []
    for row in read_exported_rows(data_dir, "listening_history"):
        genre_id = genre_by_track.get(row["track_id"])
        completed = row["completed"] is not False
        if row["listened_at"] and row["user_id"] in user_ids and genre_id in genre_ids:
            ids = (
                row["id"],
                int(f"{row['listened_at']:%Y%m%d}"),
                row["user_id"],
                row["track_id"],
                genre_id,
            )
            quality = "normal" if row["quality"] is None else row["quality"]
            expected.append(
                (
                    *ids,
                    row["device"],
                    row["platform"],
                    quality,
                    completed,
                    1,
                    int(completed),
                )
            )
    assert_rows_match(facts_df.drop("user_key", "track_key", "genre_key"), expected)
    assert facts_df.join(lake.read("star/dim_date"), "date_key", "left_anti").isEmpty()
    for dimension in ("user", "track", "genre"):
        surrogate_keys = [
            key
            for (key,) in lake.read(f"star/dim_{dimension}")
            .select(f"{dimension}_key")
            .collect()
        ]
        assert sorted(surrogate_keys) == list(
            range(1, len(read_exported_rows(data_dir, f"{dimension}s")) + 1)
        )


def test_rerun_preserves_surrogate_keys_and_facts_but_overwrites_dimension_attributes(
    spark, lake, tmp_path
):
    def load_star_schema(subdir, usernames_by_id, listens):
        user_rows = [
            dict(id=user_id, username=username)
            for user_id, username in usernames_by_id.items()
        ]
        catalogue = dict(
            genres=[dict(id=1, name="Rock")], tracks=[dict(id=1, title="t", genre_id=1)]
        )
        source_dir = write_parquet_tables(
            tmp_path / subdir, users=user_rows, listening_history=listens, **catalogue
        )
        return star_schema_keyed(spark, source_dir, lake.root)

    load_star_schema(
        "a", {5: "five", 9: "nine"}, [listen(1, "2024-05-01", 9, device="phone")]
    )
    facts_df = load_star_schema(
        "b",
        {2: "two", 5: "renamed"},
        [listen(1, "2024-05-01", 5, device="car"), listen(2, "2024-05-02", 2)],
    )

    users_df = lake.read("star/dim_user").select("user_key", "user_id", "username")
    assert to_sorted_tuples(users_df) == [
        (1, 5, "renamed"),
        (2, 9, "nine"),
        (3, 2, "two"),
    ]
    assert to_sorted_tuples(facts_df.select("listening_id", "user_id", "device")) == [
        (1, 9, "phone"),
        (2, 2, None),
    ]


def test_user_dimension_refresh_applies_change_log_and_is_idempotent(
    spark, data_dir, lake
):
    expected_users = {
        row.user_id: dict(row.asDict(), is_new=False)
        for row in dim_user(spark, data_dir).collect()
    }
    initial_user_count = len(expected_users)
    for change in sorted(
        read_exported_rows(data_dir, "change_log"), key=lambda change: change["seq"]
    ):
        user_id = change["user_id"]
        if (
            change["table_name"] != "users"
            or change["op"] not in ("insert", "update")
            or user_id is None
        ):
            continue
        if change["op"] == "insert":
            expected_users.setdefault(
                user_id,
                dict(
                    user_id=user_id,
                    date_joined=change["changed_at"].date(),
                    is_new=True,
                ),
            )
        for column in {"username", "country"} & set(change["set_columns"] or []):
            expected_users.get(user_id, {})[column] = (change["new_row"] or {}).get(
                column
            )

    dimension_df = refresh_dim_user(spark, data_dir, lake.root)

    attributes_df = dimension_df.drop("user_key")
    assert_rows_match(
        attributes_df,
        [
            [user.get(column) for column in attributes_df.columns]
            for user in expected_users.values()
        ],
    )
    assert_rows_match(
        dimension_df.select("user_key", "is_new"),
        [(i + 1, i >= initial_user_count) for i in range(len(expected_users))],
    )
    assert_rows_match(refresh_dim_user(spark, data_dir, lake.root), dimension_df)
