"""Tests for maintenance jobs: persisted output, recovery after interruption, and reruns, including in place."""

import json
import shutil
from datetime import datetime, timedelta
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from listenlake.operators.constraints import RejectedRowsError
from listenlake.plans.maintenance.audit import audit_price_changes, audit_write_batches
from listenlake.plans.maintenance.genres import add_delivered_genres
from listenlake.plans.maintenance.migration import (
    TRACK_DETAILS_MIGRATION,
    Migration,
    migrate,
)
from listenlake.plans.maintenance.normalization import normalize_user_attributes
from listenlake.plans.maintenance.retention import purge_old_listens
from listenlake.plans.maintenance.social import (
    add_comments_if_absent,
    apply_follow_requests,
    archive_deleted_comments,
    archive_likes_of_deleted_tracks,
)
from listenlake.plans.maintenance.tracks import (
    admit_new_tracks,
    apply_track_changes,
    guard_track_deletes,
    update_track_durations,
)
from listenlake.plans.maintenance.users import (
    propagate_user_deletes,
    screen_user_writes,
)
from listenlake.plans.quality.checks import ROW_RULES, check_row_rules
from listenlake.schemas import TRACKS
from listenlake.sources.change_log import TRACK_FIELDS
from listenlake.sources.lake import Lake, read_table
from tests.slow_replay import get_ordered_changes, replay
from tests.support import (
    assert_rows_match,
    read_exported_rows,
    create_df,
    stopped_at,
    to_sorted_tuples,
    write_parquet_tables,
    write_rows,
)


@pytest.fixture
def live(spark, awkward, tmp_path):
    """Return a lake with a copy of the edge-case dataset, for use as both input and output."""
    return Lake(spark, shutil.copytree(awkward, tmp_path / "live"))


def test_track_changes_match_row_by_row_replay(spark, data_dir, lake):
    log = read_exported_rows(data_dir, "change_log")
    expected = replay(
        read_exported_rows(data_dir, "tracks"), log, "tracks", TRACK_FIELDS
    )
    apply_track_changes(spark, data_dir, lake.root)
    columns = [*[field.name for field in TRACKS.fields], "last_seq"]
    assert_rows_match(
        lake.read("tracks"), [[row.get(name) for name in columns] for row in expected]
    )


def test_apply_track_changes_is_idempotent(spark, live):
    first_run_df = apply_track_changes(spark, live.root, live.root)
    assert_rows_match(apply_track_changes(spark, live.root, live.root), first_run_df)


def test_follows_match_row_by_row_replay(spark, awkward):
    follows = []
    for change in get_ordered_changes(
        read_exported_rows(awkward, "change_log"), "artist_follows"
    ):
        key = (change["user_id"], change["artist_id"])
        unmatched = [follow for follow in follows if None in key or follow[1:3] != key]
        if change["op"] == "insert" and key != (None, None) and unmatched == follows:
            follows.append((change["seq"], *key, change["changed_at"]))
        follows = {"delete": unmatched, "truncate": []}.get(change["op"], follows)
    assert_rows_match(apply_follow_requests(spark, awkward), follows)


def test_duration_updates_preserve_other_columns(spark, awkward, lake):
    report_df = update_track_durations(spark, awkward, lake.root)
    tracks_df = lake.read("tracks")
    assert_rows_match(
        tracks_df.drop("duration_seconds"),
        read_table(spark, awkward, "tracks").drop("duration_seconds"),
    )
    assert to_sorted_tuples(
        tracks_df.select("id", "duration_seconds")
    ) == to_sorted_tuples(report_df.select("track_id", "new_seconds"))
    assert (
        lake.quarantine("duration_updates").read().count()
        == report_df.agg(F.sum("rejected")).first()[0]
        > 0
    )


def test_track_delete_is_blocked_above_ten_likes(spark, lake, tmp_path):
    data = write_parquet_tables(
        tmp_path,
        tracks=[dict(id=key, title="t") for key in (10, 11, 12)],
        track_likes=[dict(id=i, track_id=10 + (i >= 10)) for i in range(21)],
        change_log=[
            dict(seq=key, table_name="tracks", op="delete", track_id=key)
            for key in (9, 10, 11)
        ],
    )
    result_df = guard_track_deletes(spark, data, lake.root)
    assert_rows_match(
        result_df, [(9, 0, "absent"), (10, 10, "deleted"), (11, 11, "blocked")]
    )
    assert to_sorted_tuples(lake.read("tracks").select("id")) == [(11,), (12,)]
    assert to_sorted_tuples(lake.quarantine("track_deletes").read()) == [
        (11, 11, "blocked")
    ]


def test_track_insert_retry_does_not_duplicate_log_entries_or_likes(
    spark, awkward, lake
):
    with stopped_at("artist_likes"):
        admit_new_tracks(spark, awkward, lake.root)
    result_df = admit_new_tracks(spark, awkward, lake.root)
    outputs = {
        "track_log": "accepted",
        "artist_likes": "like_user_id > 0",
        "quarantine/track_inserts": "NOT accepted",
    }
    for table, condition in outputs.items():
        assert (
            to_sorted_tuples(lake.read(table).select("seq"))
            == to_sorted_tuples(result_df.filter(condition).select("seq"))
            != []
        )


def test_user_writes_are_accepted_or_quarantined(spark, awkward, lake):
    result_df = screen_user_writes(spark, awkward, lake.root)
    accepted_df = lake.read("accepted/user_writes").withColumn(
        "verdict", lit("accepted")
    )
    combined_df = accepted_df.unionByName(lake.quarantine("user_writes").read())
    assert_rows_match(combined_df.select(*result_df.columns), result_df)


def test_validated_rows_are_accepted_or_quarantined_exactly_once(spark, awkward, lake):
    check_row_rules(spark, awkward, lake.root)
    for name in ROW_RULES:
        combined_df = lake.read(f"accepted/{name}").union(
            lake.quarantine(name).read().drop("broken_rules")
        )
        assert_rows_match(combined_df, read_table(spark, awkward, name))


@pytest.mark.parametrize("job", [screen_user_writes, check_row_rules])
def test_strict_jobs_fail_before_writing(spark, awkward, empty, lake, job):
    with pytest.raises(RejectedRowsError):
        job(spark, awkward, lake.root, strict=True)
    assert not Path(lake.root).exists()
    assert job(spark, empty, lake.root, strict=True).isEmpty()


def test_user_deletes_resume_after_interruption(spark, awkward, live):
    log = get_ordered_changes(read_exported_rows(awkward, "change_log"), "users")
    existing_ids = {user["id"] for user in read_exported_rows(awkward, "users")}
    deleted_ids = existing_ids & {
        change["user_id"] for change in log if change["op"] == "delete"
    }
    with stopped_at("track_likes"):
        propagate_user_deletes(spark, live.root, live.root)
    assert live.read("users").count() == len(existing_ids)

    propagate_user_deletes(spark, live.root, live.root)

    assert (
        deleted_ids
        and {user.id for user in live.read("users").collect()}
        == existing_ids - deleted_ids
    )
    for name in ("artists", "listening_history", "track_likes", "track_comments"):
        rows = [
            row | {"user_id": None} if row["user_id"] in deleted_ids else row
            for row in read_exported_rows(awkward, name)
        ]
        assert_rows_match(live.read(name), [row.values() for row in rows])


@pytest.mark.parametrize("is_stored", [False, True])
def test_adding_comments_preserves_existing_rows(spark, awkward, live, is_stored):
    before_df = read_table(spark, awkward, "track_comments")
    if is_stored:
        live.table("track_comments").replace(before_df)

    added_df = add_comments_if_absent(spark, live.root, live.root).drop("seq")

    after_df = live.read("track_comments")
    assert len(live.table("track_comments").folders()) == 1 + is_stored
    assert_rows_match(after_df.join(added_df, "id", "left_anti"), before_df)
    new_rows_df = after_df.join(before_df, "id", "left_anti").filter(
        "status = 'visible' AND rating IS NULL"
    )
    assert_rows_match(new_rows_df.select(*added_df.columns), added_df)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (archive_deleted_comments, "track_comments"),
        (archive_likes_of_deleted_tracks, "track_likes"),
    ],
)
def test_archive_retry_does_not_lose_or_duplicate_rows(
    spark, awkward, live, job, table
):
    with stopped_at(table):
        job(spark, live.root, live.root)
    job(spark, live.root, live.root)
    archive_df = job(spark, live.root, live.root)
    ids_df = (
        live.read(table).select("id").union(archive_df.select(archive_df.columns[0]))
    )
    assert not archive_df.isEmpty()
    assert_rows_match(ids_df, read_table(spark, awkward, table).select("id"))


@pytest.mark.parametrize("job", [audit_price_changes, audit_write_batches])
def test_audit_jobs_are_idempotent(spark, live, job):
    first_run_df = job(spark, live.root, live.root)
    assert_rows_match(job(spark, live.root, live.root), first_run_df)


@pytest.mark.parametrize("job", [audit_price_changes, audit_write_batches])
def test_audit_of_out_of_order_batches_matches_single_run(
    spark, awkward, live, lake, job
):
    log = read_exported_rows(awkward, "change_log")
    for batch in (log[::2], log[1::2]):
        write_rows(Path(live.root, "change_log.parquet"), "change_log", batch)
        incremental_df = job(spark, live.root, live.root)
    assert_rows_match(incremental_df, job(spark, awkward, lake.root))
    if job is audit_price_changes:
        assert_rows_match(live.read("subscriptions"), lake.read("subscriptions"))


def test_retry_does_not_duplicate_comments(spark, awkward, live):
    expected_df = add_comments_if_absent(spark, awkward)
    with stopped_at("track_comments"):
        add_comments_if_absent(spark, live.root, live.root)
    assert not expected_df.filter("user_id IS NULL").isEmpty()
    assert_rows_match(add_comments_if_absent(spark, live.root, live.root), expected_df)
    assert add_comments_if_absent(spark, live.root, live.root).isEmpty()


@pytest.mark.parametrize(
    "jobs", list(permutations([guard_track_deletes, archive_likes_of_deleted_tracks]))
)
def test_protected_tracks_retain_likes_regardless_of_job_order(spark, tmp_path, jobs):
    data = write_parquet_tables(
        tmp_path,
        tracks=[dict(id=1, title="Unloved"), dict(id=2, title="Loved")],
        track_likes=[dict(id=i, track_id=1 + (i > 0)) for i in range(12)],
        change_log=[
            dict(seq=key, table_name="tracks", op="delete", track_id=key)
            for key in (1, 2)
        ],
    )
    for job in jobs:
        job(spark, data, data)
    assert to_sorted_tuples(read_table(spark, data, "tracks").select("id")) == [(2,)]
    assert to_sorted_tuples(
        read_table(spark, data, "track_likes").groupBy("track_id").count()
    ) == [(2, 11)]
    assert to_sorted_tuples(
        read_table(spark, data, "deleted_likes").select("like_id", "title")
    ) == [(0, "Unloved")]


def test_delivered_genres_are_added_once(spark, tmp_path):
    names = [
        {"name": name} for name in ("Ska", "Rock", "rock", "Ska", "x" * 51, 7, None)
    ]
    bodies = [
        json.dumps(names),
        '[{"name": "Lost"}, 1]',
        '[{"name": "Lost", "id": 1, "name": "Dub"}]',
    ]
    records = [
        dict(record_id=number, table_name="genres", body=body)
        for number, body in enumerate(bodies)
    ]
    data = write_parquet_tables(
        tmp_path,
        genres=[dict(id=4, name="Rock"), dict(id=2, name="Pop")],
        load_records=records,
    )
    expected = [
        (2, "Pop", 0),
        (4, "Rock", 1),
        (5, "Ska", 2),
        (6, "rock", 1),
        (7, "Dub", 1),
    ]

    assert_rows_match(
        add_delivered_genres(spark, data, data),
        [(key, name, key > 4, n) for key, name, n in expected],
    )
    assert Lake(spark, data).last_report("add_genres") == {
        "added": 3,
        "already_present": 2,
        "refused": 1,
    }
    assert_rows_match(
        add_delivered_genres(spark, data, data),
        [(key, name, False, n) for key, name, n in expected],
    )


def test_subscription_prices_match_latest_audit_entry(spark, awkward, lake):
    prices = {
        plan["id"]: plan["price"]
        for plan in read_exported_rows(awkward, "subscriptions")
    }
    for change in (
        audit_price_changes(spark, awkward, lake.root).orderBy("seq").collect()
    ):
        assert change.old_price == prices[change.subscription_id]
        prices[change.subscription_id] = change.new_price
    assert_rows_match(lake.read("subscriptions").select("id", "price"), prices.items())


def test_purge_retains_cutoff_and_null_timestamps_and_is_idempotent(spark, tmp_path):
    now = datetime(2025, 3, 20, 12)
    listens = [
        dict(id=age, listened_at=now - timedelta(days=age), device="tv")
        for age in (5, 15, 30, 35, 45, 60)
    ]
    data = write_parquet_tables(tmp_path, listening_history=[*listens, dict(id=0)])

    def purge():
        report_df = purge_old_listens(
            spark, data, data, as_of=now, keep_months=0, keep_days=30
        )
        return tuple(report_df.agg(F.sum("rows_deleted"), F.sum("rows_kept")).first())

    with stopped_at("listening_history"):
        purge()
    assert [purge(), purge()] == [(3, 4), (0, 4)]
    retained_df = read_table(spark, data, "listening_history")
    assert_rows_match(
        retained_df.select("id", "device"),
        [(0, None), (5, "tv"), (15, "tv"), (30, "tv")],
    )


def test_subsequent_purge_rewrites_only_cutoff_month_partition(spark, awkward, live):
    purge_old_listens(spark, live.root, live.root)
    previous_folders = set(live.table("listening_history").folders())

    purge_old_listens(spark, live.root, live.root, as_of=datetime(2027, 1, 2))

    new_folders = set(live.table("listening_history").folders()) - previous_folders
    assert [Path(folder).name for folder in new_folders] == ["partition=202501"]
    dropped_folders = previous_folders - set(live.table("listening_history").folders())
    assert (
        len(dropped_folders) > 1
        and set(live.table("listening_history").unused_folders()) == dropped_folders
    )
    expected_df = read_table(spark, awkward, "listening_history").filter(
        "(listened_at < '2025-01-02') IS NOT TRUE"
    )
    assert_rows_match(live.read("listening_history"), expected_df)


def test_migration_fills_defaults_quarantines_invalid_rows_and_runs_once(spark, lake):
    lake.table("tracks").replace(
        create_df(spark, "id bigint, duration_seconds int", [(1, -1), (2, None)])
    )
    with pytest.raises(RejectedRowsError):
        migrate(lake, "tracks", TRACK_DETAILS_MIGRATION, strict=True)
    assert lake.table("tracks").version == 1

    for _ in range(2):
        assert to_sorted_tuples(migrate(lake, "tracks", TRACK_DETAILS_MIGRATION)) == [
            (1, -1, None, 0, None, None, None)
        ]

    assert lake.table("tracks").version == 2
    assert to_sorted_tuples(
        lake.quarantine("migrations/track_details").read().select("id")
    ) == [(2,)]
    assert (
        "lyrics"
        not in migrate(lake, "tracks", Migration("no_lyrics", drop=["lyrics"])).columns
    )


def test_normalized_tables_reconstruct_original_rows(spark, data_dir, lake):
    user_devices = {
        (row["user_id"], row["device"])
        for row in read_exported_rows(data_dir, "listening_history")
    }
    users = read_exported_rows(data_dir, "users")
    expected = [
        (user["id"], device, user["username"], user["country"])
        for user in users
        for device in [
            name
            for user_id, name in user_devices
            if user_id == user["id"] and name is not None
        ]
        or [None]
    ]

    assert_rows_match(
        normalize_user_attributes(spark, data_dir, lake.root).drop("country_id"),
        expected,
    )

    countries = dict(lake.read("normalized/countries").collect())
    assert countries.keys() == {user["country"] for user in users} - {None}
    assert sorted(countries.values()) == list(range(1, len(countries) + 1))
    assert "country" not in lake.read("normalized/users").columns
