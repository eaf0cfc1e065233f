"""Tests for file ingestion against a record-by-record reference loader. The malformed records are synthetic."""

import random
import re
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from pathlib import Path

import pytest

from listenlake.operators.constraints import RejectedRowsError
from listenlake.plans.audience.engagement import (
    subscriber_playlists,
    user_playlist_counts,
)
from listenlake.plans.loading.ingest import (
    TARGET_SCHEMAS,
    files_to_daily_mart,
    ingest_seed_files,
)
from listenlake.plans.loading.tables import (
    load_listens_csv,
    load_playlists_json,
    reconcile_track_delivery,
    upsert_tracks_from_files,
)
from listenlake.schemas import EXPORT_TIME, PLAYLISTS, SCHEMAS
from listenlake.sources.delivery import accepted, parse_csv_items, rejected, stage_items
from listenlake.sources.files import UnmappedFilesError, read_delivery
from listenlake.sources.lease import AlreadyRunningError, exclusive_run
from tests.slow_loader import load_all, read_items
from tests.support import (
    assert_rows_match,
    read_exported_rows,
    create_df,
    settings,
    stopped_at,
    to_sorted_tuples,
    write_parquet_tables,
)

TABLES = [schema.name for schema in TARGET_SCHEMAS]
OUTCOMES = ("unreadable", "invalid", "superseded", "orphaned", "loaded")


def read_load_items(data_dir, table_name, file_format):
    return read_items(
        read_exported_rows(data_dir, "load_records"), table_name, (file_format,)
    )


def get_loaded_rows(items):
    return [item.row for item in items if item.outcome == "loaded"]


def assert_table_rows_match(df, expected_rows):
    assert_rows_match(
        df, [[row.get(name) for name in df.columns] for row in expected_rows]
    )


def write_files(folder: Path, records: list[dict], line_end: str) -> str:
    folder.mkdir()
    bodies_by_file = defaultdict(list)
    for record in sorted(records, key=lambda record: record["record_id"]):
        bodies_by_file[record["file_name"], record["header"]].append(record["body"])
    for (name, header), bodies in bodies_by_file.items():
        text = bodies[0] if header is None else line_end.join([header, *bodies, ""])
        (folder / name).write_bytes(text.encode())
    return str(folder)


def write_lines(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_bytes("\n".join(lines).encode())
    return str(folder)


def test_ingest_outcomes_match_reference_loader(spark, data_dir, lake):
    expected = load_all(read_exported_rows(data_dir, "load_records"), TABLES)
    counts = Counter(
        (name, item.outcome) for name, items in expected.items() for item in items
    )
    lake.table("playlists").replace(create_df(spark, PLAYLISTS.ddl, [(1, "Left over")]))

    summary_df = ingest_seed_files(spark, data_dir, lake.root)

    max_ids = {
        name: max((row["id"] for row in get_loaded_rows(expected[name])), default=None)
        for name in TABLES
    }
    assert_rows_match(
        summary_df,
        [
            (name, *[counts[name, o] for o in OUTCOMES], max_ids[name])
            for name in TABLES
        ],
    )
    for name in TABLES:
        assert lake.read(name).columns == [field.name for field in SCHEMAS[name].fields]
        assert_table_rows_match(lake.read(name), get_loaded_rows(expected[name]))
    quarantine_counts_df = (
        lake.quarantine("delivery")
        .read()
        .dropna()
        .groupBy("table_name", "outcome")
        .count()
    )
    assert_rows_match(
        quarantine_counts_df,
        [(*key, count) for key, count in counts.items() if key[1] != "loaded"],
    )
    assert lake.read("playlists").isEmpty()
    assert lake.read("tracks_by_genre").count() == counts["tracks", "loaded"]
    assert lake.table("listens_by_year").exists and lake.table("likes_by_user").exists


def test_daily_mart_pipeline_resumes_after_interruption(spark, typical, lake, tmp_path):
    records = read_exported_rows(typical, "load_records")
    files_dir = write_files(tmp_path / "files", records, "\n")
    expected = load_all(records, TABLES)
    listens_by_day = defaultdict(list)
    for listen in get_loaded_rows(expected["listening_history"]):
        if listen["listened_at"] and listen["track_id"] is not None:
            listens_by_day[listen["listened_at"].date()].append(listen)

    def summarize_day(day, listens):
        completion_pct = Decimal(
            100 * sum(listen["completed"] for listen in listens)
        ) / len(listens)
        listeners = {listen["user_id"] for listen in listens} - {None}
        rounded_pct = float(completion_pct.quantize(Decimal("0.1"), ROUND_HALF_UP))
        return (
            day,
            f"{day:%A}",
            day.weekday() >= 5,
            len(listens),
            len(listeners),
            rounded_pct,
        )

    run = partial(
        files_to_daily_mart,
        spark,
        lake.root,
        lake.root,
        files_dir=files_dir,
        run_id="monday",
    )
    with stopped_at("tracks"):
        run()
    assert not any(lake.table(name).exists for name in TABLES)
    with stopped_at("fact_listening"):
        run()
    loaded_version = lake.table("tracks").version
    mart_df = run()

    assert listens_by_day and lake.table("tracks").version == loaded_version
    assert_rows_match(
        mart_df, [summarize_day(*group) for group in listens_by_day.items()]
    )
    assert lake.last_report("ingest") == {
        name: len(get_loaded_rows(items)) for name, items in expected.items()
    }


def test_only_one_ingest_runs_at_a_time(spark, typical, lake):
    with exclusive_run(lake, "ingest"), pytest.raises(AlreadyRunningError):
        ingest_seed_files(spark, typical, lake.root)
    assert not lake.table("users").exists


def test_listen_records_are_staged_or_quarantined(spark, data_dir, lake):
    items = read_load_items(data_dir, "listening_history", "csv")
    assert_table_rows_match(
        load_listens_csv(spark, data_dir, lake.root), get_loaded_rows(items)
    )
    quarantined_df = (
        lake.quarantine("staging/listening_history").read().dropna().select("outcome")
    )
    assert_rows_match(
        quarantined_df, [[item.outcome] for item in items if item.outcome != "loaded"]
    )


def test_strict_listen_load_fails_before_writing(spark, awkward, lake):
    with pytest.raises(RejectedRowsError):
        load_listens_csv(spark, awkward, lake.root, strict=True)
    assert not Path(lake.root).exists()


def test_loads_latest_valid_playlist_per_id(spark, data_dir, lake):
    items = read_load_items(data_dir, "playlists", "json")
    latest_by_id = {row["id"]: row for row in get_loaded_rows(items)}
    assert_table_rows_match(
        load_playlists_json(spark, data_dir, lake.root), latest_by_id.values()
    )
    assert lake.quarantine("playlists").read().dropna().count() == len(items) - len(
        get_loaded_rows(items)
    )


def test_playlist_reports(spark, awkward):
    playlists = {
        row["id"]: row
        for row in get_loaded_rows(read_load_items(awkward, "playlists", "json"))
    }.values()
    users = read_exported_rows(awkward, "users")
    plan_ids = {plan["id"] for plan in read_exported_rows(awkward, "subscriptions")}
    counts = Counter(playlist["user_id"] for playlist in playlists)
    names = {
        user["id"]: user["username"]
        for user in users
        if user["subscription_id"] in plan_ids
    }
    expected_playlists = [
        dict(p, playlist_id=p["id"], username=names[p["user_id"]])
        for p in playlists
        if p["user_id"] in names
    ]

    assert expected_playlists
    assert_table_rows_match(subscriber_playlists(spark, awkward), expected_playlists)
    assert_rows_match(
        user_playlist_counts(spark, awkward),
        [(u["id"], u["username"], counts[u["id"]]) for u in users],
    )


def test_upsert_updates_only_supplied_columns_and_is_idempotent(spark, data_dir, lake):
    tracks = {
        row["id"]: dict(row, action="kept")
        for row in read_exported_rows(data_dir, "tracks")
    }
    for item in read_load_items(data_dir, "tracks", "csv"):
        if item.outcome == "loaded":
            track = tracks.setdefault(item.row["id"], dict(item.row, action="inserted"))
            track.update(
                item.supplied, action=track["action"].replace("kept", "updated")
            )

    assert_table_rows_match(
        upsert_tracks_from_files(spark, data_dir, lake.root), tracks.values()
    )
    assert_table_rows_match(lake.read("tracks"), tracks.values())

    lake.table("load_records").replace(
        spark.read.parquet(f"{data_dir}/load_records.parquet")
    )
    upsert_tracks_from_files(spark, lake.root, lake.root)
    assert_table_rows_match(lake.read("tracks"), tracks.values())


def test_reconciliation_compares_delivered_columns(spark, data_dir, lake):
    stored = {row["id"]: row for row in read_exported_rows(data_dir, "tracks")}
    delivered = {
        item.supplied.get("id"): item.supplied
        for item in read_load_items(data_dir, "tracks", "csv")
    }
    delivered.pop(None, None)

    def compare_track(key):
        if key not in stored or key not in delivered:
            return key, "only_in_table" if key in stored else "only_in_files", None
        source, target = delivered[key], stored[key]
        diffs = [
            n
            for n in ("title", "duration_seconds", "genre_id", "mood")
            if source.get(n, target[n]) != target[n]
        ]
        return key, "different" if diffs else "equal", ",".join(diffs) or None

    assert_rows_match(
        reconcile_track_delivery(spark, data_dir, lake.root),
        map(compare_track, {*stored, *delivered}),
    )
    report = lake.last_report("reconcile_track_delivery")
    assert (report["rows_in_table"], report["rows_in_files"]) == (
        len(stored),
        len(delivered),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_round_trip_across_input_splits(spark, typical, tmp_path, line_end):
    records = sorted(
        read_exported_rows(typical, "load_records"),
        key=lambda r: (r["file_name"], r["record_id"]),
    )
    assert any(record["header"] and "\n" in record["body"] for record in records)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        delivery_df = read_delivery(
            spark, write_files(tmp_path / "files", records, line_end)
        )
    columns = ("file_name", "table_name", "header", "body")
    sorted_rows = [
        tuple(row)
        for row in delivery_df.orderBy("record_id").select(*columns).collect()
    ]
    assert sorted_rows == [
        tuple(record[name] for name in columns) for record in records
    ]


def test_stray_quote_does_not_merge_subsequent_records(spark, tmp_path):
    bodies = ['1,"two\n\nlines"', '2,12" single', "3,plain", '4,"quoted"', "5,last"]
    (tmp_path / "genres.csv").write_bytes(
        "\n".join(["\ufeffid,name", *bodies]).encode()
    )
    delivery_df = read_delivery(spark, str(tmp_path))
    assert_rows_match(
        delivery_df.select("table_name", "header", "body"),
        [("genres", "id,name", b) for b in bodies],
    )


@pytest.mark.parametrize("split_bytes", ["17", "40", "1m"])
def test_record_boundaries_are_preserved_after_stray_or_unclosed_quote(
    spark, lake, tmp_path, split_bytes
):
    stray = [
        '"id","device"',
        '1,12" tv',
        "2,plain",
        '3,"two\nlines"',
        '4,"a\n99,ghost\nb"',
        "5,last",
    ]
    unclosed = [
        "id,device",
        '6,"open',
        "98,ghost",
        '7,"a\n97,ghost\n"',
        '8,"\n"',
        '9,"cut off',
        "96,ghost",
    ]
    files_dir = write_lines(
        tmp_path / "files",
        {"listening_history_1.csv": stray, "listening_history_2.csv": unclosed},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        delivery_df = read_delivery(spark, files_dir)
    staged_df = stage_items(
        parse_csv_items(delivery_df), SCHEMAS["listening_history"], EXPORT_TIME
    )
    valid_rows = [
        (2, "plain"),
        (3, "two\nlines"),
        (4, "a\n99,ghost\nb"),
        (5, "last"),
        (7, "a\n97,ghost\n"),
        (8, "\n"),
    ]
    rejected_rows = [
        (line, "unclosed_quote")
        for line in ('6,"open', "98,ghost", '9,"cut off', "96,ghost")
    ]
    assert_rows_match(accepted(staged_df).select("id", "device"), valid_rows)
    assert_rows_match(
        rejected(staged_df).select("raw", "reason"),
        [('1,12" tv', "broken_quoting"), *rejected_rows],
    )


def test_record_boundaries_are_detected_with_random_quotes_and_newlines(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)

    def generate_field():
        quoted = "".join(rng.choices(['""', ",", "\n", "\n", "x"], k=rng.randrange(5)))
        return rng.choice([f'"{quoted}"', f'"{quoted}"', "", "x", 'x"'])

    bodies = [",".join(generate_field() for _ in range(3)) for _ in range(1500)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        delivery_df = read_delivery(
            spark, write_lines(tmp_path / "files", {"genres.csv": ["a,b,c", *bodies]})
        )
    assert [row.body for row in delivery_df.orderBy("record_id").collect()] == bodies


@pytest.mark.parametrize("split_bytes", ["20000", "1m"])
def test_multiline_records_have_no_line_limit(spark, lake, tmp_path, split_bytes):
    lyrics = "la\n" * 15_000 + "7,Phantom,5,x\n" + "la\n" * 15_000
    data = write_parquet_tables(tmp_path, tracks=[dict(id=7, title="Stored")])
    lines = ["id,title,duration_seconds,lyrics", f'1,Long,5,"{lyrics}"']
    files_dir = write_lines(tmp_path / "files", {"tracks.csv": lines})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        upsert_tracks_from_files(spark, data, lake.root, files_dir=files_dir)
    assert_rows_match(
        lake.read("tracks").select("id", "title", "lyrics"),
        [(1, "Long", lyrics), (7, "Stored", None)],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingest_seed_files, "tracks"),
        (files_to_daily_mart, "mart_daily_listens"),
        (load_listens_csv, "staging/listening_history"),
        (load_playlists_json, "playlists"),
        (upsert_tracks_from_files, "tracks"),
        (reconcile_track_delivery, "track_delivery_findings"),
    ],
)
def test_every_file_must_be_mapped_or_ignored_before_writing(
    spark, empty, lake, tmp_path, job, table
):
    contents = {
        "track [new]+1%.csv": ["id,title,duration_seconds", "1,One,5"],
        "listening_history.csv": ["id,track_id,listened_at", "1,1,2025-01-01 00:00:00"],
        "playlists.json": ['[{"id": 1, "title": "Mix"}]'],
        "notes.txt": ["nothing to load"],
    }
    run = partial(
        job,
        spark,
        empty,
        lake.root,
        files_dir=write_lines(tmp_path / "files", contents),
    )
    with pytest.raises(UnmappedFilesError, match="new"):
        run(file_tables={"*.txt": None})
    assert not lake.table(table).exists
    run(file_tables={"track *": "tracks", "*.txt": None})
    assert lake.read(table).count() == 1


def test_folder_without_supported_files_raises(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("nothing to load")
    with pytest.raises(FileNotFoundError):
        read_delivery(spark, str(tmp_path))
