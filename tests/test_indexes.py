"""Tests that stored indexes and layouts match a full scan, skip most data, and refresh when the source changes."""

import math
import random
import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from listenlake.functions.predicates import range_overlaps, within_radius
from listenlake.plans.maintenance.tracks import apply_track_changes
from listenlake.plans.search.attribute_index import (
    attribute_index,
    find_rows,
    indexed_attribute_search,
)
from listenlake.plans.search.comment_index import (
    maintain_comment_index,
    search_comment_index,
)
from listenlake.plans.search.listen_layout import (
    clustered_listen_lookups,
    get_clustered_listens,
)
from listenlake.plans.search.text import search_comments, search_tracks
from listenlake.sources import layouts
from listenlake.sources.lake import Lake
from tests.support import (
    assert_rows_match,
    read_exported_rows,
    get_formatted_plan,
    count_scanned_rows,
    settings,
    stopped_at,
    to_sorted_tuples,
    write_parquet_tables,
    write_rows,
)

MANY_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "48",
}


def test_track_search_rebuilds_index_only_when_tracks_change(spark, tmp_path):
    renames = [
        dict(
            seq=key,
            table_name="tracks",
            op="update",
            track_id=key,
            set_columns=["title"],
            new_row=dict(title=title),
        )
        for key, title in [(1, "quiet"), (2, "Amazing drum")]
    ]
    tracks = [dict(id=1, title="amazing drums"), dict(id=2, title="x")]
    data = write_parquet_tables(tmp_path, tracks=tracks, change_log=renames)
    assert to_sorted_tuples(search_tracks(spark, data, data)) == [(1, "amazing drums")]
    apply_track_changes(spark, data, data)
    assert to_sorted_tuples(search_tracks(spark, data, data)) == [(2, "Amazing drum")]
    assert to_sorted_tuples(search_tracks(spark, data, data, query="quiet")) == [
        (1, "quiet")
    ]
    assert Lake(spark, data).table("track_term_index").version == 2


def test_json_values_match_by_type_and_numbers_by_value(spark, lake, tmp_path):
    values = [
        "30",
        "30.0",
        "3e1",
        "0.3E+2",
        '"30"',
        "3",
        "-0.0",
        "0",
        "-0.025",
        "true",
        '"true"',
        "null",
        "[30]",
    ]
    values += ["30.000000000000000001"]
    comments = [
        dict(id=key, reactions=f'{{"v": 1, "v": {value}}}')
        for key, value in enumerate(values)
    ]
    expected = [
        (30, [0, 1, 2, 3]),
        ("30", [4]),
        (0, [6, 7]),
        (-25e-3, [8]),
        (True, [9]),
        (None, [11]),
        (1, []),
    ]
    searches = {
        repr(value): {"table": "track_comments", "pairs": {"v": value}}
        for value, _ in expected
    }
    data = write_parquet_tables(tmp_path, track_comments=comments)
    matches_df = indexed_attribute_search(spark, data, lake.root, searches=searches)
    assert_rows_match(
        matches_df, [(repr(value), key) for value, keys in expected for key in keys]
    )

    write_rows(
        tmp_path / "track_comments.parquet",
        "track_comments",
        [dict(id=99, reactions='{"v": 1}')],
    )
    assert_rows_match(
        indexed_attribute_search(spark, data, lake.root, searches=searches), [("1", 99)]
    )


def test_json_is_parsed_before_sort_and_only_when_index_is_stale(spark, lake, tmp_path):
    contexts = [
        (1, '{"on": true}'),
        (1, '{"on": true}'),
        (None, '{"on": true}'),
        (2, None),
        (3, ""),
        (4, "{}"),
    ]
    listens = [dict(id=key, context=context) for key, context in contexts]
    source = Lake(spark, write_parquet_tables(tmp_path, listening_history=listens))
    with (
        mock.patch.object(
            layouts, "write_sorted", wraps=layouts.write_sorted
        ) as write_sorted,
        mock.patch.object(
            layouts, "materialize", wraps=layouts.materialize
        ) as materialize,
    ):
        for _ in range(2):
            index_df = attribute_index(lake, source, "listening_history")
            assert_rows_match(index_df, [("context.on", "boolean:true", 1)] * 2)
    assert materialize.call_count == write_sorted.call_count == 1
    assert "from_json" not in get_formatted_plan(write_sorted.call_args.args[2])


def test_postings_encode_all_value_types_outside_lambdas(spark, lake, tmp_path):
    numbers = {
        "-1200": "-12e2",
        "-1200.0": "-12e2",
        "105": "105e0",
        "-0": "0",
        "0": "0",
        "1" + "0" * 30: "1e30",
    }
    encodings = {
        literal: f"number:{canonical}" for literal, canonical in numbers.items()
    }
    encodings |= {
        '""': "string:",
        "false": "boolean:false",
        "null": "null",
        "[1]": "nested",
    }
    users = [
        dict(id=key, preferences=f'{{"country": {literal}}}')
        for key, literal in enumerate(encodings)
    ]
    users += [
        dict(id=key, country="", favorite_genres=[10, None, 10]) for key in (99, None)
    ]
    with mock.patch.object(
        layouts, "materialize", wraps=layouts.materialize
    ) as materialize:
        index_df = attribute_index(
            lake, Lake(spark, write_parquet_tables(tmp_path, users=users)), "users"
        )
    expected = [
        ("preferences.country", value, key)
        for key, value in enumerate(encodings.values())
    ]
    assert_rows_match(
        index_df, [*expected, ("country", "", 99), ("favorite_genres", "10", 99)]
    )
    plan_lines = [
        line
        for line in get_formatted_plan(materialize.call_args.args[0]).splitlines()
        if "number:" in line
    ]
    assert len(plan_lines) == 1 and "lambda" not in plan_lines[0]


def test_attribute_search_skips_unrelated_values(spark, lake, tmp_path):
    users = [
        dict(id=i, country=f"c{i % 40}", favorite_genres=[i % 31, i % 37, None])
        for i in range(6000)
    ]
    with settings(spark, MANY_FILES_CONF):
        index_df = attribute_index(
            lake, Lake(spark, write_parquet_tables(tmp_path, users=users)), "users"
        )
    matches_df = find_rows(index_df, "users", all_of=[3], any_of=[3, 5], country="c3")
    assert count_scanned_rows(matches_df) < index_df.count() / 5
    assert_rows_match(
        matches_df,
        [
            [u["id"]]
            for u in users
            if u["country"] == "c3" and 3 in u["favorite_genres"]
        ],
    )
    users_with_both_genres = [[i] for i in range(6000) if {i % 31, i % 37} == {3, 5}]
    assert_rows_match(
        find_rows(index_df, "users", all_of=[3, 5]), users_with_both_genres
    )
    with pytest.raises(ValueError):
        find_rows(index_df, "tracks", country="c3")


def test_comment_search_matches_full_scan_and_skips_most_rows(spark, lake, tmp_path):
    comments = [dict(id=i, content=f"word{i % 50} Word{i % 61}s") for i in range(6000)]
    data = write_parquet_tables(tmp_path, track_comments=comments)
    with settings(spark, MANY_FILES_CONF):
        matches_df = search_comment_index(spark, data, lake.root, query="word7 WORD8")
    assert count_scanned_rows(matches_df) < 12_000 / 5
    assert_rows_match(
        matches_df,
        search_comments(spark, data, query="word7 WORD8").select("comment_id"),
    )


def test_comment_index_handles_out_of_order_batches_and_interruption(
    spark, awkward, lake, tmp_path
):
    data = str(shutil.copytree(awkward, tmp_path / "data"))
    log = read_exported_rows(awkward, "change_log")
    write_rows(Path(data, "change_log.parquet"), "change_log", log[::2])
    maintain_comment_index(spark, data, lake.root)
    write_rows(Path(data, "change_log.parquet"), "change_log", log[1::2])
    with stopped_at("comment_index/postings"):
        maintain_comment_index(spark, data, lake.root)

    assert_rows_match(
        maintain_comment_index(spark, data, lake.root),
        maintain_comment_index(spark, awkward),
    )
    assert lake.table("comment_index/originals").version == 1


def test_listen_lookups_are_exact_skip_most_files_and_reflect_source_changes(
    spark, lake, tmp_path
):
    rng = random.Random(0)
    points = [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(20_000)] + [
        (900.0, 0.0)
    ]
    listens = [
        dict(
            id=i,
            location=dict(zip("xy", point)),
            listen_duration=dict(lo=0, hi=590 if i % 50 == 0 else 200),
        )
        for i, point in enumerate(points)
    ]
    data = write_parquet_tables(tmp_path, listening_history=listens)
    centres = [(30.0, 20.0), (700.0, 5.0)]
    expected = [("overlap", i, None, None) for i in range(0, len(points), 50)]
    for number, centre in enumerate(centres, start=1):
        distances = sorted(
            (math.dist(centre, point), i) for i, point in enumerate(points)
        )
        expected += [
            (f"circle_{number}", i, None, distance)
            for distance, i in distances
            if distance <= 3
        ]
        expected += [
            (f"nearest_{number}", i, None, distance) for distance, i in distances[:4]
        ]
    with settings(spark, MANY_FILES_CONF):
        clustered_df = get_clustered_listens(lake, Lake(spark, data))

    assert_rows_match(
        clustered_listen_lookups(
            spark, data, lake.root, centres=centres, radius=3, k=4
        ),
        expected,
    )
    assert (
        count_scanned_rows(
            clustered_df.filter(within_radius(col("place"), centres[0], 3))
        )
        < len(points) / 5
    )
    assert (
        count_scanned_rows(
            clustered_df.filter(range_overlaps(col("listen_duration"), 580, 600))
        )
        < len(points) / 5
    )
    write_rows(tmp_path / "listening_history.parquet", "listening_history", listens[:1])
    assert_rows_match(
        clustered_listen_lookups(spark, data, lake.root, centres=[]), expected[:1]
    )
