"""Tests for jobs that join the full listening history, covering edge cases and shuffle volume."""

import random
import re
from collections import Counter
from itertools import product
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id

from listenlake.plans.audience import listening
from listenlake.plans.audience.listening import (
    listens_with_track_and_like,
    unheard_album_tracks,
)
from tests.support import (
    assert_rows_match,
    get_formatted_plan,
    settings,
    write_parquet_tables,
)

# Too low to broadcast a lookup table of a few thousand names, but high enough for a small subset of one.
LOW_BROADCAST_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "4k",
    "spark.sql.adaptive.enabled": "false",
}


def make_activity_rows(pairs):
    return [
        dict(id=key, user_id=user, track_id=track)
        for key, (user, track) in enumerate(pairs)
    ]


def make_track_rows(albums):
    return [
        dict(id=track, album_id=album)
        for album, tracks in albums.items()
        for track in tracks
    ]


def count_shuffled_rows(plan):
    children = plan.children()
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def service(folder, plays, likes=(), extra_user_ids=(), extra_tracks=()):
    return write_parquet_tables(
        folder,
        listening_history=make_activity_rows(plays),
        track_likes=make_activity_rows(likes),
        users=[
            dict(id=key, username=f"user {key}")
            for key in [*range(2000), *extra_user_ids]
        ],
        tracks=[
            *(dict(id=key, title=f"track {key}") for key in range(2000)),
            *extra_tracks,
        ],
    )


def test_skewed_listens_are_shuffled_once_and_balanced_across_partitions(
    spark, tmp_path
):
    plays = (
        [(7, 1)] * 8000
        + [(i % 1999, i % 20) for i in range(24_000)]
        + [(i % 1999, i % 2000) for i in range(8000)]
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        enriched_df = listens_with_track_and_like(spark, service(tmp_path, plays))
        tagged_df = enriched_df.withColumn("task", spark_partition_id())
        rows_per_partition = Counter(row.task for row in tagged_df.collect())
    assert rows_per_partition.total() == len(plays)
    assert max(rows_per_partition.values()) < len(plays) / 5
    assert (
        len(plays)
        < count_shuffled_rows(tagged_df._jdf.queryExecution().executedPlan())
        < 1.5 * len(plays)
    )


def test_single_sample_detects_popular_tracks_and_hot_keys(spark, tmp_path):
    dataframe_cls = type(spark.range(0))
    data = service(tmp_path, [(key, 1) for key in range(2000)])
    with (
        settings(spark, LOW_BROADCAST_THRESHOLD_CONF),
        mock.patch.object(
            dataframe_cls, "sample", autospec=True, side_effect=dataframe_cls.sample
        ) as sample,
    ):
        assert "Union" in get_formatted_plan(listens_with_track_and_like(spark, data))
    assert sample.call_count == 1


def test_skew_join_handles_null_unmatched_and_duplicate_ids(spark, tmp_path):
    titles = {
        1: ["track 1"],
        2: ["track 2", "again"],
        3000: [None],
        4000: [None],
        None: [None],
    }
    rare_titles = {8: ["track 8"], 9: ["track 9", "again"], 4001: [None]}
    names = {4: ["user 4"], 5: ["user 5"] * 2, 9999: [None], None: [None]}
    plays = [*product(names, titles)] * 300 + [*product(names, rare_titles)]
    likes = [
        (4, 1),
        (4, 1),
        (5, 9),
        (5, 9),
        (9999, 2),
        (4, 4000),
        (None, 1),
        (4, None),
        (None, None),
    ]
    extra_tracks = [
        dict(id=2, title="again"),
        dict(id=9, title="again"),
        dict(id=3000),
        dict(title="no id"),
    ]
    expected = [
        (
            key,
            user,
            track,
            name,
            title,
            (user, track) in likes and None not in (user, track),
        )
        for key, (user, track) in enumerate(plays)
        for name, title in product(names[user], (titles | rare_titles)[track])
    ]
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        enriched_df = listens_with_track_and_like(
            spark, service(tmp_path, plays, likes, [5, None], extra_tracks)
        )
        assert_rows_match(enriched_df, expected)
        assert "Union" in get_formatted_plan(enriched_df)


@pytest.mark.parametrize("count", [0, 2000])
def test_join_is_not_split_without_popular_tracks(spark, tmp_path, count):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        enriched_df = listens_with_track_and_like(
            spark, service(tmp_path, [(1, key) for key in range(count)])
        )
        assert_rows_match(
            enriched_df,
            [(key, 1, key, "user 1", f"track {key}", False) for key in range(count)],
        )
        assert "Union" not in get_formatted_plan(enriched_df)


@pytest.mark.parametrize("section_places", [3, 1024])
def test_album_progress_for_every_subset_of_heard_tracks(
    spark, as_if_large, tmp_path, section_places
):
    albums = {
        size: sorted(
            random.Random(size).sample(range(size * 100, size * 100 + 99), size)
        )
        for size in (1, 3, 7)
    }
    plays, expected = [], []
    for album, tracks in albums.items():
        for user in range(1, 2 ** len(tracks)):
            heard = [
                track for position, track in enumerate(tracks) if user >> position & 1
            ]
            plays += [(user, track) for track in heard * 2]
            if unheard := set(tracks) - set(heard):
                expected.append((user, album, len(heard), len(unheard), min(unheard)))
    data = write_parquet_tables(
        tmp_path,
        tracks=make_track_rows(albums),
        listening_history=make_activity_rows(plays),
    )
    with mock.patch.object(listening, "_SECTION_PLACES", section_places):
        assert_rows_match(unheard_album_tracks(spark, data), expected)


def test_album_progress_handles_null_unmatched_and_duplicate_ids(spark, tmp_path):
    tracks = make_track_rows(
        {1: [10, 10, 11], 2: [None, 20], 3: [10, 30], None: [40, 41]}
    )
    plays = [(1, 10), (1, 20), (1, 40), (2, 11), (3, None), (3, 99), (None, 10)]
    data = write_parquet_tables(
        tmp_path, tracks=tracks, listening_history=make_activity_rows(plays) * 2
    )
    expected = [
        (1, 1, 2, 1, 11),
        (1, 2, 1, 1, None),
        (1, 3, 1, 1, 30),
        (2, 1, 1, 2, 10),
    ]
    assert_rows_match(unheard_album_tracks(spark, data), expected)


def test_listens_are_deduplicated_before_collecting_track_positions(
    spark, as_if_large, typical
):
    with mock.patch.object(
        listening, "materialize", wraps=listening.materialize
    ) as materialize:
        unheard_album_tracks(spark, typical)
    plan = get_formatted_plan(materialize.call_args.args[0])
    dedup_shuffle, album_shuffle = re.findall(r"hashpartitioning\(.*user_id", plan)
    assert "place" in dedup_shuffle and "place" not in album_shuffle
    assert (
        plan.index(dedup_shuffle)
        < plan.index("partial_collect_list")
        < plan.index(album_shuffle)
    )
