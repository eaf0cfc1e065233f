"""Validate approximate aggregates against exact results and model predictions against held-out listens."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from unittest import mock

import pytest

from listenlake.plans.models import recommendations
from listenlake.plans.models.completion import (
    TRAINING_END,
    predict_listen_completion,
    score_completion,
)
from listenlake.plans.models.recommendations import PRIOR_LISTENS, recommend_tracks
from listenlake.plans.models.sketches import (
    approx_genre_listeners,
    approx_listen_length_quantiles,
)
from listenlake.sources.lake import read_table
from tests.support import (
    assert_rows_match,
    read_exported_rows,
    shared_data_dir,
    write_parquet_tables,
)


@pytest.fixture(scope="module")
def history():
    return shared_data_dir("sf0.01")


def split_train_test(data_dir):
    dated_rows = [
        row
        for row in read_exported_rows(data_dir, "listening_history")
        if row["listened_at"]
    ]
    train_rows = [row for row in dated_rows if row["listened_at"] < TRAINING_END]
    return train_rows, [row for row in dated_rows if row["listened_at"] >= TRAINING_END]


def get_genre_by_track(data_dir):
    return {
        track["id"]: track["genre_id"]
        for track in read_exported_rows(data_dir, "tracks")
    }


def get_training_pairs(data_dir):
    user_ids = {user["id"] for user in read_exported_rows(data_dir, "users")}
    genre_by_track = get_genre_by_track(data_dir)
    pairs = [(row["user_id"], row["track_id"]) for row in split_train_test(data_dir)[0]]
    return [
        (user, track)
        for user, track in pairs
        if user in user_ids and track in genre_by_track
    ]


@pytest.mark.parametrize("scale", ["awkward", "sf0.1"])
def test_approx_listener_counts_are_within_tolerance(spark, awkward, scale):
    input_dir = awkward if scale == "awkward" else shared_data_dir(scale)
    genre_names = {
        genre["id"]: genre["name"] for genre in read_exported_rows(input_dir, "genres")
    }
    genre_by_track = get_genre_by_track(input_dir)
    listeners = defaultdict(list)
    for row in read_exported_rows(input_dir, "listening_history"):
        genre_name = genre_names.get(genre_by_track.get(row["track_id"]))
        listened_at = row["listened_at"]
        if None not in (genre_name, listened_at, row["user_id"]):
            for period in (f"{listened_at:%Y-%m}", f"{listened_at:%Y}", "all"):
                listeners[genre_name, period].append(row["user_id"])

    estimates = approx_genre_listeners(spark, input_dir).collect()

    assert {row[:2]: row.listens for row in estimates} == {
        key: len(users) for key, users in listeners.items()
    }
    for row in estimates:
        assert row.approx_listeners == pytest.approx(
            len(set(listeners[row[:2]])), rel=0.05, abs=2
        )


def test_approx_listener_counts_ignore_duplicates_and_row_order(spark, tmp_path):
    def estimate_listeners(subdir, user_ids):
        listens = [
            dict(id=i, user_id=user, track_id=1, listened_at=TRAINING_END)
            for i, user in enumerate(user_ids)
        ]
        catalog_tables = dict(
            genres=[dict(id=1, name="Rock")], tracks=[dict(id=1, title="t", genre_id=1)]
        )
        input_dir = write_parquet_tables(
            tmp_path / subdir, listening_history=listens, **catalog_tables
        )
        return approx_genre_listeners(spark, input_dir).drop("listens")

    user_ids = range(30_000)
    assert_rows_match(
        estimate_listeners("twice", [*reversed(user_ids), *user_ids]),
        estimate_listeners("once", user_ids),
    )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    durations_by_platform = defaultdict(list)
    for row in read_exported_rows(data_dir, "listening_history"):
        bounds = row["listen_duration"]
        if bounds and None not in bounds.values():
            durations_by_platform[row["platform"]].append(
                max(bounds["hi"] - bounds["lo"], 0)
            )

    estimates = approx_listen_length_quantiles(spark, data_dir).collect()

    assert {row.platform: row.listens for row in estimates} == {
        key: len(durations) for key, durations in durations_by_platform.items()
    }
    for platform, count, *quantiles in estimates:
        sorted_durations = sorted(durations_by_platform[platform])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_durations
            assert bisect_left(sorted_durations, value) <= (probability + 0.005) * count
            assert (
                bisect_right(sorted_durations, value) >= (probability - 0.005) * count
            )


def test_completion_model_outperforms_constant_baseline_on_holdout(
    spark, history, lake
):
    train_rows, test_rows = split_train_test(history)
    labels = [row["completed"] for row in train_rows if row["completed"] is not None]
    scores = dict(predict_listen_completion(spark, history, lake.root).collect())

    def log_loss(predict_proba):
        labeled_rows = [row for row in test_rows if row["completed"] is not None]
        return -sum(
            math.log(predict_proba(row) if row["completed"] else 1 - predict_proba(row))
            for row in labeled_rows
        ) / len(labeled_rows)

    base_rate = sum(labels) / len(labels)
    model_loss = log_loss(lambda row: scores[row["id"]])
    baseline_loss = log_loss(lambda row: base_rate)
    assert model_loss < 0.97 * baseline_loss
    report = lake.last_report("predict_listen_completion")
    assert (report["log_loss"], report["baseline_log_loss"]) == pytest.approx(
        (model_loss, baseline_loss), rel=1e-3
    )


def test_all_holdout_listens_are_scored_without_target_leakage(
    spark, data_dir, lake, tmp_path
):
    train_rows, test_rows = split_train_test(data_dir)
    scores_df = predict_listen_completion(spark, data_dir, lake.root)
    assert sorted(
        listen_id for listen_id, p in scores_df.collect() if 0 < p < 1
    ) == sorted(row["id"] for row in test_rows)

    masked_rows = [
        dict(row, completed=None, skip_position=None, listen_duration=None)
        for row in test_rows
    ]
    masked_dir = write_parquet_tables(
        tmp_path / "blind", listening_history=train_rows + masked_rows
    )
    assert_rows_match(predict_listen_completion(spark, masked_dir), scores_df)
    saved_model_scores_df = score_completion(
        lake, read_table(spark, masked_dir, "listening_history")
    ).drop("completed")
    assert_rows_match(
        saved_model_scores_df.join(scores_df, "listening_id", "left_semi"), scores_df
    )


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    pairs = get_training_pairs(data_dir)
    genre_by_track = get_genre_by_track(data_dir)
    user_counts = Counter(user for user, _ in pairs)
    track_counts = Counter(track for _, track in pairs)
    genre_counts = Counter(genre_by_track[track] for _, track in pairs)
    user_genre_counts = Counter((u, genre_by_track[t]) for u, t in pairs)
    played_pairs, expected = set(pairs), []
    for user, total in user_counts.items():
        weights = {
            genre: user_genre_counts[user, genre] / listens + PRIOR_LISTENS / len(pairs)
            for genre, listens in genre_counts.items()
        }
        scores = {
            t: n * weights[genre_by_track[t]] / (total + PRIOR_LISTENS)
            for t, n in track_counts.items()
        }
        top_tracks = sorted(
            (-score, track)
            for track, score in scores.items()
            if (user, track) not in played_pairs
        )[:10]
        expected += [
            (user, position, track, -score)
            for position, (score, track) in enumerate(top_tracks, 1)
        ]

    with mock.patch.object(recommendations, "_PLACES_PER_ROW", 4):
        assert_rows_match(recommend_tracks(spark, data_dir), expected)


def test_recommendations_outperform_popularity_baseline_on_holdout(
    spark, history, lake
):
    pairs = get_training_pairs(history)
    played_pairs = set(pairs)
    test_pairs = {
        (row["user_id"], row["track_id"]) for row in split_train_test(history)[1]
    }
    track_counts = Counter(track for _, track in pairs)
    ranked_tracks = sorted(
        track_counts, key=lambda track: (-track_counts[track], track)
    )
    baseline_recs = set()
    for user in {user for user, _ in pairs}:
        baseline_recs.update(
            [
                (user, track)
                for track in ranked_tracks
                if (user, track) not in played_pairs
            ][:10]
        )

    model_recs = {
        (row.user_id, row.track_id)
        for row in recommend_tracks(spark, history, lake.root).collect()
    }

    hits = len(model_recs & test_pairs)
    baseline_hits = len(baseline_recs & test_pairs)
    assert hits > baseline_hits
    assert lake.last_report("recommend_tracks") == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }
