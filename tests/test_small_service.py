"""Test reports against a synthetic dataset small enough to verify by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from listenlake.cli import find_jobs
from tests.support import assert_rows_match, write_parquet_tables

JOBS = find_jobs()
JAN = {day: datetime(2026, 1, day, 12) for day in range(1, 10)}
DAWN = date(2001, 1, 1)
DUSK = date(2005, 1, 1)
NOON = date(2010, 1, 1)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = dict(
    subscriptions=table(
        "id name price", (1, "Free", Decimal(0)), (2, "Plus", Decimal(10))
    ),
    genres=table("id name", (1, "Rock"), (2, "Pop"), (3, "Jazz")),
    users=table(
        "id username country subscription_id date_joined",
        (1, "ann", "RU", 2, date(2025, 12, 31)),
        (2, "bo", "RU", 1, date(2026, 2, 1)),
        (3, "cy", None, None, date(2026, 2, 2)),
    ),
    artists=table(
        "id name country start_year user_id",
        (1, "Ash", "RU", 1990, 1),
        (2, "Birch", "RU", 2000, None),
        (3, "Cedar", "US", None, 9),
    ),
    albums=table(
        "id title release_date artist_id genre_id",
        (1, "Dawn", DAWN, 1, 1),
        (2, "Dusk", DUSK, 2, 2),
        (3, "Noon", NOON, 1, 1),
    ),
    tracks=table(
        "id title duration_seconds album_id artist_id genre_id",
        (1, "b", 300, 1, 1, 1),
        (2, "a", 180, 1, 1, 1),
        (3, "c", 180, 2, 2, 2),
        (4, "d", 400, None, 2, None),
        (5, "e", None, 2, 2, None),
    ),
    listening_history=table(
        "id user_id track_id listened_at listen_duration completed",
        (1, 1, 1, JAN[1], dict(lo=0, hi=10), True),
        (2, 1, 1, JAN[2], dict(lo=0, hi=30), None),
        (3, 1, 3, None, None, True),
        (4, 3, 1, JAN[9], dict(lo=5, hi=2), False),
        (5, None, 9, JAN[9], None, True),
    ),
    track_likes=table(
        "id user_id track_id created_at",
        (1, 1, 1, JAN[3]),
        (2, 1, 1, JAN[4]),
        (3, 2, 3, JAN[5]),
    ),
    track_comments=table(
        "id user_id track_id content created_at parent_id",
        (1, 1, 1, "x", JAN[4], None),
        (2, 1, 2, "y", JAN[6], 1),
        (3, 3, 9, "z", None, 7),
    ),
    change_log=table(
        "seq table_name op user_id artist_id",
        (1, "artist_follows", "insert", 1, 1),
        (2, "artist_follows", "insert", 2, 1),
        (3, "artist_follows", "insert", 1, 2),
        (4, "artist_follows", "delete", 1, 2),
    ),
)

EXPECTED_CATALOG_RESULTS = dict(
    album_comparisons=[
        (1, "Dawn", DAWN, False, True, False),
        (2, "Dusk", DUSK, False, True, True),
        (3, "Noon", NOON, True, False, False),
    ],
    album_tracklists=[("Dawn", 2, 480, 300, "a, b"), ("Dusk", 2, 180, 180, "c, e")],
    albums_with_tracks=[
        (1, 1, "Dawn", "b", 2),
        (1, 2, "Dawn", "a", 2),
        (2, 3, "Dusk", "c", 2),
        (2, 5, "Dusk", "e", 2),
        (3, None, "Noon", None, 0),
        (None, 4, None, "d", None),
    ],
    artist_accounts=[
        (1, "Ash", 1, "ann"),
        (2, "Birch", None, None),
        (3, "Cedar", 9, None),
    ],
    artist_album_rollup=[
        ("album", "Ash", "Dawn", 2, 480),
        ("album", "Birch", "Dusk", 2, 180),
        ("artist", "Ash", None, 2, 480),
        ("artist", "Birch", None, 2, 180),
        ("total", None, None, 4, 660),
    ],
    artist_catalog_stats=[
        (1, "Ash", 2, 2, 180, False),
        (2, "Birch", 3, 1, 180, False),
        (3, "Cedar", 0, 0, None, False),
    ],
    artist_first_albums=[
        (1, 1, "Ash", DAWN, 1, "Dawn"),
        (1, 3, "Ash", NOON, 1, "Dawn"),
        (2, 2, "Birch", DUSK, 2, "Dusk"),
        (3, None, "Cedar", None, None, None),
    ],
    artist_origins=[
        (1, "Ash", "RU", 1990, False, True, True),
        (2, "Birch", "RU", 2000, False, False, False),
        (3, "Cedar", "US", None, False, False, False),
    ],
    artists_above_average=[
        (1, "Ash", 240.0, 2, False, True),
        (2, "Birch", 290.0, 1, True, False),
    ],
    genre_artist_duration_rollup=[
        ("artist", "Rock", "Ash", 2, 480),
        ("artist", "Pop", "Birch", 1, 180),
        ("genre", "Rock", None, 2, 480),
        ("genre", "Pop", None, 1, 180),
        ("total", None, None, 3, 660),
    ],
    genre_tracks=[(1, "b", 300), (2, "a", 180)],
    long_track_genres=[("Rock", 2, 240.0, True)],
    track_count_grouping_sets=[
        ("artist_album", "artist", "Ash", 2),
        ("artist_album", "artist", "Birch", 2),
        ("artist_album", "album", "Dawn", 2),
        ("artist_album", "album", "Dusk", 2),
        ("genre_artist", "genre", "Rock", 2),
        ("genre_artist", "genre", "Pop", 1),
        ("genre_artist", "artist", "Ash", 2),
        ("genre_artist", "artist", "Birch", 1),
    ],
    track_length_comparisons=[
        (1, "medium", True, False, True, True),
        (2, "medium", False, False, False, False),
        (3, "medium", False, False, False, False),
        (4, "long", True, True, True, True),
        (5, "long", False, False, False, False),
    ],
    track_length_order=[
        (2, 180, 1, 1, None, 180, 3, 1, 2),
        (3, 180, 2, 1, 0, 360, 1, 1, 2),
        (1, 300, 3, 2, 120, 480, 4, 2, 2),
        (4, 400, 4, 3, 100, 700, 5, None, None),
        (5, None, 5, 4, None, 400, None, 2, 2),
    ],
    track_like_ranks=[
        (1, "b", 2, 1),
        (3, "c", 1, 2),
        (2, "a", 0, 3),
        (4, "d", 0, 3),
        (5, "e", 0, 3),
    ],
    track_popularity=[(1, "b", 2, 3, 1), (3, "c", 1, 1, 2)],
    tracks_matching_anchor=[(2, "a", 1, 1)],
    tracks_with_comments=[
        (1, 1, "b", "x", JAN[4], 1),
        (2, 2, "a", "y", JAN[6], 1),
        (3, None, "c", None, None, 0),
        (4, None, "d", None, None, 0),
        (5, None, "e", None, None, 0),
        (None, 3, None, "z", None, None),
    ],
)

EXPECTED_AUDIENCE_RESULTS = dict(
    album_fans=[(1, 1, "ann", 1), (2, 2, "bo", 1)],
    artist_followers=[(1, "Ash", 2), (2, "Birch", 0), (3, "Cedar", 0)],
    artists_heard_and_discussed=[(1, 1, "ann", "Ash")],
    comment_threads=[(1, 1, 0, 2), (2, 1, 1, 2), (3, None, None, None)],
    comments_after_all_likes=[(2, 1, JAN[6], JAN[4]), (3, 3, None, None)],
    country_plan_matrix=[
        ("RU", 1, "Free", 1, 0, 5.0),
        ("RU", 2, "Plus", 1, 10, 5.0),
        (None, 1, "Free", 0, 0, None),
        (None, 2, "Plus", 0, 0, None),
    ],
    genre_plan_matrix=[
        (1, 1, "Rock", "Free", 0),
        (1, 2, "Rock", "Plus", 2),
        (2, 1, "Pop", "Free", 0),
        (2, 2, "Pop", "Plus", 1),
        (3, 1, "Jazz", "Free", 0),
        (3, 2, "Jazz", "Plus", 0),
    ],
    heaviest_listeners=[(1, 1, "ann", 3), (2, 3, "cy", 1)],
    keen_likers=[(1, "ann", 2)],
    liked_tracks=[
        (1, 1, "ann", 1, "b", JAN[3]),
        (2, 1, "ann", 1, "b", JAN[4]),
        (3, 2, "bo", 3, "c", JAN[5]),
    ],
    listen_length_centered_avg=[
        (1, JAN[1], 10, 20.0),
        (2, JAN[2], 30, 20.0),
        (4, JAN[9], 0, 0.0),
        (5, JAN[9], None, 0.0),
    ],
    listeners_without_likes=[(3, "cy")],
    listens_with_track_and_like=[
        (1, 1, 1, "ann", "b", True),
        (2, 1, 1, "ann", "b", True),
        (3, 1, 3, "ann", "c", False),
        (4, 3, 1, "cy", "b", False),
        (5, None, 9, None, None, False),
    ],
    months_since_signup=[
        (1, date(2025, 12, 1), 0),
        (1, date(2026, 1, 1), 1),
        (1, date(2026, 2, 1), 2),
        (2, date(2026, 2, 1), 0),
    ],
    plan_revenue=[(1, "Free", 0, 1, 0, 0, 5.0, 10), (2, "Plus", 10, 1, 10, 0, 5.0, 10)],
    unheard_album_tracks=[(1, 1, 1, 1, 2), (1, 2, 1, 1, 5), (3, 1, 1, 1, 2)],
    unplayed_tracks_of_followed_artists=[(2, "a", 1, 2)],
    user_listen_sequence=[
        (1, 1, JAN[1], 1, JAN[2]),
        (2, 1, JAN[2], 2, JAN[2]),
        (3, 1, None, 3, JAN[2]),
        (4, 3, JAN[9], 1, JAN[9]),
    ],
    user_listening_totals=[
        (1, 3, 780, 260, 2),
        (2, 0, 0, None, 1),
        (3, 1, 300, 300, 0),
    ],
    user_subscription_status=[
        (1, "ann", "Plus", 10, "paid", True),
        (2, "bo", "Free", 0, "free", False),
        (3, "cy", None, None, "free", False),
    ],
    user_track_overlaps=[
        (1, 1, True, True),
        (1, 3, False, False),
        (2, 3, False, False),
        (3, 1, False, False),
    ],
    users_in_artist_country=[(1, "ann", "RU"), (2, "bo", "RU")],
    users_per_country=[("RU", 2), (None, 1)],
)

EXPECTED_WAREHOUSE_RESULTS = dict(
    check_foreign_keys=[
        ("artists", "user_id", 3, 9),
        ("listening_history", "track_id", 5, 9),
        ("track_comments", "track_id", 3, 9),
        ("track_comments", "parent_id", 3, 7),
    ],
    check_unique_keys=[("track_likes", 1, 1, 2), ("track_likes", 2, 1, 2)],
    daily_listens_trailing=[
        (JAN[1].date(), 1, 1),
        (JAN[2].date(), 1, 2),
        (JAN[9].date(), 2, 3),
    ],
    fact_listening_monthly=[
        (1, 202601, 20260101, 1, 1, 1, JAN[1], None, None, "normal", True, 1, 1),
        (2, 202601, 20260102, 1, 1, 1, JAN[2], None, None, "normal", True, 1, 1),
        (4, 202601, 20260109, 3, 1, 1, JAN[9], None, None, "normal", False, 1, 0),
    ],
    partition_tracks_by_genre=[
        (1, "rock", "Rock", "b", 300, 1, 1, None, None),
        (2, "rock", "Rock", "a", 180, 1, 1, None, None),
        (3, "pop", "Pop", "c", 180, 2, 2, None, None),
        (4, "other", "Other", "d", 400, 2, None, None, None),
        (5, "other", "Other", "e", None, 2, 2, None, None),
    ],
)

EXPECTED_RESULTS = (
    EXPECTED_CATALOG_RESULTS | EXPECTED_AUDIENCE_RESULTS | EXPECTED_WAREHOUSE_RESULTS
)


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    return write_parquet_tables(tmp_path_factory.mktemp("service"), **TABLES)


def assert_job_results(spark, data_dir: str, **expected_by_job: list[tuple]) -> None:
    for job_name, expected_rows in expected_by_job.items():
        assert_rows_match(JOBS[job_name](spark, data_dir), expected_rows)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_returns_expected_rows(spark, service, name):
    assert_rows_match(JOBS[name](spark, service), EXPECTED_RESULTS[name])


def test_dashboard_handles_duplicate_scrape_and_counter_reset(spark, tmp_path):
    timestamps = {
        second: JAN[1] + timedelta(seconds=second) for second in range(0, 330, 15)
    }
    stats = table(
        "instance query_id query scraped_at calls rows_total cpu_seconds active_sessions",
        ("a", 1, " select 1", timestamps[0], 10, 1, 1.0, 2),
        *[("a", 1, " select 1", timestamps[15], 40, 2, 4.0, 3)] * 2,
        ("a", 1, " select 1", timestamps[30], 15, 3, 1.5, None),
        ("a", 2, "WITH x", timestamps[60], 5, 5, 1.0, 7),
    )
    three_sample_rates = [
        (timestamps[second], 1, 150.0) for second in range(30, 301, 15)
    ]
    assert_job_results(
        spark,
        write_parquet_tables(tmp_path, statement_stats=stats),
        statement_verb_totals=[
            ("a", timestamps[0], "SELECT", 10, 1),
            ("a", timestamps[15], "SELECT", 40, 2),
            ("a", timestamps[30], "SELECT", 15, 3),
        ],
        verb_call_rates=[
            ("a", "SELECT", timestamps[0], None),
            ("a", "SELECT", timestamps[15], 2.0),
            ("a", "SELECT", timestamps[30], 1.5),
        ],
        mean_cpu_rate=[
            (timestamps[15], 1, 200.0),
            *three_sample_rates,
            (timestamps[315], 1, 100.0),
        ],
        latest_active_sessions=[
            ("a", 1, timestamps[0], timestamps[15], 3),
            ("a", 2, timestamps[60], timestamps[60], 7),
        ],
    )


def test_set_overwrites_score_and_delete_clears_user_fields(spark, tmp_path):
    score_ops = [
        (1, "add", 1, 9),
        (2, "set", 1, 2),
        (3, "add", 1, 3),
        (3, "add", 1, 3),
        (4, "add", 2, 5),
    ]
    score_changes = table(
        "seq table_name op track_id new_row",
        *[
            (seq, "track_scores", op, track, dict(board="top", score=Decimal(n)))
            for seq, op, track, n in score_ops
        ],
    )
    user_changes = table(
        "seq table_name op user_id set_columns new_row",
        (5, "users", "insert", 1, ["username"], dict(username="ann")),
        (6, "users", "delete", 1, None, None),
        (
            7,
            "users",
            "update",
            1,
            ["email", "country"],
            dict(username="unsupplied", country="DE"),
        ),
        (8, "users", "insert", 2, ["username"], dict(username="bo")),
        (9, "users", "delete", 2, None, None),
    )
    assert_job_results(
        spark,
        write_parquet_tables(tmp_path, change_log=score_changes + user_changes),
        chart_leaderboards=[("top", 2, 5, 0, 2), ("top", 1, 5, 1, 2)],
        latest_user_fields=[("user:1", None, None, "DE", 2)],
    )


def test_attribute_searches(spark, tmp_path):
    users = table(
        "id username country preferences favorite_genres",
        (1, "user_12", "US", '{"lang": ["ja"]}', [2]),
        (2, "userx1", "UK", '{"lang": "en", "lang": "ja"}', [None, 5]),
    )
    tracks = table(
        "id title metadata tags",
        (1, "a", '{"explicit": true}', []),
        (2, "b", '{"explicit": "true"}', ["live", "rock", None]),
    )
    assert_job_results(
        spark,
        write_parquet_tables(tmp_path, users=users, tracks=tracks),
        user_segment_search=[
            ("country_us", 1, "user_12", 2),
            ("name_prefix", 1, "user_12", 2),
            ("lang_ja", 2, "userx1", None),
            ("genres_1_5", 2, "userx1", None),
        ],
        track_attribute_search=[
            ("explicit", 1, "a"),
            ("only_rock_or_live", 1, "a"),
            ("has_rock", 2, "b"),
            ("has_rock_and_live", 2, "b"),
        ],
    )


def test_nearest_listens_break_ties_by_id(spark, tmp_path):
    coordinates = [(4.0, 3.0), (3.0, 4.0), (0.0, 1.0), (None, 0.0), (float("nan"), 0.0)]
    listens = [
        dict(id=listen_id, user_id=1, location=dict(x=x, y=y))
        for listen_id, (x, y) in enumerate(coordinates, 1)
    ]
    nearest_df = JOBS["nearest_listens"](
        spark,
        write_parquet_tables(tmp_path, listening_history=listens),
        x=0.0,
        y=0.0,
        k=2,
    )
    assert_rows_match(nearest_df, [(1, 3, 1, 0.0, 1.0, 1.0), (2, 1, 1, 4.0, 3.0, 5.0)])
