"""Recommend tracks that a user hasn't played yet.

A track's score estimates the probability that it is the user's next listen: the user's affinity for its
genre times the track's share of that genre's listens. Affinity is the genre's share of the user's
listens, smoothed toward its global share.

All users rank tracks in the same order within a genre, and likewise across genres they have never played.
Each such ranking is a candidate pool (the `shelf` column). A user's top k unplayed tracks are therefore among
the first k unplayed ones in each of their genre pools and in the all-tracks pool. Only those candidates are
scored, which gives exactly the same result as scoring every track for every user.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    when,
)

from listenlake.functions.dates import timestamp
from listenlake.operators.joins import (
    select_with_join_key,
    join_lookups,
    present_in,
    required,
)
from listenlake.operators.ordering import (
    descending,
    group_sum,
    row_number,
    top_k_per_group,
    with_window_measures,
)
from listenlake.plans.models.completion import TRAINING_END
from listenlake.session import materialize, run_concurrently
from listenlake.sources.lake import Lake, read_tables

_ALL_TRACKS_POOL = "all"
_USER_TRACK_KEY = ["user_id", "track_id"]

# Weight of the global genre prior, as a pseudo-count of the user's listens.
PRIOR_LISTENS = 5.0

# Long rank ranges in a pool are split into chunks of this size to spread them across partitions.
_PLACES_PER_ROW = 1024


def recommend_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_end: datetime = TRAINING_END,
    k: int = 10,
) -> DataFrame:
    """Write `k` recommendations for every known user who listened to a known track before `training_end`.

    Reports hits (recommendations played in the holdout period) for the model and for a popularity baseline.
    """
    lake = Lake(spark, out_dir)
    listens, users, tracks = read_tables(
        spark, data_dir, "listening_history", "users", "tracks"
    )
    is_training = col("listened_at") < timestamp(training_end)
    training = join_lookups(
        listens.filter(is_training),
        required(select_with_join_key(tracks, "track_id", "genre_id"), "track_id"),
        present_in(select_with_join_key(users, "user_id"), "user_id"),
    )
    candidates = materialize(score_candidates(training, k))
    top_tracks = _best(
        candidates.groupBy(*_USER_TRACK_KEY).agg(F.max("score").alias("score")), k
    )
    recommended = lake.table("recommendations").replace(top_tracks).read()

    baseline = _best(candidates.filter(col("shelf") == _ALL_TRACKS_POOL), k)
    predictions = recommended.select(
        *_USER_TRACK_KEY, lit(True).alias("personal")
    ).union(baseline.select(*_USER_TRACK_KEY, lit(False)))
    hits = predictions.join(
        listens.filter(~is_training).select(*_USER_TRACK_KEY).distinct(),
        _USER_TRACK_KEY,
        "left_semi",
    ).agg(
        count_if("personal").alias("hits"),
        count_if(~col("personal")).alias("baseline_hits"),
    )
    lake.report("recommend_tracks", hits.first().asDict())
    return recommended


def score_candidates(training: DataFrame, k: int) -> DataFrame:
    """Return (user_id, track_id, shelf, score) for at least the top `k` unplayed tracks per user and pool.

    Candidates from the all-tracks pool are scored as if the user had never played their genre, which is a
    lower bound on their true score.
    """
    play_counts = materialize(
        training.groupBy(*_USER_TRACK_KEY, "genre_id").agg(count("*").alias("listens"))
    )
    genre_pool = concat_ws(" ", lit("genre"), col("genre_id"))
    pool_plays = play_counts.withColumn(
        "shelf", explode(array(genre_pool, lit(_ALL_TRACKS_POOL)))
    )
    ranked_tracks, affinities = run_concurrently(
        training.sparkSession,
        lambda: _rank_tracks_by_pool(pool_plays),
        lambda: _compute_user_affinities(pool_plays),
    )

    max_rank = col("tracks_played") + k
    chunk_start = col("first_place")
    candidate_ranks = (
        affinities.withColumn(
            "first_place", explode(sequence(lit(1), max_rank, lit(_PLACES_PER_ROW)))
        )
        .repartition("user_id", "first_place")
        .withColumn(
            "place",
            explode(
                sequence(
                    chunk_start, least(chunk_start + _PLACES_PER_ROW - 1, max_rank)
                )
            ),
        )
    )
    user_genre_listens = when(col("shelf") == _ALL_TRACKS_POOL, 0).otherwise(
        col("own_listens")
    )
    weight = (
        user_genre_listens / col("shelf_listens")
        + PRIOR_LISTENS / play_counts.agg(F.sum("listens")).scalar()
    )
    score = col("track_listens") * weight / (col("user_listens") + PRIOR_LISTENS)
    return (
        join_lookups(
            candidate_ranks, required(ranked_tracks, "shelf", "place"), row_id="user_id"
        )
        .select(*_USER_TRACK_KEY, "shelf", score.alias("score"))
        .join(play_counts, _USER_TRACK_KEY, "left_anti")
    )


def _rank_tracks_by_pool(pool_plays: DataFrame) -> DataFrame:
    """Rank each pool's tracks, most played first. Returns (shelf, place, track_id, track_listens, shelf_listens)."""
    totals = materialize(
        pool_plays.groupBy("shelf", "track_id").agg(
            F.sum("listens").alias("track_listens")
        )
    )
    order = [descending("track_listens"), "track_id"]
    return with_window_measures(
        totals,
        by=["shelf"],
        order=order,
        place=row_number(),
        shelf_listens=group_sum("track_listens"),
    )


def _compute_user_affinities(pool_plays: DataFrame) -> DataFrame:
    """Return (user_id, shelf, own_listens, tracks_played, user_listens) for each pool a user has played from."""
    per_pool = materialize(
        pool_plays.groupBy("user_id", "shelf").agg(
            F.sum("listens").alias("own_listens"), count("*").alias("tracks_played")
        )
    )
    per_user = per_pool.filter(col("shelf") == _ALL_TRACKS_POOL)
    return per_pool.join(
        per_user.select("user_id", col("own_listens").alias("user_listens")), "user_id"
    )


def _best(scored: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(scored, "user_id", k, desc("score"), asc("track_id"))
    return ranked.select("user_id", "position", "track_id", "score")
