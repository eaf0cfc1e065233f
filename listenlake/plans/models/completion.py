"""Predict the probability that a listen is completed.

The model is logistic: a base rate plus one effect each for the playback source, the user and the track.
Effects are fitted sequentially, each by an L2-regularised Newton step on the residuals of the earlier ones.
Each step is a single aggregation and the model is stored as three tables, so unlike a coefficient vector
it isn't limited by the number of users and tracks that fit on one machine.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get_json_object,
    greatest,
    least,
    lit,
    log,
    when,
)

from listenlake.functions.dates import timestamp
from listenlake.operators.joins import join_lookups, optional
from listenlake.session import materialize
from listenlake.sources.lake import Lake, Table, read_table

TRAINING_END = datetime(2025, 7, 1)

_FEATURE_COLUMNS = ("source", "user_id", "track_id")

# Precision of the zero-mean prior on each effect, equivalent to a standard deviation of 0.5 in log odds.
_L2_PENALTY = 4.0

# Clip log odds to this bound so that probabilities are never exactly 0 or 1.
_MAX_LOG_ODDS = 12.0


def predict_listen_completion(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on the listens before `training_end` and score those at or after it.

    Reports the log loss of the model and of a baseline that always predicts the training completion rate.
    """
    lake = Lake(spark, out_dir)
    listens = read_table(spark, data_dir, "listening_history")
    is_training = col("listened_at") < timestamp(training_end)
    base_rate = train_completion_model(lake, listens.filter(is_training))
    scores = (
        lake.table("completion_scores")
        .replace(score_completion(lake, listens.filter(~is_training)))
        .read()
    )
    metrics = scores.agg(
        count("completed").alias("labelled_listens"),
        _log_loss(col("p_completed")).alias("log_loss"),
        _log_loss(lit(base_rate)).alias("baseline_log_loss"),
    )
    lake.report("predict_listen_completion", metrics.first().asDict())
    return scores.select("listening_id", "p_completed")


def train_completion_model(lake: Lake, listens: DataFrame) -> float:
    """Fit the model on labelled listens and store it. Returns their smoothed completion rate."""
    examples = materialize(
        _select_features(listens.filter(col("completed").isNotNull()))
    )
    completed_count, total_count = examples.agg(
        count_if("completed"), count("*")
    ).first()
    base_rate = (completed_count + 0.5) / (total_count + 1)
    p = col("p_completed")
    newton_step = F.sum(col("completed").cast("int") - p) / (
        F.sum(p * (1 - p)) + _L2_PENALTY
    )
    effects: dict[str, DataFrame] = {}
    for feature in _FEATURE_COLUMNS:
        predictions = _predict(examples, base_rate, effects).filter(
            col(feature).isNotNull()
        )
        fitted = predictions.groupBy(feature).agg(
            newton_step.alias(f"{feature}_effect")
        )
        effects[feature] = (
            _effects_table(lake, feature).replace(fitted, base_rate=base_rate).read()
        )
    return base_rate


def score_completion(lake: Lake, listens: DataFrame) -> DataFrame:
    """Return (listening_id, p_completed, completed) using the stored model. The label is only passed through."""
    tables = {feature: _effects_table(lake, feature) for feature in _FEATURE_COLUMNS}
    effects = {feature: table.read() for feature, table in tables.items()}
    predictions = _predict(
        _select_features(listens),
        tables[_FEATURE_COLUMNS[0]].notes["base_rate"],
        effects,
    )
    return predictions.select(
        col("id").alias("listening_id"), "p_completed", "completed"
    )


def _effects_table(lake: Lake, feature: str) -> Table:
    return lake.table(f"completion_model/{feature}")


def _select_features(listens: DataFrame) -> DataFrame:
    source = get_json_object("context", "$.source").alias("source")
    return listens.select("id", source, "user_id", "track_id", "completed")


def _predict(
    examples: DataFrame, base_rate: float, effects: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `p_completed`. Feature values that are null or unseen in training have zero effect."""
    intercept = lit(math.log(base_rate / (1 - base_rate)))
    log_odds = sum(
        (coalesce(f"{feature}_effect", lit(0.0)) for feature in effects), intercept
    )
    clipped = greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    joined = join_lookups(
        examples, *[optional(table, feature) for feature, table in effects.items()]
    )
    return joined.withColumn("p_completed", 1 / (1 + exp(-clipped)))


def _log_loss(p: Column) -> Column:
    return avg(-log(when(col("completed"), p).when(~col("completed"), 1 - p)))
