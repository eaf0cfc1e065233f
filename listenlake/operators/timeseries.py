"""Sliding windows, counter rates and sessionization, each linear in the number of rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    make_interval,
    sequence,
    session_window,
    try_divide,
    when,
)

from listenlake.functions.dates import MICROSECOND, floor_time, from_micros, to_micros
from listenlake.functions.numbers import ceil_to, floor_to, integer_divide
from listenlake.operators.ordering import lag, running_sum, with_window_measures

# Each time bucket spans this many windows; rows in its last window are replicated into the next bucket.
_WINDOWS_PER_BUCKET = 8


def with_overlapping_time_buckets(df: DataFrame, time: Column, reach: int) -> DataFrame:
    """Assign rows to overlapping time buckets that can each compute windows with a lookback of `reach`.

    Adds the integer `_time`, the bucket `_stretch` to partition by, and `_own`, which is false for rows
    replicated from the end of the previous bucket.
    """
    bucket_size = _WINDOWS_PER_BUCKET * max(reach, 1)
    primary_bucket = floor_to(col("_time"), bucket_size)
    last_bucket = floor_to(col("_time") + reach, bucket_size)
    return (
        df.withColumn("_time", time)
        .withColumn(
            "_stretch", explode(sequence(primary_bucket, last_bucket, lit(bucket_size)))
        )
        .withColumn("_own", col("_stretch") == primary_bucket)
    )


def centered_mean(
    df: DataFrame, *, row_id: str, time: str, value: str, reach: timedelta, name: str
) -> DataFrame:
    """Return (row_id, time, value, name) with the moving average of the integer `value` within `reach` either side.

    A RANGE frame would re-aggregate the whole frame for every row, in one task. Instead, a sweep line adds each
    value to a running sum `reach` before its time and subtracts it `reach` after; each row reads the sum at its time.
    """
    add_event, read_event, remove_event = -1, 0, 1
    event_type = col("_step")
    # Three ticks per microsecond order the events as add, read, remove, making both window bounds inclusive.
    tick = (col("_micros") + event_type * (reach // MICROSECOND)) * 3 + event_type
    events = (
        df.filter(col(time).isNotNull())
        .select(row_id, value, to_micros(col(time)).alias("_micros"))
        .withColumn(
            "_step",
            explode(lit([add_event, read_event, remove_event]).cast("array<bigint>")),
        )
        .filter(col(value).isNotNull() | (event_type == read_event))
        .select(row_id, value, event_type, tick.alias("_tick"))
    )
    running_totals = with_window_measures(
        events,
        order=["_tick", row_id],
        _sum=running_sum(-event_type * col(value)),
        _count=running_sum(-event_type),
    )
    event_time = from_micros(integer_divide(col("_tick"), lit(3)))
    mean = try_divide("_sum", "_count")
    return running_totals.filter(event_type == read_event).select(
        row_id, event_time.alias(time), value, mean.alias(name)
    )


def counter_increase(previous: Column, current: Column) -> Column:
    """Return the increase of a cumulative counter, treating a decrease as a reset to zero."""
    return when(current < previous, current).otherwise(current - previous)


def rate_at_samples(
    samples: DataFrame,
    *,
    series: Sequence[str],
    time: str,
    counter: str,
    reach: timedelta,
    name: str,
) -> DataFrame:
    """Add the counter's per-second rate over the inclusive trailing window of `reach` ending at each sample.

    The rate is null if the window contains a single sample. Timestamps must be unique within a series.
    """
    reach_micros = reach // MICROSECOND
    window = Window.partitionBy(*series, "_stretch").orderBy("_time")
    deltas = with_overlapping_time_buckets(
        samples, to_micros(col(time)), reach_micros
    ).withColumns(
        {
            "_increase": counter_increase(col(counter), lead(counter).over(window)),
            "_elapsed": lead("_time").over(window) - col("_time"),
        }
    )

    def sum_through_offset(column: str, offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(column).over(frame), lit(0))

    def sum_over_lookback(column: str) -> Column:
        return sum_through_offset(column, -1) - sum_through_offset(
            column, -reach_micros - 1
        )

    rate = try_divide(
        sum_over_lookback("_increase"), sum_over_lookback("_elapsed") / 1e6
    )
    return deltas.withColumn(name, rate).filter("_own").select(*samples.columns, name)


def rate_on_grid(
    samples: DataFrame,
    *,
    series: Sequence[str],
    time: str,
    counter: str,
    reach: timedelta,
    step: timedelta,
) -> DataFrame:
    """Return (series, grid_time, rate): the counter's per-second rate over `reach` at every multiple of `step`.

    A row is emitted when the trailing window contains at least two samples of a series. Samples are deduplicated.
    """
    reach_micros = reach // MICROSECOND
    step_micros = step // MICROSECOND
    readings = samples.select(
        *series, to_micros(col(time)).alias("_time"), col(counter).alias("_total")
    )
    lagged_readings = with_window_measures(
        readings.distinct(),
        by=series,
        order=["_time"],
        profile=readings,
        _since=lag("_time"),
        _was=lag("_total"),
    )
    first_grid_time = ceil_to(col("_time"), step_micros)
    last_grid_time = floor_to(col("_since") + reach_micros, step_micros)
    increase = counter_increase(col("_was"), col("_total"))
    return (
        lagged_readings.filter(first_grid_time <= last_grid_time)
        .withColumn(
            "_grid",
            explode(sequence(first_grid_time, last_grid_time, lit(step_micros))),
        )
        .groupBy(*series, "_grid")
        .agg(
            (F.sum(increase) / ((F.max("_time") - F.min("_since")) / 1e6)).alias("rate")
        )
        .select(*series, from_micros(col("_grid")).alias("grid_time"), "rate")
    )


def build_partial_sessions(
    events: DataFrame, *, key: str, time: str, gap: timedelta
) -> DataFrame:
    """Aggregate events into (key, started_at, expires_at, events) per key and tumbling window of length `gap`.

    Events in the same window always share a session, so they are pre-aggregated before the shuffle. Even
    a hot key produces at most one partial session per window.
    """
    return (
        events.groupBy(key, floor_time(col(time), gap))
        .agg(
            F.min(time).alias("started_at"),
            (F.max(time) + lit(gap)).alias("expires_at"),
            count("*").alias("events"),
        )
        .select(key, "started_at", "expires_at", "events")
    )


def merge_sessions(sessions: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Merge each key's overlapping or adjacent sessions, partial or full, computing `extra_aggs` for each result."""
    duration_seconds = (col("expires_at") - col("started_at")).cast("decimal(18,6)")
    session = session_window("started_at", make_interval(secs=duration_seconds)).alias(
        "session"
    )
    merged = sessions.groupBy(key, session).agg(
        F.sum("events").alias("events"), *extra_aggs
    )
    bounds = {"started_at": col("session.start"), "expires_at": col("session.end")}
    return merged.withColumns(bounds).drop("session")
