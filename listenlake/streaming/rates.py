"""Incrementally maintain write rates (statements per second) from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hour,
    lit,
    make_dt_interval,
)
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.dates import date_key
from listenlake.functions.predicates import is_one_of
from listenlake.session import materialize
from listenlake.sources.lake import Lake, Table
from listenlake.streaming.feeds import follow
from listenlake.streaming.state import (
    compact_if_due,
    replace_rows_by_key,
    collect_partition_values,
)

# A call is a single statement, regardless of how many rows it wrote.
CALL_KEY = ["batch_id", "op", "changed_at"]
_WINDOW_KEY = ["op", "window_start"]
_WINDOW_SECONDS, _SLIDE_SECONDS = 30, 15


def compute_window_rates(calls: DataFrame) -> DataFrame:
    """Aggregate deduplicated calls into (op, window_start, calls, calls_per_second) per non-empty sliding window."""
    window = F.window(
        "changed_at", f"{_WINDOW_SECONDS} seconds", f"{_SLIDE_SECONDS} seconds"
    )
    counts = calls.groupBy("op", window).agg(count("*").alias("calls"))
    calls_per_second = (col("calls") / _WINDOW_SECONDS).alias("calls_per_second")
    return counts.select(
        "op", col("window.start").alias("window_start"), "calls", calls_per_second
    )


def maintain_write_rates(
    lake: Lake, log_feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates rates per operation type, including arbitrarily late rows. Read with `write_rates`.

    Calls are deduplicated and stored. Windows affected by a batch are recomputed from the stored calls for the
    hours they span, and only their daily rate partitions are rewritten. Both steps are idempotent.
    """
    event_time = col("changed_at")
    window_size = make_dt_interval(secs=lit(_WINDOW_SECONDS))
    stream_df = log_feed.select(*CALL_KEY, _hour_key(event_time).alias("hour_key"))
    calls = lake.table("write_calls", sort_by=["hour_key"])
    rates = _rates_table(lake)
    if not rates.exists:
        calls.empty(stream_df.schema.toDDL())
        rates.empty(
            "op string, window_start timestamp_ntz, calls bigint, calls_per_second double"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_hours = collect_partition_values(
            batch_df,
            explode(
                array(
                    _hour_key(event_time - window_size),
                    _hour_key(event_time + window_size),
                )
            ),
        )
        if not affected_hours:
            return
        hour_filter = is_one_of("hour_key", affected_hours)
        calls.append(
            batch_df.distinct().join(
                calls.read().filter(hour_filter), CALL_KEY, "left_anti"
            )
        )
        updated_rates = compute_window_rates(calls.read().filter(hour_filter)).join(
            compute_window_rates(batch_df), _WINDOW_KEY, "left_semi"
        )
        updated_rates = materialize(updated_rates)
        replace_rows_by_key(rates, updated_rates.select(*_WINDOW_KEY), updated_rates)
        compact_if_due(calls, lambda df: df.repartitionByRange("hour_key", "batch_id"))

    return follow(stream_df, lake, "write_rates", process_batch, every)


def write_rates(lake: Lake) -> DataFrame:
    """Return the write rates as of the last committed batch."""
    return _rates_table(lake).read()


def _rates_table(lake: Lake) -> Table:
    return lake.table(
        "write_rates", partition_by=date_key("window_start"), sort_by=["window_start"]
    )


def _hour_key(timestamp: Column) -> Column:
    return date_key(timestamp).cast("bigint") * 100 + hour(timestamp)
