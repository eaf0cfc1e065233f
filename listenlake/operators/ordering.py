"""Window functions over a whole table, or over groups of any size, without sorting a group in one task.

A large group is range-partitioned into blocks by its sort key. Each block gets an ordinary window, and the state
it needs from the rest of its group (a row count, a sum, an adjacent value) comes from one summary row per block.
Block assignment depends only on a row's values, so retries are deterministic and rows are shuffled only once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from listenlake.session import get_shuffle_partitions

_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 16_384

# Keys sampled per block to choose the block bounds. The bounds affect load balance, not the result.
_KEYS_PER_BLOCK = 16

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


class WindowMeasure(NamedTuple):
    """A window function evaluated in three phases.

    `summary` aggregates a block. `carry` computes the state each block needs from those summaries, using a
    window over the blocks of a group. `finish` combines that state (null if the group is not split) with a
    window over the rows of the block.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number."""
    return WindowMeasure(
        count("*"),
        _sum_preceding_blocks,
        lambda carry, window: _coalesce_zero(carry) + F.row_number().over(window),
    )


def running_sum(column: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum through the current row, 0 before the first non-null value."""

    def finish(carry: Column, window: WindowSpec) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return _coalesce_zero(carry) + _coalesce_zero(
            F.sum(column).over(cumulative_window)
        )

    return WindowMeasure(F.sum(column), _sum_preceding_blocks, finish)


def dense_rank(column: str) -> WindowMeasure:
    """Return a measure for the dense rank, counting null as a value. The sort order must start with `column`."""
    value = struct(column)

    def carry(block: Column, blocks: WindowSpec) -> Column:
        spans_next_block = block["last"].eqNullSafe(F.lead(block["first"]).over(blocks))
        return _sum_preceding_blocks(
            block["values"] - spans_next_block.cast("int"), blocks
        )

    def finish(rank_offset: Column, window: WindowSpec) -> Column:
        is_new_value = ~value.eqNullSafe(F.lag(value).over(window))
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return _coalesce_zero(rank_offset) + F.sum(is_new_value.cast("int")).over(
            cumulative_window
        )

    summary = struct(
        count_distinct(value).alias("values"),
        min_by(value, "_place").alias("first"),
        max_by(value, "_place").alias("last"),
    )
    return WindowMeasure(summary, carry, finish)


def lag(column: str) -> WindowMeasure:
    """Return a measure for the previous row's value, null for the first row."""
    return _offset_measure(column, max_by, F.lag)


def lead(column: str) -> WindowMeasure:
    """Return a measure for the next row's value, null for the last row."""
    return _offset_measure(column, min_by, F.lead)


def switch_state(if_off: Column, if_on: Column) -> WindowMeasure:
    """Return a measure for a boolean state before each row, initially off. `if_off` and `if_on` give the next state.

    Each row sets, toggles or preserves the state, so it is the last value set plus later toggles, modulo 2.
    """
    set_value = when(if_off == if_on, if_on.cast("int"))
    is_toggle = if_off & ~if_on

    def compute_prior_state(
        set_value: Column,
        toggle_count: Column,
        window: WindowSpec,
        initial_state: Column,
    ) -> Column:
        prior_toggles = _coalesce_zero(_sum_preceding_blocks(toggle_count, window))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            coalesce(
                last(set_value - prior_toggles, ignorenulls=True).over(
                    preceding_window
                ),
                initial_state,
            )
            + prior_toggles
        )

    set_position = when(set_value.isNotNull(), col("_place"))
    toggles_since_set = F.filter(
        collect_list(when(is_toggle, col("_place"))),
        lambda position: coalesce(position > F.max(set_position), lit(True)),
    )
    return WindowMeasure(
        struct(
            max_by(set_value, set_position).alias("setting"),
            size(toggles_since_set).alias("toggles"),
        ),
        lambda block, blocks: compute_prior_state(
            block["setting"], block["toggles"], blocks, lit(0)
        ),
        lambda carry, window: compute_prior_state(
            set_value, is_toggle.cast("int"), window, _coalesce_zero(carry)
        )
        % 2
        != 0,
    )


def group_size() -> WindowMeasure:
    """Return a measure for the row count of the group."""
    return _group_aggregate_measure(count("*"), F.sum)


def group_sum(column: str) -> WindowMeasure:
    """Return a measure for the sum of `column` over the group."""
    return _group_aggregate_measure(F.sum(column), F.sum)


def group_max(column: str) -> WindowMeasure:
    """Return a measure for the maximum of `column` over the group."""
    return _group_aggregate_measure(F.max(column), F.max)


def nulls_last(column: str) -> list[Column]:
    """Return sort keys for ascending order with nulls last."""
    return [col(column).isNull(), col(column)]


def descending(column: str) -> Column:
    """Return a descending sort key for an integer column. Unlike negation, bitwise NOT can't overflow."""
    return bitwise_not(column)


def with_window_measures(
    df: DataFrame,
    *,
    by: Sequence[str] = (),
    order: Sequence[Column | str],
    profile: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each `by` group in ascending `order`, nulls first.

    `order` must be unique within a group. `df` is scanned more than once: materialize it if it is expensive
    to compute, or pass a cheaper `profile` with a similar key distribution to sample the block bounds from.
    """
    group_hash = xxhash64(*by) if by else lit(0).cast("bigint")
    sort_keys = [col(key) if isinstance(key, str) else key for key in order]
    composite_key = struct(
        group_hash.alias("group"),
        *[key.alias(f"key{i}") for i, key in enumerate(sort_keys)],
    )
    bounds = _compute_block_bounds(
        (df if profile is None else profile).select(composite_key.alias("_place"))
    )
    is_split_group = group_hash.isin(sorted({bound.group for bound in bounds}))

    blocked_df = _with_block(df.withColumn("_place", composite_key), bounds)
    carries = _compute_block_carries(blocked_df.filter(is_split_group), by, measures)
    if bounds:
        # Every block is adjacent to a bound, so the broadcast has fewer than 2 * _MAX_BLOCKS rows.
        carry_key = col("_carry_to")
        join_condition = [
            col("_block") == carry_key["_block"],
            *[col(name).eqNullSafe(carry_key[name]) for name in by],
        ]
        blocked_df = blocked_df.join(broadcast(carries), join_condition, "left")
    else:
        blocked_df = blocked_df.withColumn(
            "_carry", lit(None).cast(carries.schema["_carry"].dataType)
        )
    row_window = Window.partitionBy(*by, *(["_block"] if bounds else [])).orderBy(
        *sort_keys
    )
    measure_columns = [
        m.finish(col("_carry")[name], row_window).alias(name)
        for name, m in measures.items()
    ]
    return blocked_df.select(*df.columns, *measure_columns)


def top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Return the first `k` rows in `order` with a 1-based `position`. The limit is applied before the window."""
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(position.alias("position"), "*")


def top_k_per_group(
    df: DataFrame, by: str | list[str], k: int, *order: Column
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `position`.

    Spark also applies the limit before the shuffle, so a large group shuffles only `k` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def _compute_block_bounds(keys_df: DataFrame) -> list[Row]:
    """Sample at most `_MAX_BLOCKS` evenly spaced sort keys from the groups that are larger than a block."""
    num_blocks = min(
        _BLOCKS_PER_PARTITION * get_shuffle_partitions(keys_df.sparkSession),
        _MAX_BLOCKS,
    )
    sample_fraction = min(1.0, num_blocks * _KEYS_PER_BLOCK / max(keys_df.count(), 1))
    quantile_keys = expr(
        f"transform(sequence(1, {num_blocks - 1}), i -> get(keys, int(i / {num_blocks} * size(keys))))"
    )
    candidate_bounds = (
        keys_df.sample(sample_fraction, seed=0)
        .agg(sort_array(collect_list("_place")).alias("keys"))
        .select(explode(array_compact(quantile_keys)).alias("bound"))
        .select(
            "bound.group",
            to_json("bound", _MICROSECOND_TIMESTAMP_OPTIONS).alias("json"),
        )
    )
    bounds = dict.fromkeys(candidate_bounds.collect())
    bounds_per_group = Counter(bound.group for bound in bounds)
    return [bound for bound in bounds if bounds_per_group[bound.group] > 1]


def _with_block(df: DataFrame, bounds: list[Row]) -> DataFrame:
    """Add `_block`, the number of bounds less than or equal to the row's sort key `_place`.

    This is a binary search with one projection per level, each adding a bit. Written with `aggregate` it
    would be interpreted instead of compiled, and several times slower.
    """
    key_type = df.schema["_place"].dataType.toNullable()
    block = col("_block")
    df = df.withColumns({"_place": col("_place").cast(key_type), "_block": lit(0)})
    for bit in reversed(range(len(bounds).bit_length())):
        pivots = ",".join(bound.json for bound in bounds[2**bit - 1 :: 2 ** (bit + 1)])
        pivot = get(
            from_json(
                lit(f"[{pivots}]"), ArrayType(key_type), _MICROSECOND_TIMESTAMP_OPTIONS
            ),
            block,
        )
        df = df.withColumn(
            "_block", when(pivot <= col("_place"), block * 2 + 1).otherwise(block * 2)
        )
    # Spark traces a join key's lineage by substituting aliases, which would triple the expression at each level.
    # A generator acts as a barrier to that substitution.
    return df.withColumn("_block", explode(array(block)))


def _compute_block_carries(
    split_groups: DataFrame, by: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Return one row per block, keyed by `_carry_to`, with each measure's cross-block state in `_carry`."""
    summaries = split_groups.groupBy(*by, "_block").agg(
        *[m.summary.alias(name) for name, m in measures.items()]
    )
    block_window = Window.partitionBy(*by).orderBy("_block")
    carry_columns = [
        measure.carry(col(name), block_window).alias(name)
        for name, measure in measures.items()
    ]
    return summaries.select(
        struct(*by, "_block").alias("_carry_to"), struct(*carry_columns).alias("_carry")
    )


def _coalesce_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def _sum_preceding_blocks(summary: Column, blocks: WindowSpec) -> Column:
    return F.sum(summary).over(blocks.rowsBetween(Window.unboundedPreceding, -1))


def _offset_measure(
    column: str, boundary_fn: Callable, offset_fn: Callable
) -> WindowMeasure:
    # The struct distinguishes a null value in the adjacent row from a missing row.
    value = struct(column)
    return WindowMeasure(
        boundary_fn(value, "_place"),
        lambda boundary_value, blocks: offset_fn(boundary_value).over(blocks),
        lambda carry, window: coalesce(offset_fn(value).over(window), carry)[column],
    )


def _group_aggregate_measure(
    aggregate: Column, combine_fn: Callable[[Column], Column]
) -> WindowMeasure:
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        aggregate,
        lambda summary, blocks: combine_fn(summary).over(
            blocks.rowsBetween(*unbounded_frame)
        ),
        lambda carry, window: coalesce(
            carry, aggregate.over(window.rowsBetween(*unbounded_frame))
        ),
    )
