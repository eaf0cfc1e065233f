"""Streaming state backed by partitioned tables. Each batch rewrites only the partitions it changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, shiftright

from listenlake.sources.lake import Table

# Number of batches after which the small files appended to a journal are compacted.
BATCHES_PER_MERGE = 32

_ID_RANGE_BITS = 16
_NUM_ID_RANGES = 4096


def id_range(id_col: str) -> Column:
    """Map each range of 65,536 ids to a partition, wrapping after 4,096 ranges to cap the partition count."""
    return pmod(shiftright(id_col, _ID_RANGE_BITS), lit(_NUM_ID_RANGES))


def collect_partition_values(df: DataFrame, partition_expr: Column) -> set[int]:
    """Collect the distinct partition values (hours, days or id ranges) of `df` to the driver.

    Their cardinality is bounded by the calendar or by `id_range`.
    """
    return {value for (value,) in df.select(partition_expr).distinct().collect()}


def replace_rows_by_key(
    table: Table, delete_keys: DataFrame, new_rows: DataFrame, **notes
) -> None:
    """Atomically delete the rows matching `delete_keys` and insert `new_rows`.

    The table's partition expression must depend only on the columns of `delete_keys`. Both inputs are read twice.
    """
    key_cols = delete_keys.columns
    partition_expr = table.partition_by
    affected_partitions = collect_partition_values(
        delete_keys.union(new_rows.select(*key_cols)), partition_expr
    )
    merged_df = (
        table.read_partitions(affected_partitions)
        .join(delete_keys, key_cols, "left_anti")
        .unionByName(new_rows)
    )
    rebalanced_df = (
        merged_df.withColumn("partition", partition_expr)
        .hint("rebalance", "partition")
        .drop("partition")
    )
    table.replace_partitions(
        rebalanced_df, keep=lambda value: int(value) not in affected_partitions, **notes
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed. The table's writes must record `batch_id` in its notes."""
    return table.notes.get("batch_id", -1) >= batch_id


def compact_if_due(
    table: Table, repartition_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Compact an append-only table every `BATCHES_PER_MERGE` versions to avoid accumulating small files."""
    if table.version - table.base_version >= BATCHES_PER_MERGE:
        table.compact(repartition_fn)
