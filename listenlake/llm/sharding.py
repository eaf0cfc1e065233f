"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard gets a hash score for a key, and the record goes to the highest-scoring shard. A score depends only on
the key and that shard, so adding a shard or increasing its weight moves records only into that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from listenlake.llm.common.frames import stored, restore_input_columns, wrapped
from listenlake.operators.ordering import row_number, with_window_measures

_FRACTION_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's zero-based shard, with probability proportional to shard weight. Weight 0 disables a shard.

    Keys are hashed as strings, so 7 and "7" map to the same shard. Null is treated as a regular key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(key.cast("string"), shard), 64 - _FRACTION_BITS
        )
        score = try_divide(log((bits + 0.5) / 2**_FRACTION_BITS), weight)
        return struct(score.alias("score"), shard.alias("shard"))

    return array_max(
        transform(lit([float(weight) for weight in weights]), score_shard)
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], *, key_column: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, the record's zero-based row number within the shard in pseudorandom key hash order.

    Rows with the same key, including null, share a shard and get consecutive slots in input order. Row numbering
    is distributed, so it doesn't require a whole shard in a single task.
    """
    key = col(key_column)
    rows = wrapped(
        records,
        shard=rendezvous_shard(key, weights),
        key_hash=xxhash64(key.cast("string")),
        arrival=monotonically_increasing_id(),
    )
    numbered = with_window_measures(
        stored(rows), by=["shard"], order=["key_hash", "arrival"], position=row_number()
    )
    return restore_input_columns(numbered, shard=col("shard"), slot=col("position") - 1)


def write_shards(df: DataFrame, path: str, *, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by `shard` and `part`, where each part holds consecutive slots.

    An existing `part` column is preserved, and underscores are appended to the partition column until it is unique.
    """
    part_column = "part"
    while part_column in map(str.lower, df.columns):
        part_column += "_"
    with_part = df.withColumn(part_column, floor(col("slot") / rows_per_file))
    ordered = with_part.repartition("shard", part_column).sortWithinPartitions(
        "shard", part_column, "slot"
    )
    ordered.write.parquet(path, partitionBy=["shard", part_column])
