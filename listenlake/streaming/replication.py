"""Continuous replication of the user table from its change log and of partitioned listens from their inserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, greatest, lit, struct, when, year
from pyspark.sql.streaming import StreamingQuery

from listenlake.functions.predicates import is_true
from listenlake.operators.changes import (
    get_last_truncate,
    merge_summaries,
    summarize_changes,
)
from listenlake.operators.merge import versioned_value
from listenlake.schemas import LISTENING_HISTORY, USERS
from listenlake.session import materialize
from listenlake.sources.change_log import USER_FIELDS, extract_user_changes
from listenlake.sources.lake import Lake, Table
from listenlake.streaming.feeds import build_checkpointed_writer, follow
from listenlake.streaming.state import (
    replace_rows_by_key,
    id_range,
    collect_partition_values,
)

# The initial snapshot is treated as an insert that precedes every change.
_SNAPSHOT_SEQ = -(2**63)

# Columns not tracked by the change log are packed into one struct, which an insert resets.
_UNTRACKED_STRUCT = "_rest"
_UNTRACKED_COLUMNS = [
    field.name for field in USERS.fields if field.name not in ("id", *USER_FIELDS)
]


def replicate_users(
    lake: Lake, log_feed: DataFrame, users: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load an initial snapshot of `users` if needed, then apply the change log. Read with `user_replica`.

    The replica tracks the `seq` of each value and keeps tombstones for deleted rows, so merging a batch
    is idempotent and order-independent. Only the id ranges affected by a batch are read and rewritten.
    """
    replica = _user_replica_table(lake)
    snapshot = users.withColumn(_UNTRACKED_STRUCT, struct(*_UNTRACKED_COLUMNS))
    fields = [*USER_FIELDS, _UNTRACKED_STRUCT]
    if not replica.exists:
        replica.replace(_to_change_summaries(snapshot, fields).repartitionByRange("id"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(summarize_changes(batch_df, fields, defaults={}))
        existing_rows = replica.read_partitions(
            collect_partition_values(updates, replica.partition_by)
        ).join(updates, "id", "left_semi")
        prev_truncated_seq = lit(replica.notes.get("truncated_seq"))
        (truncated_seq,) = (
            get_last_truncate(batch_df)
            .select(greatest("seq", prev_truncated_seq))
            .first()
        )
        replace_rows_by_key(
            replica,
            updates.select("id"),
            merge_summaries(existing_rows.unionByName(updates)),
            truncated_seq=truncated_seq,
        )

    changes = extract_user_changes(log_feed).withColumn(
        _UNTRACKED_STRUCT, lit(None).cast(snapshot.schema[_UNTRACKED_STRUCT].dataType)
    )
    return follow(changes, lake, "replicate_users", process_batch, every)


def user_replica(lake: Lake) -> DataFrame:
    """Return the replicated users as of the last committed batch, with the `last_seq` applied to each."""
    replica = _user_replica_table(lake)
    is_truncated = is_true(col("reset.at") < replica.notes.get("truncated_seq"))
    active_rows = replica.read().filter(col("reset.value") & ~is_truncated)
    tracked_cols = [col(f"written.{name}.value").alias(name) for name in USER_FIELDS]
    flattened_df = active_rows.select(
        "id", *tracked_cols, f"written.{_UNTRACKED_STRUCT}.value.*", "last_seq"
    )
    return flattened_df.select(*[field.name for field in USERS.fields], "last_seq")


def publish_listens(
    listens: DataFrame, years: Sequence[int], *, via_root: bool
) -> DataFrame:
    """Return the rows of the year-partitioned listening table, tagged with the `relation` they are published under.

    `relation` is the parent table name if `via_root` is set, and the row's partition name otherwise.
    """
    published_listens = listens.filter(year("listened_at").isin(*years)).dropna(
        subset=["user_id", "track_id"]
    )
    return published_listens.withColumn(
        "relation", lit(LISTENING_HISTORY.name) if via_root else _year_partition()
    )


def replicate_listens(
    lake: Lake, name: str, published_listens: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Backfill the existing published rows, then stream new ones. Read with `read_listen_replica`.

    Rows published under the parent table are routed by timestamp; rows published under a partition keep it.
    Spark's file sink logs each batch's files, so a restart doesn't produce duplicates.
    """
    relation = col("relation")
    partition_expr = when(
        relation == LISTENING_HISTORY.name, _year_partition()
    ).otherwise(relation)
    routed_listens = published_listens.withColumn(
        "partition_name", partition_expr
    ).drop("relation")
    writer = build_checkpointed_writer(routed_listens, lake, f"replicate_{name}", every)
    return (
        writer.format("parquet")
        .partitionBy("partition_name")
        .start(f"{lake.root}/replica/{name}")
    )


def read_listen_replica(lake: Lake, name: str) -> DataFrame:
    schema = f"{LISTENING_HISTORY.ddl}, partition_name string"
    return lake.spark.read.schema(schema).parquet(f"{lake.root}/replica/{name}")


def _user_replica_table(lake: Lake) -> Table:
    return lake.table("replica/users", partition_by=id_range("id"), sort_by=["id"])


def _to_change_summaries(snapshot: DataFrame, fields: Sequence[str]) -> DataFrame:
    def with_snapshot_seq(value: Column | str) -> Column:
        return versioned_value(lit(_SNAPSHOT_SEQ), value, lit(True))

    return snapshot.select(
        "id",
        with_snapshot_seq(lit(True)).alias("reset"),
        lit(None).cast("bigint").alias("last_seq"),
        struct(*[with_snapshot_seq(name).alias(name) for name in fields]).alias(
            "written"
        ),
    )


def _year_partition() -> Column:
    return concat(lit(f"{LISTENING_HISTORY.name}_"), year("listened_at"))
