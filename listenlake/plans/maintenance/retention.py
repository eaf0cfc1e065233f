"""Retention policy for the listening history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, make_dt_interval

from listenlake.functions.dates import (
    month_key,
    month_start,
    subtract_months,
    timestamp,
)
from listenlake.schemas import EXPORT_TIME
from listenlake.sources.lake import Lake, read_table

# Partition for listens with a null timestamp. It sorts after every month, so it is never purged.
_UNDATED_PARTITION = 2**31 - 1


def purge_old_listens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = EXPORT_TIME,
    keep_months: int = 24,
    keep_days: int = 0,
) -> DataFrame:
    """Delete listens older than the retention period from `listening_history`.

    Listens exactly at the cutoff or with a null timestamp are retained. The table is partitioned by month, so
    later purges in the same lake drop whole partitions and rewrite only the one containing the cutoff.
    Returns monthly counts of deleted rows and of rows in the written table.
    """
    lake = Lake(spark, out_dir)
    listens = read_table(spark, data_dir, "listening_history")
    listened_at = col("listened_at")
    cutoff = subtract_months(timestamp(as_of), keep_months) - make_dt_interval(
        lit(keep_days)
    )
    target = lake.table(
        "listening_history",
        partition_by=coalesce(month_key(listened_at), lit(_UNDATED_PARTITION)),
    )
    if lake.holds("listening_history", data_dir) and target.notes.get("by_month"):
        (cutoff_month,) = spark.range(1).select(month_key(cutoff)).first()
        retained_rows = target.read_partitions([cutoff_month]).filter(
            listened_at >= cutoff
        )
        target.replace_partitions(
            retained_rows, keep=lambda month: int(month) > cutoff_month
        )
    else:
        target.replace(
            listens.filter(listened_at.isNull() | (listened_at >= cutoff)),
            by_month=True,
        )
    flagged_listens = (
        listens.filter(listened_at < cutoff)
        .select(listened_at, lit(True).alias("deleted"))
        .union(target.read().select(listened_at, lit(False)))
    )
    return flagged_listens.groupBy(month_start(listened_at).alias("month_start")).agg(
        count_if("deleted").alias("rows_deleted"),
        count_if(~col("deleted")).alias("rows_kept"),
    )
