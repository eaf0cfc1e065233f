"""Helpers for reading streaming file sources and processing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from listenlake.schemas import TableSchema
from listenlake.session import transient_steps
from listenlake.sources.lake import Lake


def read_feed(
    spark: SparkSession, path: str, schema: TableSchema, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving under `path`, oldest first. Columns not in the schema are ignored."""
    reader = spark.readStream.schema(schema.ddl)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(path)


def build_checkpointed_writer(
    stream_df: DataFrame, lake: Lake, name: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer that resumes from the checkpoint for `name` in this lake.

    `every` is the trigger interval, such as "1 minute". If None, the query processes available data and stops.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{lake.root}/_checkpoints/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def follow(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    on_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `on_batch` for each micro-batch.

    After a restart, Spark replays the unfinished batch with the same batch id.
    """
    return (
        build_checkpointed_writer(stream_df, lake, name, every)
        .foreachBatch(transient_steps()(on_batch))
        .start()
    )
