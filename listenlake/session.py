"""Spark session configuration, the shared work directory and concurrent execution of independent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from listenlake.sources.filesystem import Folder

T = TypeVar("T")

_cleanup_callbacks: ContextVar[list[Callable[[], object]]] = ContextVar("removals")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams run the same plans in every micro-batch and need more than the default 100 codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session for the CLI and tests. Jobs also run on any other session."""
    return (
        SparkSession.builder.appName("listenlake")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that `spark.checkpoint.dir` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="listenlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute `rows` once by writing them to Parquet in the shared directory and reading them back.

    This truncates the lineage, survives executor loss and gives downstream joins accurate size statistics.
    The files are deleted when the enclosing `transient_steps` block exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_work_path(spark, "step"))
    _cleanup_callbacks.get([]).append(folder.create_temporary())
    path = f"{folder.path}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def transient_steps() -> Iterator[None]:
    """Delete the data materialized inside the block on exit. That data must not be read afterwards."""
    callbacks = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield
    finally:
        _cleanup_callbacks.reset(token)
        for cleanup in callbacks:
            cleanup()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
