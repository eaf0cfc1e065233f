"""Helpers for materializing intermediate results and avoiding collisions between input and temporary columns."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from listenlake.session import materialize, transient_steps

_MATERIALIZE_CONF = {
    # Shuffle files aren't reused after materialization, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the Arrow batch size, since both the JVM and Python hold text batches off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_INPUT_COLUMN_PREFIX = "own_"


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to shared storage and read them back, so the result survives executor loss."""
    conf = rows.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _MATERIALIZE_CONF}
    try:
        for key, value in _MATERIALIZE_CONF.items():
            conf.set(key, value)
        return materialize(rows)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and then clean up its materialized intermediates."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with transient_steps():
            return caller_context.run(stored, build(*args, **kwargs))

    return wrapper


def wrapped(rows: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Add `temp_columns`, prefixing the input columns to avoid collisions with these or later columns."""
    prefixed_columns = [
        col("`{}`".format(name.replace("`", "``"))).alias(prefix_input_column(name))
        for name in rows.columns
    ]
    return rows.select(
        *prefixed_columns,
        *[column.alias(name) for name, column in temp_columns.items()],
    )


def prefix_input_column(name: str) -> str:
    """Return the prefixed name that `wrapped` gives an input column."""
    return _INPUT_COLUMN_PREFIX + quote(name).replace(".", "%2E")


def restore_input_columns(rows: DataFrame, /, **output_columns: Column) -> DataFrame:
    """Select the input columns under their original names, then add `output_columns`, overwriting by name."""
    input_columns = {
        unquote(name.removeprefix(_INPUT_COLUMN_PREFIX)): col(name)
        for name in rows.columns
        if name.startswith(_INPUT_COLUMN_PREFIX)
    }
    return rows.select(
        *{
            name.lower(): column.alias(name)
            for name, column in (input_columns | output_columns).items()
        }.values()
    )


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def hash_key_columns(*values: Column | str) -> dict[str, Column]:
    """Return a 128-bit hash as two join keys, `key_a` and `key_b`, which join faster than one binary column."""
    return {"key_a": xxhash64(*values), "key_b": xxhash64(lit("second half"), *values)}
