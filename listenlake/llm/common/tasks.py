"""Run Python functions in Spark tasks. Rows arrive as Arrow batches and are converted to Python objects in slices."""

from __future__ import annotations

import io
import zipfile
from collections import namedtuple
from collections.abc import Callable, Iterable, Sequence
from itertools import groupby
from operator import attrgetter
from pathlib import Path
from typing import Iterator, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import listenlake
from listenlake.session import new_work_path
from listenlake.sources.filesystem import Folder

T = TypeVar("T")

_SLICE_ROWS = 512

_contexts_with_library = WeakSet()


def map_values(func: Callable, ddl: str, *columns: Column) -> Column:
    """Apply `func` to each row's values of `columns` with an Arrow UDF, returning a column of type `ddl`."""
    _distribute_library(SparkSession.active())
    data_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                values = map(
                    _arrow_to_values, batch.slice(start, _SLICE_ROWS).flatten()
                )
                yield pa.array(list(map(func, *values)), arrow_type)

    fields = [column.alias(f"argument{index}") for index, column in enumerate(columns)]
    # Spark would inline a deterministic UDF into every filter on its result, evaluating it twice.
    return arrow_udf(process_batches, data_type).asNondeterministic()(struct(*fields))


def map_rows(
    df: DataFrame, func: Callable[[Iterator], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition through `func` as named tuples, with array columns as NumPy arrays."""
    _distribute_library(df.sparkSession)
    schema = DataType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    column_names = df.columns

    def iter_rows(batches):
        row_type = namedtuple("Row", column_names)
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                yield from map(
                    row_type,
                    *map(_arrow_to_values, batch.slice(start, _SLICE_ROWS).columns),
                )

    def process_batches(batches):
        for results in batch_by_size(func(iter_rows(batches)), _SLICE_ROWS):
            yield pa.record_batch(
                list(map(pa.array, zip(*results), arrow_schema.types)),
                schema=arrow_schema,
            )

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[list]], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Group rows by `keys` and stream the groups through `func` as lists. The caller must bound the group size.

    Unlike `applyInArrow`, this has no per-group overhead, which matters when most groups have two rows.
    """

    def process_partition(partition: Iterator) -> Iterable[tuple]:
        return func(list(group) for _, group in groupby(partition, attrgetter(*keys)))

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, ddl
    )


def batch_by_size(
    items: Iterable[T], limit: int, size_func: Callable[[T], int] = lambda _: 1
) -> Iterator[list[T]]:
    """Yield batches of consecutive items, ending each batch as soon as its total size reaches `limit`."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_func(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _arrow_to_values(column: pa.Array) -> Sequence:
    return (
        column.to_numpy(zero_copy_only=False)
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )


def _distribute_library(spark: SparkSession) -> None:
    """Distribute this library as a zip in the shared folder so executors can import it without installing it."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package_dir = Path(listenlake.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_work_path(spark, "library"))
    folder.create_temporary()
    archive_name = f"{folder.path.rpartition('/')[2]}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{archive_name}")
    _contexts_with_library.add(context)
