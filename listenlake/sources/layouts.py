"""Partition layouts that enable partition pruning for filters on data columns.

Spark prunes only on the partition column itself. A layout derives that column from a data column and is
stored in the table metadata, so readers can derive a partition filter from a data filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, year

from listenlake.functions.dates import MICROSECOND, timestamp
from listenlake.session import materialize, transient_steps
from listenlake.sources.lake import Lake, Table


@dataclass(frozen=True)
class Layout:
    """Base class for deriving the partition column `label` from the data column `column`."""

    column: str
    label: str

    def partition_of(self, value: Column) -> Column:
        raise NotImplementedError

    def may_hold(self, start: object, end: object) -> Column:
        """Return a partition filter for values in [start, end). Unordered layouts match every partition."""
        return lit(True)


@dataclass(frozen=True)
class ByYear(Layout):
    """Partitioning by a timestamp's calendar year, with a separate partition for nulls."""

    def partition_of(self, value: Column) -> Column:
        return year(value)

    def may_hold(self, start: datetime, end: datetime) -> Column:
        return col(self.label).between(start.year, (end - MICROSECOND).year)


@dataclass(frozen=True)
class ByList(Layout):
    """List partitioning by exact match, with a default partition for unlisted values."""

    lists: Mapping[str, Sequence[str]]
    default: str

    def partition_of(self, value: Column) -> Column:
        cases = [when(value.isin(*values), name) for name, values in self.lists.items()]
        return coalesce(*cases, lit(self.default))


@dataclass(frozen=True)
class ByHash(Layout):
    """Hash partitioning into partitions 0 to `count` - 1, deterministic across runs."""

    count: int

    def partition_of(self, value: Column) -> Column:
        return pmod(F.hash(value), lit(self.count))


@dataclass(frozen=True)
class ByRange(Layout):
    """Range partitioning: shard n (from 1) covers [bounds[n - 1], bounds[n]). Out-of-range values map to null."""

    bounds: Sequence[int]

    def partition_of(self, value: Column) -> Column:
        cases = [
            when(value.between(lo, hi - 1), shard) for shard, lo, hi in self._shards()
        ]
        return coalesce(*cases, lit(None).cast("int"))

    def may_hold(self, start: int, end: int) -> Column:
        return col(self.label).isin(
            [shard for shard, lo, hi in self._shards() if lo < end and start < hi]
        )

    def _shards(self) -> list[tuple[int, int, int]]:
        ranges = enumerate(zip(self.bounds, self.bounds[1:]), start=1)
        return [(shard, lo, hi) for shard, (lo, hi) in ranges if lo < hi]


_LAYOUTS = {layout.__name__: layout for layout in (ByYear, ByList, ByHash, ByRange)}


def write_partitioned(lake: Lake, name: str, rows: DataFrame, layout: Layout) -> Table:
    """Overwrite a table with `rows`, partitioned by `layout`.

    There is no shuffle: every task writes to each of the few partitions, regardless of partition skew.
    """
    output_df = rows.withColumn(layout.label, layout.partition_of(col(layout.column)))
    table = lake.table(name, partition_by=layout.label)
    return table.replace(
        output_df, layout=type(layout).__name__, layout_arguments=asdict(layout)
    )


def write_sorted(
    lake: Lake,
    name: str,
    rows: DataFrame,
    order: Sequence[str],
    bloom: Sequence[str] = (),
    **notes,
) -> Table:
    """Overwrite a table with `rows`, sorted to enable data skipping for selective filters.

    Files cover disjoint ranges of `order`, so min/max statistics prune most of them. End `order` with an id
    column to split skewed values across files. Row groups get a Bloom filter on each column in `bloom`.
    """
    options = {f"parquet.bloom.filter.enabled#{column}": True for column in bloom}
    options["parquet.bloom.filter.adaptive.enabled"] = True
    return lake.table(name, sort_by=order, options=options).replace(
        rows.repartitionByRange(*order), **notes
    )


def get_or_build_sorted_table(
    lake: Lake,
    name: str,
    rows: DataFrame,
    order: Sequence[str],
    source: str,
    *,
    costly: bool = False,
) -> Table:
    """Return the table, rebuilding it from `rows` unless its input fingerprint (`Lake.stamp`) matches `source`.

    Sampling for range partitioning evaluates `rows` a second time. Set `costly` to materialize it first and
    avoid recomputation.
    """
    table = lake.table(name)
    if table.notes.get("source") == source:
        return table
    with transient_steps():
        return write_sorted(
            lake, name, materialize(rows) if costly else rows, order, source=source
        )


def get_stored_layout(table: Table) -> Layout:
    return _LAYOUTS[table.notes["layout"]](**table.notes["layout_arguments"])


def read_equal(table: Table, value: object) -> DataFrame:
    """Read the rows whose layout column equals `value`, scanning a single partition."""
    layout = get_stored_layout(table)
    df = table.read()
    target = _literal(value).cast(df.schema[layout.column].dataType)
    return df.filter(
        (col(layout.label) == layout.partition_of(target))
        & (col(layout.column) == target)
    )


def read_between(table: Table, start: object, end: object) -> DataFrame:
    """Read the rows whose layout column is in [start, end), pruning partitions where possible."""
    layout = get_stored_layout(table)
    value = col(layout.column)
    return table.read().filter(
        layout.may_hold(start, end)
        & (value >= _literal(start))
        & (value < _literal(end))
    )


def _literal(value: object) -> Column:
    return timestamp(value) if isinstance(value, datetime) else lit(value)
