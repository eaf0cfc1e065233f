"""Versioned table storage for job inputs and outputs.

Spark's overwrite mode clears a folder before writing, so a job that fails midway leaves no table.
Here every write goes to a new folder and is then committed by a small manifest listing the table's
folders. Readers see either the old or the new version, and a job can overwrite the table it is reading:

    <lake>/<table>/write=00000002-5f3a9c1e/month_key=202401/part-....parquet
    <lake>/<table>/_versions/00000002.json

This module never deletes data. `Table.unused_folders` lists what can be cleaned up; manifests must be retained.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from listenlake.schemas import SCHEMAS
from listenlake.session import new_work_path
from listenlake.sources.filesystem import Folder

log = logging.getLogger(__name__)


class _VersionedJsonStore:
    """A folder of JSON documents versioned from 1, where the highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def last(self) -> tuple[int, dict]:
        """Return the latest version and its document, or `(0, {})` if there is none.

        Versions are contiguous, so binary search keeps this fast even after many streaming commits.
        """
        upper = 1
        while self._has(upper):
            upper *= 2
        version = (
            bisect_left(
                range(upper), True, lo=upper // 2 + 1, key=lambda n: not self._has(n)
            )
            - 1
        )
        return version, (
            json.loads(self._folder.read_text(self._name(version))) if version else {}
        )

    def publish(self, version: int, document: Mapping) -> None:
        self._folder.publish_text(self._name(version), json.dumps(document))

    def _has(self, version: int) -> bool:
        return self._folder.has(self._name(version))

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"


class Table:
    """A stored table, pinned to the version that was current when it was opened or last written.

    `partition_by`, `sort_by`, `file_format` and `options` apply only to writes. `partition_by` may be an
    expression, in which case it is not added to the table's schema.
    `notes` are small JSON metadata values that are committed with the data and preserved by later appends.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: Column | str | None = None,
        sort_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._sort_by = sort_by
        self._file_format = file_format
        self._options = options or {}
        self._pointers = _VersionedJsonStore(spark, f"{path}/_versions")
        self.version, self._pointer = self._pointers.last()

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict:
        return self._pointer.get("notes", {})

    @property
    def base_version(self) -> int:
        """The version at which the table was last replaced or compacted."""
        return self._pointer.get("base_version", 0)

    def folders(self, after_version: int = 0) -> list[str]:
        """Return the table's data folders, optionally only those written after `after_version`."""
        min_prefix = f"write={after_version + 1:08d}"
        return [
            f"{self.path}/{folder}" for folder in self._listed if folder >= min_prefix
        ]

    def unused_folders(self) -> list[str]:
        """Return unreferenced folders left by earlier versions, overwritten partitions and aborted writes.

        They can be deleted once no reader is using them.
        """
        active_folders = set(self._listed)
        active_writes = {folder.partition("/")[0] for folder in active_folders}
        pending_prefix = f"write={self.version + 1:08d}"
        unused = [
            name
            for name in self._names()
            if "write=" < name < pending_prefix and name not in active_writes
        ]
        for write_folder in active_writes - active_folders:
            unused += [
                folder
                for folder in self._partitions(write_folder)
                if folder not in active_folders
            ]
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def read(self, after_version: int = 0) -> DataFrame:
        """Read the table, optionally only the rows written after `after_version`."""
        return self._load(self.folders(after_version))

    def partition_values(self) -> set[str]:
        return {folder.rpartition("=")[2] for folder in self._listed}

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        target_values = set(map(str, values))
        return self._load(
            [
                folder
                for folder in self.folders()
                if folder.rpartition("=")[2] in target_values
            ]
        )

    def replace(self, df: DataFrame, **notes) -> Table:
        """Atomically overwrite the table with `df`."""
        return self.prepare(df)(**notes)

    def prepare(self, df: DataFrame) -> Callable[..., Table]:
        """Stage `df` and return a function that takes notes and commits it as a full overwrite."""
        return partial(self._publish, df.schema, self._write(df))

    def replace_partitions(
        self, df: DataFrame, keep: Callable[[str], bool], **notes
    ) -> Table:
        """Leave partitions whose value satisfies `keep` untouched and replace the rest with `df`."""
        retained_folders = [
            folder for folder in self._listed if keep(folder.rpartition("=")[2])
        ]
        return self._add(df, retained_folders, self.base_version, notes)

    def append(self, df: DataFrame, **notes) -> Table:
        """Append `df`, creating the table if it doesn't exist."""
        return (
            self._add(df, self._listed, self.base_version, notes)
            if self.exists
            else self.replace(df, **notes)
        )

    def append_new(self, df: DataFrame, key: str | list[str]) -> Table:
        """Append only the rows whose key isn't in the table yet, making reruns idempotent."""
        return self.append(
            df.join(self.read(), key, "left_anti") if self.exists else df
        )

    def compact(self, repartition_fn: Callable[[DataFrame], DataFrame]) -> Table:
        """Compact the small appends since `base_version` into one write, repartitioned by `repartition_fn`."""
        appended_folders = set(self.folders(self.base_version))
        base_folders = [
            folder
            for folder in self._listed
            if f"{self.path}/{folder}" not in appended_folders
        ]
        return self._add(
            repartition_fn(self.read(self.base_version)),
            base_folders,
            self.version + 1,
            {},
        )

    def empty(self, ddl: str, **notes) -> Table:
        """Create or replace the table as an empty table with the given DDL schema."""
        return self._publish(StructType.fromDDL(ddl), [], **notes)

    @property
    def _listed(self) -> list[str]:
        return self._pointer.get("folders", [])

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._pointer["schema"])

    def _load(self, folders: list[str]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        df = self.spark.read.load(
            folders, self._pointer["format"], self._schema, basePath=self.path
        )
        return df.select(*self._schema.names)

    def _add(
        self, df: DataFrame, retained_folders: list[str], base_version: int, notes: dict
    ) -> Table:
        same_schema = dict(df.dtypes) == {
            field.name: field.dataType.simpleString() for field in self._schema
        }
        same_partitioning = all(
            ("/" in folder) == (self.partition_by is not None)
            for folder in retained_folders
        )
        if not (same_schema and same_partitioning):
            raise ValueError(
                f"{df} doesn't have the columns and partitioning of {self.path}"
            )
        return self._publish(
            self._schema,
            retained_folders + self._write(df),
            base_version,
            **(self.notes | notes),
        )

    def _write(self, df: DataFrame) -> list[str]:
        folder = f"write={self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        partition_col = self.partition_by
        if isinstance(partition_col, Column):
            df = df.withColumn("partition", partition_col)
            partition_col = "partition"
        if self._sort_by:
            df = df.sortWithinPartitions(*filter(None, [partition_col, *self._sort_by]))
        df.write.save(
            f"{self.path}/{folder}",
            self._file_format,
            partitionBy=partition_col,
            **self._options,
        )
        return [folder] if partition_col is None else self._partitions(folder)

    def _partitions(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in self._names(write_folder)
            if "=" in name
        ]

    def _names(self, folder: str = "") -> list[str]:
        return Folder(self.spark, f"{self.path}/{folder}").names()

    def _publish(
        self,
        schema: StructType,
        folders: list[str],
        base_version: int | None = None,
        **notes,
    ) -> Table:
        manifest = {
            "format": self._file_format,
            "schema": schema.jsonValue(),
            "folders": folders,
            "base_version": base_version or self.version + 1,
            "notes": notes,
        }
        self._pointers.publish(self.version + 1, manifest)
        self.version, self._pointer = self.version + 1, manifest
        return self


class Lake:
    """A root folder of tables and job reports. Defaults to a new folder under the shared work folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_work_path(spark, "lake")

    def table(self, name: str, **table_kwargs) -> Table:
        return Table(self.spark, f"{self.root}/{name}", **table_kwargs)

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for rows rejected while loading `name`."""
        return self.table(f"quarantine/{name}")

    def read(self, name: str) -> DataFrame:
        """Read table `name` if it exists in this lake, falling back to the `<name>.parquet` export."""
        table = self.table(name)
        if table.exists or name not in SCHEMAS:
            return table.read()
        return self.spark.read.schema(SCHEMAS[name].ddl).parquet(
            f"{self.root}/{name}.parquet"
        )

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes with table `name`. Derived tables record it to detect staleness."""
        export_folder = Folder(self.spark, f"{self.root}/{name}.parquet")
        file_state = [
            sorted(self.read(name).inputFiles()),
            export_folder.modified_times(),
        ]
        return hashlib.sha256(
            json.dumps(file_state, sort_keys=True).encode()
        ).hexdigest()

    def holds(self, name: str, data_dir: str) -> bool:
        """Return whether `name` in `data_dir` resolves to a table in this lake, which a job can then update."""
        return Lake(self.spark, data_dir).root == self.root and self.table(name).exists

    def report(self, job: str, metrics: Mapping[str, object]) -> None:
        """Log a job's metrics and save them alongside its tables."""
        log.info("%s: %s", job, metrics)
        reports = self._reports(job)
        reports.publish(reports.last()[0] + 1, metrics)

    def last_report(self, job: str) -> dict:
        return self._reports(job).last()[1]

    def _reports(self, job: str) -> _VersionedJsonStore:
        return _VersionedJsonStore(self.spark, f"{self.root}/_reports/{job}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from an export folder or another job's output folder."""
    return Lake(spark, data_dir).read(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of several stored tables in one job, which reads only file footers."""
    names_df = reduce(
        DataFrame.union,
        [df.select(lit(name).alias("name")) for name, df in tables.items()],
    )
    return dict.fromkeys(tables, 0) | dict(names_df.groupBy("name").count().collect())
