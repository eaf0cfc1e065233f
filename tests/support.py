"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import configparser
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from listenlake.schemas import SCHEMAS
from listenlake.sources.lake import Table

# Disable automatic broadcast joins so small tables are planned like large ones, and use a time zone with DST.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


def shared_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at(table_name: str, write: int = 1) -> Iterator[None]:
    """Inject a failure into a table's n-th write and assert that the block raises it.

    The failure occurs after the data files are written but before they are committed.
    """
    original_write, write_calls = Table._write, []

    def failing_write(table: Table, df: DataFrame) -> list[str]:
        data_dirs = original_write(table, df)
        if table.path.endswith(f"/{table_name}"):
            write_calls.append(table.path)
            if len(write_calls) == write:
                raise RuntimeError("stopped on purpose")
        return data_dirs

    with mock.patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        _to_arrow_table(ddl, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows of an operational table as one Parquet file. Missing columns are filled with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table_name].ddl, rows), path)


def write_parquet_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` and return its path. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_exported_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem in sql:
                connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def get_formatted_plan(df: DataFrame) -> str:
    """Return the query plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Run a single-table query and return the number of rows output by its file scan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def to_sorted_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic order that is largely insensitive to floating-point noise."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_rows_match(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits.

    Column names must also match if both sides have a schema.
    """
    if isinstance(expected, (DataFrame, pa.Table)):
        assert actual.schema.names == expected.schema.names
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_equal
        ), f"{actual_row} != {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_expected_schema_and_key(
    job_name: str, result_df: DataFrame, result_table: pa.Table
) -> None:
    """The columns, types and key that `result_shapes.ini` lists for a job, if it lists any."""
    config = configparser.ConfigParser()
    config.read(Path(__file__).with_name("result_shapes.ini"))
    if job_name in config:
        expected_schema = StructType.fromDDL(config[job_name]["columns"])
        assert result_df.dtypes == [
            (field.name, field.dataType.simpleString()) for field in expected_schema
        ]
        key_columns = config[job_name]["key"].replace(",", " ").split()
        assert not key_columns or len(
            set(to_sorted_tuples(result_table.select(key_columns)))
        ) == len(result_table), f"{key_columns} repeats"


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or repr(
            found
        ) == repr(wanted)
    return found == wanted or repr(found) == repr(wanted)


def _to_arrow_table(ddl: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(ddl)))
