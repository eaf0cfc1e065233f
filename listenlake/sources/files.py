"""Read a directory of delivered CSV and JSON files as raw records.

Quoted CSV fields may contain line breaks, but Spark's CSV reader can't split files in multiline mode. This module
reads them as plain text lines instead, so parallelism scales with file size. Each line is parsed for both possible
starting states: outside and inside a quoted field. Propagating the quote state through the file determines which
applies, and only multiline records are reassembled.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from fnmatch import fnmatchcase
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    left,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    shiftleft,
    sort_array,
    struct,
    url_decode,
    when,
)

from listenlake.functions.delimited import continues_quoted_field, ends_in_quoted_field
from listenlake.operators.joins import join_lookups, optional, required
from listenlake.operators.merge import union_all
from listenlake.operators.ordering import (
    row_number,
    running_sum,
    switch_state,
    with_window_measures,
)
from listenlake.schemas import SCHEMAS
from listenlake.session import materialize
from listenlake.sources.filesystem import Folder
from listenlake.sources.lake import read_table

# Maps file name glob patterns to a target table, or to None to ignore the matching files.
FileTables = Mapping[str, str | None]
INFER_FROM_FILE_NAME: FileTables = MappingProxyType({})

# A file that matches no pattern must be named after its table: tracks.csv, tracks_0002.csv, genres.json.
_FILE_NAME_PATTERN = re.compile(r"(.*?)(?:_[0-9]+)?\.(?:csv|json)")
_LINE_BITS = 40


class UnmappedFilesError(ValueError):
    """A delivery contains files that map to no known table. Skipping them could leave their target table empty."""


def open_delivery(
    spark: SparkSession,
    data_dir: str,
    files_dir: str | None,
    file_tables: FileTables = INFER_FROM_FILE_NAME,
) -> DataFrame:
    """Read the delivery from `files_dir` if given, otherwise from the `load_records` landing table."""
    return (
        read_delivery(spark, files_dir, file_tables)
        if files_dir
        else read_table(spark, data_dir, "load_records")
    )


def read_delivery(
    spark: SparkSession, files_dir: str, file_tables: FileTables = INFER_FROM_FILE_NAME
) -> DataFrame:
    """Read a directory of JSON array files and UTF-8 CSV files with headers into the `load_records` schema.

    Records are ordered by file name and position, and may span any number of lines. A quote opens a quoted field
    only at the start of the field. If it is never closed, record boundaries are ambiguous, so each line is emitted
    separately and flagged `unclosed`, up to the first line that can't be part of a quoted field.
    """
    lines = _read_lines_with_boundaries(
        spark, files_dir, _map_files_to_tables(spark, files_dir, file_tables)
    )
    is_json = col("file_name").endswith(".json")
    is_first_line = col("line") == 1
    csv_lines = lines.filter(~is_json & ~is_first_line)
    is_single_line = col("opens") & col("closes")
    records = csv_lines.filter(is_single_line).unionByName(
        _assemble_multiline_records(csv_lines.filter(~is_single_line)),
        allowMissingColumns=True,
    )
    headers = materialize(
        lines.filter(~is_json & is_first_line).select(
            "file_name", col("body").alias("header")
        )
    )
    with_headers = join_lookups(records, required(headers, "file_name"), row_id="line")
    return with_headers.unionByName(
        lines.filter(is_json), allowMissingColumns=True
    ).select(
        (shiftleft("file_number", _LINE_BITS) + col("line")).alias("record_id"),
        "file_name",
        "table_name",
        _strip_carriage_return(col("header")).alias("header"),
        _strip_carriage_return(col("body")).alias("body"),
        coalesce("unclosed", lit(False)).alias("unclosed"),
    )


def _map_files_to_tables(
    spark: SparkSession, files_dir: str, file_tables: FileTables
) -> dict[str, str]:
    """Map each input file to its target table. As in Spark, names starting with _ or . are skipped as hidden."""
    table_by_file, unmapped = {}, []
    for name in Folder(spark, files_dir).names():
        configured_tables = [
            table
            for pattern, table in file_tables.items()
            if fnmatchcase(name, pattern)
        ]
        if name.startswith(("_", ".")) or configured_tables[:1] == [None]:
            continue
        name_match = _FILE_NAME_PATTERN.fullmatch(name)
        table = (
            configured_tables[0] if configured_tables else name_match and name_match[1]
        )
        if table in SCHEMAS:
            table_by_file[name] = table
        else:
            unmapped.append(name)
    if not table_by_file:
        # An empty load would truncate the tables, and the more likely cause is a wrong directory.
        raise FileNotFoundError(f"{files_dir} has no files for any table")
    if unmapped:
        raise UnmappedFilesError(
            f"say in file_tables which table these files are for, or None: {unmapped}"
        )
    return table_by_file


def _read_lines_with_boundaries(
    spark: SparkSession, files_dir: str, table_by_file: dict[str, str]
) -> DataFrame:
    """Read CSV lines and whole JSON files, adding a `line` number and record boundary flags `opens` and `closes`."""

    def read_files(as_json: bool, **options) -> DataFrame:
        escaped_names = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)
            for name in table_by_file
            if name.endswith(".json") == as_json
        ]
        return spark.read.text(
            [f"{files_dir}/{name}" for name in escaped_names], **options
        ).select(
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("place_in_block"),
            col("value").alias("body"),
        )

    body = col("body")
    if_outside = col("if_outside")
    if_inside = col("if_inside")
    continuation_state = when(
        col("may_continue"), ends_in_quoted_field(concat(lit('"'), body))
    )
    csv_lines = (
        read_files(as_json=False, lineSep="\n")
        .withColumns(
            {
                "if_outside": ends_in_quoted_field(body),
                "may_continue": continues_quoted_field(body),
            }
        )
        .withColumn("if_inside", continuation_state.otherwise(if_outside))
    )
    lines = materialize(
        csv_lines.unionByName(
            read_files(as_json=True, wholetext=True), allowMissingColumns=True
        )
    )
    with_quote_state = with_window_measures(
        lines,
        by=["file_name"],
        order=["file_block_start", "place_in_block"],
        line=row_number(),
        inside=switch_state(if_outside, if_inside),
    )
    file_rows = [
        (file_number, *entry) for file_number, entry in enumerate(table_by_file.items())
    ]
    files = materialize(
        spark.createDataFrame(
            file_rows, "file_number bigint, file_name string, table_name string"
        )
    )
    starts_record = ~(col("inside") & col("may_continue"))
    ends_record = ~when(col("inside"), if_inside).otherwise(if_outside)
    enriched = join_lookups(
        with_quote_state, required(files, "file_name"), row_id="line", costly=True
    )
    columns = (
        *files.columns,
        "line",
        "body",
        starts_record.alias("opens"),
        ends_record.alias("closes"),
    )
    return materialize(enriched.select(*columns), partition_by="table_name")


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records from lines that aren't complete records on their own."""
    record_key = ["file_name", "record"]
    file_columns = ["file_number", "file_name", "table_name"]
    numbered = with_window_measures(
        lines,
        by=["file_name"],
        order=["line"],
        record=running_sum(col("opens").cast("int")),
    )
    numbered = materialize(numbered)
    closed_keys = numbered.filter(col("closes") & (col("record") > 0)).select(
        *record_key, lit(False).alias("unclosed")
    )
    flagged = join_lookups(
        numbered, optional(closed_keys, *record_key), row_id="line"
    ).fillna(True, ["unclosed"])
    body = array_join(sort_array(collect_list(struct("line", "body")))["body"], "\n")
    closed_groups = flagged.filter(~col("unclosed")).groupBy(
        *file_columns, "record", "unclosed"
    )
    parts = [
        closed_groups.agg(F.min("line").alias("line"), body.alias("body")),
        flagged.filter("unclosed"),
    ]
    return materialize(
        union_all(
            part.select(*file_columns, "line", "body", "unclosed") for part in parts
        )
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
