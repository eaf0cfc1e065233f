"""Parse a delivery of raw records into typed, validated rows.

A delivery has one row per CSV record (with its file's header) or per whole JSON file, as in the table
`load_records`; `listenlake.sources.files` reads a directory of files into that schema. An item is one CSV
record or one object of a JSON array. None of these transformations requires a shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from listenlake.functions.delimited import parse_csv_fields, try_parse_value
from listenlake.functions.json import parse_json_objects
from listenlake.operators.constraints import default_value
from listenlake.schemas import Field, TableSchema

# Composite key that identifies an item and defines its order within the delivery.
ITEM_KEY = ("record_id", "item_no")

# Columns stored in quarantine for a rejected item.
REJECT_COLUMNS = ("file_name", *ITEM_KEY, "raw", "outcome", "reason")

# Allowed JSON types for each column type. Unlisted types are encoded as JSON strings.
_JSON_TYPES = {
    "smallint": ["integer"],
    "int": ["integer"],
    "bigint": ["integer"],
    "decimal(5,2)": ["integer", "number"],
    "boolean": ["boolean"],
}


def item_position() -> Column:
    return struct(*ITEM_KEY)


def parse_csv_items(delivery: DataFrame) -> DataFrame:
    """Parse CSV records into items with header `columns`, string `cells` and any structural error in `fault`."""
    header = col("header")
    columns = coalesce(
        when(header.contains('"'), parse_csv_fields(header)), split(header, ",")
    )
    records = delivery.filter(header.isNotNull()).withColumns(
        {"columns": columns, "cells": parse_csv_fields(col("body"))}
    )
    parse_error = (
        when(
            col("unclosed") if "unclosed" in delivery.columns else lit(False),
            "unclosed_quote",
        )
        .when(col("cells").isNull(), "broken_quoting")
        .when(size("cells") != size("columns"), "wrong_cell_count")
    )
    return records.select(
        "table_name",
        "file_name",
        "record_id",
        lit(0).alias("item_no"),
        col("body").alias("raw"),
        "columns",
        "cells",
        lit(None).cast("array<string>").alias("json_types"),
        parse_error.alias("fault"),
    )


def parse_json_items(delivery: DataFrame) -> DataFrame:
    """Parse JSON files into items with the schema of `parse_csv_items`. The first object defines the columns.

    A file that isn't an array of objects yields a single item with `fault` set.
    """
    objects = col("objects")
    members = col("members")
    files = delivery.filter(col("header").isNull()).withColumn(
        "objects", parse_json_objects(col("body"))
    )
    items = files.select(
        "table_name",
        "file_name",
        "record_id",
        when(objects.isNull(), col("body")).alias("broken_file"),
        get(objects, 0)["key"].alias("columns"),
        posexplode(coalesce(objects, array(lit(None)))).alias("item_no", "members"),
    ).withColumn("by_key", map_from_arrays(members["key"], members))
    aligned_members = transform("columns", lambda name: col("by_key")[name])
    parse_error = when(members.isNull(), "not_an_array_of_objects").when(
        size(array_except("columns", members["key"])) > 0, "missing_key"
    )
    return items.select(
        "table_name",
        "file_name",
        *ITEM_KEY,
        coalesce(
            "broken_file", to_json(map_from_arrays(members["key"], members["text"]))
        ).alias("raw"),
        "columns",
        aligned_members["text"].alias("cells"),
        aligned_members["type"].alias("json_types"),
        parse_error.alias("fault"),
    )


def parse_delivery(delivery: DataFrame) -> DataFrame:
    """Return the union of the parsed CSV and JSON items."""
    return parse_csv_items(delivery).unionByName(parse_json_items(delivery))


def stage_items(
    items: DataFrame, schema: TableSchema, load_time: datetime
) -> DataFrame:
    """Cast and validate one table's items, applying defaults for columns missing from the source file.

    `outcome` is unreadable, invalid (violates a row-level rule) or null, and `reason` gives the cause.
    `columns` still lists the columns present in the file.
    """
    fields = schema.scalar_fields
    indexed = items.filter(col("table_name") == schema.name).selectExpr(
        "*",
        *[
            f"int(array_position(columns, '{field.name}')) - 1 AS `_at_{field.name}`"
            for field in fields
        ],
    )
    typed = indexed.withColumns(
        {field.name: _parse_field(field, load_time) for field in fields}
    )
    cast_errors = [
        when(
            _get_cell(field).isNotNull() & col(field.name).isNull(),
            f"{field.name}_malformed",
        )
        for field in fields
        if field.type != "string"
    ]
    parse_error = coalesce(
        _header_error(fields), "fault", _json_type_error(fields), *cast_errors
    )
    violations = concat_ws(
        ",", *[when(expr(rule.broken_when), rule.name) for rule in schema.rules]
    )
    validated = typed.withColumns(
        {"_unreadable": parse_error, "_invalid": nullif(violations, lit(""))}
    )
    outcome = when(col("_unreadable").isNotNull(), "unreadable").when(
        col("_invalid").isNotNull(), "invalid"
    )
    return validated.select(
        "file_name",
        *ITEM_KEY,
        "raw",
        "columns",
        *[field.name for field in fields],
        outcome.alias("outcome"),
        coalesce("_unreadable", "_invalid").alias("reason"),
    )


def accepted(staged: DataFrame) -> DataFrame:
    return staged.filter(col("outcome").isNull())


def rejected(staged: DataFrame) -> DataFrame:
    return staged.filter(col("outcome").isNotNull()).select(*REJECT_COLUMNS)


def conform_to_schema(staged: DataFrame, schema: TableSchema) -> DataFrame:
    """Select only the table's columns. Array and struct columns can't be loaded from files and are null."""
    return staged.selectExpr(
        *[
            f"`{f.name}`" if f.is_scalar else f"CAST(NULL AS {f.type}) AS `{f.name}`"
            for f in schema.fields
        ]
    )


def _parse_field(field: Field, load_time: datetime) -> Column:
    value = try_parse_value(_get_cell(field), field.type)
    if field.default is None:
        return value
    return when(
        col(f"_at_{field.name}") < 0, default_value(field, load_time)
    ).otherwise(value)


def _get_cell(field: Field) -> Column:
    return expr(f"get(cells, `_at_{field.name}`)")


def _header_error(fields: list[Field]) -> Column:
    column_count = size("columns")
    matched_count = expr(
        " + ".join(f"int(`_at_{field.name}` >= 0)" for field in fields)
    )
    reason = when(
        size(array_distinct("columns")) < column_count, "repeated_column"
    ).otherwise("unknown_column")
    return when(matched_count < column_count, reason)


def _json_type_error(fields: list[Field]) -> Column:
    allowed = [
        f"{f.name}:{json_type}"
        for f in fields
        for json_type in ["null", *_JSON_TYPES.get(f.type, ["string"])]
    ]

    def check_type(json_type: Column, column: Column) -> Column:
        return when(
            ~concat_ws(":", column, json_type).isin(allowed),
            concat(column, lit("_wrongly_typed")),
        )

    return array_min(zip_with("json_types", "columns", check_type))
