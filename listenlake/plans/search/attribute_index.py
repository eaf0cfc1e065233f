"""Search by any combination of JSON key-value pairs, array values and country using persisted inverted indexes."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial, reduce
from operator import and_, or_
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    length,
    lit,
    ltrim,
    regexp_extract,
    rtrim,
    struct,
    transform,
    when,
)

from listenlake.functions.json import parse_json_members
from listenlake.operators.merge import union_all
from listenlake.session import run_concurrently
from listenlake.sources.lake import Lake
from listenlake.sources.layouts import get_or_build_sorted_table


class _IndexSpec(NamedTuple):
    """Names of the JSON, array and country columns to index for a table."""

    document: str
    items: str | None = None
    country: str | None = None


_INDEX_SPECS = {
    "tracks": _IndexSpec("metadata", "tags"),
    "users": _IndexSpec("preferences", "favorite_genres", "country"),
    "track_comments": _IndexSpec("reactions"),
    "listening_history": _IndexSpec("context"),
}

SAVED_SEARCHES = MappingProxyType(
    {
        "explicit_rock": {
            "table": "tracks",
            "pairs": {"explicit": True},
            "all_of": ["rock"],
        },
        "ja_fans": {"table": "users", "pairs": {"lang": "ja"}, "any_of": [1, 5]},
        "us_english": {"table": "users", "pairs": {"lang": "en"}, "country": "US"},
        "three_likes": {"table": "track_comments", "pairs": {"like": 3}},
        "shuffled_mix": {
            "table": "listening_history",
            "pairs": {"source": "mix", "shuffle": True},
        },
    }
)


def indexed_attribute_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    searches: Mapping[str, Mapping] = SAVED_SEARCHES,
) -> DataFrame:
    """Run each search against its table's attribute index and return the (search, row_id) matches.

    A search specifies its `table` and any filters accepted by `find_rows`. An index is built if it is missing from
    `out_dir` or its source table has changed.
    """
    lake = Lake(spark, out_dir)
    source = Lake(spark, data_dir)
    tables = sorted({search["table"] for search in searches.values()})
    indexes = dict(
        zip(
            tables,
            run_concurrently(
                spark,
                *[partial(attribute_index, lake, source, name) for name in tables],
            ),
        )
    )
    return union_all(
        find_rows(indexes[search["table"]], **search).select(
            lit(name).alias("search"), "row_id"
        )
        for name, search in searches.items()
    )


def attribute_index(lake: Lake, source: Lake, table: str) -> DataFrame:
    """Return a table's up-to-date inverted index, stored sorted by (attribute, value, row_id).

    JSON values are prefixed with their type, and numbers are canonicalized. Nested values are indexed by type only.
    """
    spec = _INDEX_SPECS[table]

    def to_member_struct(column: str, value: Column) -> Column:
        return struct(
            lit(column).alias("key"),
            lit("column").alias("type"),
            value.cast("string").alias("text"),
        )

    member_arrays = [parse_json_members(col(spec.document))]
    if spec.items:
        member_arrays.append(
            transform(
                array_distinct(spec.items),
                lambda item: to_member_struct(spec.items, item),
            )
        )
    if spec.country:
        member_arrays.append(array(to_member_struct(spec.country, col(spec.country))))
    source_version = source.stamp(table)
    all_members = flatten(array_compact(array(*member_arrays)))
    members = source.read(table).select(inline(all_members), col("id").alias("row_id"))

    # Encode values after exploding, because Spark interprets lambda expressions instead of using codegen.
    key = col("key")
    value_type = col("type")
    text = col("text")
    attribute = when(value_type == "column", key).otherwise(
        concat(lit(f"{spec.document}."), key)
    )
    value = (
        when(value_type == "column", text)
        .when(value_type.isin("string", "boolean"), concat(value_type, lit(":"), text))
        .when(
            value_type == "integer", concat(lit("number:"), _canonicalize_integer(text))
        )
        .when(
            value_type == "number", concat(lit("number:"), _canonicalize_number(text))
        )
        .otherwise(value_type)
    )
    valid_members = members.filter(
        col("row_id").isNotNull() & (text.isNotNull() | (value_type == "null"))
    )
    postings = valid_members.select(
        attribute.alias("attribute"), value.alias("value"), "row_id"
    )
    return get_or_build_sorted_table(
        lake,
        f"attribute_index/{table}",
        postings,
        postings.columns,
        source_version,
        costly=True,
    ).read()


def find_rows(
    index: DataFrame,
    table: str,
    *,
    pairs: Mapping[str, object] | None = None,
    country: str | None = None,
    all_of: Sequence[object] = (),
    any_of: Sequence[object] | None = None,
) -> DataFrame:
    """Return the `row_id`s that match every filter, reading only the index ranges for the given values.

    The JSON column must contain all `pairs`, whose values are scalars matched by type and value. The array column
    must contain every value in `all_of` and at least one in `any_of`. `country` must match exactly.
    """
    spec = _INDEX_SPECS[table]
    filters = [
        (f"{spec.document}.{key}", [_encode_json_scalar(value)])
        for key, value in (pairs or {}).items()
    ]
    filters += [(spec.items, [item]) for item in all_of]
    if any_of is not None:
        filters.append((spec.items, any_of))
    if country is not None:
        filters.append((spec.country, [country]))
    if not filters or any(attribute is None for attribute, _ in filters):
        raise ValueError(
            f"a search of {table} needs a condition, and can use only {[*filter(None, spec)]}"
        )
    conditions = [
        (col("attribute") == name) & col("value").isin([*map(str, values)])
        for name, values in filters
    ]
    meets_all = reduce(and_, map(bool_or, conditions)).alias("meets_all")
    return (
        index.filter(reduce(or_, conditions))
        .groupBy("row_id")
        .agg(meets_all)
        .filter("meets_all")
        .select("row_id")
    )


def _canonicalize_number(number_text: Column) -> Column:
    """Normalize a JSON number to its significant digits and an exponent, so 30, 30.0 and 3e1 all become 3e1."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(number_text, r"^(-?)(\d+)\.?(\d*)[eE]?(.*)", group)
        for group in range(1, 5)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    exponent_value = (
        when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    )
    canonical = concat(
        sign,
        ltrim(digits, lit("0")),
        lit("e"),
        exponent_value + length(integer_part) - length(digits),
    )
    return when(digits == "", "0").otherwise(coalesce(canonical, number_text))


def _canonicalize_integer(number_text: Column) -> Column:
    """Normalize a number with no fraction or exponent like `_canonicalize_number`, but without a regex."""
    digits = rtrim(number_text, lit("0"))
    canonical = concat(digits, lit("e"), length(number_text) - length(digits))
    return when(number_text.isin("0", "-0"), "0").otherwise(canonical)


def _encode_json_scalar(value: object) -> str:
    """Encode a scalar in the index's value format."""
    if value is None:
        return "null"
    if isinstance(value, str):
        return f"string:{value}"
    if isinstance(value, bool):
        return f"boolean:{json.dumps(value)}"
    if not isinstance(value, (int, float, Decimal)):
        raise ValueError(f"only scalars can be searched for, not {value!r}")
    negative, digits, exponent = Decimal(str(value)).as_tuple()
    significand = "".join(map(str, digits)).rstrip("0")
    return (
        f"number:{'-' * negative}{significand}e{exponent + len(digits) - len(significand)}"
        if significand
        else "number:0"
    )
