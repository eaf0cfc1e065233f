"""Strict, type-preserving JSON parsing.

`from_json` alone is too permissive for containment queries and ingestion: it treats the string "true" like the
boolean, reformats numbers and ignores trailing content. So before parsing, strings are prefixed with a type
marker and numbers become strings suffixed with it. The document is then wrapped in an array and followed by
a sentinel, which is only parsed if there is no trailing content.

This is expensive for the small, flat objects in attribute columns, so `parse_json_members` has a fast path that
splits those on commas.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    length,
    lit,
    ltrim,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    rtrim,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from listenlake.functions.predicates import is_true

# Patterns for JSON string and number tokens.
_STRING = r'(?<!\\)"((?:[^"\\]++|\\.)*+)"'
_NUMERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NUMBER = rf"(?<=[\s:,\[])({_NUMERAL})(?=\s*+[,\]}}])"

# A valid single-line object of scalars, whose strings are short and contain no commas, escapes or undecodable bytes.
_PLAIN_STRING = r'"[^",\\\x00-\x1f\x{fffd}]{0,1000}+"'
_PLAIN_MEMBER = f" *+{_PLAIN_STRING}: *+(?:{_PLAIN_STRING}|true|false|null|{_NUMERAL})"
_FLAT_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:,{_PLAIN_MEMBER})*+\}}\z"

_TYPE_MARKER = "~"
_END_SENTINEL = '{"end":true}'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_SCHEMA = MapType(StringType(), StringType())


def json_contains(text: Column, pairs: Mapping[str, str | bool | int]) -> Column:
    """Check whether the text is a JSON object containing these top-level key-value pairs, with matching types.

    Duplicate keys use the last value. Returns false for null or invalid JSON.
    """
    expected = {
        _TYPE_MARKER + key: _add_type_marker(value) for key, value in pairs.items()
    }
    schema = StructType([StructField(key, StringType()) for key in [*expected, "end"]])

    def matches_expected(parsed: Column) -> Column:
        return reduce(
            and_,
            [parsed[key] == value for key, value in expected.items()],
            parsed.isNotNull(),
        )

    # Without escapes a value has only one serialization, so a substring prefilter avoids parsing most documents.
    substring_checks = [
        text.contains(json.dumps(value, ensure_ascii=False)) for value in pairs.values()
    ]
    may_match = reduce(and_, substring_checks, lit(True)) | text.contains("\\")
    return is_true(may_match & _evaluate_once(_parse(text, schema), matches_expected))


def parse_json_members(text: Column) -> Column:
    """Parse a JSON object's top-level members into an array of (key, type, text); return null for other input.

    `type` is string, integer, number, boolean, nested or null. `text` is the decoded string, or the original
    number or boolean literal. Duplicate keys use the last value.
    """
    return coalesce(
        _parse_flat_members(text),
        _evaluate_once(_parse(text, _OBJECT_SCHEMA), _extract_members),
    )


def parse_json_objects(text: Column) -> Column:
    """Parse the members of each object in a JSON array; return null unless the text is an array of only objects."""

    def extract_all_members(objects: Column) -> Column:
        return when(
            forall(objects, lambda item: item.isNotNull()),
            transform(objects, _extract_members),
        )

    return _evaluate_once(_parse(text, ArrayType(_OBJECT_SCHEMA)), extract_all_members)


def _parse(text: Column, schema: DataType) -> Column:
    is_array = isinstance(schema, ArrayType)
    marked_json = regexp_replace(text, f"{_STRING}|{_NUMBER}", f'"$2{_TYPE_MARKER}$1"')
    wrapped_json = concat(
        lit("["),
        marked_json,
        lit(f",[{_END_SENTINEL}]]" if is_array else f",{_END_SENTINEL}]"),
    )

    def extract_document(items: Column) -> Column:
        sentinel = get(get(items, 1), 0) if is_array else get(items, 1)
        return when(sentinel["end"].isNotNull(), get(items, 0))

    return _evaluate_once(
        from_json(wrapped_json, ArrayType(schema), _STRICT_JSON_OPTIONS),
        extract_document,
    )


def _add_type_marker(value: str | bool | int) -> str:
    if isinstance(value, bool):
        return str(value).lower()
    return _TYPE_MARKER + value if isinstance(value, str) else f"{value}{_TYPE_MARKER}"


def _extract_members(parsed: Column) -> Column:
    keys = map_keys(parsed)
    entries = map_entries(parsed)
    last_entry_per_key = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry["key"])
        == size(keys) - index,
    )
    deduplicated = when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        last_entry_per_key
    )
    return transform(deduplicated, _decode_member)


def _decode_member(entry: Column) -> Column:
    value = entry["value"]
    is_string = value.startswith(_TYPE_MARKER)
    is_number = value.endswith(_TYPE_MARKER)
    value_type = (
        when(value.isNull(), "null")
        .when(is_string, "string")
        .when(is_number, when(value.rlike("[.eE]"), "number").otherwise("integer"))
        .when(value.isin("true", "false"), "boolean")
        .otherwise("nested")
    )
    text = when(is_string, substr(value, lit(2))).otherwise(
        rtrim(value, lit(_TYPE_MARKER))
    )
    return struct(
        substr(entry["key"], lit(2)).alias("key"),
        value_type.alias("type"),
        text.alias("text"),
    )


def _parse_flat_members(text: Column) -> Column:
    """Parse the members of a flat object with unique keys; return null for other input."""

    def null_if_duplicate_keys(members: Column) -> Column:
        return when(size(array_distinct(members["key"])) == size(members), members)

    raw_members = split(substring(text, 2, length(text) - 2), ",")
    return when(
        text.rlike(_FLAT_OBJECT),
        _evaluate_once(
            transform(raw_members, _parse_flat_member), null_if_duplicate_keys
        ),
    )


def _parse_flat_member(written: Column) -> Column:
    key = substring_index(substring_index(written, '"', 2), '"', -1)
    string_value = substring_index(substring_index(written, '"', -2), '"', 1)
    raw_value = ltrim(substring_index(written, ":", -1))

    def build_member(value_type: str, text: Column) -> Column:
        return struct(
            key.alias("key"), lit(value_type).alias("type"), text.alias("text")
        )

    return (
        when(written.endswith('"'), build_member("string", string_value))
        .when(
            written.endswith("true") | written.endswith("false"),
            build_member("boolean", raw_value),
        )
        .when(written.endswith("null"), build_member("null", lit(None).cast("string")))
        .when(raw_value.rlike("[.eE]"), build_member("number", raw_value))
        .otherwise(build_member("integer", raw_value))
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced multiple times."""
    return transform(array(value), lambda x: func(x))[0]
