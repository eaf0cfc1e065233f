"""CSV and TSV expressions: strict field parsing, type conversion and escaping for export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    StringType,
    StructType,
    TimestampNTZType,
)

# A quoted or unquoted CSV field. Possessive quantifiers prevent backtracking on long fields.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'

# Accepted input formats for each type.
_INTEGER_PATTERN = r"-?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal(5,2)": _INTEGER_PATTERN + r"(\.[0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "boolean": r"(?i)(true|t|1|false|f|0)",
}

# Escape sequences for TSV bulk-load files. The backslash must be escaped first.
_TSV_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
_TSV_NULL = "\\N"


def parse_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields, or return null if its quoting is malformed.

    An empty field is null if unquoted and an empty string if quoted; nothing is trimmed. Spark's CSV parser
    silently repairs malformed quoting, which would load corrupt records as valid.
    """
    raw_fields = when(~record.rlike(r'["\r\n]'), split(record, ",")).when(
        record.rlike(rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"),
        regexp_extract_all(concat(record, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")),
    )

    def decode_field(field: Column) -> Column:
        unquoted = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unquoted).when(field != "", field)

    return transform(raw_fields, decode_field)


def ends_in_quoted_field(line: Column) -> Column:
    """Check whether a CSV record's first line ends inside a quoted field. Only a leading quote opens a field."""
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def continues_quoted_field(line: Column) -> Column:
    """Check whether a line can continue a quoted field, either leaving it open or closing it at a field boundary."""
    return ~line.contains('"') | line.rlike(
        rf'\A{_QUOTED_CONTENT_PATTERN}(?:\z|",|"\r?\z)'
    )


def try_parse_value(text: Column, type_name: str) -> Column:
    """Cast text to the given type, or return null if it is malformed or out of range."""
    if type_name == "string":
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z"), text.try_cast(type_name)
    )


def format_tsv_line(schema: StructType) -> Column:
    """Serialize a row as a TSV line: null is \\N, booleans are 1 or 0 and timestamps are truncated to seconds."""
    fields = [_format_tsv_field(col(field.name), field.dataType) for field in schema]
    return concat_ws("\t", *[coalesce(field, lit(_TSV_NULL)) for field in fields])


def _format_tsv_field(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        for character, escape in _TSV_ESCAPES.items():
            value = replace(value, lit(character), lit(escape))
        return value
    if isinstance(data_type, TimestampNTZType):
        return substring_index(value.cast("string"), ".", 1)
    if isinstance(data_type, BooleanType):
        value = value.cast("int")
    return value.cast("string")
