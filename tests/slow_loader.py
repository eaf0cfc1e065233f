"""Row-by-row Python reference implementation of the load rules, used to verify the Spark loaders."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal

from listenlake.schemas import EXPORT_TIME, LOAD_TIME, SCHEMAS, TableSchema

_INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}
_BOOLEANS = {"true": True, "t": True, "1": True, "false": False, "f": False, "0": False}
_CHECKS = {
    "email": lambda v: "@" in v,
    "duration_seconds": lambda v: v >= 0,
    "rating": lambda v: 1 <= v <= 5,
}


@dataclass
class Item:
    outcome: str
    supplied: dict = field(default_factory=dict)
    row: dict = field(default_factory=dict)


def read_items(
    records: list[dict], table_name: str, formats: tuple[str, ...] = ("csv", "json")
) -> list[Item]:
    """Parse a table's items in `record_id` order, marking each as unreadable, invalid or provisionally loaded."""
    schema, items = SCHEMAS[table_name], []
    for record in sorted(records, key=lambda record: record["record_id"]):
        is_json = record["header"] is None
        if (
            record["table_name"] == table_name
            and ("json" if is_json else "csv") in formats
        ):
            for pairs in (
                _parse_json_objects(record["body"])
                if is_json
                else [_parse_csv_pairs(record)]
            ):
                items.append(
                    _validate_item(schema, pairs, _from_json if is_json else _from_text)
                )
    return items


def load_all(records: list[dict], table_names: list[str]) -> dict[str, list[Item]]:
    """Return each table's items with their final outcomes after deduplication and foreign key checks.

    `table_names` must list parent tables before their children.
    """
    items_by_table, loaded_ids = {}, {}
    for name in table_names:
        items_by_table[name] = read_items(records, name)
        seen_keys = set()
        for item in reversed(
            [item for item in items_by_table[name] if item.outcome == "loaded"]
        ):
            unique_keys = {
                (key, item.row[key])
                for key in ("id", "email")
                if item.row.get(key) is not None
            }
            foreign_keys = [
                key for key in SCHEMAS[name].foreign_keys if key.parent != name
            ]
            if unique_keys & seen_keys:
                item.outcome = "superseded"
            elif any(
                item.row[key.name] not in {None, *loaded_ids[key.parent]}
                for key in foreign_keys
            ):
                item.outcome = "orphaned"
            seen_keys |= unique_keys
        loaded_ids[name] = {
            item.row["id"] for item in items_by_table[name] if item.outcome == "loaded"
        }
    return items_by_table


def split_csv(record: str) -> list[str | None] | None:
    fields, text, state = [], "", "start"
    for character in record + ",":
        if state == "quoted":
            state, text = (
                ("closed", text) if character == '"' else ("quoted", text + character)
            )
        elif character == ",":
            fields.append(None if state == "start" else text)
            text, state = "", "start"
        elif character == '"' and state in ("start", "closed"):
            state, text = "quoted", text + '"' * (state == "closed")
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            state, text = "bare", text + character
    return None if state == "quoted" else fields


def _parse_csv_pairs(record: dict) -> list[tuple] | None:
    columns = record["header"].split(",")
    values = split_csv(record["body"])
    return (
        list(zip(columns, values))
        if values is not None and len(values) == len(columns)
        else None
    )


def _parse_json_objects(body: str) -> list[list[tuple] | None]:
    try:
        objects = json.loads(body)
    except ValueError:
        return [None]
    if not isinstance(objects, list) or not all(
        isinstance(item, dict) for item in objects
    ):
        return [None]
    return [
        (
            [(key, item[key]) for key in objects[0]]
            if item.keys() >= objects[0].keys()
            else None
        )
        for item in objects
    ]


def _validate_item(schema: TableSchema, pairs: list[tuple] | None, convert) -> Item:
    fields = {column.name: column for column in schema.scalar_fields}
    if pairs is None or len(dict(pairs)) < len(pairs):
        return Item("unreadable")
    try:
        types = {name: fields[name].type for name, _ in pairs}
        supplied = {
            name: None if value is None else convert(value, types[name])
            for name, value in pairs
        }
    except (KeyError, ValueError):
        return Item("unreadable")
    row = {
        name: EXPORT_TIME if f.default is LOAD_TIME else f.default
        for name, f in fields.items()
    } | supplied

    def is_valid(name: str, value: object) -> bool:
        if value is None:
            return not fields[name].required
        max_length = fields[name].max_length
        return (not max_length or len(value) <= max_length) and (
            name not in _CHECKS or _CHECKS[name](value)
        )

    return Item(
        "loaded" if all(is_valid(*pair) for pair in row.items()) else "invalid",
        supplied,
        row,
    )


def _from_json(value: object, type_name: str) -> object:
    allowed_types = {"boolean": (bool,), "decimal(5,2)": (int, float)} | dict.fromkeys(
        _INTEGER_BITS, (int,)
    )
    if type(value) not in allowed_types.get(type_name, (str,)):
        raise ValueError(value)
    return _from_text(str(value), type_name)


def _from_text(text: str, type_name: str) -> object:
    if type_name == "string":
        return text
    if type_name == "boolean":
        return _BOOLEANS[text.lower()]
    if type_name in _INTEGER_BITS and re.fullmatch("-?[0-9]+", text):
        limit = 2 ** (_INTEGER_BITS[type_name] - 1)
        if -limit <= int(text) < limit:
            return int(text)
    if type_name == "decimal(5,2)" and re.fullmatch(
        r"-?0*[0-9]{1,3}(\.[0-9][0-9]?)?", text
    ):
        return Decimal(text).quantize(Decimal("0.01"))
    if type_name in ("date", "timestamp_ntz"):
        parsed = datetime.fromisoformat(text)
        value = (
            parsed.date()
            if type_name == "date"
            else parsed.replace(microsecond=0, tzinfo=None)
        )
        if str(value) == text:
            return value
    raise ValueError(text)
