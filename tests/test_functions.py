"""Test column expressions against Python reference parsers. The malformed inputs are synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import product
from unittest import mock

from pyspark.sql.functions import col, lit

from listenlake.functions.dates import floor_time, subtract_months
from listenlake.functions.delimited import parse_csv_fields
from listenlake.functions.json import json_contains, parse_json_members
from listenlake.functions.numbers import percentage, safe_divide
from listenlake.functions.predicates import range_overlaps, within_radius
from tests.awkward import JSON_DOCUMENTS
from tests.slow_loader import split_csv
from tests.support import create_df


def input_column():
    """Return the column that holds the values passed to `evaluate_expression`."""
    return col("value")


def evaluate_expression(spark, type_name, values, expression):
    df = create_df(spark, f"place int, value {type_name}", enumerate(values))
    return [row[0] for row in df.orderBy("place").select(expression).collect()]


def test_csv_parser_matches_reference_on_all_short_records(spark):
    records = [
        "".join(chars)
        for length in range(7)
        for chars in product('a,"\n', repeat=length)
    ]
    assert evaluate_expression(
        spark, "string", records, parse_csv_fields(input_column())
    ) == [split_csv(record) for record in records]


def test_parses_very_long_csv_fields_and_json_strings(spark):
    text = 'ab" \\\n' * 100_000
    assert evaluate_expression(
        spark,
        "string",
        ['1,"' + text.replace('"', '""') + '"'],
        parse_csv_fields(input_column()),
    ) == [["1", text]]
    assert evaluate_expression(
        spark,
        "string",
        [json.dumps({"k": text})],
        parse_json_members(input_column())["text"],
    ) == [[text]]


def python_members(text):
    def reject_constant(constant):
        raise ValueError(constant)

    def to_member_tuple(key, value):
        if isinstance(value, tuple):
            return key, *value
        if isinstance(value, bool):
            return key, "boolean", str(value).lower()
        return (
            (key, "string", value)
            if isinstance(value, str)
            else (key, "null" if value is None else "nested", None)
        )

    try:
        parsed = json.loads(
            text,
            parse_int=lambda t: ("integer", t),
            parse_float=lambda t: ("number", t),
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return (
        sorted(to_member_tuple(*pair) for pair in parsed.items())
        if isinstance(parsed, dict)
        else None
    )


def test_json_parser_matches_reference_on_valid_and_malformed_documents(spark):
    rng = random.Random(0)
    seed_texts = [
        *filter(None, JSON_DOCUMENTS),
        '{"a": -0, "b": 1e999, "c": 123456789012345678901234567890, "d": "~\\\\"}',
    ]
    texts = [
        *seed_texts,
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        "{1: 2}",
        '{"a": 1},{"end":true}]',
        '{"a": "\t"}',
    ]
    for _ in range(4000):
        text = rng.choice(seed_texts)
        pos = rng.randrange(len(text))
        texts.append(
            text[:pos]
            + rng.choice(["", *'"\\,:{}[]1-. e~'])
            + text[pos + rng.randint(0, 2) :]
        )

    parsed = evaluate_expression(
        spark, "string", texts, parse_json_members(input_column())
    )

    for text, members in zip(texts, parsed):
        actual = members and sorted(
            (key, kind, None if kind == "nested" else value)
            for key, kind, value in members
        )
        assert actual == python_members(text), text


def test_flat_json_uses_fast_path_and_other_inputs_use_full_parser(spark):
    scalars = [
        "",
        " ~a: b~ ",
        "{true}",
        "null",
        "é😀",
        True,
        False,
        None,
        0,
        -120,
        1.5,
        1e40,
    ]
    objects = [
        {key: first, "z": last}
        for key, first, last in product(["", " k: {"], scalars, scalars)
    ]
    flat_texts = [
        json.dumps(o, ensure_ascii=False, separators=separators)
        for o in objects
        for separators in [(",", ":"), (", ", ": ")]
    ]
    fallback_texts = [
        '{"a": 1, "a": 2}',
        '{"a": "x, y"}',
        '{"a": "\\u0041"}',
        '{"a": [1]}',
        '{"a" : 1 }',
        '{"a": 1}\n',
        "{}",
    ]
    fallback_texts += [
        '{"a": 1,}',
        '{"a": 1}}',
        '{"a": 1.}',
        '{"a": True}',
        '{"a": 1',
        "",
    ]
    texts = [*flat_texts, *fallback_texts]

    def collect_parsed_members():
        parsed = evaluate_expression(
            spark, "string", [*texts, None], parse_json_members(input_column())
        )
        return [
            row
            and sorted((k, kind, None if kind == "nested" else v) for k, kind, v in row)
            for row in parsed
        ]

    assert collect_parsed_members() == [*map(python_members, texts), None]
    with mock.patch(
        "listenlake.functions.json._parse",
        return_value=lit(None).cast("map<string,string>"),
    ):
        assert collect_parsed_members() == [
            *map(python_members, flat_texts),
            *[None] * len(fallback_texts),
            None,
        ]


def test_json_contains_is_type_sensitive(spark):
    texts = [
        '{"a": 1, "b": "x"}',
        '{"a": "1", "b": "x"}',
        '{"a": 1.0, "b": "x"}',
        '{"a": 1}',
        "1",
        None,
    ]
    assert (
        evaluate_expression(
            spark, "string", texts, json_contains(input_column(), {"a": 1, "b": "x"})
        )
        == [True] + [False] * 5
    )


def test_range_overlap_on_all_small_ranges(spark):
    spans = [dict(lo=lo, hi=hi) for lo, hi in product([None, *range(6)], repeat=2)]
    expected = [
        bool(
            {2, 3}
            & set(range(span["lo"] or 0, 9 if span["hi"] is None else span["hi"]))
        )
        for span in spans
    ]
    assert evaluate_expression(
        spark,
        "struct<lo:int,hi:int>",
        [*spans, None],
        range_overlaps(input_column(), 2, 4),
    ) == [*expected, False]


def test_within_radius_includes_boundary_points(spark):
    points = [
        dict(x=x, y=y)
        for x, y in [(3.0, 4.0), (-5.0, 0.0), (4.0, 4.0), (float("nan"), 0.0)]
    ]
    actual = evaluate_expression(
        spark,
        "struct<x:double,y:double>",
        points,
        within_radius(input_column(), (0.0, 0.0), 5),
    )
    assert actual == [True, True, False, False]


def test_safe_divide_and_percentage_handle_rounding_and_zero_divisors(spark):
    assert evaluate_expression(
        spark, "int", [2, -2, 0], safe_divide(lit(7), input_column())
    ) == [3, -3, None]
    assert evaluate_expression(
        spark, "bigint", [16, 3, 0], percentage(lit(1), input_column())
    ) == [6.3, 33.3, None]


def test_timestamp_functions_ignore_session_time_zone(spark, as_if_large):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 20)
    pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59)
    timestamps = [dst_gap_time, pre_epoch_time]
    floored = evaluate_expression(
        spark,
        "timestamp_ntz",
        timestamps,
        floor_time(input_column(), timedelta(seconds=15)),
    )
    assert floored == [
        datetime(2024, 3, 10, 2, 30, 15),
        datetime(1969, 12, 31, 23, 59, 45),
    ]
    clamped = evaluate_expression(
        spark,
        "timestamp_ntz",
        [datetime(2024, 3, 31, 8)],
        subtract_months(input_column(), 1),
    )
    assert clamped == [datetime(2024, 2, 29, 8)]
