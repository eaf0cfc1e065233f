"""Small tables of edge-case rows: nulls, ties, boundary values, duplicates, orphaned foreign keys and skewed keys.

All names, addresses, password hashes and malformed texts here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from listenlake.schemas import SCHEMAS, Field

NAN, INFINITY = float("nan"), float("inf")
NAMES = [
    "Echo",
    "echo",
    "Echo ",
    "",
    "Éa",
    "Яр",
    "🎧",
    "￮",
    'a "b", c',
    "a\tb\\n\r\nc\\",
    "No 60",
    "x" * 101,
]
COUNTRIES = [None, "", "US", "us", "DE", "DE ", "RU"]
TEXTS = [
    None,
    "",
    "AMAZING tracks!",
    "amazed,track",
    "amazing soundtrack",
    "The drums amaze",
    "ties, sing; 808s é",
]
DATES = [
    None,
    date(2024, 2, 25),
    date(2024, 2, 26),
    date(2024, 2, 28),
    date(2024, 12, 30),
    date(2026, 2, 1),
]
TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 1, 1),
    datetime(2025, 7, 1),
    datetime(2026, 1, 1),
    datetime(2026, 1, 2),
    datetime(2026, 2, 1),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(days=1),
    timedelta(days=7),
]
JSON_DOCUMENTS = [
    None,
    "",
    "[]",
    "null",
    '[{"lang": "ja", "explicit": true}]',
    '{"lang": "ja", "explicit": true, "bpm": -120}',
    ' { "explicit" : true , "lang" : "\\u006aa" } ',
    '{"lang": "ja", "explicit": true',
    '{"lang": "ja", "explicit": true} and more',
    '{"lang": ["ja"], "explicit": "true", "bpm": 1.0, "key": null}',
    '{"inner": {"lang": "ja", "explicit": true}, "explicit": 1, "bpm": 1e2}',
    '{"lang": "ja", "lang": "en", "explicit": false, "explicit": true, "key": "C", "key": null}',
    '{"lang": "JA", "key": "a \\"1\\", 2]~", "": ""}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomSampler(seed)
    choice = rng.choice
    user_ids = [*range(1, 25), 2**40]
    track_ids = [-1, *range(40)]
    prices = [None, Decimal("0.00"), Decimal("4.10"), Decimal("8.20"), Decimal("4.10")]
    genres = ["Rock", "Pop", "rock", "Rock ", "POP", "Rock", "Hip-Hop", "Other"]
    coordinates = [
        (37.6173, 55.7558),
        (42.6173, 55.7558),
        (40.0, 57.0),
        (42.0, 60.0),
        (NAN, 1.0),
        (None, 55.0),
    ]
    seconds = [None, 0, 10, 579, 580, 590, 600, 601]
    return {
        "subscriptions": [
            dict(id=i, name=choice(NAMES[:3]), price=price)
            for i, price in enumerate(prices, 1)
        ],
        "genres": [dict(id=i, name=name) for i, name in enumerate(genres, 1)],
        "users": [
            dict(
                id=i,
                email=choice(
                    [
                        None,
                        "",
                        "a@example.test",
                        "A@example.test",
                        "nowhere",
                        f"{i}@example.test",
                    ]
                ),
                username=choice(
                    ["user_1", "user_12", "userx1", "🎧" * 50, "u" * 51, *NAMES[:3]]
                ),
                password_hash="not-a-hash",
                country=choice(COUNTRIES),
                date_joined=choice([*DATES, date(2026, 2, 2), date(1969, 12, 31)]),
                subscription_id=rng.key(4),
                preferences=choice(JSON_DOCUMENTS),
                favorite_genres=choice([None, [], [None, 5], [2, 2], [1], [None]]),
                subscription_period=rng.maybe(dict(lo=choice(DATES), hi=choice(DATES))),
            )
            for i in user_ids
        ],
        "artists": [
            dict(
                id=i,
                name=choice(NAMES),
                country=choice(COUNTRIES),
                user_id=rng.key(24),
                start_year=rng.key(3),
            )
            for i in range(1, 11)
        ],
        "albums": [
            dict(
                id=i,
                title=choice(NAMES),
                release_date=choice(DATES),
                artist_id=rng.key(6),
                genre_id=rng.key(8),
            )
            for i in range(1, 15)
        ],
        "tracks": [
            dict(
                id=i,
                title=choice(NAMES),
                duration_seconds=choice(
                    [None, -1, 0, 119, 179, 180, 300, 301, 2**31 - 1]
                ),
                album_id=rng.key(10),
                artist_id=rng.key(8),
                genre_id=rng.key(8),
                mood=choice([None, "", "calm"]),
                play_count=choice([0, 9_000_000, 9_000_001]),
                lyrics=choice(TEXTS),
                tags=choice(
                    [
                        None,
                        [],
                        ["rock"],
                        ["live", "rock", "rock"],
                        ["rock", None],
                        ["Rock", ""],
                    ]
                ),
                metadata=choice(JSON_DOCUMENTS),
            )
            for i in track_ids
        ],
        "listening_history": [
            dict(
                id=i,
                user_id=rng.key(20),
                track_id=rng.key(30),
                listened_at=rng.maybe(rng.moment()),
                device=choice([None, "unknown", "phone", "a\tb"]),
                platform=choice([None, "unknown", "web"]),
                completed=choice([None, True, False]),
                location=rng.maybe(
                    dict(zip("xy", choice([*coordinates, (-INFINITY, 0.0)])))
                ),
                listen_duration=rng.maybe(dict(lo=choice(seconds), hi=choice(seconds))),
                context=choice(
                    [None, '{"source": "mix"}', '{"source": "library"}', '{"sou']
                ),
                quality=choice([None, "fine"]),
            )
            for i in range(1, 1501)
        ],
        "track_likes": [
            dict(
                id=i,
                user_id=rng.key(14),
                track_id=rng.key(20),
                created_at=rng.maybe(rng.moment()),
            )
            for i in range(1, 61)
        ],
        "track_comments": [
            dict(
                id=i,
                user_id=rng.key(18),
                track_id=rng.key(20),
                content=choice(TEXTS),
                created_at=rng.maybe(rng.moment()),
                parent_id=choice(
                    [None, i - 1, i - 1, i - 1, i - 1, i - 2, i + 1, i, 999]
                ),
                rating=choice([None, 0, 1, 5, 6]),
                status="visible",
            )
            for i in range(1, 121)
        ],
        "change_log": rng.with_repeats(_generate_change_log(rng)),
        "statement_stats": rng.with_repeats(_generate_scrapes(rng)),
        "load_records": _generate_delivery(rng),
    }


class _RandomSampler(random.Random):
    def maybe(self, value: object) -> object:
        return None if self.random() < 0.1 else value

    def key(self, max_id: int) -> int | None:
        """Return a foreign key that is skewed towards 1 and sometimes null or orphaned."""
        return self.choices([1, None, 99, self.randint(1, max_id)], [4, 1, 1, 7])[0]

    def moment(self) -> datetime:
        return self.choice(TIMESTAMPS) + self.choice(TIME_OFFSETS) * self.choice(
            [-1, 1, 2]
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def _generate_change_log(rng: _RandomSampler) -> list[dict]:
    ops_by_table = {
        "tracks": ["insert", "update", "update", "update", "delete", "merge"],
        "users": ["insert", "update", "update", "update", "delete", "merge"],
        "subscriptions": ["update"],
        "track_comments": ["insert", "insert", "delete"],
        "artist_follows": ["insert", "insert", "delete"],
        "track_scores": ["set", "add", "add", "add"],
    }
    truncates_by_seq = dict(
        zip(
            rng.sample(range(150), 3),
            rng.sample(["tracks", "users", "artist_follows"], 2),
        )
    )
    changes = []
    for seq in range(600):
        new_row = dict(
            title=rng.choice(NAMES),
            duration_seconds=rng.choice([-5, 0, 200]),
            mood="bright",
            play_count=seq,
            email=rng.choice(["nowhere", "new@example.test"]),
            username=rng.choice(NAMES[:3]),
            country=rng.choice(COUNTRIES),
            content=rng.choice(TEXTS),
            price=rng.choice([Decimal("4.10"), Decimal("5.00")]),
            board=rng.choice(["top", "Top"]),
            score=rng.choice(
                [Decimal("0.1"), Decimal("-0.1"), Decimal("999999999999.999999")]
            ),
        )
        table_name = truncates_by_seq.get(seq) or rng.choice(list(ops_by_table))
        changes.append(
            dict(
                seq=seq * 3 - 100,
                batch_id=seq // 4,
                changed_at=datetime(2026, 3, 8, rng.choice([2, 9, 18]))
                + timedelta(seconds=rng.randint(-9, 9) * 5),
                table_name=table_name,
                op=(
                    "truncate"
                    if seq in truncates_by_seq
                    else rng.choice(ops_by_table[table_name])
                ),
                user_id=rng.key(32),
                track_id=rng.key(8 if table_name == "track_scores" else 50),
                artist_id=rng.key(5),
                comment_id=rng.key(130),
                subscription_id=rng.key(5),
                set_columns=rng.maybe(rng.sample([*new_row, "artist_id", None], 7)),
                new_row=rng.maybe(
                    {name: rng.maybe(value) for name, value in new_row.items()}
                ),
            )
        )
    return changes


def _generate_scrapes(rng: _RandomSampler) -> list[dict]:
    statements = [
        None,
        "SELECT 1",
        "  select 2",
        "\tSELECT 3",
        "updates",
        "WITH x AS (SELECT 1)",
        "Delete x",
    ]
    rows = []
    for instance in ("a", "b"):
        for query_id, query in enumerate(statements):
            calls = 0
            for tick in sorted(rng.sample(range(120), 45)):
                calls = rng.choice([0, *[calls] * 8]) + rng.randint(0, 9)
                offset = timedelta(
                    seconds=15 * tick + 600 * (tick > 80),
                    microseconds=rng.choice([0, 0, 0, 1]),
                )
                rows.append(
                    dict(
                        scraped_at=datetime(2024, 3, 10, 1, 50) + offset,
                        instance=instance,
                        query_id=query_id,
                        query=query,
                        calls=calls,
                        rows_total=calls * 3,
                        cpu_seconds=rng.choice([None, NAN, INFINITY, *[calls / 7] * 9]),
                        active_sessions=rng.maybe(rng.randint(0, 5)),
                    )
                )
    return rows


def _generate_delivery(rng: _RandomSampler) -> list[dict]:
    records = []
    for schema in SCHEMAS.values():
        if schema.fields[0].name != "id":
            continue
        for file_index in range(8):
            fields = [
                f
                for f in schema.scalar_fields
                if (f.required and f.default is None) or rng.random() < 0.6
            ]
            fields += rng.choice([[]] * 12 + [[fields[0]], [Field("stray", "string")]])
            rng.shuffle(fields)
            if file_index < 4:
                header = ",".join(field.name for field in fields)
                file_metadata = dict(
                    file_name=f"{schema.name}_{file_index}.csv",
                    table_name=schema.name,
                    header=header,
                )
                records += [
                    dict(file_metadata, body=_generate_csv_record(rng, fields))
                    for _ in range(25)
                ]
            else:
                file_metadata = dict(
                    file_name=f"{schema.name}_{file_index}.json", table_name=schema.name
                )
                records.append(
                    dict(file_metadata, body=_generate_json_file(rng, fields))
                )
    return rng.sample(
        [dict(record, record_id=i) for i, record in enumerate(records)], len(records)
    )


def _generate_field_value(rng: _RandomSampler, field: Field) -> object:
    if rng.random() < 0.04:
        invalid_values = [
            None,
            "",
            " 1",
            "1 ",
            "1\n",
            "+1",
            "1.5",
            1.0,
            "yes",
            True,
            -7,
            2**31,
            2**63,
            "y" * 101,
            ["1"],
            "٣",
        ]
        return rng.choice(
            [
                *invalid_values,
                "2024-02-30",
                "2024-2-3",
                "0000-01-01",
                "2024-01-01 24:00:00",
                "1000.00",
            ]
        )
    valid_values_by_type = {
        "string": (
            [f"{rng.randint(1, 60)}@example.test"]
            if field.name == "email"
            else NAMES[:-1]
        ),
        "decimal(5,2)": [0, 4.5, 999.99],
        "date": ["2024-02-29"],
        "timestamp_ntz": [
            "2024-03-10 02:30:00",
            "2025-06-07 23:59:59",
            "2022-12-31 00:00:00",
        ],
        "boolean": [True, False],
        "smallint": [1, 5],
    }
    value = rng.choice(valid_values_by_type.get(field.type, range(1, 31)))
    return value if field.required else rng.maybe(value)


def _generate_csv_record(rng: _RandomSampler, fields: list[Field]) -> str:
    def format_cell(value: object) -> str:
        if value is None:
            return ""
        text = rng.choice(["TRUE", "t", "1"]) if value is True else str(value)
        must_quote = not text or set(text) & set('",\r\n')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.1
            else text
        )

    record = ",".join(
        format_cell(_generate_field_value(rng, field)) for field in fields
    )
    return record + rng.choice([""] * 40 + [",", '"', '"x'])


def _generate_json_file(rng: _RandomSampler, fields: list[Field]) -> str:
    records = [
        {field.name: _generate_field_value(rng, field) for field in fields}
        for _ in range(12)
    ]
    records[3].popitem()
    records[4]["further"] = {"id": 1}
    text = json.dumps(
        records, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    corrupted_texts = [
        text[:-1],
        text + "]",
        "[]",
        text[:-1] + ", 1]",
        text[:-1] + ", null]",
        json.dumps(records[0]),
    ]
    return rng.choice(corrupted_texts) if rng.random() < 0.3 else text
