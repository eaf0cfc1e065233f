"""Schemas of the operational tables: columns, defaults and integrity constraints.

Parquet enforces none of these constraints, so loads and checks derive their rules from these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

# When the operational tables were exported. Jobs use it as their default reference time.
EXPORT_TIME = datetime(2026, 2, 1)

# Sentinel for a column that defaults to the load timestamp.
LOAD_TIME = object()


class Rule(NamedTuple):
    """A row-level validation rule: its name and the SQL predicate that matches violating rows."""

    name: str
    broken_when: str


def not_null(column: str, label: str | None = None) -> Rule:
    return Rule(f"{label or column}_missing", f"`{column}` IS NULL")


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` is the table whose `id` it references; `label` is a shorter rule name prefix."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    unique: bool = False
    default: object = None
    check: Rule | None = None
    parent: str | None = None
    label: str | None = None

    @property
    def is_scalar(self) -> bool:
        return not self.type.startswith(("array", "struct"))

    @property
    def rules(self) -> list[Rule]:
        label = self.label or self.name
        rules = []
        if self.required:
            rules.append(not_null(self.name, label))
        if self.max_length:
            rules.append(
                Rule(f"{label}_too_long", f"length(`{self.name}`) > {self.max_length}")
            )
        if self.check:
            rules.append(self.check)
        return rules


class TableSchema:
    """A table's name and field definitions."""

    def __init__(self, name: str, *fields: Field):
        self.name = name
        self.fields = fields

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def scalar_fields(self) -> list[Field]:
        return [field for field in self.fields if field.is_scalar]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def rules(self) -> list[Rule]:
        return [rule for field in self.fields for rule in field.rules]

    def rule(self, name: str) -> Rule:
        return {rule.name: rule for rule in self.rules}[name]

    @property
    def constant_defaults(self) -> dict[str, object]:
        return {
            field.name: field.default
            for field in self.fields
            if field.default not in (None, LOAD_TIME)
        }


_ID = Field("id", "bigint", required=True, unique=True)
_USER_ID = Field("user_id", "bigint", parent="users")
_TRACK_ID = Field("track_id", "bigint", parent="tracks")
_ARTIST_ID = Field("artist_id", "bigint", parent="artists")
_GENRE_ID = Field("genre_id", "bigint", parent="genres")

SUBSCRIPTIONS = TableSchema(
    "subscriptions",
    _ID,
    Field("name", "string", required=True, max_length=50),
    Field("price", "decimal(5,2)"),
    Field("duration_months", "int"),
    Field("features", "string"),
)

GENRES = TableSchema(
    "genres", _ID, Field("name", "string", required=True, max_length=50)
)

USERS = TableSchema(
    "users",
    _ID,
    Field(
        "email",
        "string",
        max_length=100,
        unique=True,
        check=Rule("email_without_at", "email NOT LIKE '%@%'"),
    ),
    Field("username", "string", required=True, max_length=50),
    Field("password_hash", "string", required=True, max_length=255),
    Field("country", "string", max_length=50),
    Field("date_joined", "date"),
    Field("subscription_id", "bigint", parent="subscriptions"),
    Field("phone_number", "string", max_length=20),
    Field("preferences", "string"),
    Field("favorite_genres", "array<bigint>"),
    Field("subscription_period", "struct<lo:date,hi:date>"),
)

ARTISTS = TableSchema(
    "artists",
    _ID,
    Field("name", "string", required=True, max_length=100),
    Field("country", "string", max_length=50),
    Field("description", "string"),
    _USER_ID,
    Field("start_year", "int"),
    Field("tags", "array<string>"),
    Field("social_links", "string"),
)

ALBUMS = TableSchema(
    "albums",
    _ID,
    Field("title", "string", required=True, max_length=100),
    Field("release_date", "date"),
    _ARTIST_ID,
    _GENRE_ID,
)

TRACKS = TableSchema(
    "tracks",
    _ID,
    Field("title", "string", required=True, max_length=100),
    Field(
        "duration_seconds",
        "int",
        required=True,
        check=Rule("duration_negative", "duration_seconds < 0"),
        label="duration",
    ),
    Field("album_id", "bigint", parent="albums"),
    _ARTIST_ID,
    _GENRE_ID,
    Field("mood", "string", max_length=20),
    Field("play_count", "int", required=True, default=0),
    Field("lyrics", "string"),
    Field("tags", "array<string>"),
    Field("metadata", "string"),
)

LISTENING_HISTORY = TableSchema(
    "listening_history",
    _ID,
    _USER_ID,
    _TRACK_ID,
    Field("listened_at", "timestamp_ntz"),
    Field("device", "string", max_length=50),
    Field("platform", "string", max_length=20),
    Field("completed", "boolean", required=True, default=True),
    Field("skip_position", "int"),
    Field("location", "struct<x:double,y:double>"),
    Field("listen_duration", "struct<lo:int,hi:int>"),
    Field("context", "string"),
    Field("quality", "string", required=True, max_length=10, default="normal"),
)

TRACK_LIKES = TableSchema(
    "track_likes", _ID, _USER_ID, _TRACK_ID, Field("created_at", "timestamp_ntz")
)

ARTIST_FOLLOWS = TableSchema(
    "artist_follows", _ID, _USER_ID, _ARTIST_ID, Field("created_at", "timestamp_ntz")
)

TRACK_COMMENTS = TableSchema(
    "track_comments",
    _ID,
    _USER_ID,
    _TRACK_ID,
    Field("content", "string"),
    Field("created_at", "timestamp_ntz"),
    Field("edited_at", "timestamp_ntz"),
    Field("parent_id", "bigint", parent="track_comments"),
    Field(
        "rating",
        "smallint",
        check=Rule("rating_out_of_range", "rating NOT BETWEEN 1 AND 5"),
    ),
    Field("status", "string", required=True, max_length=20, default="visible"),
    Field("reactions", "string"),
    Field("mentioned_users", "array<bigint>"),
)

PLAYLISTS = TableSchema(
    "playlists",
    _ID,
    Field("title", "string", required=True, max_length=100),
    Field("description", "string"),
    Field("is_public", "boolean"),
    _USER_ID,
    Field("created_at", "timestamp_ntz", default=LOAD_TIME),
)

CHANGE_LOG = TableSchema(
    "change_log",
    Field("seq", "bigint"),
    Field("batch_id", "bigint"),
    Field("changed_at", "timestamp_ntz"),
    Field("table_name", "string"),
    Field("op", "string"),
    Field("user_id", "bigint"),
    Field("track_id", "bigint"),
    Field("artist_id", "bigint"),
    Field("comment_id", "bigint"),
    Field("subscription_id", "bigint"),
    Field("set_columns", "array<string>"),
    Field(
        "new_row",
        "struct<title:string,duration_seconds:int,mood:string,play_count:int,email:string,username:string,"
        "country:string,content:string,price:decimal(5,2),board:string,score:decimal(18,6)>",
    ),
)

LOAD_RECORDS = TableSchema(
    "load_records",
    Field("record_id", "bigint"),
    Field("file_name", "string"),
    Field("table_name", "string"),
    Field("header", "string"),
    Field("body", "string"),
)

STATEMENT_STATS = TableSchema(
    "statement_stats",
    Field("scraped_at", "timestamp_ntz"),
    Field("instance", "string"),
    Field("query_id", "bigint"),
    Field("query", "string"),
    Field("calls", "bigint"),
    Field("rows_total", "bigint"),
    Field("cpu_seconds", "double"),
    Field("active_sessions", "int"),
)

# The tables that the service exports, in dependency order (parents before children).
EXPORTED_SCHEMAS = (
    SUBSCRIPTIONS,
    GENRES,
    USERS,
    ARTISTS,
    ALBUMS,
    TRACKS,
    LISTENING_HISTORY,
    TRACK_LIKES,
    TRACK_COMMENTS,
)

SCHEMAS = {
    schema.name: schema
    for schema in (
        *EXPORTED_SCHEMAS,
        ARTIST_FOLLOWS,
        PLAYLISTS,
        CHANGE_LOG,
        LOAD_RECORDS,
        STATEMENT_STATS,
    )
}
