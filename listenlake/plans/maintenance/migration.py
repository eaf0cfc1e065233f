"""Schema migrations for stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from listenlake.operators.constraints import (
    default_value,
    raise_if_rejected,
    split_by_rules,
)
from listenlake.schemas import EXPORT_TIME, TRACKS, Field, not_null
from listenlake.sources.lake import Lake


@dataclass(frozen=True)
class Migration:
    """A named schema change: columns to add with their defaults, to drop, and to make required."""

    name: str
    add: Sequence[Field] = ()
    drop: Sequence[str] = ()
    require: Sequence[str] = ()


TRACK_DETAILS_MIGRATION = Migration(
    "track_details",
    add=[TRACKS[name] for name in ("mood", "play_count", "lyrics", "tags", "metadata")],
    require=["duration_seconds"],
)


def migrate(
    lake: Lake,
    table_name: str,
    migration: Migration,
    *,
    strict: bool = False,
    load_time: datetime = EXPORT_TIME,
) -> DataFrame:
    """Rewrite the table with the new schema and return its rows.

    Rows with a null in a required column are quarantined; with `strict`, they fail the job before anything
    is written. Applied migrations are recorded in the table's metadata, so rerunning one is a no-op.
    """
    table = lake.table(table_name)
    df = lake.read(table_name)
    applied_migrations = table.notes.get("migrations", [])
    if migration.name in applied_migrations:
        return df
    missing_fields = [field for field in migration.add if field.name not in df.columns]
    migrated_df = df.drop(*migration.drop).withColumns(
        {f.name: default_value(f, load_time) for f in missing_fields}
    )
    required_columns = [
        *migration.require,
        *[field.name for field in migration.add if field.required],
    ]
    valid_df, rejected_df = split_by_rules(
        migrated_df, [not_null(column) for column in required_columns]
    )
    if strict:
        raise_if_rejected(
            rejected_df.select("id", "broken_rules"), f"rows of {table_name}"
        )
    lake.quarantine(f"migrations/{migration.name}").append_new(rejected_df, "id")
    return table.replace(
        valid_df, migrations=[*applied_migrations, migration.name]
    ).read()
