"""Small synthetic corpora and vectors, including edge-case rows."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from listenlake.llm import queries
from tests.support import assert_rows_match, create_df, run_sql

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  TWO\tthree",
    "É é x\x1cy",
    "🙂" * 70,
    "\x00" * 5,
    "12 34",
]

# Names that collide with the operators' temporary columns, plus some that need quoting.
COLLIDING_COLUMNS = "id content key_a spans cut shard_ component arrival guess node _salt _block own_text a.b `c`".split()


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    tokens = list(tokens)
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"x{rng.randrange(10**6)}"
    return tokens


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_colliding_columns(create_df(spark, "doc_id long, text string", rows))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in COLLIDING_COLUMNS])


def check_and_collect(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Assert that the colliding columns are preserved, then return the selected columns as sorted tuples."""
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def smallest_reachable(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            component = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(component, component))
    return {node: min(component) for node, component in components.items()}


def assert_matches_reference_sql(query, spark: SparkSession, data_dir: str) -> None:
    reference_sql = (
        Path(queries.__file__).parent / "sql" / f"{query.__name__}.sql"
    ).read_text(encoding="utf-8")
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(reference_sql, data_dir)
    assert actual.schema.types == expected.schema.types
    assert_rows_match(actual, expected)
