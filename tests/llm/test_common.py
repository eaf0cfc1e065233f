import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit

from listenlake.llm.common.components import connected_components, label_components
from listenlake.llm.common.hashing import window_hashes, window_minima
from listenlake.llm.common.tiles import assign_tiles
from tests.llm.samples import smallest_reachable
from tests.support import create_df


@given(st.lists(st.integers(0, 2), min_size=12, max_size=80), st.integers(1, 12))
def test_window_hashes_match_only_for_equal_windows(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = window_hashes(np.array(values), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert window_minima(np.array(values), width).tolist() == list(map(min, windows))


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_in_memory_components_match_reference(edges):
    nodes, labels = label_components(*np.array(edges).T)
    assert dict(zip(nodes.tolist(), labels.tolist())) == smallest_reachable(edges)


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, as_if_large, links_per_task
):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(-150, 150)] + [
        (1200, n) for n in range(1000, 1400)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges += [(2**63 - 1, -(2**63))]
    actual = connected_components(
        create_df(spark, "x long, y long", edges), links_per_task
    ).collect()
    assert sorted(actual) == sorted(smallest_reachable(edges).items())


def test_tiles_are_bounded_and_cover_each_same_key_pair_once(spark):
    df = spark.range(300).select(
        col("id").alias("node"), greatest(col("id") % 30, lit(24)).alias("key")
    )
    assignments = assign_tiles(
        df.filter("node < 100"), df, ["key"], share=lit(1 / 20)
    ).collect()
    left = [row for row in assignments if row.is_left]
    right = [row for row in assignments if not row.is_left]
    pairs = [
        (a.node, b.node)
        for a in left
        for b in right
        if (a.key, a.tile) == (b.key, b.tile)
    ]
    assert sorted(pairs) == [
        (a, b)
        for a in range(100)
        for b in range(300)
        if max(a % 30, 24) == max(b % 30, 24)
    ]
    assert max(Counter((row.key, row.tile) for row in assignments).values()) < 70
