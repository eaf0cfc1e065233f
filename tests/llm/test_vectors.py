"""Test embedding near-duplicate detection and top-k search against brute-force pairwise comparison."""

import math
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Row

from listenlake.llm import pivot_search
from listenlake.llm.embedding_dedup import group_similar_vectors
from listenlake.llm.pivot_search import PivotIndex, quantize, top_inner_products
from listenlake.llm.queries import near_duplicate_embeddings, top_embedding_matches
from tests.llm.samples import (
    assert_matches_reference_sql,
    check_and_collect,
    sort_rows,
    smallest_reachable,
    with_colliding_columns,
)
from tests.support import create_df

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [-math.inf]]


def embeddings(spark, rows, element_type="double"):
    return with_colliding_columns(
        create_df(
            spark, f"vec_id long, embedding array<{element_type}>, label int", rows
        )
    )


def generate_clustered_rows() -> list[tuple]:
    """Generate edge-case vectors and clusters with pairwise similarities on both sides of the threshold.

    One cluster contains about a third of the rows.
    """
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(80, 20))
    vectors = (
        centroids[np.maximum(rng.integers(-40, 80, 480), 0)]
        + rng.normal(0, 0.14, (480, 20))
    ).tolist()
    vectors += [vectors[0]] * 20 + [
        [1.0, 2.0],
        [1.0, 2.0, 0.0],
        [3e100, 6e100],
        [1e-100, 2e-100],
        [],
        [0.0],
    ] * 2
    rows = [
        (vec_id, vector, vec_id // 3 % 2)
        for vec_id, vector in enumerate(vectors + INVALID_VECTORS * 2, start=-7)
    ]
    id_edge_cases = [rows[30], (rows[40][0], vectors[50], 0), (None, vectors[0], 0)]
    return [*rows, *id_edge_cases, (800, [1.0], None), (801, [1.0], None)]


def inner(a: list, b: list):
    return sum(x * y for x, y in zip(a, b))


def reference_duplicate_groups(rows: list[tuple]):
    valid_indices = [
        i
        for i, row in enumerate(rows)
        if None not in row and row[1] not in INVALID_VECTORS and any(row[1])
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if rows[a][2] == rows[b][2]
        and inner(rows[a][1], rows[b][1])
        >= 0.98 * math.hypot(*rows[a][1]) * math.hypot(*rows[b][1])
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    component_ids = smallest_reachable((rows[a][0], rows[b][0]) for a, b in edges)
    for (vec_id, _, _), degree in zip(rows, degrees):
        yield vec_id, degree, component_ids.get(vec_id, vec_id), component_ids.get(
            vec_id, vec_id
        ) == vec_id


@pytest.mark.parametrize(
    "options", [{}, {"tile_rows": 16}, {"tile_rows": 16, "sample_size": 40}]
)
def test_every_similar_pair_is_found_and_counted_once(spark, as_if_large, options):
    rows = generate_clustered_rows()
    result_df = group_similar_vectors(
        embeddings(spark, rows), label_column="label", **options
    )
    assert check_and_collect(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == sort_rows(reference_duplicate_groups(rows))


@pytest.mark.parametrize(
    "k, options", [(5, {}), (3, {"tile_rows": 16}), (700, {"tile_rows": 200})]
)
def test_top_matches_are_exact(spark, as_if_large, k, options):
    rng = np.random.default_rng(10)
    vectors = (rng.integers(-4, 5, (400, 3)) * rng.integers(1, 9, (400, 1))).tolist()
    vectors += [[30, 30, 30]] * 150 + [
        [],
        [0],
        [7],
        [1, 2, 3, 4],
        [2**30 + 1, 2**30 + 3],
        [2**30 + 3, 2**30 + 1],
    ]
    valid_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(vectors, start=-20)
    ]
    valid_rows += [valid_rows[20], valid_rows[23], (5, [9, -9, 9], None)]
    valid_rows += [(610, [2**40], 0), (615, [2**41], 0), (620, [-(2**61)], 0)]
    embeddings_df = embeddings(
        spark,
        [*valid_rows, (None, [1], 0), (600, None, 0), (605, [1, None], 0)],
        "long",
    )
    expected = []
    for query_id, query, _ in (row for row in valid_rows if row[0] % 5 == 0):
        scores = [
            (inner(query, vector), vec_id)
            for vec_id, vector, _ in valid_rows
            if vec_id != query_id
        ]
        top_k = sorted(
            (-min(max(score, 1 - 2**63), 2**63 - 1), vec_id) for score, vec_id in scores
        )[:k]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    assert sorted(
        top_inner_products(
            embeddings_df.filter("vec_id % 5 = 0"), embeddings_df, k, **options
        ).collect()
    ) == sorted(expected)


def test_search_prunes_annuli_that_cannot_improve_top_k():
    points = [
        Row(is_left=False, id=n, vector=np.array([n, 0]), pivot=0, radius=n, norm=n)
        for n in range(1, 801)
    ]
    query = Row(is_left=True, node=0, id=0, vector=np.array([900, 0]), floor=0)
    with mock.patch.object(
        pivot_search, "_inner_products", wraps=pivot_search._inner_products
    ) as inner_products_spy:
        actual = list(PivotIndex(np.zeros((1, 2)), k=2).search([[query, *points]]))
    assert actual == [(0, 0, 800, 720_000), (0, 0, 799, 719_100)]
    assert inner_products_spy.call_count == 1


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings_df = embeddings(
        spark,
        [
            (0, vector, 0)
            for vector in [[0.5, -0.001, 0.9999], [], [1e30], *INVALID_VECTORS]
        ],
        "float",
    )
    assert [
        row[0] for row in embeddings_df.select(quantize("embedding", 256)).collect()
    ] == [[128, -1, 255], [], *[None] * 6]


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [], "long")
    assert group_similar_vectors(empty_df).collect() == []
    assert (
        top_inner_products(
            embeddings(spark, [(1, [1, 2], 0)], "long"), empty_df, 5
        ).collect()
        == []
    )


@pytest.mark.parametrize("query", [near_duplicate_embeddings, top_embedding_matches])
def test_query_matches_reference_sql(spark, typical, query):
    assert_matches_reference_sql(query, spark, typical)
