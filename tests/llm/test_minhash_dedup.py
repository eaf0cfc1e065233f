import random
from itertools import combinations

import numpy as np
import pytest

from listenlake.llm.minhash_dedup import (
    MinHash,
    drop_near_duplicates,
    group_near_duplicates,
)
from listenlake.llm.queries import near_duplicate_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    check_and_collect,
    documents,
    apply_random_edits,
    sort_rows,
    smallest_reachable,
    words,
)


def build_corpus() -> list[tuple]:
    """Build a corpus with duplicates, a near-duplicate chain, and many LSH candidates of which only some match."""
    rng = random.Random(2)
    original = words(rng, 150)
    template = words(rng, 150)
    chain = words(rng, 400)
    long_text = words(rng, 30_000)
    variants = [apply_random_edits(rng, template, 4) for _ in range(50)]
    texts = (
        variants
        + [apply_random_edits(rng, text, 3) for text in variants[:25]]
        + [original] * 30
    )
    texts += [apply_random_edits(rng, original, 1) for _ in range(30)] + [
        chain[i : i + 100] for i in range(0, 300, 9)
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 300), long_text[:15_000]]
    texts += [["ONE", "two", "Three"], ["é"], ["É"], ["la"] * 50, ["la"] * 9]
    threshold_text = [f"e{i}" for i in range(103)]
    texts += [
        threshold_text,
        threshold_text[:83],
        threshold_text[::-1],
        threshold_text[::-1][:82],
    ]
    texts = [" ".join(text) for text in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    id_edge_cases = [
        (900, "twin"),
        (900, "twin"),
        (900, "other"),
        (901, "other"),
        (None, " ".join(original)),
        (None, None),
    ]
    return [*enumerate(texts, start=-5), *id_edge_cases]


def reference_duplicate_groups(rows: list[tuple], width: int):
    shingle_sets = []
    for doc_id, text in rows:
        text = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            (
                doc_id,
                {text[i : i + width] for i in range(max(len(text) - width + 1, 1))}
                - {()},
            )
        )
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    groups = smallest_reachable(
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 5 * len(x & y) >= 4 * len(x | y)
    )
    for doc_id, shingles in shingle_sets:
        yield doc_id, len(shingles), groups.get(doc_id, doc_id), groups.get(
            doc_id, doc_id
        ) == doc_id


@pytest.mark.parametrize("width, tile_rows", [(4, 512), (5, 6)])
def test_groups_match_brute_force_reference(spark, as_if_large, width, tile_rows):
    rows = build_corpus()
    result_df = group_near_duplicates(
        documents(spark, rows), MinHash(shingle_words=width), tile_rows=tile_rows
    )
    assert check_and_collect(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == sort_rows(reference_duplicate_groups(rows, width))


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (2, "a b"),
        (1, "A b"),
        (1, "A b"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert check_and_collect(deduplicated_df, "doc_id", "text") == sort_rows(
        [(1, "A b"), (3, None), (4, None), (None, "a b"), (5, "c")]
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs_early():
    minhash = MinHash(miss_probability=0.01)
    rng = np.random.default_rng(0)

    def estimate_pass_rates(similarity: float) -> np.ndarray:
        matches = rng.binomial(
            minhash.batch_size, similarity, (100_000, minhash.batches)
        ).cumsum(axis=1)
        return np.logical_and.accumulate(matches >= minhash.least_matches, axis=1).mean(
            axis=0
        )

    assert estimate_pass_rates(0.8)[-1] > 0.99
    assert estimate_pass_rates(0.3)[0] < 0.01
    assert estimate_pass_rates(0.6)[-1] < 0.01
    assert MinHash(threshold=1).least_matches[0] == minhash.batch_size


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, typical):
    assert_matches_reference_sql(near_duplicate_documents, spark, typical)
