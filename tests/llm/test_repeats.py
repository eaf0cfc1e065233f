"""Test byte-level and passage-level deduplication against brute-force sliding-window implementations."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from listenlake.llm.common.repeats import ShardFragment
from listenlake.llm.passage_dedup import (
    locate_phrases,
    find_duplicate_phrases,
    remove_repeated_passages,
)
from listenlake.llm.queries import repeated_byte_removal, repeated_passage_removal
from listenlake.llm.suffix_dedup import remove_repeated_bytes, build_suffix_array
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    check_and_collect,
    documents,
    apply_random_edits,
    sort_rows,
    words,
)
from tests.support import read_exported_rows


def build_corpus() -> list[tuple]:
    rng = random.Random(3)
    passage = words(rng, 70)
    original = words(rng, 400)
    duplicate_text = " ".join(words(rng, 90))
    texts = [
        words(rng, rng.randrange(40)) + passage + words(rng, rng.randrange(40))
        for _ in range(45)
    ]
    texts += (
        [apply_random_edits(rng, original, 3) for _ in range(5)]
        + [original] * 3
        + [words(rng, 200) for _ in range(5)]
    )
    texts += [
        passage[:49],
        passage[5:55],
        passage[:51],
        words(rng, 60) * 2,
        ["la"] * 500,
        ["la"] * 60,
    ]
    texts += [words(rng, 46_000) + original + words(rng, 2000)]
    texts = [rng.choice([" ", " ", " \n"]).join(text) for text in texts]
    texts += [
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "dé" * 3000,
        "\x00" * 300,
        "é" * 150 + "!",
        "ĩ" + "é" * 120,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    id_edge_cases = [
        (900, duplicate_text),
        (900, duplicate_text),
        (900, " ".join(passage)),
        (None, " ".join(original)),
        (None, None),
    ]
    return [*enumerate(texts, start=-5), *id_edge_cases]


def to_contiguous_spans(positions: set[int]) -> list[dict]:
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(enumerate(sorted(positions)), lambda p: p[1] - p[0])
    ]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def reference_byte_removal(rows: list[tuple], min_bytes: int):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[i : i + min_bytes]
        for _, text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for doc_id, text in texts:
        removed_positions = set().union(
            *[
                range(i, i + min_bytes)
                for i in range(len(text))
                if window_counts[text[i : i + min_bytes]] > 1
            ]
        )
        yield doc_id, to_contiguous_spans(removed_positions), bytes(
            byte for pos, byte in enumerate(text) if pos not in removed_positions
        )


def reference_passage_removal(rows: list[tuple], min_words: int):
    texts = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_words + 1):
            first_doc_ids.setdefault(text[start : start + min_words], doc_id)
    for doc_id, text in texts:
        starts = range(0 if doc_id is None else len(text) - min_words + 1)
        removed_positions = set().union(
            *[
                range(i, i + min_words)
                for i in starts
                if first_doc_ids[text[i : i + min_words]] < doc_id
            ]
        )
        kept_words = [
            word for pos, word in enumerate(text) if pos not in removed_positions
        ]
        yield doc_id, len(text), len(removed_positions), to_contiguous_spans(
            removed_positions
        ), kept_words


@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans()), max_size=120),
    st.integers(1, 130),
)
def test_suffixes_are_sorted(flagged_bytes, depth):
    text = bytes(byte for byte, _ in flagged_bytes)
    mask = [flag for _, flag in flagged_bytes]
    suffixes = build_suffix_array(
        np.frombuffer(text, np.uint8), depth, np.array(mask, bool)
    ).tolist()
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in suffixes]
    assert sorted(suffixes) == np.flatnonzero(mask).tolist()
    assert prefixes == sorted(prefixes)


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "aa", "b"]), min_size=3, max_size=14),
        min_size=1,
        max_size=6,
    )
)
def test_automaton_locates_all_windows_from_earlier_fragments(texts):
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    spans_by_fragment = locate_phrases(
        [ShardFragment(text.encode(), 1, doc_id) for doc_id, text in rows], 3
    )
    for spans, (doc_id, _, _, expected, _) in zip(
        spans_by_fragment, reference_passage_removal(rows, 3), strict=True
    ):
        assert (
            to_contiguous_spans(
                {
                    pos
                    for span in spans
                    if span.first < doc_id
                    for pos in range(*span[:2])
                }
            )
            == expected
        )


def test_long_duplicate_passage_yields_single_phrase():
    passage = " ".join(words(random.Random(1), 300)).encode()
    assert find_duplicate_phrases(
        [ShardFragment(b"x " + passage, 1, 1), ShardFragment(passage + b" y", 1, 2)], 50
    ) == [passage]


@pytest.mark.parametrize(
    "length, stretches_per_shard", [(200, 4096), (200, 4), (9, 4096)]
)
def test_byte_removal_matches_reference(
    spark, as_if_large, length, stretches_per_shard
):
    rows = build_corpus()
    result_df = remove_repeated_bytes(
        documents(spark, rows),
        min_bytes=length,
        stretches_per_shard=stretches_per_shard,
    )
    assert check_and_collect(
        result_df, "doc_id", "removed_spans", "kept_bytes"
    ) == sort_rows(reference_byte_removal(rows, length))


@pytest.mark.parametrize("length, stretches_per_shard", [(50, 4096), (50, 4), (1, 20)])
def test_passage_removal_matches_reference(
    spark, as_if_large, length, stretches_per_shard
):
    rows = build_corpus()
    result_df = remove_repeated_passages(
        documents(spark, rows),
        min_words=length,
        stretches_per_shard=stretches_per_shard,
    )
    actual = check_and_collect(
        result_df,
        "doc_id",
        "n_words",
        "n_removed",
        "removed_spans",
        "kept_text",
        "text",
    )
    assert all(
        kept_text == text
        for _, _, n_removed, _, kept_text, text in actual
        if not n_removed
    )
    tokenized_rows = [
        (*metadata, (kept_text or "").encode().split())
        for *metadata, kept_text, _ in actual
    ]
    assert sort_rows(tokenized_rows) == sort_rows(
        reference_passage_removal(rows, length)
    )


def test_passage_removal_preserves_line_breaks_in_remaining_text(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "Title\n\nx a b\nc y\tz\n")])
    assert check_and_collect(
        remove_repeated_passages(docs_df, min_words=3), "kept_text"
    ) == [("Title\n\nx y\tz",), ("a b c",)]


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_byte_removal_query_matches_reference(spark, typical):
    rows = [
        (row["doc_id"], row["text"]) for row in read_exported_rows(typical, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, reference_byte_removal(rows, 200)
        )
    ]
    assert sorted(repeated_byte_removal(spark, typical).collect()) == sorted(expected)


def test_passage_removal_query_matches_reference_sql(spark, typical):
    assert_matches_reference_sql(repeated_passage_removal, spark, typical)
