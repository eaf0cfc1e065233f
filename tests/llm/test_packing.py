import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listenlake.llm.packing import (
    assemble_sequences,
    find_min_slack_combination,
    pack_chunks,
    plan_bins,
    tokenize_into_chunks,
)
from listenlake.llm.queries import packed_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    check_and_collect,
    documents,
    sort_rows,
    with_colliding_columns,
    words,
)
from tests.support import read_exported_rows, create_df

TOKENIZER_EDGE_CASES = [
    "It's DON'T 'll ΟΔΟΣ Σ İ",
    "e ́é ≮  x",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "x" * 3000,
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_chunks(rows: list[tuple], tokenizer_file: str, capacity: int):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_sequences(placements: list[tuple], capacity: int) -> int:
    """Count the sequences in (sequence_id, offset, length) rows, asserting each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*chunks) for chunks in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize(
    "name, word_by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunk_token_ids_match_reference_tokenizer(spark, name, word_by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        *TOKENIZER_EDGE_CASES,
        "a " * 63,
        "a " * 64,
        " ".join(words(random.Random(4), 50_000)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    tokenizer_file = tokenizer_path(name)
    chunks_df = tokenize_into_chunks(
        documents(spark, rows),
        tokenizer_file,
        end_id=1,
        capacity=64,
        word_by_word=word_by_word,
    )
    assert sort_rows(map(tuple, chunks_df.collect())) == sort_rows(
        reference_chunks(rows, tokenizer_file, 64)
    )


@pytest.mark.parametrize(
    "text",
    ["Plain Wörter ΟΔΟΣ 日本語", "İstanbul lowers to three words", "only, marks. 12"],
)
def test_detects_word_boundaries_with_and_without_end_of_word_markers(spark, text):
    chunks_df = tokenize_into_chunks(
        documents(spark, [(1, text)]), tokenizer_path(), end_id=1, word_by_word=True
    )
    assert chunks_df.collect() == list(
        reference_chunks([(1, text)], tokenizer_path(), 4096)
    )


@given(st.lists(st.integers(1, 40), min_size=1, max_size=10))
def test_combination_minimizes_slack(lengths):
    subset_sums = {0}
    for length in lengths:
        subset_sums |= {total + length for total in subset_sums if total + length <= 40}
    combination = find_min_slack_combination(Counter(lengths), 40)
    assert sum(combination.elements()) == max(subset_sums) and combination <= Counter(
        lengths
    )


def test_bin_plan_beats_best_fit_and_has_bounded_size():
    # Best-fit decreasing puts 5 and 4 in the same bin and needs three bins.
    assert sum(num_bins for _, num_bins in plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == 2
    rng = random.Random(1)
    histogram = {
        length: rng.randrange(10**12) // length + 1 for length in range(1, 513)
    }
    plan = list(plan_bins(histogram, 512))
    assert len(plan) < 4 * 512
    assert (
        sum(num_bins for _, num_bins in plan)
        <= 1.02 * sum(length * n for length, n in histogram.items()) / 512
    )


def test_packs_all_valid_chunks_with_skewed_lengths(spark, as_if_large):
    rng = random.Random(4)
    lengths = [7] * 900 + [rng.randint(1, 64) for _ in range(600)] + [None, 0, -1, 65]
    chunks_df = with_colliding_columns(
        create_df(
            spark, "length long, offset string", [(length, "old") for length in lengths]
        )
    )
    placements = check_and_collect(
        pack_chunks(chunks_df, capacity=64), "sequence_id", "offset", "length"
    )
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert {length for sequence_id, _, length in placements if sequence_id is None} == {
        None,
        0,
        -1,
        65,
    }
    assert (
        count_sequences([row for row in placements if row[0] is not None], 64)
        <= 1.02 * sum(lengths[:-4]) / 64
    )


def test_assembles_sequences_from_chunks(spark):
    chunks_df = create_df(
        spark,
        "length long, ids binary",
        [(1, b"aaaa"), (2, b"bbbbcccc"), (3, b"d" * 12)],
    )
    sequences = assemble_sequences(pack_chunks(chunks_df, capacity=3)).collect()
    assert sorted(sequences) == [(0, b"d" * 12, [0]), (1, b"bbbbccccaaaa", [0, 2])]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_chunks(
            tokenize_into_chunks(documents(spark, []), tokenizer_path(), end_id=1)
        ).collect()
        == []
    )


def test_packed_documents_query_matches_reference(spark, typical):
    rows = [
        (row["doc_id"], row["text"]) for row in read_exported_rows(typical, "documents")
    ]
    actual = packed_documents(spark, typical).collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in reference_chunks(rows, tokenizer_path(), 4096)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    min_sequences = math.ceil(sum(row.length for row in actual) / 4096)
    assert (
        count_sequences(
            [(row.sequence_id, row.offset, row.length) for row in actual], 4096
        )
        == min_sequences
    )
