import base64
import hashlib
import os
import random
import struct
import sys
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from listenlake.llm.byte_pairs import (
    GPT2_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from listenlake.llm.queries import byte_pair_round_trip
from tests.llm.samples import EDGE_CASE_TEXTS, check_and_collect, documents, sort_rows
from tests.support import read_exported_rows


@pytest.fixture(scope="module")
def rank_file():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(rank_file):
    return BytePairCodec.from_file(rank_file)


@pytest.fixture(scope="module")
def expected_ids(rank_file):
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    return build_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def build_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str) -> bytes:
        ids = encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("ae nt's\n\t\x1c\x85é1.🙂日"))
def test_token_ids_match_tiktoken(codec, expected_ids, text):
    assert codec.encode(text.encode()) == expected_ids(text)


def test_tokenization_matches_tiktoken_across_unicode(codec, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000, 3),
        *range(0x34000, sys.maxunicode, 997),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert codec.encode(text.encode()) == expected_ids(text)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=30),
)
def test_respects_arbitrary_merge_ranks(tokens, text):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}
    assert BytePairCodec(ranks).encode(text.encode()) == build_reference_encoder(ranks)(
        text
    )


@settings(deadline=None)
@given(st.binary())
def test_round_trips_arbitrary_bytes(codec, content):
    assert codec.decode(codec.encode(content)) == content


def test_handles_edge_case_rows(spark, codec, expected_ids):
    long_word = "".join(random.Random(9).choices("aeinrst", k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_word,
        "a" * 50_000,
        " " * 5000 + "x",
        "<|endoftext|>",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "x")]
    result_df = decode_ids(encode_texts(documents(spark, rows), codec), codec)
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert check_and_collect(result_df, "doc_id", "ids", "decoded") == sort_rows(
        expected
    )
    assert encode_texts(documents(spark, []), codec).collect() == []


def test_query_matches_reference_encoder(spark, typical, expected_ids):
    expected = []
    for row in read_exported_rows(typical, "documents"):
        ids, text = expected_ids(row["text"]), row["text"].encode()
        expected.append(
            (
                row["doc_id"],
                len(ids) // 4,
                *[hashlib.sha256(part).hexdigest() for part in (ids, text)],
            )
        )
    assert sorted(byte_pair_round_trip(spark, typical).collect()) == sorted(expected)
