"""Linear-time byte-level BPE using greedy longest match with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, meaning that
encoding the pair's bytes alone yields the same two tokens (Berglund and van der Merwe, 2023). The encoder
therefore takes the longest token compatible with the previous one and backtracks if there is none. Each prefix
has a unique encoding, so no position is entered twice.
"""

from __future__ import annotations

import base64
import re
import struct
import sys
from collections.abc import Callable, Iterator, Mapping
from functools import cache, cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from listenlake.llm.common.frames import restore_input_columns, to_utf8_bytes, wrapped
from listenlake.llm.common.tasks import map_values

# Pre-tokenization pattern for GPT-2 and vocabularies derived from it.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE_RANK = sys.maxsize
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHE_KEY_LENGTH = 64


class BytePairCodec:
    """Byte-level BPE tokenizer in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = GPT2_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._too_new = re.compile(_build_unsupported_chars_pattern())

    @classmethod
    def from_file(cls, path: str, pattern: str = GPT2_PATTERN) -> BytePairCodec:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)},
            pattern,
        )

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text into token ids, packed as little-endian unsigned 32-bit integers."""
        return b"".join(
            map(
                self._encoded.__getitem__,
                self._split(text.decode(errors="surrogateescape")),
            )
        )

    def decode(self, ids: bytes) -> bytes:
        return b"".join(
            map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
        )

    def round_trip(self, text: bytes) -> tuple[bytes, bytes]:
        ids = self.encode(text)
        return ids, self.decode(ids)

    def __getstate__(self) -> dict:
        """Exclude the automaton and caches from pickling; each worker builds its own."""
        return {
            name: getattr(self, name) for name in ("_ranks", "_pattern", "_too_new")
        }

    @cached_property
    def _encoded(self) -> Mapping[str, bytes]:
        return _BoundedCache(_BacktrackingEncoder(self._ranks).encode)

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not self._too_new.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(
            self._too_new.sub("\N{REPLACEMENT CHARACTER}", text)
        )
        return [text[match.start() : match.end()] for match in matches]


def encode_texts(
    documents: DataFrame, codec: BytePairCodec, *, text_column: str = "text"
) -> DataFrame:
    """Add an `ids` column of token ids packed as little-endian unsigned 32-bit integers, without a shuffle.

    Null or empty text produces no ids. There are no special tokens, and invalid UTF-8 bytes are preserved.
    """
    return documents.withColumn(
        "ids", _apply_codec(codec, BytePairCodec.encode, "binary", text_column)
    )


def decode_ids(
    documents: DataFrame, codec: BytePairCodec, *, ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column. Null ids produce empty bytes; unknown ids raise an error."""
    return documents.withColumn(
        "decoded", _apply_codec(codec, BytePairCodec.decode, "binary", ids_column)
    )


def encode_and_decode(
    documents: DataFrame, codec: BytePairCodec, *, text_column: str = "text"
) -> DataFrame:
    """Combine `encode_texts` and `decode_ids`, using one Python worker per task instead of two."""
    round_trip_col = _apply_codec(
        codec,
        BytePairCodec.round_trip,
        "struct<ids: binary, decoded: binary>",
        text_column,
    )
    return restore_input_columns(
        wrapped(documents, both=round_trip_col),
        ids=col("both.ids"),
        decoded=col("both.decoded"),
    )


def _apply_codec(
    codec: BytePairCodec, method: Callable, return_type: str, column: str
) -> Column:
    """Apply a codec method to a column. The codec is broadcast due to its size and to reuse its caches across tasks."""
    broadcast_codec = SparkSession.active().sparkContext.broadcast(codec)
    return map_values(
        lambda value: method(broadcast_codec.value, value),
        return_type,
        to_utf8_bytes(column),
    )


class _BoundedCache(dict):
    """Memoizes a function for short keys. When full, it evicts the newest entries, which tend to be the rarest."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                for _ in range(_MAX_CACHE_ENTRIES // 4):
                    self.popitem()
            self[key] = value
        return value


class _BacktrackingEncoder:
    """Encodes one pre-token. The automaton requires strings, so bytes are stored as Latin-1, one character each."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._compatible = _BoundedCache(self._are_compatible)
        self._merges = cache(self._list_merges)
        self._shorter = cache(self._longest_proper_prefix)

    def encode(self, pretoken: str) -> bytes:
        text = pretoken.encode(errors="surrogateescape").decode("latin-1")
        tokens = [text] if text in self._ranks else self._search(text)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))

    def _search(self, text: str) -> list[str]:
        # Matches are ordered by end offset, so the longest match at each start position is written last.
        longest_matches = [""] * (len(text) + 1)
        for end, (offset, token) in self._automaton.iter(text):
            longest_matches[end - offset] = token
        is_compatible = self._compatible
        get_longest_prefix = self._shorter
        tokens = [""]
        position = 0
        token = longest_matches[0]
        while position < len(text):
            if not token:
                position -= len(tokens[-1])
                token = get_longest_prefix(tokens.pop())
            elif is_compatible[tokens[-1], token]:
                tokens.append(token)
                position += len(token)
                token = longest_matches[position]
            else:
                token = get_longest_prefix(token)
        return tokens[1:]

    def _are_compatible(self, pair: tuple[str, str]) -> bool:
        """Replay both tokens' merges in rank order and check that no merge across their boundary takes priority.

        The empty token marks the start of a pre-token and is compatible with any token reachable by merging.
        """
        left, right = pair
        if self._merges(right)[-1][1] != right:
            return False
        if not left:
            return True
        left_merges = iter(self._merges(left))
        right_merges = iter(self._merges(right))
        (left_rank, _, left_suffix), (right_rank, right_prefix, _) = next(
            left_merges
        ), next(right_merges)
        while True:
            boundary_rank = self._ranks.get(left_suffix + right_prefix, _NO_MERGE_RANK)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == _NO_MERGE_RANK:
                return True
            if left_rank <= right_rank:
                left_rank, _, left_suffix = next(left_merges)
            else:
                right_rank, right_prefix, _ = next(right_merges)

    def _list_merges(self, token: str) -> list[tuple[int, str, str]]:
        """Return (next merge rank, first part, last part) for each step of merging a token from single bytes."""
        parts, states = list(token), []
        while True:
            ranks = [
                self._ranks.get(a + b, _NO_MERGE_RANK) for a, b in zip(parts, parts[1:])
            ]
            rank = min(ranks, default=_NO_MERGE_RANK)
            states.append((rank, parts[0], parts[-1]))
            if rank == _NO_MERGE_RANK:
                return states
            index = ranks.index(rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:size]
                for size in range(len(token) - 1, 0, -1)
                if token[:size] in self._ranks
            ),
            "",
        )


@cache
def _build_unsupported_chars_pattern() -> str:
    """Build a pattern for letters and digits that `regex` supports but tiktoken's older Unicode tables don't.

    tiktoken splits them like punctuation, so this encoder must do the same to produce matching ids.
    """
    alnum_pattern = r"[\p{L}\p{N}]"
    alnum_chars = "".join(
        regex.findall(alnum_pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    unsupported = sorted(
        map(
            ord,
            set(alnum_chars) - set(probe.decode(probe.encode_ordinary(alnum_chars))),
        )
    )
    return f"[{''.join(_format_char_ranges(unsupported))}]" if unsupported else "(?!)"


def _format_char_ranges(code_points: list[int]) -> Iterator[str]:
    for run in np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1):
        yield f"{chr(run[0])}-{chr(run[-1])}"
