"""Tokenize documents and pack them into training sequences with minimal padding.

Packing uses the minimum bin slack heuristic (Gupta and Ho, 1999): each bin takes the fullest combination of the
remaining chunks, found by subset-sum dynamic programming on a bitset. Only lengths matter, so the plan is computed
once from a length histogram, whose size is bounded by the capacity. Spark then assigns chunks to bins by length.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import cached_property, partial
from itertools import chain, islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from listenlake.llm.common.frames import (
    stored,
    restore_input_columns,
    to_utf8_bytes,
    wrapped,
)
from listenlake.llm.common.tasks import batch_by_size, map_rows
from listenlake.operators.ordering import row_number, with_window_measures

_TOKEN_ID_DTYPE = np.dtype("<u4")

_TEXT_BATCH_BYTES = 2**18
_WORD_BATCH_SIZE = 256
_MAX_CACHED_WORDS = 900_000


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 4096,
    word_by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the ids into chunks of at most `capacity` tokens.

    Returns the id column, `piece` (zero-based chunk index), `start` (token offset), `length` and `ids` (little-endian
    uint32). A null or empty text yields only `end_id`. Each row is a separate document, regardless of its id.

    `word_by_word` caches the ids of each distinct word, which is several times faster. It produces the same ids if
    and only if the tokenizer splits on whitespace and discards it.
    """
    texts = documents.select(
        col(id_column).cast("long").alias("id"),
        to_utf8_bytes(text_column).alias("content"),
    )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = (
        _CachingWordEncoder(tokenizer_json)
        if word_by_word
        else _TextEncoder(tokenizer_json)
    )
    # Broadcast the encoder so each worker retains it, and its word cache, for as long as its tasks use it.
    tokenize = partial(
        _tokenize,
        documents.sparkSession.sparkContext.broadcast(encoder),
        end_id,
        capacity,
    )
    chunks = map_rows(
        texts, tokenize, "id long, piece int, start long, length long, ids binary"
    )
    return chunks.withColumnRenamed("id", id_column)


def pack_chunks(
    chunks: DataFrame, *, capacity: int = 4096, length_column: str = "length"
) -> DataFrame:
    """Add `sequence_id` (zero-based) and `offset` (contiguous from 0) so that no sequence exceeds `capacity`.

    Chunks of equal length, including duplicate rows, are assigned in input order. Both columns are null for a
    chunk whose length is null, below 1 or above `capacity`.
    """
    rows = stored(
        wrapped(
            chunks,
            length=col(length_column).cast("long"),
            arrival=monotonically_increasing_id(),
        )
    )
    histogram = dict(
        rows.filter(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    # Safe to broadcast: the plan size is bounded by the capacity, not the data volume (see `plan_bins`).
    plan = broadcast(
        rows.sparkSession.createDataFrame(_build_placement_table(histogram, capacity))
    )
    ranked = with_window_measures(
        rows, by=["length"], order=["arrival"], rank=row_number()
    )
    index = col("rank") - col("first_rank")
    assigned = ranked.join(
        plan,
        (col("length") == col("size")) & (index >= 0) & (index < col("pieces")),
        "left",
    )
    return restore_input_columns(
        assigned,
        sequence_id=col("first_bin") + call_function("div", index, col("per_bin")),
        offset=col("first_offset") + index % col("per_bin") * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with the concatenated `ids` and the start `offsets` of its chunks."""
    chunks = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    chunks = chunks.agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return chunks.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of chunk lengths, each with the number of bins that use it.

    A combination remains optimal while enough chunks are available, so it is reused without another search. After
    that, at least one length has too few chunks for another such bin and under half its previous count. Each length
    therefore exhausts at most a logarithmic number of combinations, which keeps the plan small on large inputs.
    """
    available = dict(sorted(histogram.items(), reverse=True))
    while available:
        combination = find_min_slack_combination(available, capacity)
        n_bins = min(
            available[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            available[length] -= n_bins * count
            if not available[length]:
                del available[length]
        yield combination, n_bins


def find_min_slack_combination(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the chunk lengths that minimize one bin's slack. Pass longest first to save short chunks for later."""
    slack_bitset, steps = 1 << capacity, []
    for length in chain.from_iterable(
        repeat(size, min(n, capacity // size)) for size, n in available.items()
    ):
        reachable = slack_bitset | slack_bitset >> length
        if reachable != slack_bitset:
            steps.append((length, slack_bitset))
            slack_bitset = reachable
            if slack_bitset & 1:
                break
    slack_bit = slack_bitset & -slack_bitset
    combination = Counter()
    for length, previous_bitset in reversed(steps):
        if not previous_bitset & slack_bit:
            combination[length] += 1
            slack_bit <<= length
    return combination


def _build_placement_table(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Map each length's chunks to bins: ranks from `first_rank` fill bins from `first_bin`, `per_bin` at a time."""
    placements = []
    assigned_counts = Counter()
    first_bin = 0
    for combination, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            placements.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    n_bins * count,
                    count,
                    first_bin,
                    offset,
                )
            )
            assigned_counts[length] += n_bins * count
            offset += length * count
        first_bin += n_bins
    columns = ["size", "first_rank", "pieces", "per_bin", "first_bin", "first_offset"]
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(columns)).T), columns
    )


def _tokenize(
    encoder: Broadcast, end_id: int, capacity: int, texts: Iterator
) -> Iterator[tuple]:
    end_bytes = np.array(end_id, _TOKEN_ID_DTYPE).tobytes()
    itemsize = _TOKEN_ID_DTYPE.itemsize
    for batch in batch_by_size(
        texts, _TEXT_BATCH_BYTES, lambda row: len(row.content) + 1
    ):
        for row, ids in zip(
            batch, encoder.value.encode([row.content for row in batch])
        ):
            ids += end_bytes
            for chunk_index, start in enumerate(
                range(0, len(ids) // itemsize, capacity)
            ):
                chunk = ids[start * itemsize : (start + capacity) * itemsize]
                yield row.id, chunk_index, start, len(chunk) // itemsize, chunk


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: list[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [
            np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Load the tokenizer in single-threaded mode, since Spark tasks already use all cores."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _CachingWordEncoder(_TextEncoder):
    """Encoder that tokenizes only uncached words, in batches, and splits the resulting ids at word boundaries."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._ids = defaultdict(bytearray)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode with one lookup per word. A cache miss creates an empty buffer that is filled in place before use."""
        n_cached = len(self._ids)
        word_buffers = [
            list(map(self._ids.__getitem__, text.split())) for text in texts
        ]
        self._learn(list(islice(reversed(self._ids), len(self._ids) - n_cached)))
        if len(self._ids) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            while len(self._ids) > 0.75 * _MAX_CACHED_WORDS:
                self._ids.popitem()
        return list(map(b"".join, word_buffers))

    @cached_property
    def _separator(self) -> int:
        self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return self._tokenizer.token_to_id("\n")

    @cached_property
    def _word_ends(self) -> np.ndarray | None:
        """Mask of end-of-word token ids, or None unless the vocabulary has an end-of-word token for every byte."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        if not suffix or any(
            byte + suffix not in vocabulary for byte in ByteLevel.alphabet()
        ):
            return None
        return (
            np.bincount(
                list(vocabulary.values()),
                [token.endswith(suffix) for token in vocabulary],
            )
            > 0
        )

    def _learn(self, words: list[bytes]) -> None:
        alpha_words, other_words = [], []
        for word in words:
            (
                alpha_words if word.decode(errors="replace").isalpha() else other_words
            ).append(word)
        self._learn_by_separator(
            other_words if self._learn_by_word_ends(alpha_words) else words
        )

    def _learn_by_word_ends(self, words: list[bytes]) -> bool:
        """Try to cache words by splitting on end-of-word tokens (the fast path), and return whether it succeeded.

        Every word has at least one such token, so the split is valid exactly when there are no more of them than words.
        """
        if self._word_ends is None:
            return False
        ids = self._encode_joined(words, b" ")
        ends = np.flatnonzero(self._word_ends[ids]) + 1
        if len(ends) == len(words):
            self._remember(words, ids, np.append(0, ends), ends)
        return len(ends) == len(words)

    def _learn_by_separator(self, words: list[bytes]) -> None:
        separator_id = self._separator
        ids = self._encode_joined(words, b"\n")
        ends = np.flatnonzero(ids == separator_id)
        self._remember(words, ids, np.append(0, ends + 1), ends)

    def _encode_joined(self, words: list[bytes], sep: bytes) -> np.ndarray:
        batches = [
            sep.join(words[i : i + _WORD_BATCH_SIZE]) + sep
            for i in range(0, len(words), _WORD_BATCH_SIZE)
        ]
        return np.frombuffer(b"".join(super().encode(batches)), _TOKEN_ID_DTYPE)

    def _remember(
        self, words: list[bytes], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        id_bytes = ids.tobytes()
        itemsize = _TOKEN_ID_DTYPE.itemsize
        for word, start, end in zip(
            words, (starts * itemsize).tolist(), (ends * itemsize).tolist()
        ):
            word_ids = id_bytes[start:end]
            self._ids[word].extend(word_ids)
            self._ids[word] = word_ids
