"""Deduplicate passages that appear in an earlier document, using Aho-Corasick automata.

The corpus is sharded so that identical word windows are co-located (`common.repeats`). Each shard verifies its
duplicate phrases and compiles them into an automaton. Every document is scanned, but each fragment only by the one
automaton that could match it; scanning with every automaton would be quadratic in the corpus size.
"""

from __future__ import annotations

import re
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from listenlake.llm.common.frames import (
    prefix_input_column,
    restore_input_columns,
    to_utf8_bytes,
    wrapped,
)
from listenlake.llm.common.hashing import window_hashes, word_hashes
from listenlake.llm.common.repeats import (
    WORDS,
    ShardFragment,
    DuplicateSpanFinder,
    DuplicateSpan,
    merge_spans,
)
from listenlake.llm.common.tasks import map_values

_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    stretches_per_shard: int = 4096,
) -> DataFrame:
    """Remove every run of at least `min_words` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Adds `n_words`, `n_removed`, `removed_spans` (the
    maximal removed runs as [start, end) word offsets) and `kept_text`, in which each remaining word keeps its
    trailing whitespace. A text with nothing to remove is returned unchanged, including null, which has zero words.

    Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from matching.
    `stretches_per_shard` bounds task memory and doesn't affect the result.
    """
    row_id = col(prefix_input_column(id_column)).cast("long")
    text = col(prefix_input_column(text_column))
    finder = DuplicateSpanFinder(WORDS, min_words, locate_phrases, stretches_per_shard)
    with_spans = finder.with_spans(wrapped(documents), row_id, to_utf8_bytes(text))
    spans = F.filter("spans", lambda span: span["first"] < row_id)
    ddl = "struct<n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>, kept: binary>"
    return restore_input_columns(
        with_spans.withColumn(
            "cut",
            map_values(
                _remove_spans, ddl, to_utf8_bytes(text), spans["start"], spans["end"]
            ),
        ),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("cut.removed"),
        kept_text=coalesce(col("cut.kept").cast("string"), text),
    )


def locate_phrases(
    pieces: list[ShardFragment], window: int
) -> list[list[DuplicateSpan]]:
    """Return each fragment's duplicate phrase spans, with the smallest id of a document containing the phrase."""
    phrases = find_duplicate_phrases(pieces, window)
    if not phrases:
        return [[] for _ in pieces]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, phrase in enumerate(phrases):
        automaton.add_word(_join_with_delimiters(phrase), phrase_id)
    automaton.make_automaton()

    min_doc_ids, all_matches = {}, []
    for fragment in pieces:
        text, words_read, position, matches = (
            _join_with_delimiters(fragment.content),
            0,
            0,
            [],
        )
        for end, phrase_id in automaton.iter(text):
            words_read = words_read + text.count(" ", position, end)
            position = end
            min_doc_ids[phrase_id] = min(
                fragment.first, min_doc_ids.get(phrase_id, fragment.first)
            )
            matches.append((words_read, phrase_id))
        all_matches.append(matches)
    lengths = [phrase.count(b" ") + 1 for phrase in phrases]
    return [
        [DuplicateSpan(end - lengths[i], end, min_doc_ids[i]) for end, i in matches]
        for matches in all_matches
    ]


def find_duplicate_phrases(pieces: list[ShardFragment], window: int) -> list[bytes]:
    """Merge duplicate word windows into phrases that cover every occurrence of those windows.

    Adjacent windows are merged if they always occur together. A long passage therefore grows the automaton by its
    own length rather than by the combined length of its windows.
    """
    words = [fragment.content.split() for fragment in pieces]
    sizes = np.array([len(fragment_words) for fragment_words in words])
    words = list(chain.from_iterable(words))
    fragment_ends = np.repeat(sizes.cumsum(), sizes)
    starts = np.flatnonzero(np.arange(len(words)) + window <= fragment_ends)
    codes, counts = _factorize_with_counts(
        window_hashes(word_hashes(words), window)[starts]
    )
    copies = np.repeat([fragment.copies for fragment in pieces], sizes)[starts]
    is_duplicate = np.bincount(codes, copies)[codes] > 1

    adjacent = np.diff(fragment_ends[starts]) == 0
    _, pair_counts = _factorize_with_counts(
        np.where(adjacent, codes[:-1] * len(codes) + codes[1:], -1)
    )
    can_merge = adjacent & (pair_counts == counts[:-1]) & (pair_counts == counts[1:])
    is_start = is_duplicate & np.append(True, ~can_merge)
    is_end = is_duplicate & np.append(~can_merge, True)
    phrase_bounds = zip(starts[is_start].tolist(), starts[is_end].tolist())
    return list(
        {b" ".join(words[first : last + window]) for first, last in phrase_bounds}
    )


def _factorize_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's index among the distinct values and its occurrence count."""
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    return codes, counts[codes]


def _join_with_delimiters(words: bytes) -> str:
    """Decode to one character per byte and pad with spaces so that only whole words match."""
    return f" {words.decode('latin-1')} "


def _remove_spans(
    content: bytes, starts: np.ndarray | None, ends: np.ndarray | None
) -> tuple:
    if starts is None or not len(starts):
        return len(content.split()), 0, [], None
    words = _WORD_AND_SPACE.findall(content)
    removed_spans = merge_spans(zip(starts.tolist(), ends.tolist()))
    bounds = [0, *chain.from_iterable(removed_spans), len(words)]
    kept_words = [
        word
        for start, end in zip(bounds[::2], bounds[1::2])
        for word in words[start:end]
    ]
    return (
        len(words),
        len(words) - len(kept_words),
        removed_spans,
        b"".join(kept_words).rstrip(),
    )
