"""Exact substring deduplication using suffix arrays.

The corpus is sharded so that identical substrings are co-located (`common.repeats`). Each shard's suffix array is
built by two-stage sorting (Itoh and Tanaka, 1999), and its longest common prefix (LCP) array identifies duplicates.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, when, xxhash64

from listenlake.llm.common.frames import (
    prefix_input_column,
    restore_input_columns,
    to_utf8_bytes,
    wrapped,
)
from listenlake.llm.common.repeats import (
    BYTES,
    ShardFragment,
    DuplicateSpanFinder,
    DuplicateSpan,
    merge_spans,
)
from listenlake.llm.common.tasks import map_values

_SUFFIX_BATCH_SIZE = 2048


def remove_repeated_bytes(
    documents: DataFrame,
    *,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    stretches_per_shard: int = 4096,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that occurs more than once in the corpus.

    Adds `removed_spans`, the maximal removed runs as [start, end) offsets into the UTF-8 text, and `kept_bytes`,
    which is binary because a run may end mid-character. All occurrences are removed, including the first and those
    that overlap within a document. Substrings never cross document boundaries.

    A null text is treated as empty, and a text shorter than `min_bytes` is unchanged. Each row is a separate
    document regardless of its id, so duplicate rows count as duplicate text. `stretches_per_shard` bounds task
    memory and doesn't affect the result.
    """
    content = to_utf8_bytes(prefix_input_column(text_column))
    spans = col("spans")
    finder = DuplicateSpanFinder(BYTES, min_bytes, repeated_spans, stretches_per_shard)
    with_spans = finder.with_spans(
        wrapped(documents), xxhash64(prefix_input_column(id_column)), content
    )
    ddl = "struct<removed: array<struct<start: long, end: long>>, kept: binary>"
    deduplicated = map_values(
        _remove_spans,
        ddl,
        when(spans.isNotNull(), content),
        spans["start"],
        spans["end"],
    )
    return restore_input_columns(
        with_spans.withColumn("cut", deduplicated),
        removed_spans=coalesce("cut.removed", array()),
        kept_bytes=coalesce("cut.kept", content),
    )


def repeated_spans(
    pieces: list[ShardFragment], length: int
) -> list[list[DuplicateSpan]]:
    """Return each fragment's spans covered by `length`-byte substrings that occur more than once in `pieces`."""
    text = np.frombuffer(b"".join(fragment.content for fragment in pieces), np.uint8)
    sizes = np.array([len(fragment.content) for fragment in pieces])
    fragment_ids = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
    offsets = np.arange(len(text)) - np.repeat(sizes.cumsum() - sizes, sizes)
    suffixes = build_suffix_array(
        text, length, wanted=offsets <= np.repeat(sizes - length, sizes)
    )

    substring_ids = np.append(
        0, np.cumsum(build_lcp_array(text, suffixes, length) < length)
    )
    occurrences = np.bincount(
        substring_ids,
        np.array([fragment.copies for fragment in pieces])[fragment_ids[suffixes]],
    )
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffixes] = occurrences[substring_ids] > 1

    can_merge = is_duplicate[:-1] & is_duplicate[1:] & (offsets[1:] > 0)
    is_start = is_duplicate & np.append(True, ~can_merge)
    is_end = is_duplicate & np.append(~can_merge, True)
    spans = [[] for _ in pieces]
    for i, first, last in zip(
        fragment_ids[is_start].tolist(),
        offsets[is_start].tolist(),
        offsets[is_end].tolist(),
    ):
        spans[i].append(DuplicateSpan(first, last + length))
    return spans


def build_suffix_array(text: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
    """Return the suffix positions in the `wanted` mask, sorted by their first `depth` bytes (zero-padded at the end).

    Only S-type suffixes (smaller than their successor) are sorted directly. L-type suffixes are induced from them.
    """
    padded = np.append(text, np.zeros(depth, np.uint8))
    text = padded[: len(text) + 1]
    wanted = np.append(wanted, False)
    is_s_type = _s_type_mask(text)
    # L-type suffixes are induced from their successors, so include all from a wanted suffix to the next S-type one.
    is_required = wanted | np.append(
        False,
        (_last_flagged_positions(wanted) > _last_flagged_positions(is_s_type))[:-1],
    )

    s_suffixes = np.flatnonzero(is_s_type & is_required)
    prefixes = sliding_window_view(padded, depth)[s_suffixes].view(f"V{depth}").ravel()
    suffixes = _induced_sort(
        text, s_suffixes[np.argsort(prefixes, kind="stable")], is_required & ~is_s_type
    )
    return suffixes[wanted[suffixes]]


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each adjacent suffix pair, capped at `depth`. Suffixes must be at least that long."""
    windows = sliding_window_view(text, depth)
    lcp_batches = []
    for start in range(0, len(suffixes), _SUFFIX_BATCH_SIZE):
        prefixes = windows[suffixes[start : start + _SUFFIX_BATCH_SIZE + 1]]
        mismatches = prefixes[1:] != prefixes[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lcp_batches.append(
            np.where((first_mismatch > 0) | mismatches[:, 0], first_mismatch, depth)
        )
    return np.concatenate(lcp_batches)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes. The next differing byte determines the type, so a run of equal bytes shares one type."""
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    values = text[starts]
    return np.repeat(
        np.append(values[:-1] < values[1:], True), np.diff(starts, append=len(text))
    )


def _last_flagged_positions(flags: np.ndarray) -> np.ndarray:
    """Return the one-based position of the last set flag at or before each index, or 0 if there is none."""
    return np.maximum.accumulate(np.arange(1, len(flags) + 1, dtype=np.int32) * flags)


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Merge the L-type suffixes into the sorted `s_suffixes` in a single pass over the first-byte buckets.

    Scanning a suffix enqueues its predecessor, if L-type, in the predecessor's bucket. Each bucket holds its
    L-type suffixes in queue order, followed by its S-type suffixes.
    """
    s_buckets = _bucket_by_first_byte(text, s_suffixes)
    l_queues = defaultdict(list)
    scanned = []

    def scan(suffixes: np.ndarray) -> None:
        scanned.append(suffixes)
        predecessors = suffixes - 1
        for first_byte, group in _bucket_by_first_byte(
            text, predecessors[is_l_type[predecessors]]
        ).items():
            l_queues[first_byte].append(group)

    for byte in range(256):
        while byte in l_queues:
            scan(np.concatenate(l_queues.pop(byte)))
        if byte in s_buckets:
            scan(s_buckets[byte])
    return np.concatenate([s_suffixes[:0], *scanned])


def _bucket_by_first_byte(
    text: np.ndarray, suffixes: np.ndarray
) -> dict[int, np.ndarray]:
    first_bytes = text[suffixes]
    ordered = suffixes[np.argsort(first_bytes, kind="stable")]
    sizes = np.bincount(first_bytes)
    bounds = [0, *sizes.cumsum().tolist()]
    return {
        byte: ordered[bounds[byte] : bounds[byte + 1]]
        for byte in np.flatnonzero(sizes).tolist()
    }


def _remove_spans(
    content: bytes | None, starts: np.ndarray | None, ends: np.ndarray | None
) -> tuple | None:
    if content is None:
        return None
    removed_spans = merge_spans(zip(starts.tolist(), ends.tolist()))
    bounds = [0, *[offset for span in removed_spans for offset in span], len(content)]
    return removed_spans, b"".join(
        content[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
