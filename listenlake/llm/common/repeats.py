"""Partition a corpus into small shards so that identical text windows always land in the same shard.

A window's *anchor* is its minimizer: the smallest hash of the shorter windows inside it. Identical windows have the
same anchor, and adjacent windows usually do too. A *segment* (or stretch) is a run of windows with one anchor.
Segments whose anchor occurs once can't contain duplicates; the rest are extracted as *fragments* (or pieces) and
shuffled to their anchor's shard, where the text itself is compared. Hashes therefore only determine partitioning,
never whether a window is a duplicate.

An anchor with too many segments for one shard is a hot key, flagged as `crowded`. Its fragments are deduplicated
and counted, then repartitioned by progressively longer anchors and finally by the whole window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from listenlake.llm.common.frames import hash_key_columns, stored, stored_result
from listenlake.llm.common.hashing import window_hashes, window_minima, word_hashes
from listenlake.llm.common.tasks import batch_by_size, map_groups, map_rows
from listenlake.operators.joins import join_lookups, required

_HASH_KEY_COLUMNS = ["key_a", "key_b"]

# An anchor with few segments is sharded by the text section that contains one of them. A long duplicated
# passage is then shuffled as one fragment instead of many overlapping ones.
_SMALL_SEGMENT_COUNT = 32
_WINDOWS_PER_SECTION = 4096

_WINDOW_BATCH_SIZE = 2**18
_SEARCH_BATCH_BYTES = 2**18


class TokenScheme(NamedTuple):
    """Functions to split a text into tokens, join tokens back into text, and hash each token."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    hashes: Callable[[Sequence], np.ndarray]


BYTES = TokenScheme(bytes, bytes, partial(np.frombuffer, dtype=np.uint8))
WORDS = TokenScheme(bytes.split, b" ".join, word_hashes)


class ShardFragment(NamedTuple):
    """A distinct fragment in a shard, with its occurrence count and the smallest id among its source texts."""

    content: bytes
    copies: int
    first: int


class DuplicateSpan(NamedTuple):
    """A duplicated token range [start, end) and, if the search reports it, the smallest id of a text containing it."""

    start: int
    end: int
    first: int = 0


@dataclass(frozen=True)
class DuplicateSpanFinder:
    """Finds duplicate windows of `window` tokens. `search` returns the duplicate spans of each input fragment."""

    units: TokenScheme
    window: int
    search: Callable[[list[ShardFragment], int], Sequence[Sequence[DuplicateSpan]]]
    stretches_per_shard: int

    def with_spans(self, df: DataFrame, row_id: Column, content: Column) -> DataFrame:
        """Add a `spans` column of possibly overlapping duplicate spans, or null if the row has none."""
        if self.window < 1:
            raise ValueError("a window must hold at least one unit")
        df = df.withColumns(
            {"key_a": coalesce(row_id, lit(2**63 - 1)), "key_b": xxhash64(content)}
        )
        copies = lit(1).cast("long").alias("copies")
        first_id = col("key_a").alias("first")
        texts = df.select(
            *_HASH_KEY_COLUMNS, content.alias("content"), copies, first_id
        )
        return df.join(
            self._spans_by_text(texts, reach=self.window // 2 + 1),
            _HASH_KEY_COLUMNS,
            "left",
        )

    @stored_result
    def _spans_by_text(self, texts: DataFrame, reach: int) -> DataFrame:
        """Return the `spans` for each key, using anchors that cover up to `reach` consecutive windows."""
        fragments = self._pieces(texts, reach)
        spans = self._search_shards(fragments.filter(~col("crowded")))
        skewed_fragments = fragments.filter("crowded")
        if not skewed_fragments.isEmpty():
            spans = spans.unionByName(self._search_crowded(skewed_fragments, reach))
        return _collect_spans(spans)

    @stored_result
    def _pieces(self, texts: DataFrame, reach: int) -> DataFrame:
        ddl = "offset long, shard long, crowded boolean, content binary, copies long, first long"
        return map_rows(
            texts.join(self._routes(texts, reach), _HASH_KEY_COLUMNS),
            self._cut,
            f"key_a long, key_b long, {ddl}",
        )

    @stored_result
    def _routes(self, texts: DataFrame, reach: int) -> DataFrame:
        """Return the positions and shards of each text's candidate duplicate segments as parallel arrays."""
        ddl = "key_a long, key_b long, anchor array<long>, start array<int>, size array<int>, recurs array<boolean>"
        segment_arrays = map_rows(texts, partial(self._list_stretches, reach), ddl)
        segments = stored(
            segment_arrays.select(
                *_HASH_KEY_COLUMNS,
                inline(arrays_zip("anchor", "start", "size", "recurs")),
            )
        )
        count = col("count")
        anchors = (
            segments.groupBy("anchor")
            .agg(
                F.count("*").alias("count"),
                F.max("recurs").alias("recurs"),
                F.min(
                    xxhash64(
                        *_HASH_KEY_COLUMNS, floor(col("start") / _WINDOWS_PER_SECTION)
                    )
                ).alias("section"),
            )
            .filter((count > 1) | col("recurs"))
            .withColumn("crowded", count > self.stretches_per_shard)
        )
        shard = when(
            col("crowded") | (count > _SMALL_SEGMENT_COUNT), col("anchor")
        ).otherwise(col("section"))
        anchors = stored(anchors.select("anchor", shard.alias("shard"), "crowded"))
        fields = ["start", "size", "shard", "crowded"]
        return (
            join_lookups(
                segments,
                required(anchors, "anchor"),
                row_id=[*_HASH_KEY_COLUMNS, "start"],
            )
            .groupBy(*_HASH_KEY_COLUMNS)
            .agg(sort_array(collect_set(struct(*fields))).alias("route"))
            .select(
                *_HASH_KEY_COLUMNS, *[col("route")[name].alias(name) for name in fields]
            )
        )

    def _search_shards(self, fragments: DataFrame) -> DataFrame:
        return map_groups(
            fragments,
            ["shard"],
            self._search,
            "key_a long, key_b long, start long, end long, first long",
        )

    def _search_crowded(self, fragments: DataFrame, reach: int) -> DataFrame:
        aggregations = [F.sum("copies").alias("copies"), F.min("first").alias("first")]
        distinct_fragments = stored(
            fragments.groupBy("content")
            .agg(*aggregations)
            .withColumns(hash_key_columns("content"))
        )
        if reach > 1:
            spans = self._spans_by_text(
                distinct_fragments, reach // 10 if reach >= 40 else 1
            )
        else:
            windows = distinct_fragments.withColumns(
                {"offset": lit(0), "shard": col("key_a")}
            )
            spans = stored(_collect_spans(self._search_shards(windows)))
        occurrences = fragments.withColumn(
            "text", struct(*_HASH_KEY_COLUMNS)
        ).withColumns(hash_key_columns("content"))
        occurrences = join_lookups(
            occurrences.select(*_HASH_KEY_COLUMNS, "text", "offset"),
            required(spans, *_HASH_KEY_COLUMNS),
            row_id=["text", "offset"],
        )
        absolute_bounds = [
            (col("offset") + col(name)).alias(name) for name in ("start", "end")
        ]
        return occurrences.select("text", "offset", inline("spans")).select(
            "text.*", *absolute_bounds, "first"
        )

    def _list_stretches(self, reach: int, texts: Iterator) -> Iterator[tuple]:
        for text in texts:
            tokens = self.units.split(text.content)
            for offset in range(0, len(tokens) - self.window + 1, _WINDOW_BATCH_SIZE):
                token_hashes = self.units.hashes(
                    tokens[offset : offset + _WINDOW_BATCH_SIZE + self.window - 1]
                )
                anchors, starts, sizes, is_repeated = _find_anchor_segments(
                    window_hashes(token_hashes, self.window - reach + 1), reach
                )
                yield text.key_a, text.key_b, anchors, starts + offset, sizes, is_repeated | (
                    text.copies > 1
                )

    def _cut(self, texts: Iterator) -> Iterator[tuple]:
        for text in texts:
            tokens = self.units.split(text.content)
            ends = text.start + text.size
            extends_previous = (
                (text.start[1:] == ends[:-1])
                & (text.shard[1:] == text.shard[:-1])
                & ~text.crowded[1:]
            )
            is_start = np.append(True, ~extends_previous)
            is_end = np.append(~extends_previous, True)
            fragment_arrays = (
                text.start[is_start],
                ends[is_end],
                text.shard[is_start],
                text.crowded[is_start],
            )
            for start, end, shard, is_skewed in zip(
                *[values.tolist() for values in fragment_arrays]
            ):
                content = self.units.join(tokens[start : end + self.window - 1])
                yield text.key_a, text.key_b, start, shard, is_skewed, content, text.copies, text.first

    def _search(self, shards: Iterator[list]) -> Iterator[tuple]:
        for batch in batch_by_size(
            shards,
            _SEARCH_BATCH_BYTES,
            lambda shard: sum(len(row.content) for row in shard),
        ):
            rows_by_content = defaultdict(list)
            for row in chain.from_iterable(batch):
                rows_by_content[row.content].append(row)
            fragments = [
                ShardFragment(
                    content,
                    sum(row.copies for row in rows),
                    min(row.first for row in rows),
                )
                for content, rows in rows_by_content.items()
            ]
            for rows, spans in zip(
                rows_by_content.values(), self.search(fragments, self.window)
            ):
                for start, end, first_id in spans:
                    yield from (
                        (
                            row.key_a,
                            row.key_b,
                            row.offset + start,
                            row.offset + end,
                            first_id,
                        )
                        for row in rows
                    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent [start, end) spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Aggregate spans to one row per text. Using a set bounds row size by text length, regardless of duplicates."""
    grouped_spans = spans.groupBy(*_HASH_KEY_COLUMNS).agg(
        collect_set(struct("start", "end", "first")).alias("spans")
    )
    ddl = "key_a long, key_b long, spans array<struct<start: long, end: long, first: long>>"
    return map_rows(
        grouped_spans.select(
            *_HASH_KEY_COLUMNS, "spans.start", "spans.end", "spans.first"
        ),
        _merge_spans_by_first_id,
        ddl,
    )


def _merge_spans_by_first_id(texts: Iterator) -> Iterator[tuple]:
    for text in texts:
        spans = defaultdict(list)
        for first_id, *span in zip(
            text.first.tolist(), text.start.tolist(), text.end.tolist()
        ):
            spans[first_id].append(span)
        yield text.key_a, text.key_b, [
            (*merged, first_id)
            for first_id in spans
            for merged in merge_spans(spans[first_id])
        ]


def _find_anchor_segments(hashes: np.ndarray, reach: int) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor, start window and size, and whether the anchor is repeated in `hashes`.

    Periodic text repeats within one segment and could make it unbounded, so segments are split every `reach` windows.
    """
    minima = window_minima(hashes, reach)
    bounds = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1], [True]]))
    if (bounds[1:] - bounds[:-1]).max() > reach:
        bounds = np.concatenate(
            [
                *[
                    np.arange(start, end, reach)
                    for start, end in zip(bounds, bounds[1:])
                ],
                bounds[-1:],
            ]
        )
    bounds = bounds.astype(np.int32)
    anchors = minima[bounds[:-1]]
    candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
    is_repeated = (
        candidate_hashes.searchsorted(anchors, "right")
        - candidate_hashes.searchsorted(anchors)
        > 1
    )
    return anchors.view(np.int64), bounds[:-1], bounds[1:] - bounds[:-1], is_repeated
