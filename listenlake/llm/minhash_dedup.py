"""Near-duplicate document clustering using MinHash with sequential Bayesian verification.

Documents whose signatures match in an LSH band are candidates. Their signatures are compared one batch at a time,
and a pair is pruned once the posterior probability that it reaches the threshold is negligible (BayesLSH-Lite:
Satuluri and Parthasarathy, 2012). The remaining pairs are verified against their full shingle sets.

The pairs within a bucket are never fully materialized. Each member is first compared with the bucket's pivot, which
connects a cluster of duplicates in linear time. Members still in different components are then compared in tiles of
bounded size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from listenlake.llm.common.components import connected_components, membership_columns
from listenlake.llm.common.frames import (
    prefix_input_column,
    stored,
    stored_result,
    restore_input_columns,
    to_utf8_bytes,
    wrapped,
)
from listenlake.llm.common.hashing import window_hashes, word_hashes
from listenlake.llm.common.tasks import map_groups, map_rows
from listenlake.llm.common.tiles import split_tile_sides, assign_tiles
from listenlake.operators.joins import join_lookups, optional, required

_TEXT_KEY_COLUMNS = ["id", "text_hash"]
_BUCKET_KEY_COLUMNS = ["band", "bucket"]
_TILE_KEY_COLUMNS = [*_BUCKET_KEY_COLUMNS, "tile"]

_TILE_ROWS = 512
_BYTES_PER_TILE_SIDE = 2**22
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH search parameters for near-duplicate detection.

    A pair exactly at the threshold shares no band with probability (1 - threshold^band_size)^bands, 3 in a million
    by default. It is pruned only if the posterior probability of reaching the threshold is below
    `miss_probability`, which is divided evenly among the batches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    batches: int = 8
    batch_size: int = 32
    miss_probability: float = 1e-5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle must hold a word"
            )
        if self.band_start(0) < 0:
            raise ValueError("the bands need more hashes than the batches hold")

    def band_start(self, band: int) -> int:
        """Return a band's offset. Bands use the end of the signature so a band match doesn't bias the first batches."""
        return self.batches * self.batch_size - (self.bands - band) * self.band_size

    @cached_property
    def least_matches(self) -> list[int]:
        """Minimum cumulative number of matching hashes required after each batch.

        Given m matches in n hashes and a uniform prior, the similarity is Beta(m + 1, n - m + 1), whose mass above
        the threshold t equals the probability of at most m successes in n + 1 trials of probability t.
        """
        t = self.threshold
        error_budget = self.miss_probability / self.batches
        min_matches = []
        for n in range(
            self.batch_size, self.batches * self.batch_size + 1, self.batch_size
        ):
            cdf = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches.append(sum(prob < error_budget for prob in cdf))
        return min_matches

    def sketch(self, rows: Iterator) -> Iterator[tuple]:
        """Yield the size, digest and signature of each shingle set. Each MinHash value is truncated to 16 bits."""
        seeds = [b"%d" % idx for idx in range(self.batches * self.batch_size)]
        permutations = word_hashes(seeds).astype(np.uint32) | 1
        for row in rows:
            words = row.content.lower().split()
            if not words:
                continue
            shingles = np.sort(
                window_hashes(word_hashes(words), min(self.shingle_words, len(words)))
            )
            shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
            chunks = np.split(
                shingles.astype(np.uint32),
                range(_SHINGLE_BATCH_SIZE, len(shingles), _SHINGLE_BATCH_SIZE),
            )
            min_hashes = np.min(
                [
                    np.multiply.outer(chunk, permutations).min(axis=0)
                    for chunk in chunks
                ],
                axis=0,
            )
            signature = min_hashes.astype("<u2").tobytes()
            yield row.id, row.text_hash, len(row.content), len(
                shingles
            ), xxh3_128_digest(shingles), signature

    def prune(self, tiles: Iterator[list]) -> Iterator[tuple]:
        """Yield each tile's documents that are in an unpruned pair. Left-side rows list their candidates' indices."""
        for tile in tiles:
            left, right = split_tile_sides(tile)
            rows, candidates = left + right, defaultdict(list)
            for a, b in zip(*self._survivors(rows, len(left))):
                candidates[a].append(b)
                candidates.setdefault(b, [])
            for idx, candidate_indices in candidates.items():
                row = rows[idx]
                yield row.band, row.bucket, row.tile, idx, row.id, row.text_hash, row.component, candidate_indices

    def verify(self, tiles: Iterator[list]) -> Iterator[tuple[int, int]]:
        """Yield edges between components, verified by exact Jaccard similarity. Already connected pairs are skipped."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        for tile in tiles:
            shingle_ids, parents = defaultdict(count().__next__), {}
            docs_by_index = {
                row.seat: (row.component, self._shingle_set(row.content, shingle_ids))
                for row in tile
            }
            in_left_set = np.zeros(len(shingle_ids), bool)
            for row in tile:
                left_set = docs_by_index[row.seat][1]
                in_left_set[left_set] = True
                for component, right_set in map(
                    docs_by_index.get, row.partners.tolist()
                ):
                    a = _root(parents, row.component)
                    b = _root(parents, component)
                    if a == b:
                        continue
                    overlap = int(np.count_nonzero(in_left_set[right_set]))
                    if (
                        overlap * denominator
                        >= (len(left_set) + len(right_set) - overlap) * numerator
                    ):
                        parents[b] = a
                        yield a, b
                in_left_set[left_set] = False

    def _survivors(self, rows: list, n_left: int) -> tuple[list[int], list[int]]:
        signatures = np.frombuffer(
            b"".join(row.signature for row in rows), "<u2"
        ).reshape(len(rows), -1)
        components = np.array([row.component for row in rows])
        only_right = np.array([row.only_right for row in rows[n_left:]], bool)
        left = components[:n_left, None]
        right = components[n_left:]
        a, b = np.nonzero((left < right) | (only_right & (left != right)))
        b, matches = b + n_left, np.zeros(len(a), int)
        for batch_idx, min_matches in enumerate(self.least_matches):
            batch = signatures[
                :, batch_idx * self.batch_size : (batch_idx + 1) * self.batch_size
            ]
            matches += (batch[a] == batch[b]).sum(axis=1)
            is_candidate = matches >= min_matches
            a = a[is_candidate]
            b = b[is_candidate]
            matches = matches[is_candidate]
            if not len(a):
                return [], []
        # Deduplicate pairs that collide in several bands by keeping them only in the first.
        for start in map(self.band_start, range(rows[0].band)):
            band = signatures[:, start : start + self.band_size]
            differs = (band[a] != band[b]).any(axis=1)
            a, b = a[differs], b[differs]
        return a.tolist(), b.tolist()

    def _shingle_set(self, content: bytes, shingle_ids: dict[bytes, int]) -> np.ndarray:
        words = content.lower().split()
        shingles = set(
            map(
                b" ".join,
                zip(*[words[i:] for i in range(min(self.shingle_words, len(words)))]),
            )
        )
        return np.fromiter(
            map(shingle_ids.__getitem__, shingles), np.int64, len(shingles)
        )


def group_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking pairs whose shingle sets meet the Jaccard threshold.

    Text is tokenized on ASCII whitespace, with A-Z lowercased; a text shorter than a shingle forms a single shingle.
    Adds `n_shingles`, `component_id` (the smallest id in the component) and `kept` (whether the row has that id).

    Null or blank texts have no shingles and never match. Rows with a null id never match either, and are kept. Rows
    that share an id form one node with the edges of all their texts, so they have the same `component_id` and
    `kept`. `tile_rows` bounds per-task memory and doesn't affect the result.
    """
    rows = _with_text_key(documents, id_column, text_column)
    joined = rows.join(
        _compute_components(
            rows, to_utf8_bytes(prefix_input_column(text_column)), minhash, tile_rows
        ),
        "text",
        "left",
    )
    return restore_input_columns(
        joined,
        n_shingles=coalesce("n_shingles", lit(0)),
        **membership_columns("text.id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as `kept`, unchanged and deduplicated by id and text."""
    rows = _with_text_key(documents, id_column, text_column)
    components = _compute_components(
        rows, to_utf8_bytes(prefix_input_column(text_column)), minhash, _TILE_ROWS
    )
    duplicates = components.filter(col("component") != col("text.id"))
    return restore_input_columns(
        rows.dropDuplicates(["text"]).join(duplicates, "text", "left_anti")
    )


def _with_text_key(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add `text`, a struct of the id and text hash that serves as a null-safe join key."""
    join_key = struct(col(id_column), xxhash64(to_utf8_bytes(text_column))).cast(
        "struct<id: long, text_hash: long>"
    )
    return wrapped(documents, text=join_key)


@stored_result
def _compute_components(
    rows: DataFrame, content: Column, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Compute `n_shingles` and `component` for each distinct `text` key."""
    texts = rows.select("text.*", content.alias("content"))
    schema = "id long, text_hash long, n_bytes long, n_shingles long, set_digest binary, signature binary"
    sketches = stored(map_rows(texts, minhash.sketch, schema))
    with_id = sketches.filter(col("id").isNotNull())
    representative = F.min(struct(*_TEXT_KEY_COLUMNS, "n_bytes", "signature")).alias(
        "first"
    )
    node_id = monotonically_increasing_id().alias("node")
    sets = stored(
        with_id.groupBy("set_digest")
        .agg(representative)
        .select(node_id, "set_digest", "first.*")
    )

    canonical_ids = required(
        sets.select("set_digest", col("id").alias("original")), "set_digest"
    )
    duplicates = join_lookups(with_id.select("id", "set_digest"), canonical_ids).filter(
        col("id") != col("original")
    )
    edges = duplicates.select("id", "original").union(
        _links(sets, texts, minhash, tile_rows)
    )
    components = optional(connected_components(stored(edges)), "id")
    joined = join_lookups(
        sketches.select(*_TEXT_KEY_COLUMNS, "n_shingles"),
        components,
        row_id="text_hash",
    ).distinct()
    return joined.select(
        struct(*_TEXT_KEY_COLUMNS).alias("text"), "n_shingles", "component"
    )


def _links(
    sets: DataFrame, texts: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Return enough edges between document ids to connect all similar shingle sets in `sets`."""

    def find_edges(left: DataFrame, right: DataFrame) -> DataFrame:
        tiled = assign_tiles(
            left,
            right,
            _BUCKET_KEY_COLUMNS,
            share=1 / tile_rows + col("n_bytes") / _BYTES_PER_TILE_SIDE,
        )
        with_signatures = tiled.join(
            sets.select("node", *_TEXT_KEY_COLUMNS, "signature"), "node"
        )
        schema = "band int, bucket long, tile long, seat int, id long, text_hash long, component long, partners array<int>"
        candidate_rows = stored(
            map_groups(with_signatures, _TILE_KEY_COLUMNS, minhash.prune, schema)
        )
        with_texts = candidate_rows.join(candidate_texts, _TEXT_KEY_COLUMNS).drop(
            *_TEXT_KEY_COLUMNS
        )
        return stored(
            map_groups(with_texts, _TILE_KEY_COLUMNS, minhash.verify, "a long, b long")
        )

    members = _bucket_members(sets, minhash)
    candidate_nodes = members.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    candidate_keys = sets.join(candidate_nodes, "node", "left_semi").select(
        *_TEXT_KEY_COLUMNS
    )
    candidate_texts = stored(
        texts.dropDuplicates(_TEXT_KEY_COLUMNS).join(
            candidate_keys, _TEXT_KEY_COLUMNS, "left_semi"
        )
    )

    columns = [
        lit(0).alias("band"),
        col("pivot").alias("bucket"),
        "node",
        "n_bytes",
        col("id").alias("component"),
    ]
    non_pivots = stored(
        members.select(*columns, lit(True).alias("only_right")).distinct()
    )
    pivots = sets.withColumn("pivot", col("node")).select(*columns)
    pivots = stored(
        pivots.join(non_pivots.select("bucket").distinct(), "bucket", "left_semi")
    )
    components = connected_components(find_edges(pivots, non_pivots))

    unresolved = _filter_mixed_buckets(members, components)
    return components.union(
        find_edges(unresolved.filter(~col("only_right")), unresolved)
    )


@stored_result
def _bucket_members(sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of each LSH bucket, excluding its `pivot` (the smallest node id)."""
    band_hashes = [
        xxhash64(
            substring(
                "signature", 2 * minhash.band_start(band) + 1, 2 * minhash.band_size
            )
        )
        for band in range(minhash.bands)
    ]
    banded = sets.select(
        "node",
        "id",
        "n_bytes",
        posexplode(array(*band_hashes)).alias(*_BUCKET_KEY_COLUMNS),
    )
    buckets = banded.groupBy(*_BUCKET_KEY_COLUMNS).agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    collisions = stored(buckets.filter(col("size") > 1).drop("size"))
    return join_lookups(
        banded, required(collisions, *_BUCKET_KEY_COLUMNS), row_id="node"
    ).filter(col("node") != col("pivot"))


@stored_result
def _filter_mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, marking the largest component as `only_right`."""
    assignments = members.join(groups, "id", "left")
    assignments = stored(
        assignments.select(
            *_BUCKET_KEY_COLUMNS,
            "node",
            "n_bytes",
            coalesce("component", "id").alias("component"),
        )
    )
    mixed_buckets = (
        assignments.groupBy(*_BUCKET_KEY_COLUMNS, "component")
        .count()
        .groupBy(*_BUCKET_KEY_COLUMNS)
        .agg(
            max_by("component", "count").alias("largest"), F.count("*").alias("groups")
        )
        .filter(col("groups") > 1)
    )
    joined = join_lookups(
        assignments,
        required(stored(mixed_buckets), *_BUCKET_KEY_COLUMNS),
        row_id="node",
    )
    return joined.select(
        *assignments.columns, (col("component") == col("largest")).alias("only_right")
    )


def _root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = node = parents.get(parents[node], parents[node])
    return node
