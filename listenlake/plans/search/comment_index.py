"""Full-text index of comments, updated incrementally from the change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, explode, lit, sha2

from listenlake.functions.predicates import is_true
from listenlake.functions.text import extract_search_terms
from listenlake.operators.joins import join_lookups, required, materialize_if_large
from listenlake.operators.merge import select_new_records, with_sequential_ids
from listenlake.plans.search.text import find_ids_with_all_terms, tokenize_query
from listenlake.session import materialize, transient_steps
from listenlake.sources.change_log import filter_changes
from listenlake.sources.lake import Lake
from listenlake.sources.layouts import write_sorted

_POSTINGS, _ORIGINALS, _CHANGES = (
    f"comment_index/{name}" for name in ("postings", "originals", "changes")
)
_INDEX_SORT_COLUMNS = ["term", "comment_id"]


def maintain_comment_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the comment index and return its postings with the comment count for each term."""
    postings = comment_index(Lake(spark, out_dir), Lake(spark, data_dir))
    counts = materialize_if_large(
        postings.groupBy("term").agg(count("*").alias("comment_count"))
    )
    return join_lookups(postings, required(counts, "term"), row_id="comment_id")


def search_comment_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    query: str = "amazing track",
) -> DataFrame:
    """Return the ids of comments that contain all query terms, after applying logged inserts and deletes.

    Only the index ranges for those terms are read. A query containing only stop words returns no rows.
    """
    postings = comment_index(Lake(spark, out_dir), Lake(spark, data_dir))
    return find_ids_with_all_terms(postings, "comment_id", tokenize_query(spark, query))


@transient_steps()
def comment_index(lake: Lake, source: Lake) -> DataFrame:
    """Return (term, comment_id) postings for `track_comments`, with logged inserts and deletes applied in `seq` order.

    Text is tokenized once: source rows when the table changes, and inserts when they are appended to the changes
    table. The postings are committed last, along with the input versions they reflect, so the next call completes
    an interrupted update and skips a finished one.
    """
    input_versions = {
        "source": source.stamp("track_comments"),
        "log": source.stamp("change_log"),
    }
    events = filter_changes(
        source.read("change_log"), "track_comments", "insert", "delete"
    )
    events = events.select(
        "seq", "op", "comment_id", "user_id", "track_id", "new_row.content"
    ).distinct()
    events = events.select(
        "seq",
        "op",
        "comment_id",
        _comment_fingerprint(),
        extract_search_terms(col("content")).alias("terms"),
    )
    if lake.table(_POSTINGS).notes.get("source") != input_versions["source"]:
        comments = source.read("track_comments")
        lake.table(_ORIGINALS).replace(comments.select("id", _comment_fingerprint()))
        lake.table(_CHANGES).empty(events.schema.toDDL())
        terms = comments.select(
            "id", extract_search_terms(col("content")).alias("terms")
        )
        write_sorted(
            lake,
            _POSTINGS,
            _build_postings(materialize(terms)),
            _INDEX_SORT_COLUMNS,
            source=input_versions["source"],
        )
    index = lake.table(_POSTINGS)
    if index.notes != input_versions:
        changes = lake.table(_CHANGES).append_new(events, "seq").read()
        index = write_sorted(
            lake,
            _POSTINGS,
            _apply_posting_changes(index.read(), lake.read(_ORIGINALS), changes),
            _INDEX_SORT_COLUMNS,
            **input_versions,
        )
    return index.read()


def _apply_posting_changes(
    postings: DataFrame, base_comments: DataFrame, changes: DataFrame
) -> DataFrame:
    """Apply `changes`, rebuilding postings for all inserted comments since a late insert shifts subsequent ids."""
    deletes = (
        changes.filter(col("op") == "delete")
        .groupBy("comment_id")
        .agg(F.max("seq").alias("deleted_seq"))
    )
    inserts = select_new_records(
        base_comments,
        changes.filter(col("op") == "insert"),
        ["identity"],
        position="seq",
    )
    inserts_with_ids = with_sequential_ids(
        materialize(inserts.select("seq", "terms")),
        "id",
        order="seq",
        after=base_comments,
    )
    active_inserts = inserts_with_ids.join(
        deletes.withColumnRenamed("comment_id", "id"), "id", "left"
    )
    active_inserts = active_inserts.filter(~is_true(col("deleted_seq") > col("seq")))
    base_postings = postings.filter(
        col("comment_id") <= base_comments.agg(F.max("id")).scalar()
    )
    return _build_postings(active_inserts).unionByName(
        base_postings.join(deletes, "comment_id", "left_anti")
    )


def _build_postings(comments: DataFrame) -> DataFrame:
    return comments.select(
        explode("terms").alias("term"), col("id").alias("comment_id")
    )


def _comment_fingerprint() -> Column:
    """Return a SHA-256 hash of `user_id`, `track_id` and `content`, or null if any of them is null."""
    separator = lit(" ")
    return sha2(
        concat("user_id", separator, "track_id", separator, "content"), 256
    ).alias("identity")
