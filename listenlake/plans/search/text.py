"""Full-text search over tracks and comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    explode,
    lit,
    size,
)

from listenlake.functions.text import has_terms, extract_search_terms
from listenlake.operators.english import extract_english_lexemes
from listenlake.operators.joins import select_with_join_key
from listenlake.sources.lake import Lake, read_table, read_tables
from listenlake.sources.layouts import write_sorted


def search_comments(
    spark: SparkSession, data_dir: str, *, query: str = "amazing track"
) -> DataFrame:
    """Return comments that contain all query terms, ignoring case, word order and inflection."""
    comments = read_table(spark, data_dir, "track_comments")
    return select_with_join_key(
        comments.filter(has_terms(col("content"), query)), "comment_id", "content"
    )


def track_search_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tokenize track titles and lyrics, then write `track_terms` and the inverted index `track_term_index`."""
    lake = Lake(spark, out_dir)
    source_version = Lake(spark, data_dir).stamp("tracks")
    tracks = read_table(spark, data_dir, "tracks")
    track_terms = tracks.select(
        col("id").alias("track_id"), extract_search_terms(_track_text()).alias("terms")
    )
    stored_terms = lake.table("track_terms").replace(track_terms).read()
    postings = stored_terms.select(explode("terms").alias("term"), "track_id")
    write_sorted(
        lake, "track_term_index", postings, ["term", "track_id"], source=source_version
    )
    return stored_terms.select(
        "track_id",
        array_join("terms", " ").alias("terms"),
        size("terms").alias("term_count"),
    )


def search_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    query: str = "amazing drums",
) -> DataFrame:
    """Return tracks that contain all query terms, using `track_term_index`.

    The index is built if it is missing from `out_dir` or stale. Only the ranges for the query terms are read.
    """
    lake = Lake(spark, out_dir)
    if lake.table("track_term_index").notes.get("source") != Lake(
        spark, data_dir
    ).stamp("tracks"):
        track_search_terms(spark, data_dir, lake.root)
    terms = tokenize_query(spark, query)
    tracks = select_with_join_key(
        read_table(spark, data_dir, "tracks"), "track_id", "title"
    )
    if not terms:
        return tracks
    return tracks.join(
        find_ids_with_all_terms(lake.read("track_term_index"), "track_id", terms),
        "track_id",
        "left_semi",
    )


def tokenize_query(spark: SparkSession, query: str) -> list[str]:
    return spark.range(1).select(extract_search_terms(lit(query))).first()[0]


def find_ids_with_all_terms(
    index: DataFrame, id_column: str, terms: list[str]
) -> DataFrame:
    """Return the ids that match all `terms` in a (term, id) inverted index."""
    match_counts = index.filter(col("term").isin(terms)).groupBy(id_column).count()
    return match_counts.filter(col("count") == len(terms)).select(id_column)


def english_search_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill `search_vectors` with the English lexemes of every track and comment.

    Lexemes are stored as an array and returned as a space-separated string. Null content yields null. Tokens over
    2,046 bytes produce no lexeme; they are stored in the `overlong_tokens` column and their count is reported.
    """
    tracks, comments = read_tables(spark, data_dir, "tracks", "track_comments")
    documents = (
        tracks.select(lit("tracks"), "id", _track_text())
        .union(comments.select(lit("track_comments"), "id", "content"))
        .toDF("table_name", "row_id", "text")
    )
    keys = ["table_name", "row_id"]
    vectors = extract_english_lexemes(
        documents, keys=keys, text="text", name="search_vector"
    )
    lake = Lake(spark, out_dir)
    stored_vectors = (
        lake.table("search_vectors", partition_by="table_name").replace(vectors).read()
    )
    lake.report(
        "english_search_vectors",
        {"overlong_tokens": stored_vectors.select(explode("overlong_tokens")).count()},
    )
    return stored_vectors.select(
        *keys,
        array_join("search_vector", " ").alias("lexemes"),
        array_size("search_vector").alias("lexeme_count"),
    )


def _track_text() -> Column:
    return concat_ws(" ", "title", "lyrics")
