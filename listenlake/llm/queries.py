"""Queries that run each operator on a full table, reducing texts and token ids to digests for easy comparison."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from listenlake.llm.byte_pairs import BytePairCodec, encode_and_decode
from listenlake.llm.common.frames import to_utf8_bytes
from listenlake.llm.embedding_dedup import group_similar_vectors
from listenlake.llm.html_text import extract_main_text
from listenlake.llm.language_id import fit_language_model, identify_languages
from listenlake.llm.minhash_dedup import MinHash, group_near_duplicates
from listenlake.llm.packing import pack_chunks, tokenize_into_chunks
from listenlake.llm.passage_dedup import remove_repeated_passages
from listenlake.llm.pivot_search import quantize, top_inner_products
from listenlake.llm.sharding import assign_shards, rendezvous_shard
from listenlake.llm.suffix_dedup import remove_repeated_bytes


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding navigation, ads, comments and markup."""
    pages = extract_main_text(read_input(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", _length("text").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their 4-word shingles."""
    grouped = group_near_duplicates(
        read_input(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all 200-byte substrings that occur more than once."""
    documents = read_input(spark, data_dir, "documents").withColumn(
        "n_bytes", _length(to_utf8_bytes("text"))
    )
    return remove_repeated_bytes(documents).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - _length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token training sequence."""
    return packing_manifest(read_input(spark, data_dir, "documents"), tokenizer_dir)


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per packed chunk, replacing its token ids with a checksum to avoid shuffling them."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    chunks = tokenize_into_chunks(
        documents, tokenizer_path, end_id=1, word_by_word=True
    )
    return pack_chunks(
        chunks.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after keeping each 50-word passage only in the first document containing it."""
    documents = remove_repeated_passages(read_input(spark, data_dir, "documents"))
    normalized = trim(regexp_replace("kept_text", r"\s\s+|[\t-\r]", " "))
    return documents.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(to_utf8_bytes(normalized), 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label and a cosine similarity of at least 0.98, and count each one's links."""
    grouped = group_similar_vectors(
        read_input(spark, data_dir, "embeddings"), label_column="label"
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from model training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 5
    documents = read_input(spark, data_dir, "documents").withColumn(
        "held_out", fold == 0
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would be assigned if one more were added."""
    documents = read_input(spark, data_dir, "documents").select(
        "doc_id",
        (_length(to_utf8_bytes("text")) + 1).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = rendezvous_shard(col("doc_id"), [1] * (n_shards + 1))
    return assign_shards(documents, [1] * n_shards).withColumn(
        "grown_shard", shard_after_resize
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and then decode each document with a multilingual byte-level BPE vocabulary."""
    codec = BytePairCodec.from_file(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )
    return encode_and_decode(read_input(spark, data_dir, "documents"), codec).select(
        "doc_id",
        (_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_embedding_matches(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` inner product matches for every 50th embedding, after flooring to multiples of 1/256."""
    vectors = read_input(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 256)
    )
    matches = top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k)
    return matches.withColumnRenamed("match_id", "vec_id")


def _length(column: Column | str) -> Column:
    return length(column).cast("long")


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
