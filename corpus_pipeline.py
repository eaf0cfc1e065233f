"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///work corpus_pipeline.py DATA_DIR OUT_DIR

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from listenlake.llm.common.frames import (
    prefix_input_column,
    stored,
    restore_input_columns,
    wrapped,
)
from listenlake.llm.language_id import fit_language_model, identify_languages
from listenlake.llm.minhash_dedup import drop_near_duplicates
from listenlake.llm.passage_dedup import remove_repeated_passages
from listenlake.llm.queries import packing_manifest, read_input
from listenlake.session import build_session


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the documents' labels and drop texts that are ambiguous or have no letters.

    If no document is labelled, classification is skipped and only texts without letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return restore_input_columns(
        identify_languages(
            wrapped(docs), model, text_column=prefix_input_column("text")
        ).filter(~col("ambiguous"))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their 5-word shingles and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50+ words, keeping each in its first document, and drop documents this empties."""
    deduplicated_df = remove_repeated_passages(
        wrapped(docs),
        id_column=prefix_input_column("doc_id"),
        text_column=prefix_input_column("text"),
    )
    is_unchanged = col("n_removed") == 0
    return restore_input_columns(
        deduplicated_df.filter(is_unchanged | (col("n_removed") < col("n_words"))),
        text=col("kept_text"),
        n_chars=when(is_unchanged, col(prefix_input_column("n_chars"))).otherwise(
            length("kept_text")
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a 4,096-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack documents."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out_dir", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)
