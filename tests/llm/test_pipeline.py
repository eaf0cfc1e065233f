import random

import pytest

import corpus_pipeline
from listenlake.llm.common.frames import stored
from tests.llm.samples import (
    check_and_collect,
    apply_random_edits,
    sort_rows,
    with_colliding_columns,
)
from tests.llm.test_language_id import generate_text
from tests.support import read_exported_rows, create_df

DDL = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string, n_words string"


def create_documents_df(spark, rows):
    rows = [
        (doc_id, text, lang, None, text and len(text) or None, "a", "b", "c")
        for doc_id, text, lang in rows
    ]
    return with_colliding_columns(create_df(spark, DDL, rows))


def test_each_stage_produces_expected_documents(spark):
    clean_rows = [
        (doc_id, generate_text(f"l{doc_id % 3}", 200, doc_id) + "\n", f"l{doc_id % 3}")
        for doc_id in range(30)
    ]
    doc0_words = clean_rows[0][1].split()
    doc1_words = clean_rows[1][1].split()
    unique_text = generate_text("l1", 80, 99) + " unique"
    dirty_rows = [
        (40, None, "l0"),
        (41, "", None),
        (42, "12 34", "l1"),
        (43, "ᚠᚢᚦ", None),
        clean_rows[5],
        (None, "kaki", None),
    ]
    dirty_rows += [
        (50, clean_rows[0][1], None),
        (51, " ".join(apply_random_edits(random.Random(1), doc0_words, 1)), "l0"),
    ]
    dirty_rows += [
        (60, " ".join([unique_text, *doc1_words[50:120]]), "l1"),
        (61, " ".join(doc1_words[100:160]), "l1"),
    ]
    docs_df = create_documents_df(spark, clean_rows + dirty_rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert (
            result_df := stored(stage(spark, docs_df, "unused"))
        ).dtypes == docs_df.dtypes
        stage_outputs.append(
            check_and_collect(docs_df := result_df, "doc_id", "text", "n_chars")
        )

    remaining_dirty_ids = [
        {doc_id for doc_id, *_ in output} - set(range(30)) for output in stage_outputs
    ]
    assert remaining_dirty_ids == [{None, 50, 51, 60, 61}, {None, 60, 61}, {None, 60}]
    assert stage_outputs[-1] == sort_rows(
        (doc_id, text, len(text))
        for doc_id, text, *_ in [*clean_rows, (None, "kaki"), (60, unique_text)]
    )
    packed_rows = corpus_pipeline.pack_sequences(spark, docs_df, "unused").collect()
    assert {row.doc_id for row in packed_rows} == {
        doc_id for doc_id, *_ in stage_outputs[-1]
    }


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs_df = create_documents_df(
        spark, [(1, "words", None), (2, "123", None), (3, None, None)]
    )
    assert check_and_collect(
        corpus_pipeline.keep_identified_languages(spark, docs_df, "unused"), "doc_id"
    ) == [(1,)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_packs_most_documents_without_duplicates(spark, typical):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_exported_rows(typical, "documents")
    }
    packed_ids = {row.doc_id for row in corpus_pipeline.run(spark, typical).collect()}
    assert (
        len({texts_by_id[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        == pytest.approx(0.88 * len(texts_by_id), rel=0.1)
    )
