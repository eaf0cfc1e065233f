import random
from unittest import mock

import numpy as np
import pytest

from listenlake.llm import language_id
from listenlake.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    extract_ngram_features,
    identify_languages,
)
from listenlake.llm.queries import document_languages
from tests.llm.samples import check_and_collect, documents
from tests.support import read_exported_rows, create_df, shared_data_dir

# Synthetic languages, each with a distinct set of syllables.
SYLLABLES = {
    f"l{i}": syllables.split()
    for i, syllables in enumerate(
        [
            "ka ki ku",
            "ber sch ung",
            "eau oi é",
            "ción os",
            "th ing",
            "ов ка ть",
            "の は",
            "aa uu kk",
            "zy cz rz",
        ]
    )
}


def generate_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def create_labelled_df(spark, rows):
    return create_df(spark, "text string, lang string", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, 20, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [rows[0]] * 150 + [(None, "l0"), ("123", "digits"), ("no label", None)]
    return fit_language_model(create_labelled_df(spark, rows), sample_rows=180)


@pytest.mark.parametrize("count", [3, 4, 6, 7, 40, 200])
def test_codewords_meet_minimum_hamming_distance(count):
    codewords = build_codewords(count)
    distances = (codewords[:, None] != codewords).sum(axis=2)[np.triu_indices(count, 1)]
    assert (
        distances.min() >= codewords.shape[1] / 5
        and (np.abs(codewords.sum(axis=0)) < count).all()
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    classifier = LanguageModel(
        list("abcd"), codewords, np.empty(0), np.full(codewords.shape, 1 / 7)
    )
    for bit in range(7):
        assert (
            classifier.decode(
                3.0 * codewords[2] * np.where(np.arange(7) == bit, -1, 1)
            )[0]
            == "c"
        )
    differing_bits = np.flatnonzero(codewords[0] != codewords[1])
    ambiguous_scores = 3.0 * np.where(
        np.isin(np.arange(7), differing_bits[:2]), codewords[0], codewords[1]
    )
    assert classifier.decode(ambiguous_scores)[2] == pytest.approx(0)
    classifier.reliability[1, differing_bits[:2]] = 0.01
    assert classifier.decode(ambiguous_scores)[0] == "b"


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (doc_id, generate_text(language, 15, 1000).upper())
        for doc_id, language in enumerate(SYLLABLES)
    ]
    actual = check_and_collect(
        identify_languages(documents(spark, rows), model),
        "doc_id",
        "lang_pred",
        "ambiguous",
        "score",
    )
    assert model.languages == list(SYLLABLES)
    assert [row[:3] for row in actual] == [
        (doc_id, language, False) for doc_id, language in enumerate(SYLLABLES)
    ]
    assert all(0.5 < row[3] <= 1 for row in actual)


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        generate_text("l0", 2000, 1) + " " + generate_text("l1", 200_000, 1)
    )
    rows = [
        *enumerate([None, "", "12 ... 🙂 ²", "ᚠᚢᚦ", mixed_language_text]),
        (None, ""),
    ]
    actual = check_and_collect(
        identify_languages(documents(spark, rows), model),
        "doc_id",
        "lang_pred",
        "ambiguous",
    )
    assert [row[1] == "und" for row in actual] == [True, True, True, False, False, True]
    assert [row[2] for row in actual] == [
        True,
        True,
        True,
        True,
        False,
        True,
    ] and actual[4][1] == "l1"


def test_chunking_does_not_change_ngram_features():
    text = generate_text("l2", 500, 1).encode()
    with mock.patch.object(language_id, "_BYTES_AT_ONCE", 97):
        chunked_features = extract_ngram_features(text)
    assert all(
        np.array_equal(*pair)
        for pair in zip(chunked_features, extract_ngram_features(text))
    )


def test_handles_single_language_and_empty_training_data(spark):
    assert fit_language_model(create_labelled_df(spark, [("abc", "x")])).predict(
        b"other"
    ) == ("x", 1.0, 1.0)
    empty_model = fit_language_model(create_labelled_df(spark, []))
    assert empty_model.predict(b"other") == ("und", 0.0, 0.0)
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark):
    data_dir = shared_data_dir("sf0.01")
    labels = {
        row["doc_id"]: row["lang"] for row in read_exported_rows(data_dir, "documents")
    }
    predictions = document_languages(spark, data_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.15 < len(is_correct) / len(predictions) < 0.25
    )
    assert np.mean(is_correct) > 0.97
