"""Tests that error-correcting output codes classify unseen texts and flag unknown or mixed languages."""

import numpy as np
import pyarrow as pa
import pytest

from galeworks.llm.language_id import (
    LanguageModel,
    build_codewords,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)


def make_labelled_docs(docs_per_language, num_words, first_id=0):
    languages = list(SYLLABLES) * docs_per_language
    return [
        (n, generate_text(num_words, n, lang), lang)
        for n, lang in enumerate(languages, first_id)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(
            spark, make_labelled_docs(40, 150) + make_edge_case_rows(), clashing=True
        )
    )


def test_identifies_language_of_unseen_short_texts(spark, model):
    rows = make_labelled_docs(50, 4, first_id=1000)
    predictions = identify_languages(
        documents(spark, [row[:2] for row in rows]), model
    ).collect()
    assert {row.doc_id: row.lang_pred for row in predictions} == {
        row[0]: row[2] for row in rows
    }
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_predicts_majority_language_ignores_repetition_and_flags_even_mix(spark, model):
    texts = [
        f"{generate_text(112, 1)} {generate_text(48, 2, 'fr')}",
        generate_text(40, 1) + f" {generate_text(3, 2, 'de')}" * 500,
        f"{generate_text(80, 1)} {generate_text(80, 2, 'fr')}",
    ]
    majority, repeated, even_mix = sorted(
        identify_languages(documents(spark, texts), model).collect()
    )
    assert majority.lang_pred == repeated.lang_pred == "en"
    assert (majority.ambiguous, repeated.ambiguous, even_mix.ambiguous) == (
        False,
        False,
        True,
    )


def test_returns_one_prediction_per_edge_case_row(spark, model):
    rows = make_edge_case_rows()
    predictions = identify_languages(
        documents(spark, rows, clashing=True), model
    ).collect()
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert len(predictions) == len(rows)
    assert to_sorted_tuples(undetermined) == to_sorted_tuples(
        (n, 0.0) for n in (9000, 9001, 9002, 9003, None)
    )


def test_filter_drops_texts_without_letters_or_in_unknown_script(spark, model):
    docs = documents(
        spark,
        [generate_text(30, 1), generate_text(30, 2, "fr"), "12 !", None, "ж"],
        clashing=True,
    )
    identified_docs = drop_unidentified(docs, model)
    assert identified_docs.columns == docs.columns
    assert sorted(row.doc_id for row in identified_docs.collect()) == [0, 1]


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = documents(spark, [(1, "some words", None), (2, "...", None)])
    model = fit_language_model(docs)
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in drop_unidentified(docs, model).collect()] == [1]


def test_single_language_model_always_predicts_that_language(spark):
    docs = documents(spark, ["some words"])
    assert to_sorted_tuples(
        identify_languages(docs, fit_language_model(docs)).collect()
    ) == [(0, "en", 1.0, False)]


def test_distances_are_independent_of_batch_position(model):
    texts = [
        generate_text(5000, 1),
        "",
        generate_text(3, 2, "de"),
        None,
        "a",
        generate_text(9000, 3, "fr"),
    ]
    unbatched = [model.distances(pa.array([text], pa.string()))[0] for text in texts]
    assert model.distances(pa.array(texts)) == pytest.approx(
        np.array(unbatched), rel=1e-6
    )


@pytest.mark.parametrize(("languages", "distance"), [(2, 1), (4, 4), (7, 32), (30, 14)])
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codes = build_codewords(languages)
    hamming_distances = (codes[:, None] != codes).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert hamming_distances.min() >= distance


def test_decoding_corrects_single_bit_error():
    codes = build_codewords(4)
    for language, bit in np.ndindex(codes.shape):
        predicted = codes[language] * np.where(np.arange(7) == bit, -1, 1)
        weights = np.tile(predicted.astype(np.float32), (1 << 17, 1))
        model = LanguageModel(tuple("abcd"), codes, weights, np.ones(codes.shape))
        assert model.distances(pa.array(["text"])).argmin() == language
