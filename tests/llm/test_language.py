"""Test that language identification is accurate on held-out texts and matches exact kernel ridge regression."""

import random

import numpy as np
import pytest

from roadmetrics.llm.language import (
    fit_language_model,
    identify_language,
    keep_known_languages,
    spectrum,
)
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpora import (
    SYLLABLES,
    make_dataframe,
    generate_text,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def make_labelled_documents(seed: int, docs_per_language: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = list(SYLLABLES) * docs_per_language
    return [
        (doc_id, generate_text(rng, rng.randint(3, 80), language), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_documents(1, 150) + [
        (None, None, "dd"),
        (None, "12", "ee"),
        (None, "text", None),
    ]
    return fit_language_model(
        add_conflicting_columns(
            make_dataframe(spark, rows, LABELLED_SCHEMA), "place", "draw", "limit"
        ),
        100,
        20,
    )


def test_predicts_language_of_held_out_texts(spark, model):
    predictions = identify_language(
        make_dataframe(spark, make_labelled_documents(2, 100), LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        row.language.lang_pred == row.lang and 0.5 < row.language.score <= 1
        for row in predictions
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    rows = make_labelled_documents(3, 6)
    fitted_model = fit_language_model(
        make_dataframe(spark, rows + rows[:1] * 20, LABELLED_SCHEMA), ridge=0.3
    )
    spectra = np.array(
        [spectrum(text, 4) for _, text, _ in rows + make_labelled_documents(4, 2)],
        float,
    )
    normalized = spectra / np.linalg.norm(spectra, axis=1, keepdims=True)
    x_train = normalized[: len(rows)]
    x_test = normalized[len(rows) :]
    y_train = np.array(
        [
            [lang == language for language in fitted_model.languages]
            for *_, lang in rows
        ],
        float,
    )
    expected = (
        x_test
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.3 * np.eye(len(rows)), y_train)
    )
    np.testing.assert_allclose(
        x_test[:, fitted_model.grams] @ fitted_model.weights, expected, atol=1e-4
    )


def test_spectrum_counts_each_distinct_ngram_once():
    ngrams = {
        " abab "[start : start + length]
        for length in (1, 2, 3)
        for start in range(7 - length)
    }
    assert spectrum("ABab!!1", 3).sum() == len(ngrams)


def test_classifies_edge_case_rows_on_full_text_and_filters_rejected_rows(spark, model):
    rng = random.Random(5)
    long_text = f"{generate_text(rng, 3, 'aa')} {'- ' * 100_000}{generate_text(rng, 100_000, 'cc')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, "未知的文字没有学过"),
        (5, long_text),
        (None, "kalomi"),
        (None, "kalomi"),
    ]
    documents_df = add_conflicting_columns(
        make_dataframe(spark, rows), "language", "row", "score"
    )
    predictions = dict(
        rows_of(identify_language(documents_df, model).select("doc_id", "language"))
    )
    assert [predictions[doc_id] for doc_id in (1, 2, 3)] == [("und", 0.0)] * 3
    assert (
        predictions[4].lang_pred in model.languages and predictions[5].lang_pred == "cc"
    )
    filtered_df = keep_known_languages(documents_df, model)
    assert rows_of(filtered_df.drop("text")) == [
        (doc_id, "extra", "extra", "extra") for doc_id in (None, None, 5)
    ]
    assert get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_long_large_alphabet_text_scores_like_short_text_and_is_not_truncated(spark):
    # The words are synthetic: Han characters for the known script and Hangul for the unseen one.
    rng = random.Random(6)

    def make_text_generator(first_code_point: int):
        letters = [chr(first_code_point + offset) for offset in range(3000)]
        vocabulary = [
            "".join(rng.choices(letters, k=rng.randint(2, 4))) for _ in range(1500)
        ]
        return lambda num_words: "".join(rng.choices(vocabulary, k=num_words))

    generate_han = make_text_generator(0x4E00)
    generate_hangul = make_text_generator(0xAC00)
    fitted_model = fit_language_model(
        make_dataframe(
            spark,
            make_labelled_documents(7, 20)
            + [(None, generate_han(200), "dd") for _ in range(20)],
            LABELLED_SCHEMA,
        )
    )
    texts = [
        generate_han(1000),
        generate_han(150_000),
        generate_han(5000) + generate_hangul(145_000),
    ]
    languages, (short_score, long_score, _) = fitted_model.predict(texts)
    assert languages[:2] == ["dd", "dd"] and long_score == pytest.approx(
        short_score, abs=0.05
    )
    filtered_df = keep_known_languages(
        make_dataframe(spark, list(enumerate(texts))), fitted_model
    )
    assert rows_of(filtered_df.select("doc_id")) == [(0,), (1,)]


def test_empty_model_predicts_undetermined_and_rejects_no_language(spark):
    empty_df = make_dataframe(spark, [], LABELLED_SCHEMA)
    documents_df = make_dataframe(spark, [(1, "text"), (2, "12")])
    empty_model = fit_language_model(empty_df)
    assert identify_language(empty_df, empty_model).collect() == []
    assert (
        rows_of(identify_language(documents_df, empty_model).select("language.*"))
        == [("und", 0.0)] * 2
    )
    assert rows_of(keep_known_languages(documents_df, empty_model)) == [(1, "text")]
