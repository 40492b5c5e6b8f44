"""Tests for language identification, using synthetic languages with different alphabets."""

from __future__ import annotations

import pytest

from tailrace.llm.language import fit_languages
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, values

ALPHABETS = {"aa": "aeklmn", "bb": "aeprst", "ru": "аеклмн"}


def generate_text(lang: str, seed: object, count: int) -> str:
    return text(words(seed, count, ALPHABETS[lang]))


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "lang string, text string").coalesce(2)


@pytest.fixture(scope="module")
def model(small):
    rows = [
        (lang, generate_text(lang, n, 60))
        for lang in ALPHABETS
        for n in range(40 if lang == "aa" else 3)
    ]
    rows += [("bb", None), ("bb", "12"), (None, "zzzz"), ("tiny", "a"), *[rows[0]] * 50]
    return fit_languages(
        with_conflicting_columns(make_labelled_df(small, rows)), passages=30
    )


def test_predicts_language_of_unseen_texts_regardless_of_reference_size(small, model):
    rows = [
        (lang, generate_text(lang, -n, 2 + n))
        for lang in ALPHABETS
        for n in range(1, 20)
    ]
    actual = model.predict(
        make_labelled_df(small, [*rows, ("ru", generate_text("ru", 99, 9).upper())])
    ).collect()
    assert all(row.lang_pred == row.lang and 0.25 < row.score <= 1 for row in actual)


def test_predict_uses_full_text_and_handles_edge_case_rows(small, model):
    long_text = f"{generate_text('aa', 1, 100_000)} {generate_text('bb', 1, 300_000)}"
    texts = [long_text, "Kalma!", "Kalma!", *BLANK_TEXTS, "12 + 3 = €"]
    actual = model.predict(
        with_conflicting_columns(documents(small, ((None, doc) for doc in texts)))
    ).collect()
    assert [row.lang_pred for row in actual] == ["bb", "aa", "aa", *["und"] * 4]
    assert actual[1] == actual[2] and [row.score for row in actual[3:]] == [0] * 4
    assert_conflicting_columns_preserved(actual, replaced=["lang_pred", "score"])


def test_unknown_scripts_and_texts_without_letters_are_rejected(small, model):
    texts = [
        generate_text("aa", 7, 30),
        "Mal.",
        "数据数据数据数据",
        "xqzv wwjq hhgf zzxq",
        "404",
        *BLANK_TEXTS,
    ]
    actual = model.keep_recognised(
        with_conflicting_columns(documents(small, enumerate(texts)))
    ).collect()
    assert [row.doc_id for row in actual] == [0, 1]
    assert_conflicting_columns_preserved(actual)


def test_breaks_ties_alphabetically(small):
    docs = make_labelled_df(small, [("y", "same words"), ("x", "same words")])
    assert {row[2:4] for row in fit_languages(docs).predict(docs).collect()} == {
        ("x", 0.5)
    }
    with pytest.raises(ValueError, match="more than 1"):
        fit_languages(docs, max_languages=1)


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(small):
    docs = make_labelled_df(small, [(None, "some words"), (None, "1")])
    model = fit_languages(docs)
    assert values(model.predict(docs), "lang_pred") == ["und", "und"]
    assert values(model.keep_recognised(docs), "text") == ["some words"]
