"""Tests for language identification: proportions in synthetic text and accuracy on held-out sample documents."""

import random

import pytest

from prefmatch.llm import queries
from prefmatch.llm.languages import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, generate_text

SYLLABLES = {
    "ka": ("ka", "to", "mi", "ren", "sul", "bo"),
    "zh": ("zhe", "wé", "qua", "lo", "ni", "ya"),
    "ру": ("ру", "да", "ко", "ли", "ма"),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    samples = [
        (None, generate_text(rng, 100, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    return fit_language_model(
        documents(
            spark, [*samples, (1, None, "xx"), (2, "123", "yy"), (3, "kato", None)]
        )
    )


@pytest.mark.parametrize(
    "words", [{"zh": 200}, {"ka": 140, "ру": 60}, {"ру": 100, "zh": 70, "ka": 30}]
)
def test_identifies_languages_and_shares_in_mixed_text(spark, model, words):
    rng = random.Random(2)
    text = ". ".join(
        generate_text(rng, count, SYLLABLES[lang]).title()
        for lang, count in words.items()
    )
    row = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [entry.lang for entry in row.languages] == list(words)
    assert [entry.share for entry in row.languages] == pytest.approx(
        [count / 200 for count in words.values()], abs=0.01
    )
    assert (row.lang_pred, row.score) == pytest.approx(tuple(row.languages[0]))


def test_ignores_single_foreign_word_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 200)} рудако",
        f"{generate_text(rng, 100_000)} {generate_text(rng, 300_000, SYLLABLES['zh'])}",
    ]
    foreign_word_row, long_text_row = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )
    assert foreign_word_row.languages == [("ka", 1)]
    assert (long_text_row.lang_pred, long_text_row.score) == (
        "zh",
        pytest.approx(0.75, abs=0.01),
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    texts = [None, "", "12 + 3", "́", "中文 日本語", "Ελληνικά κείμενο"]
    predictions = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ("ka", "zh", "ру")
    assert [(row.lang_pred, row.score, row.languages) for row in predictions[:4]] == [
        ("und", 0, [])
    ] * 4
    assert all(
        row.lang_pred in model.languages and row.score < 0.1 for row in predictions[4:]
    )


def test_predictions_are_independent_of_partitioning(odd_docs, model):
    single_partition, repartitioned = (
        identify_languages(df, model)
        for df in (odd_docs.coalesce(1), odd_docs.repartition(9))
    )
    assert_same_rows(single_partition, repartitioned)


def test_filter_returns_matching_rows_unchanged(odd_docs, model):
    prose_docs = odd_docs.filter(
        "text IS NOT NULL AND (doc_id IS NULL OR doc_id NOT IN (2, 3, 7, 8, 9))"
    )
    assert_same_rows(filter_by_language(odd_docs, model), prose_docs)
    ka_docs = prose_docs.filter("length(text) > 100")
    assert_same_rows(filter_by_language(ka_docs, model, wanted=["ka"]), ka_docs)
    assert filter_by_language(ka_docs, model, wanted=["zh"]).isEmpty()


def test_filter_sums_shares_of_target_languages(spark, model):
    rng = random.Random(4)
    docs = documents(
        spark,
        [
            (
                1,
                " ".join(
                    generate_text(rng, 100, syllables)
                    for syllables in SYLLABLES.values()
                ),
            )
        ],
    )
    assert [
        filter_by_language(docs, model, target_langs).count()
        for target_langs in (None, ["ka", "zh"], ["ka"], [])
    ] == [1, 1, 0, 0]


def test_model_fit_on_empty_input_predicts_undetermined(no_docs, odd_docs):
    empty_model = fit_language_model(no_docs)
    assert identify_languages(no_docs, empty_model).collect() == []
    assert identify_languages(odd_docs, empty_model).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0)]


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    held_out = (
        queries.identify_languages(spark, medium_dir)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert (
        sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out) > 0
    )
