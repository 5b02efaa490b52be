"""Test language identification on synthetic languages and held-out documents."""

import random

import pytest

from paysieve.llm import language, queries
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_text_batch,
    documents,
)

LANGUAGES = [f"l{i}" for i in range(11)]


def generate_language_text(lang, seed, n_words=80):
    syllable_rng = random.Random(lang)
    rng = random.Random(seed)
    syllables = [
        "".join(syllable_rng.choices("abcdefghijklmnopqrstuvwxyzäßжю", k=2))
        for _ in range(12)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (doc_id, generate_language_text(lang, doc_id), lang)
        for doc_id, lang in enumerate(LANGUAGES * 30)
    ]
    rows += [
        (-1, generate_language_text("l0", -1, 20), "l1"),
        (-2, None, "l2"),
        (-3, "abc", None),
    ]
    return documents(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def filters(training):
    return language.fit(training)


def test_supports_more_than_eight_languages(spark, filters):
    rows = [
        (doc_id, generate_language_text(lang, 999, 15).title())
        for doc_id, lang in enumerate(LANGUAGES)
    ]
    filtered_df = language.filter_by_language_score(
        documents(spark, [*rows, (50, "雑貨店の話"), (51, "12 34")]), filters
    )
    assert values(filtered_df.orderBy("doc_id"), "lang_pred") == LANGUAGES


def test_scores_are_corrected_for_filter_false_positives(training):
    undersized_filters = language.fit(training, slot_bits=12)
    true_lang_score, *other_scores = undersized_filters.shares(
        make_text_batch(
            [generate_language_text(undersized_filters.languages[0], 999, 2000)]
        )
    )[0]
    assert undersized_filters.false_positive_rates.min() > 0.2
    assert true_lang_score > 0.9 and sum(other_scores) / len(other_scores) < 0.1


def test_handles_edge_case_rows(spark, filters):
    predictions_df = language.identify_language(
        documents(spark, EDGE_CASE_ROWS, clashing=["lang_pred"]), filters
    )
    assert_rows_preserved(predictions_df, EDGE_CASE_ROWS)
    for row in predictions_df.collect():
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (LANGUAGES if has_letter else ["und"])
        assert 0 <= row.lang_score <= has_letter


def test_language_is_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], ", lang string")
    filters = language.fit(empty_df)
    assert language.identify_language(empty_df, filters).isEmpty()
    assert values(
        language.identify_language(documents(spark, [(1, "some text")]), filters),
        "lang_pred",
    ) == ["und"]


def test_held_out_accuracy(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    held_out_df = (
        queries.language_predictions(spark, medium_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
