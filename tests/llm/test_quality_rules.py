"""Test quality rule counts against a pure Python reference, and filtering on synthetic low-quality text."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from paysieve.llm import quality_rules, queries
from tests.comparison import assert_same_rows, values
from tests.llm.corpus import EDGE_CASE_ROWS, assert_rows_preserved, documents, words_of

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def generate_sentence_words(rng, stopwords, n_words, stopword_ratio=0.4):
    return [
        (
            rng.choice(stopwords)
            if rng.random() < stopword_ratio
            else "".join(rng.choices("abcdefgh", k=6))
        )
        for _ in range(n_words)
    ]


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(6)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "é#\t", "\n", "\r", "a "], k=rng.randrange(90))
        )
        for _ in range(200)
    ]
    rows = [
        (*row, rng.choice(["en", "xx", None]))
        for row in [*enumerate(texts), *EDGE_CASE_ROWS]
    ]
    docs_df = documents(spark, rows, ", lang string", clashing=["kept", "n_words"])
    result_df = quality_rules.apply_quality_rules(docs_df, quality_rules.fit(docs_df))
    assert_same_rows(
        result_df.select("doc_id", *COUNT_COLUMNS).collect(),
        [(row[0], *compute_reference_counts(row[1])) for row in rows],
    )
    assert result_df.where("kept AND base_failed OR kept IS NULL").isEmpty()
    assert_rows_preserved(result_df, rows)


def test_rejects_divergent_texts_unless_too_short_to_evaluate(spark):
    rng = random.Random(7)
    english = ["the", "of", "and"]
    german = ["der", "die", "und"]
    valid_docs = [
        (" ".join(generate_sentence_words(rng, english, 300)), "en") for _ in range(30)
    ]
    valid_docs += [
        (" ".join(generate_sentence_words(rng, german, 300)), lang)
        for lang in [*["de"] * 30, None, "rare"]
    ]
    valid_docs.append(
        (" ".join(generate_sentence_words(rng, english, 12)).upper(), "en")
    )
    outliers = [
        " ".join(generate_sentence_words(rng, english, 300)).upper(),
        "$$$ ".join(generate_sentence_words(rng, english, 300)),
    ]
    outliers += [
        " ".join(generate_sentence_words(rng, stopwords, 600, ratio))
        for stopwords, ratio in ((english, 0), (german, 0.4))
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*((text, "en") for text in outliers), *valid_docs]
        )
    ]
    docs_df = documents(spark, rows, ", lang string")
    result_df = quality_rules.apply_quality_rules(docs_df, quality_rules.fit(docs_df))
    assert sorted(values(result_df.where("NOT kept"), "doc_id")) == [0, 1, 2, 3]
    assert values(
        result_df.where("lang IS NULL OR lang = 'rare'"), "reference_lang"
    ) == ["de", "de"]


def test_jensen_shannon_distance_matches_definition():
    divergence = (
        math.log2(1 / 0.75) + 0.5 * math.log2(0.5 / 0.75) + 0.5 * math.log2(0.5 / 0.25)
    ) / 2
    distances = quality_rules.jensen_shannon(
        np.array([[3, 3, 0], [0, 0, 9], [4, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(divergence)])


def test_applies_only_count_rules_without_language_profiles(spark):
    empty_df = documents(spark, [], ", lang string")
    assert (
        quality_rules.fit(empty_df) == []
        and quality_rules.apply_quality_rules(empty_df, []).isEmpty()
    )
    row = quality_rules.apply_quality_rules(
        documents(spark, [(1, "a b c d e f g h i j", "en")], ", lang string"), []
    ).first()
    assert (row.kept, row.char_distance, row.reference_lang) == (True, None, None)


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, medium_dir):
    result_df = queries.quality_rule_verdicts(spark, medium_dir).where(
        "NOT base_failed"
    )
    kept_by_label = (
        result_df.join(queries.read_table(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
        .groupby("quality")
        .kept
    )
    assert kept_by_label.mean()[1] > 0.99 and kept_by_label.mean()[0] < 0.2
