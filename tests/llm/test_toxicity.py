"""Test the factorization machine toxicity classifier on held-out documents."""

import random
from itertools import combinations

import numpy as np
import pytest

from paysieve.llm import queries, toxicity
from paysieve.llm.training import labelled_sample
from tests.comparison import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_text_batch,
    documents,
    make_labels_df,
    random_words,
)


@pytest.fixture(scope="module")
def pairs():
    """Return synthetic rows where toxicity depends on the phrase-subject pair, so no single word predicts the label."""
    rng, rows = random.Random(1), []
    for doc_id in range(1200):
        phrase = rng.randrange(2)
        subject = rng.randrange(2)
        words = [
            ["vermin", "adorable"][phrase],
            *random_words(rng, 30, 300),
            ["martians", "genocide"][subject],
        ]
        rows.append((doc_id, " ".join(words), int(phrase == subject)))
    return rows


def fit_toxicity_model(spark, rows, **fit_kwargs):
    docs_df = documents(spark, [row[:2] for row in rows])
    return toxicity.fit(
        docs_df, make_labels_df(spark, [row[::2] for row in rows]), **fit_kwargs
    )


def test_learns_pairwise_interactions_that_linear_model_misses(spark, pairs):
    def compute_accuracy(rank):
        scores = fit_toxicity_model(spark, pairs[:900], rank=rank).probabilities(
            make_text_batch(row[1] for row in pairs[900:])
        )
        return np.mean((scores >= 0.5) == [row[2] for row in pairs[900:]])

    assert compute_accuracy(rank=8) > 0.98
    assert compute_accuracy(rank=0) < 0.6


def test_score_counts_each_weight_and_interaction_once():
    rng = np.random.default_rng(0)
    terms = toxicity._terms(make_text_batch(["a b c"]))[1]
    model = toxicity.FactorizationMachine(
        terms, -1.0, rng.normal(size=3), rng.normal(size=(3, 4))
    )
    logit = (
        -1
        + model.weights.sum()
        + sum(left @ right for left, right in combinations(model.factors, 2))
    )
    assert model.probabilities(
        make_text_batch(["C, a b a unknown", ""])
    ) == pytest.approx(1 / (1 + np.exp([-logit, 1])))


def test_training_sample_is_bounded_and_order_independent(spark, pairs):
    model, reversed_model = (
        fit_toxicity_model(spark, rows, max_training_rows=5)
        for rows in (pairs, pairs[::-1])
    )
    assert len(model.terms) <= 5 * 32 * 3
    assert (model.weights == reversed_model.weights).all()


def test_every_term_is_fitted_and_scored(spark):
    # Synthetic data: 3,000 toxic and 3,000 non-toxic terms, each in its own single-word document.
    rows = [(doc_id, f"{doc_id:04x}", doc_id % 2) for doc_id in range(6000)]
    model = fit_toxicity_model(spark, rows)
    assert set(model.terms) == set(
        toxicity._terms(make_text_batch(row[1] for row in rows))[1]
    )
    base_rate, *scores = model.probabilities(
        make_text_batch(["", *(row[1] for row in rows if row[2])])
    )
    assert min(scores) > base_rate


def test_duplicated_long_document_does_not_dominate_training(spark):
    # Synthetic data: every fourth document contains one of 20 invented insults.
    rng, rows = random.Random(2), []
    for doc_id in range(1200):
        insult = [f"{rng.randrange(20)}grub"] * (doc_id % 4 == 0)
        rows.append((doc_id, " ".join(random_words(rng, 30) + insult), len(insult)))
    long_text = " ".join(f"rant{i}" for i in range(3000))
    model = fit_toxicity_model(
        spark, rows[:800] + [(doc_id, long_text, 1) for doc_id in range(2000, 2400)]
    )
    is_flagged = (
        model.probabilities(make_text_batch(row[1] for row in rows[800:]))
        >= queries.TOXIC_FROM
    )
    is_toxic = np.array([row[2] for row in rows[800:]], bool)
    assert is_flagged[is_toxic].mean() > 0.9
    assert is_flagged[~is_toxic].mean() < 0.02


def test_sample_deduplicates_texts_and_uses_majority_label(spark):
    rows = [(doc_id, "copy", int(doc_id == 0)) for doc_id in range(50)] + [
        (50, "tie", 0),
        (51, "tie", 1),
        (52, "b", 0),
    ]
    docs_df = documents(spark, [row[:2] for row in rows])
    labels_df = make_labels_df(spark, [row[::2] for row in rows])
    sample_df = labelled_sample(docs_df, labels_df, 3).select("text", "label")
    assert_same_rows(sample_df.collect(), [("copy", 0), ("tie", 1), ("b", 0)])


def test_handles_edge_case_rows_and_labels(spark, pairs):
    edge_case_labels = [
        (None, 1),
        (9000, 1),
        (9001, None),
        (9100, 0),
        (9100, 1),
        (9008, 0),
        (9003, 7),
        (-5, 1),
    ]
    rows = [*EDGE_CASE_ROWS, *(row[:2] for row in pairs[:50])]
    docs_df = documents(spark, rows, clashing=["toxicity"])
    scored_df = toxicity.score(
        docs_df,
        toxicity.fit(
            docs_df,
            make_labels_df(spark, edge_case_labels + [row[::2] for row in pairs]),
        ),
    )
    assert_rows_preserved(scored_df, rows)
    scores = dict(scored_df.select("text", "toxicity").collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""]


@pytest.mark.parametrize(("known", "share"), [([], 0.5), ([(1, 0)], 0.25)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, share):
    docs_df = documents(spark, [(1, "some text")])
    model = toxicity.fit(docs_df, make_labels_df(spark, known))
    assert values(toxicity.score(docs_df, model), "toxicity") == [pytest.approx(share)]
    assert toxicity.score(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_dir):
    scored_df = queries.toxicity_scores(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    toxic_pdf, non_toxic_pdf = (
        held_out_pdf[held_out_pdf.toxic == label] for label in (1, 0)
    )
    assert (
        toxic_pdf.score.to_numpy()[:, None] > non_toxic_pdf.score.to_numpy()
    ).mean() > 0.9
    assert toxic_pdf.predicted.mean() > 0.5 > 0.02 > non_toxic_pdf.predicted.mean()
