"""Test the line-level CRF against brute-force enumeration and on held-out documents. Low-quality text is synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from paysieve.llm import quality_crf, queries
from tests.comparison import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    documents,
    make_labels_df,
    words_of,
)


@pytest.mark.parametrize("coupling", [-1.5, 0.0, 2.0])
def test_marginals_match_brute_force_enumeration(coupling):
    potentials = np.random.default_rng(0).normal(0, 2, 17)
    offsets = np.array([0, 1, 10, 12, 17])
    expected_marginals, expected_agreements = [], 0
    for start, end in pairwise(offsets):
        label_sequences = np.array(list(product([0, 1], repeat=end - start)))
        agreements = (label_sequences[:, 1:] == label_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(
            label_sequences @ potentials[start:end] + coupling * agreements
        )
        expected_marginals += list(weights @ label_sequences / weights.sum())
        expected_agreements += weights @ agreements / weights.sum()
    actual = quality_crf.forward_backward(potentials, coupling, offsets)
    assert actual == (
        pytest.approx(expected_marginals),
        pytest.approx(expected_agreements),
    )


def test_forward_backward_is_stable_on_long_chain_with_extreme_potentials():
    potentials = np.tile([500.0, 500.0, -500.0], 100_000)
    marginals, _ = quality_crf.forward_backward(
        potentials, 3.0, np.array([0, len(potentials)])
    )
    assert np.abs(marginals - (potentials > 0)).max() < 1e-9


def generate_line(rng, is_high_quality):
    words = [
        "".join(rng.choices("abcdefgh", k=rng.randint(2, 7)))
        for _ in range(rng.randint(8, 20))
    ]
    return " ".join(words) + "." if is_high_quality else "$$ ".join(words).upper()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [
        (n, "\n".join(generate_line(rng, n % 3) for _ in range(rng.randint(1, 6))))
        for n in range(200)
    ]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(200)),
        (9000, 0),
        (9008, 1),
        (None, 1),
        (1, None),
        (2, 1),
    ]
    return quality_crf.fit(
        documents(spark, rows + EDGE_CASE_ROWS),
        make_labels_df(spark, labels),
        max_training_lines=500,
    )


def test_learns_line_labels_from_document_labels(spark, model):
    rng = random.Random(13)
    expected_labels = [True, True, True, False, False, False, True, True]
    lines = [generate_line(rng, is_high_quality) for is_high_quality in expected_labels]
    row = quality_crf.score(documents(spark, [(1, "\n".join(lines))]), model).first()
    assert [score > 0.5 for score in row.line_quality] == expected_labels
    assert row.quality == pytest.approx(
        np.average(row.line_quality, weights=[len(line) + 1 for line in lines])
    )
    assert model.coupling > 0


def test_handles_edge_case_rows(spark, model):
    scored_df = quality_crf.score(
        documents(spark, EDGE_CASE_ROWS, clashing=["quality"]), model
    )
    assert_rows_preserved(scored_df, EDGE_CASE_ROWS)
    for row in scored_df.collect():
        assert 0 <= row.quality <= bool(words_of(row.text))
        assert len(row.line_quality) == (row.text or "").count("\n") + 1


@pytest.mark.parametrize(("known", "share"), [([], 0.5), ([(1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, share):
    docs_df = documents(spark, [(1, "some\ntext")])
    model = quality_crf.fit(docs_df, make_labels_df(spark, known))
    assert values(quality_crf.score(docs_df, model), "quality") == [
        pytest.approx(share)
    ]
    assert quality_crf.score(documents(spark, []), model).isEmpty()


def test_held_out_accuracy(spark, medium_dir):
    scored_df = queries.quality_scores(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = (
        scored_df.where("held_out").toPandas().groupby("quality").predicted.mean()
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.15
