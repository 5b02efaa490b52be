"""Test convergence and solver agreement for logistic regression with one-hot encoded categories."""

import numpy as np
import pytest

from paysieve.models import logistic, splits
from paysieve.runtime import materialize
from tests.comparison import values


@pytest.fixture(scope="module")
def split(spark):
    df = spark.range(900, numPartitions=3).selectExpr(
        "string(id) AS transaction_id",
        "int(id % 7 + pmod(hash(id), 9) + id % 4 > 12) AS fraud_label",
        "IF(id = 5, 1e3, id % 7) AS x",
        "2e9 AS constant",
        "named_struct('channel', string(nullif(id % 4, 0)), 'region', string(int(sqrt(id))), 'blank', string(NULL)) "
        "AS source",
    )
    return splits.stratified_split(materialize(df))


def scores(split, categories):
    model = logistic.fit_logistic_with_categories(split, ["x", "constant"], categories)
    return values(
        model.score(split.rows).orderBy("transaction_id"), "fraud_probability"
    )


@pytest.mark.parametrize("categories", [["channel", "region", "blank"], ["blank"]])
def test_newton_solver_converges_in_few_passes_and_matches_spark_solver(
    split, monkeypatch, categories
):
    calls = []
    original_loss_fn = logistic._loss_and_derivatives
    monkeypatch.setattr(
        logistic,
        "_loss_and_derivatives",
        lambda *args: calls.append(1) or original_loss_fn(*args),
    )
    newton_scores = scores(split, categories)
    assert 0 < len(calls) <= 12

    monkeypatch.setattr(logistic, "MAX_NEWTON_COEFFICIENTS", 0)
    np.testing.assert_allclose(
        newton_scores, scores(split, categories), rtol=0, atol=2e-3
    )
