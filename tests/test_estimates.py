"""Test that approximate metrics stay within their documented error bounds."""

from collections import defaultdict

import pytest

from paysieve.operators import evaluation
from paysieve.plans import monitoring
from tests.comparison import assert_same_rows, run_reference_query
from tests.samples import make_raw_df, make_record


@pytest.fixture(params=["awkward_dir", "medium_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_auc_by_channel_is_close_to_exact_pairwise_auc(spark, data_dir):
    scores_by_group = defaultdict(lambda: ([], []))
    for row in run_reference_query("resolved_scores", data_dir):
        scores_by_group[row["model_version"], row["channel"]][
            row["fraud_label"]
        ].append(row["fraud_probability"])

    for row in monitoring.approx_auc_by_channel(spark, data_dir).collect():
        negatives, positives = scores_by_group.pop((row.model_version, row.channel))
        concordance = [
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        ]
        assert (row.labelled_txns, row.fraud_txns) == (
            len(negatives) + len(positives),
            len(positives),
        )
        assert row.roc_auc == (
            pytest.approx(sum(concordance) / len(concordance), abs=0.005)
            if concordance
            else None
        )
    assert not scores_by_group


def test_approx_auc_is_correct_when_scores_fall_in_one_bin(spark):
    scored_df = spark.range(200).selectExpr(
        "nullif(id % 2, 0) AS model",
        "IF(id % 2 = 0, id * 1e-9D, id / 200) AS fraud_probability",
        "id DIV 100 AS fraud_label",
    )
    assert_same_rows(
        evaluation.approx_roc_auc(scored_df, ["model"]).collect(),
        [(None, 100, 50, 1.0), (1, 100, 50, 1.0)],
    )
