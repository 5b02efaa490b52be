"""Test drift, recalibration and model promotion against NumPy reference implementations."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from paysieve.models import calibration
from paysieve.models.predictors import PREDICTORS
from paysieve.operators import features, revisions
from paysieve.plans import retraining
from paysieve.runtime import materialize
from paysieve.sources.inputs import DELIVERIES, SCORE_LOG, STAGED
from tests import samples
from tests.comparison import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def new_inputs(awkward_dir, tmp_path_factory):
    """Return predictors for transactions absent from staging, grouped by the batch they first appeared in."""
    tables = samples.make_edge_case_tables()
    records = tables["stg_transactions"] + tables["txn_batches"]
    combined_dir = samples.write_tables(
        tmp_path_factory.mktemp("pooled"), stg_transactions=records
    )

    def load_with_categories(data_dir):
        categories = {
            row["transaction_id"]: row["merchant_category"]
            for row in run_reference_query("clean_export", data_dir)
        }
        return [
            (row, categories[row["transaction_id"]])
            for row in run_reference_query("model_inputs", data_dir)
        ]

    fraud_rates = {
        category: row["merchant_fraud_rate"]
        for row, category in load_with_categories(awkward_dir)
    }
    first_batch_ids = {
        row["transaction_id"]: row.get("load_batch_id", 1) for row in reversed(records)
    } | {None: 1}
    batches = defaultdict(list)
    for row, category in load_with_categories(combined_dir):
        batches[first_batch_ids[row["transaction_id"]]].append(
            row | {"merchant_fraud_rate": fraud_rates.get(category, 0.0)}
        )
    return {batch_id: rows for batch_id, rows in batches.items() if batch_id > 1}


def test_predictor_drift(spark, awkward_dir, new_inputs, tiny_slices):
    def get_sorted_values(rows, name):
        return np.sort(
            [
                float(Decimal(repr(row[name])).quantize(Decimal("1e-6"), ROUND_HALF_UP))
                for row in rows
            ]
        )

    expected = []
    baseline_rows = run_reference_query("model_inputs", awkward_dir)
    for name in PREDICTORS:
        baseline = get_sorted_values(baseline_rows, name)
        edges = np.unique(
            [baseline[-(-decile * len(baseline) // 10) - 1] for decile in range(1, 10)]
        )
        for batch_id, rows in new_inputs.items():
            sample_pair = get_sorted_values(rows, name), baseline
            p, q = (
                np.maximum(
                    np.bincount(edges.searchsorted(x), minlength=10) / len(x), 1e-4
                )
                for x in sample_pair
            )
            cdf_diffs = np.subtract(
                *(
                    x.searchsorted(np.concatenate(sample_pair), "right") / len(x)
                    for x in sample_pair
                )
            )
            expected.append(
                (
                    batch_id,
                    name,
                    len(rows),
                    ((p - q) * np.log(p / q)).sum(),
                    np.abs(cdf_diffs).max(),
                )
            )
    assert_same_rows(retraining.predictor_drift(spark, awkward_dir).collect(), expected)


def test_customer_histories_are_filtered_without_shuffle(
    spark, awkward_dir, new_inputs, configure, monkeypatch, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        revisions, "materialize", lambda df: df.explain() or materialize(df)
    )
    staged_df = STAGED.read(spark, awkward_dir)
    deliveries_df = DELIVERIES.read(spark, awkward_dir)
    result = revisions.compute_new_transaction_features(
        staged_df, deliveries_df, features.category_fraud_rates(staged_df)
    )
    assert "hashpartitioning(coalesce(customer_id" not in capsys.readouterr().out
    columns = ["transaction_id", "avg_amount_7d", "time_since_last_txn"]
    expected = [
        (batch_id, *map(row.get, columns))
        for batch_id, rows in new_inputs.items()
        for row in rows
    ]
    assert_same_rows(result.select("load_batch_id", *columns).collect(), expected)


@pytest.mark.parametrize("block_rows", [3, calibration.BLOCK_ROWS])
def test_recalibration_matches_isotonic_minimax_solution(
    spark, awkward_dir, tiny_slices, block_rows
):
    scores = samples.make_edge_case_tables()["score_log"]
    valid_rows = [
        row
        for row in scores
        if row["fraud_probability"] is not None and 0 <= row["fraud_probability"] <= 1
    ]
    expected = dict.fromkeys((row["transaction_id"] for row in scores), (None, None))
    for version in {row["model_version"] for row in valid_rows}:
        rows = [row for row in valid_rows if row["model_version"] == version]
        x, y = np.array(
            [
                (r["fraud_probability"], r["fraud_label"])
                for r in rows
                if r["fraud_label"] in (0, 1)
            ]
        ).T
        unique_scores, score_indices = np.unique(x, return_inverse=True)
        cum_txns, cum_fraud = (
            np.append(0, np.bincount(score_indices, weights).cumsum())
            for weights in (None, y)
        )
        curve = [
            max(
                (
                    (cum_fraud[i + 1 :] - cum_fraud[start])
                    / (cum_txns[i + 1 :] - cum_txns[start])
                ).min()
                for start in range(i + 1)
            )
            for i in range(len(unique_scores))
        ]
        for row in rows:
            probability = curve[
                max(
                    unique_scores.searchsorted(row["fraud_probability"], "right") - 1, 0
                )
            ]
            expected[row["transaction_id"]] = probability, probability * float(
                row["transaction_amount"]
            )

    result = calibration.calibrate_scores(
        SCORE_LOG.read(spark, awkward_dir), block_rows
    )
    actual = result.select(
        "transaction_id", "calibrated_probability", "expected_loss"
    ).collect()
    assert_same_rows(
        actual,
        [(transaction_id, *metrics) for transaction_id, metrics in expected.items()],
    )
