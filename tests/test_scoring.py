"""Tests for model training, saved models and the restartable pipeline run."""

from collections import Counter

import pytest
from paysieve.models.predictors import PREDICTORS, model_inputs
from paysieve.models.registry import ScoringModel
from paysieve.operators import rules
from paysieve.operators.evaluation import ranking_metrics
from paysieve.plans import operations, scoring, streams
from paysieve.sources.warehouse import Warehouse
from tests import samples
from tests.comparison import assert_same_rows, run_reference_query, values


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("trained")))
    return warehouse, scoring.train_and_score(spark, medium_dir, warehouse.root)


def test_random_forest_meets_minimum_auc_on_test_split(trained):
    warehouse, scores_df = trained
    auc = ranking_metrics(scores_df.filter("split = 'test'")).first().roc_auc
    report = warehouse.reported("training")
    assert auc >= 0.70
    assert report["random_forest"]["roc_auc"] == pytest.approx(auc, abs=1e-4)
    assert report["logistic_regression"]["roc_auc"] >= 0.70
    assert sum(report["risk_bands"].values()) == scores_df.count()


def test_selects_lowest_threshold_with_best_test_f1(trained):
    test_rows = trained[1].filter("split = 'test'").collect()

    def compute_f1(threshold):
        alert_labels = [
            row.fraud_label for row in test_rows if row.fraud_probability >= threshold
        ]
        return (
            2
            * sum(alert_labels)
            / (len(alert_labels) + sum(row.fraud_label for row in test_rows))
        )

    assert {row.threshold for row in test_rows} == {
        max((percent / 100 for percent in range(5, 96)), key=compute_f1)
    }


def test_reason_codes_match_exported_feature_importances(trained, medium_dir):
    warehouse, scores_df = trained
    importances_df = (
        warehouse.export("feature_importances").read("v1").orderBy("position")
    )
    weights = dict(importances_df.select("feature", "importance").collect())
    assert "transaction_amount" in list(weights)[:5]
    calendar_weight = weights["txn_day"] + weights["is_weekend"]
    assert (
        min(weights["previous_fraud_flag"], weights["merchant_fraud_rate"])
        > calendar_weight
    )

    expected = {
        row["transaction_id"]: ", ".join(
            sorted(PREDICTORS, key=lambda name: (-row[name] * weights[name], name))[:3]
        )
        for row in run_reference_query("normalized_inputs", medium_dir)
    }
    assert (
        dict(scores_df.select("transaction_id", "reason_codes").collect()) == expected
    )


def test_workbench_and_dashboards_reuse_stored_scores(spark, trained, medium_dir):
    warehouse, scores_df = trained
    workbench_df = operations.workbench_publish(spark, medium_dir, warehouse.root)
    assert len(warehouse.table(scoring.SCORES_TABLE).commits()) == 1
    columns = scores_df.drop("threshold").columns
    assert_same_rows(
        workbench_df.select(*columns).collect(), scores_df.select(*columns).collect()
    )

    cases = workbench_df.collect()
    high_risk_cases = [case for case in cases if case.risk_band == "High"]
    high_risk_cases.sort(
        key=lambda case: (
            -case.fraud_probability,
            -case.transaction_amount,
            case.transaction_id or "",
        )
    )
    assert (
        [case.queue_position for case in high_risk_cases]
        == list(range(1, len(high_risk_cases) + 1))
        != []
    )
    volumes = Counter(
        (case.transaction_datetime.date(), case.risk_band) for case in cases
    )
    for case in cases:
        assert (
            case.day_band_cases
            == volumes[case.transaction_datetime.date(), case.risk_band]
        )
        assert case.route == rules.ROUTES[case.risk_band]
        assert (case.rule_score is None) == (case.route != "rule_check")
        assert (case.queue_position is None) == (case.risk_band != "High")

    def read_dashboard(name):
        return spark.table(warehouse.catalog_name(f"dashboards.{name}"))

    queue_df = read_dashboard("investigation_queue").orderBy("position")
    assert values(queue_df, "reason_codes") == [
        case.reason_codes for case in high_risk_cases
    ]
    test_row_count = sum(case.split == "test" for case in cases)
    assert read_dashboard("ranking_metrics").first().labelled_txns == test_row_count
    assert (
        read_dashboard("classification_report")
        .filter("entry = 'accuracy'")
        .first()
        .support
        == test_row_count
    )


@pytest.mark.parametrize(
    "job", [scoring.saved_model_scoring, streams.stream_model_scoring]
)
def test_single_class_training_produces_valid_probability(spark, tmp_path, job):
    tables = {
        "stg_transactions": [samples.make_record()],
        "txn_batches": [samples.make_delivery_record(2, transaction_id="t2")],
    }
    [probability] = values(
        job(spark, samples.write_tables(tmp_path, **tables)), "fraud_probability"
    )
    assert 0 < probability <= 0.5


def test_saved_random_forest_reproduces_exported_scores(spark, trained):
    warehouse, scores_df = trained
    model = ScoringModel.load(warehouse, scoring.FOREST_MODEL, "v1")
    exported_df = warehouse.export("scored_transactions").read("v1")
    rescored_df = model.classifier.score(
        model_inputs(exported_df.drop(*scoring.SCORE_COLUMNS))
    )
    columns = ["transaction_id", "fraud_probability"]
    assert_same_rows(
        rescored_df.select(*columns).collect(), scores_df.select(*columns).collect()
    )
    assert (model.threshold, model.classifier.predictors) == (
        scores_df.first().threshold,
        PREDICTORS,
    )

    text_df = spark.table(warehouse.reported("export_scored_transactions")["table"])
    assert text_df.dtypes == [(name, "string") for name in exported_df.columns]
    assert (
        text_df.count()
        + warehouse.table("quarantine.scored_transactions").read().count()
        == scores_df.count()
    )


def test_saved_model_scores_new_transactions_with_training_fraud_rates(
    spark, awkward_dir, warehouse
):
    scores_df = scoring.saved_model_scoring(spark, awkward_dir, warehouse.root)
    staged_ids = {
        None,
        *(
            row["transaction_id"]
            for row in run_reference_query("staged_records", awkward_dir)
        ),
    }
    categories = {
        row["transaction_id"]: row["merchant_category"]
        for row in run_reference_query("clean_export", awkward_dir)
    }
    inputs = run_reference_query("model_inputs", awkward_dir)
    fraud_rates = {
        categories[row["transaction_id"]]: row["merchant_fraud_rate"] for row in inputs
    }
    expected = [
        (
            row["transaction_id"],
            row["fraud_label"],
            row["avg_amount_7d"],
            fraud_rates.get(row["merchant_category"], 0.0),
        )
        for row in run_reference_query("history_features", awkward_dir)
        if row["scope"] == "pooled" and row["transaction_id"] not in staged_ids
    ]
    assert_same_rows([row[:4] for row in scores_df.collect()], expected)
    assert all(
        row.alert == (row.fraud_probability >= row.threshold)
        for row in scores_df.collect()
    )

    model_versions = warehouse.table("models.logistic").commits()
    assert_same_rows(
        scoring.saved_model_scoring(spark, awkward_dir, warehouse.root).collect(),
        scores_df.collect(),
    )
    assert warehouse.table("models.logistic").commits() == model_versions


def test_saved_model_meets_minimum_auc_on_new_transactions(spark, medium_dir):
    assert (
        ranking_metrics(scoring.saved_model_scoring(spark, medium_dir)).first().roc_auc
        >= 0.65
    )


def expected_totals(data_dir):
    reference_queries = {
        "staging": "staged_records",
        **dict.fromkeys(["curated_clean", "fact", "rule_flags"], "curated_clean"),
        **dict.fromkeys(["clean_export", "feature_matrix", "scores"], "clean_export"),
        **{
            f"dim_{name}": f"{name}_members"
            for name in ("customer", "geo", "merchant", "device", "channel", "time")
        },
    }
    for table, query_name in reference_queries.items():
        rows = run_reference_query(query_name, data_dir)
        yield table, len(rows), (
            None
            if "dim_" in table
            else sum(row["transaction_amount"] or 0 for row in rows)
        )


def test_workbench_without_scores_trains_without_fingerprinting_input(
    spark, awkward_dir, warehouse, monkeypatch
):
    def interrupt_training(*args):
        raise InterruptedError

    monkeypatch.setattr(
        operations,
        "fingerprint",
        lambda df: pytest.fail("there is nothing to compare it with"),
    )
    monkeypatch.setattr(scoring, "train_and_score", interrupt_training)
    with pytest.raises(InterruptedError):
        operations.workbench_publish(spark, awkward_dir, warehouse.root)
