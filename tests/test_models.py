"""Test train/test splits and models using exact NumPy reference solutions and held-out metrics."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paysieve.errors import ValidationError
from paysieve.models import logistic, predictors, splits
from paysieve.models.predictors import CATEGORIES, PREDICTORS
from paysieve.operators import features
from paysieve.operators.evaluation import ranking_metrics
from paysieve.plans import experiments
from paysieve.runtime import materialize
from tests.comparison import assert_matches_definition, run_reference_query, values

TOY_PREDICTORS = ("x", "y", "z", "constant")


def load_reference_frame(name, data_dir):
    return index_by_id(pd.DataFrame(run_reference_query(name, data_dir)))


def index_by_id(pdf):
    return (
        pdf.fillna({"transaction_id": "(none)"})
        .set_index("transaction_id")
        .sort_index()
    )


def compute_reference_probabilities(numeric_pdf, labels, train_mask, indicators=()):
    """Fit an L2-regularized, class-balanced logistic regression with Newton's method and score all rows."""
    is_constant = numeric_pdf[train_mask].nunique() == 1
    x = np.column_stack(
        [
            numeric_pdf / numeric_pdf[train_mask].std(ddof=0).mask(is_constant, 1),
            *indicators,
            np.ones(len(numeric_pdf)),
        ]
    )
    x_train = x[train_mask]
    y_train = labels[train_mask].to_numpy(float)
    weight = np.where(y_train == 1, 0.5 / y_train.mean(), 0.5 / (1 - y_train.mean()))
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x_train @ beta))
        hessian = (x_train.T * weight * p * (1 - p)) @ x_train + penalty
        beta -= np.linalg.solve(
            hessian, x_train.T @ (weight * (p - y_train)) + penalty @ beta
        )
    return pd.Series(1 / (1 + np.exp(-x @ beta)), numeric_pdf.index)


def held_out_auc(scored_df):
    return ranking_metrics(scored_df.where("split = 'test'")).first().roc_auc


@pytest.fixture(scope="module")
def toy_inputs(spark):
    """Build inputs where fraud depends on an `x`-`y` interaction and weakly on `z`; `constant` has zero variance."""
    random_df = spark.range(600).selectExpr(
        "id", *(f"double(pmod(hash(id, '{name}'), 10)) AS {name}" for name in "xyzn")
    )
    label_expr = "int(x > 5 AND y > 3 OR z + n > 16) AS fraud_label"
    return materialize(
        random_df.selectExpr(
            "string(id) AS transaction_id", label_expr, "x", "y", "z", "7D AS constant"
        )
    )


@pytest.mark.parametrize(
    ("fraud", "genuine", "held_out"),
    [
        (1171, 3829, (351, 1149)),
        (5, 5, (2, 1)),
        (1, 40, (0, 13)),
        (1, 0, (1, 0)),
        (0, 0, (0, 0)),
    ],
)
def test_stratified_split_has_exact_class_counts_and_weights(
    spark, fraud, genuine, held_out
):
    label_expr = f"CASE WHEN id < {fraud} THEN 1 WHEN id < {fraud + genuine} THEN 0 WHEN id % 2 = 0 THEN 2 END"
    ids_df = spark.range(fraud + genuine + 4)
    df = ids_df.selectExpr(
        "nullif(string(id), '0') AS transaction_id", f"{label_expr} AS fraud_label"
    )
    split_rows = splits.stratified_split(df).rows.collect()
    counts = Counter((row.split, row.fraud_label) for row in split_rows)
    assert (counts["test", 1], counts["test", 0]) == held_out
    assert counts["none", 2] == counts["none", None] == 2
    for row in split_rows:
        n_train = counts["train", 0] + counts["train", 1]
        assert row.class_weight == (
            n_train / (2 * counts["train", row.fraud_label])
            if row.split == "train"
            else None
        )


def test_stratified_split_depends_on_seed_but_not_row_order(toy_inputs):
    def get_test_ids(df, **kwargs):
        return set(values(splits.stratified_split(df, **kwargs).test, "transaction_id"))

    test_ids = get_test_ids(toy_inputs)
    assert get_test_ids(toy_inputs.repartition(5).sortWithinPartitions("x")) == test_ids
    assert len(get_test_ids(toy_inputs, seed=1) & test_ids) < len(test_ids) / 2
    assert np.mean([int(id_) for id_ in test_ids]) == pytest.approx(300, abs=40)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_logistic_baseline_converges_to_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_pdf = index_by_id(experiments.logistic_baseline(spark, data_dir).toPandas())
    inputs_pdf = load_reference_frame("model_inputs", data_dir).query(
        "fraud_label in (0, 1)"
    )
    expected = compute_reference_probabilities(
        inputs_pdf[list(PREDICTORS)],
        inputs_pdf.fraud_label,
        scored_pdf.split == "train",
    )
    np.testing.assert_allclose(
        scored_pdf.fraud_probability, expected, rtol=0, atol=1e-3
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_categorical_model_converges_to_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scored_pdf = index_by_id(experiments.categorical_model(spark, data_dir).toPandas())
    inputs_pdf = load_reference_frame("model_inputs", data_dir).query(
        "fraud_label in (0, 1)"
    )
    clean_pdf = load_reference_frame("clean_export", data_dir).loc[inputs_pdf.index]
    train_mask = scored_pdf.split == "train"
    indicators = [
        clean_pdf[name] == value
        for name in CATEGORIES
        for value in clean_pdf[name][train_mask].dropna().unique()
    ]
    numeric_pdf = inputs_pdf.drop(
        columns=["fraud_label", "transaction_timestamp", *CATEGORIES]
    )
    expected = compute_reference_probabilities(
        numeric_pdf, inputs_pdf.fraud_label, train_mask, indicators
    )
    np.testing.assert_allclose(
        scored_pdf.fraud_probability, expected, rtol=0, atol=1e-3
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_out_of_time_validation_matches_reference_without_label_leakage(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    scored_pdf = index_by_id(
        experiments.out_of_time_validation(spark, data_dir)
        .drop("transaction_datetime")
        .toPandas()
    )
    split_pdf = load_reference_frame("out_of_time_split", data_dir)
    numeric_pdf = load_reference_frame("model_inputs", data_dir).loc[
        split_pdf.index, list(PREDICTORS)
    ]
    numeric_pdf["merchant_fraud_rate"] = split_pdf.merchant_fraud_rate.fillna(0)
    expected = compute_reference_probabilities(
        numeric_pdf, split_pdf.fraud_label, split_pdf.split == "train"
    )[split_pdf.split == "test"]
    np.testing.assert_allclose(
        scored_pdf.fraud_probability, expected.clip(lower=1e-6), rtol=1e-9
    )


def test_standardized_training_inputs_have_unit_variance(spark, awkward_dir):
    train_pdf = (
        experiments.standardized_inputs(spark, awkward_dir)
        .where("split = 'train'")
        .toPandas()
    )
    assert set(train_pdf[list(PREDICTORS)].std(ddof=0).round(9)) == {0, 1}


def test_logistic_and_random_forest_meet_held_out_metric_thresholds(spark, medium_dir):
    rows = experiments.model_comparison(spark, medium_dir).collect()
    assert [row.model for row in rows] == ["logistic_regression", "random_forest"]
    for row in rows:
        assert 0.70 <= row.roc_auc <= 0.90
        assert row.average_precision >= 2 * row.test_fraud_rows / row.test_rows


def test_boosted_trees_meet_held_out_auc_threshold(spark, medium_dir, warehouse):
    auc = held_out_auc(experiments.boosted_trees(spark, medium_dir, warehouse.root))
    assert auc >= 0.70
    assert warehouse.reported("boosted_trees")["roc_auc"] == pytest.approx(
        auc, abs=1e-4
    )


def test_invalid_predictors_raise_validation_error(toy_inputs):
    model = logistic.fit_logistic(splits.train_only_split(toy_inputs), TOY_PREDICTORS)
    with pytest.raises(ValidationError, match="'y', 'z'"):
        model.score(toy_inputs.drop("y").withColumn("z", F.lit("text")))
    for invalid_value in (None, float("nan"), float("-inf")):
        with pytest.raises(ValidationError):
            predictors.require_complete(
                toy_inputs.replace(9.0, invalid_value, "x"), TOY_PREDICTORS
            )


def expected_score(nodes, node_id, known_features):
    """Return a tree's mean score over its training rows, conditioned on the values in `known_features`."""
    node = nodes[node_id]
    if node.leftChild < 0:
        return node.impurityStats[1] / sum(node.impurityStats)
    children = (node.leftChild, node.rightChild)
    if node.split.featureIndex in known_features:
        goes_right = (
            known_features[node.split.featureIndex]
            > node.split.leftCategoriesOrThreshold[0]
        )
        return expected_score(nodes, children[goes_right], known_features)
    return (
        sum(
            expected_score(nodes, child, known_features) * nodes[child].rawCount
            for child in children
        )
        / node.rawCount
    )


def test_model_inputs_partition_count_scales_with_row_count(
    spark, awkward_dir, warehouse, tiny_slices, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    configure(
        "spark.paysieve.sortRows",
        len(run_reference_query("clean_export", awkward_dir)) // 3 + 1,
    )
    inputs_df = experiments.model_inputs(spark, awkward_dir, warehouse.root)
    assert len(inputs_df.inputFiles()) == 3
    assert_matches_definition(inputs_df, "model_inputs", awkward_dir)


@pytest.mark.parametrize(("exact", "tolerance"), [(False, 1e-5), (True, 1e-12)])
def test_fit_on_large_table_converges_to_optimum_without_caching(
    toy_inputs, configure, monkeypatch, exact, tolerance
):
    configure("spark.paysieve.cachedTrainingRows", 200)
    monkeypatch.setattr(
        logistic.LogisticRegression,
        "fit",
        lambda *_: pytest.fail("this solver caches all rows"),
    )
    split = splits.stratified_split(toy_inputs)
    scored_pdf = (
        logistic.fit_logistic(split, TOY_PREDICTORS, exact).score(split.rows).toPandas()
    )
    expected = compute_reference_probabilities(
        scored_pdf[list(TOY_PREDICTORS)],
        scored_pdf.fraud_label,
        scored_pdf.split == "train",
    )
    np.testing.assert_allclose(
        scored_pdf.fraud_probability, expected, rtol=0, atol=tolerance
    )


def test_unused_string_columns_are_pruned_before_history_sort(
    spark, awkward_dir, monkeypatch
):
    original_feature_matrix = features.feature_matrix
    input_dtypes = []
    monkeypatch.setattr(
        features,
        "feature_matrix",
        lambda df: input_dtypes.extend(df.dtypes) or original_feature_matrix(df),
    )
    assert_matches_definition(
        experiments._load_model_inputs(spark, awkward_dir), "model_inputs", awkward_dir
    )
    string_columns = {name for name, dtype in input_dtypes if dtype == "string"}
    assert string_columns == {
        "transaction_id",
        "customer_id",
        "device_id",
        "customer_region",
        "merchant_category",
    }
