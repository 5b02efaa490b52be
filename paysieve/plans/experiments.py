"""Jobs that prepare model inputs, and fit, compare and explain candidate models."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.models import logistic, predictors, reasons, shapley, splits, trees
from paysieve.models.classifiers import Classifier
from paysieve.models.predictors import CATEGORIES, PREDICTORS
from paysieve.models.registry import FOREST_MODEL, ScoringModel
from paysieve.models.splits import Split
from paysieve.models.trees import BOOSTING, FOREST, TreeSettings
from paysieve.operators import evaluation, features
from paysieve.plans.shared import load_modelling_rows
from paysieve.runtime import (
    run_concurrently,
    materialize,
    materialize_if_needed,
    scratch_scope,
    create_small_dataframe,
)
from paysieve.sources.warehouse import DEFAULT_VERSION, Warehouse

EXPORTED_IMPORTANCES = 50
METRIC_DECIMALS = 4
# Probability floor that keeps log loss finite for confident misclassifications.
MIN_PROBABILITY = 0.000001
_SPLIT_SCORE_COLUMNS = ("transaction_id", "fraud_label", "split", "fraud_probability")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_matrix(
        materialize(
            load_modelling_rows(spark, data_dir).drop("merchant_id", "ip_address")
        )
    )


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized predictors.

    String columns that no feature uses are cast to numeric before the rows are materialized and sorted.
    """
    clean = load_modelling_rows(spark, data_dir).drop("merchant_id", "ip_address")
    matrix = features.feature_matrix(
        materialize(predictors.cast_unused_text_columns(clean))
    )
    return materialize(predictors.model_inputs(matrix))


def compute_held_out_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Compute ROC-AUC and average precision on the test set."""
    metrics = evaluation.ranking_metrics(scored.filter("split = 'test'"))
    rounded = [
        F.round(name, METRIC_DECIMALS).alias(name)
        for name in ("roc_auc", "average_precision")
    ]
    return metrics.select(*rounded).first().asDict()


def evaluate_classifier(
    classifier: Classifier, split: Split
) -> dict[str, float | None]:
    """Score the test set and return its evaluation metrics."""
    return compute_held_out_metrics(
        materialize(
            classifier.score(split.test)
            .select(*_SPLIT_SCORE_COLUMNS)
            .drop("transaction_id")
        )
    )


def export_importances(
    warehouse: Warehouse, forest: Classifier, version: str
) -> DataFrame:
    """Rank a forest's predictors by feature importance, and export the top ones as versioned CSV."""
    rows = [
        (*entry, position)
        for position, entry in enumerate(trees.importances(forest).items(), 1)
    ]
    ranking = create_small_dataframe(
        warehouse.spark, rows, "feature string, importance double, position int"
    )
    warehouse.export("feature_importances").put(
        version, ranking.orderBy("position").limit(EXPORTED_IMPORTANCES)
    )
    return ranking


@scratch_scope()
def model_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the 25 numeric predictors after validating that none has missing values."""
    warehouse = Warehouse(spark, output)
    matrix = _features(spark, data_dir)
    warehouse.report("model_inputs", not_numeric=predictors.non_numeric_columns(matrix))
    inputs = predictors.model_inputs(matrix)
    return warehouse.table("marts.model_inputs").replace(
        inputs, check=predictors.require_complete
    )


def standardized_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the labelled rows' predictors by their training standard deviation, as used by the logistic model."""
    split = splits.stratified_split(_load_model_inputs(spark, data_dir))
    return logistic.standardize(split.labelled, logistic.training_stddevs(split))


def normalized_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale every row's predictors to [0, 1], as used for reason codes."""
    inputs = _load_model_inputs(spark, data_dir)
    return inputs.withColumns(reasons.minmax_scale(inputs, PREDICTORS))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled transactions 70/30 in exact class proportions, with balanced training weights."""
    labels = materialize_if_needed(
        load_modelling_rows(spark, data_dir, ["transaction_id", "fraud_label"])
    )
    return splits.stratified_split(labels).labelled


def out_of_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled transactions by time, with the category fraud rate fitted on the training period."""
    columns = ["transaction_id", "transaction_datetime", "fraud_label"]
    split = splits.out_of_time_split(
        materialize_if_needed(
            load_modelling_rows(spark, data_dir, [*columns, "merchant_category"])
        )
    )
    return split.labelled.select(
        *columns, "split", "merchant_fraud_rate", "class_weight"
    )


def top_reason_codes(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = reasons.DEFAULT_WEIGHTS,
) -> DataFrame:
    """Return each transaction's top three contributing predictors under the given weights."""
    inputs = materialize(
        predictors.model_inputs(_features(spark, data_dir)).select(
            "transaction_id", *weights
        )
    )
    return reasons.with_reason_codes(inputs, weights).drop(*weights)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaled, class-balanced logistic regression and score its training and test rows."""
    split = splits.stratified_split(_load_model_inputs(spark, data_dir))
    return (
        logistic.fit_logistic(split).score(split.labelled).select(*_SPLIT_SCORE_COLUMNS)
    )


def categorical_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression with one-hot encoded channel, payment method and other categorical columns."""
    matrix = _features(spark, data_dir)
    text_cols = predictors.non_numeric_columns(matrix)
    split = splits.stratified_split(
        materialize(predictors.model_inputs(matrix, carry=CATEGORIES).drop(*text_cols))
    )
    model = logistic.fit_logistic_with_categories(
        split, [c for c in PREDICTORS if c not in text_cols], CATEGORIES
    )
    return model.score(split.labelled).select(*_SPLIT_SCORE_COLUMNS)


def out_of_time_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the logistic regression on the earlier period and score the later, held-out period."""
    clean = materialize(
        load_modelling_rows(spark, data_dir).drop("merchant_id", "ip_address")
    )
    cutoff = splits.TimeCut.of(clean)
    matrix = features.feature_matrix(clean, cutoff.training_rates(clean))
    inputs = materialize(
        predictors.model_inputs(matrix, carry=["transaction_datetime"]).select(
            "*", "source.*"
        )
    )
    split = cutoff.apply(inputs)
    model = logistic.fit_logistic(split, exact=True)
    scored = materialize(
        model.score(split.test).select(*_SPLIT_SCORE_COLUMNS, "transaction_datetime")
    )
    Warehouse(spark, output).report(
        "out_of_time_validation", **compute_held_out_metrics(scored)
    )

    probability = F.col("fraud_probability")
    clipped = F.when(probability < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(
        probability
    )
    return scored.select(
        "transaction_id",
        "transaction_datetime",
        "fraud_label",
        clipped.alias("fraud_probability"),
    )


def boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tree_settings: TreeSettings = BOOSTING,
) -> DataFrame:
    """Fit a gradient-boosted challenger to the random forest and score its training and test rows."""
    split = splits.stratified_split(_load_model_inputs(spark, data_dir))
    model = trees.fit_boosted_trees(split, settings=tree_settings)
    scored = materialize(model.score(split.labelled).select(*_SPLIT_SCORE_COLUMNS))
    Warehouse(spark, output).report("boosted_trees", **compute_held_out_metrics(scored))
    return scored


@scratch_scope()
def model_comparison(
    spark: SparkSession, data_dir: str, tree_settings: TreeSettings = FOREST
) -> DataFrame:
    """Compare the logistic baseline and the random forest on the same held-out transactions."""
    split = splits.stratified_split(_load_model_inputs(spark, data_dir))
    row_counts = (sum(split.train_sizes), sum(split.test_sizes), split.test_sizes.fraud)
    trainers = {
        "logistic_regression": logistic.fit_logistic,
        "random_forest": partial(trees.fit_forest, settings=tree_settings),
    }

    def fit_and_evaluate(name: str) -> tuple:
        if not all(split.train_sizes + split.test_sizes):
            return name, *row_counts, None, None
        return (
            name,
            *row_counts,
            *evaluate_classifier(trainers[name](split), split).values(),
        )

    return create_small_dataframe(
        spark,
        run_concurrently(
            spark, {name: partial(fit_and_evaluate, name) for name in trainers}
        ).values(),
        "model string, train_rows bigint, test_rows bigint, test_fraud_rows bigint, "
        "roc_auc double, average_precision double",
    )


@scratch_scope()
def forest_importances(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = DEFAULT_VERSION,
    tree_settings: TreeSettings = FOREST,
) -> DataFrame:
    """Rank the predictors by random forest feature importance, and export the ranking as CSV."""
    forest = trees.fit_forest(
        splits.stratified_split(_load_model_inputs(spark, data_dir)),
        settings=tree_settings,
    )
    return export_importances(Warehouse(spark, output), forest, version)


def shapley_explanations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = DEFAULT_VERSION,
    tree_settings: TreeSettings = FOREST,
) -> DataFrame:
    """Attribute each transaction's random forest score to its predictors using exact Shapley values.

    Loads the saved forest from the warehouse, or fits one if none exists. `base_value` and the `shap_` columns sum to
    `fraud_probability`; `reason_codes` lists the three predictors that increase it most.
    """
    warehouse = Warehouse(spark, output)
    inputs = _load_model_inputs(spark, data_dir)
    if ScoringModel.exists(warehouse, FOREST_MODEL, version):
        forest = ScoringModel.load(warehouse, FOREST_MODEL, version).classifier
    else:
        forest = trees.fit_forest(
            splits.stratified_split(inputs), settings=tree_settings
        )
    shap_columns = {name: F.col(f"shap_{name}") for name in forest.predictors}
    explained = reasons.with_top_contributions(
        shapley.with_shapley_values(forest, forest.score(inputs)), shap_columns
    )
    return explained.select(
        "transaction_id",
        "fraud_label",
        "fraud_probability",
        "reason_codes",
        "base_value",
        *shap_columns.values(),
    )
