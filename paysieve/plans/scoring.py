"""Jobs that train the production model, score transactions and publish the scores."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.risk import flag, risk_band
from paysieve.models import logistic, predictors, reasons, splits, trees
from paysieve.models.registry import (
    BOOSTED_MODEL,
    FOREST_MODEL,
    LOGISTIC_MODEL,
    ScoringModel,
    resolve_version,
    tune_threshold,
)
from paysieve.models.trees import FOREST, TreeSettings
from paysieve.operators import dashboards, evaluation, features, revisions
from paysieve.operators.deliveries import fingerprint
from paysieve.plans.behaviour import FEATURE_TABLE
from paysieve.plans.curation import CLEAN_EXPORT
from paysieve.plans.experiments import (
    evaluate_classifier,
    export_importances,
    compute_held_out_metrics,
)
from paysieve.plans.shared import load_modelling_rows
from paysieve.runtime import run_concurrently, materialize, scratch_scope
from paysieve.schema import IDENTIFIERS
from paysieve.sources.inputs import DELIVERIES, SCORE_LOG, STAGED
from paysieve.sources.reporting import export_text_to_database, publish_text_table
from paysieve.sources.warehouse import DEFAULT_VERSION, Warehouse

SCORES_TABLE = "marts.scores"
MODEL_KINDS = {
    FOREST_MODEL: trees.fit_forest,
    LOGISTIC_MODEL: logistic.fit_logistic,
    BOOSTED_MODEL: trees.fit_boosted_trees,
}
SCORE_COLUMNS = ("fraud_probability", "risk_band", "reason_codes")


def _report_training_metrics(
    warehouse: Warehouse, scores: DataFrame, threshold: float, baseline: dict
) -> None:
    confusion_df = evaluation.confusion_matrix(
        scores.filter("split = 'test'").withColumn("threshold", F.lit(threshold))
    )
    warehouse.report(
        "training",
        logistic_regression=baseline,
        random_forest=compute_held_out_metrics(scores),
        threshold=threshold,
        confusion_matrix=[row.asDict() for row in confusion_df.collect()],
        classes=[
            row.asDict()
            for row in evaluation.classification_report(confusion_df).collect()
        ],
        risk_bands={
            row.risk_band: row.txn_count
            for row in dashboards.band_distribution(scores).collect()
        },
    )


@scratch_scope()
def publish_scores(
    warehouse: Warehouse,
    matrix: DataFrame,
    version: str,
    tree_settings: TreeSettings,
    source: str | None = None,
) -> DataFrame:
    """Train on a feature matrix, then publish the scores, the model and its evaluation metrics.

    Returns the matrix with split, probability, risk band, reason codes and threshold. `source` is stored as
    metadata with the scores.
    """
    spark = warehouse.spark
    split = splits.stratified_split(
        materialize(predictors.model_inputs(matrix, carry=matrix.columns))
    )
    training_tasks = {
        "forest": lambda: trees.fit_forest(split, settings=tree_settings),
        "baseline": lambda: evaluate_classifier(logistic.fit_logistic(split), split),
        "rates": lambda: features.category_fraud_rates(split.rows.select("source.*")),
    }
    forest, baseline, rates = run_concurrently(spark, training_tasks).values()

    predictions_df = forest.score(
        reasons.with_reason_codes(split.rows, trees.importances(forest))
    )
    predictions_df = predictions_df.withColumns(
        {"risk_band": risk_band(), "model_version": F.lit(version)}
    )
    predictions_df = predictions_df.select(
        "source.*", "split", "model_version", *SCORE_COLUMNS
    )
    draft = warehouse.table(SCORES_TABLE).draft(predictions_df, version, source=source)
    scores_df = draft.rows
    model = ScoringModel(
        forest, tune_threshold(scores_df.filter("split = 'test'")), rates
    )

    # Drop all identifiers except the transaction ID, which is needed to trace a score back to its payment.
    export_df = scores_df.drop(
        "split", "model_version", *set(IDENTIFIERS) - {"transaction_id"}
    )
    publish_tasks = {
        "model": lambda: model.save(warehouse, FOREST_MODEL, version),
        "quality": lambda: _report_training_metrics(
            warehouse, scores_df, model.threshold, baseline
        ),
        "importances": lambda: export_importances(warehouse, forest, version),
        "csv": lambda: warehouse.export("scored_transactions").put(version, export_df),
        "text": lambda: publish_text_table(warehouse, "scored_transactions", export_df),
    }
    run_concurrently(spark, publish_tasks)
    # Commit the scores last so that readers never see scores without their model.
    return draft.commit().withColumn("threshold", F.lit(model.threshold))


def load_or_train_model(
    warehouse: Warehouse, kind: str, version: str, clean: Callable[[], DataFrame]
) -> ScoringModel:
    """Load a model that uses all 25 predictors, first training it on the materialized rows from `clean` if missing."""
    version = resolve_version(warehouse, version)
    if not ScoringModel.exists(warehouse, kind, version):
        with scratch_scope():
            clean_df = clean()
            rates = features.category_fraud_rates(clean_df)
            split = splits.stratified_split(
                materialize(
                    predictors.model_inputs(features.feature_matrix(clean_df, rates))
                )
            )
            classifier = MODEL_KINDS[kind](split).or_constant(split.train_sizes)
            threshold = tune_threshold(classifier.score(split.test))
            ScoringModel(classifier, threshold, rates).save(warehouse, kind, version)
    return ScoringModel.load(warehouse, kind, version)


def score_new_transactions(
    model: ScoringModel, staged: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Score delivered transactions that are not in staging, computing history features across both inputs."""
    new_df = revisions.compute_new_transaction_features(
        staged, delivered, model.category_rates
    ).drop("load_batch_id")
    return model.classifier.score(predictors.model_inputs(new_df)).select(
        "transaction_id",
        "fraud_label",
        "avg_amount_7d",
        "merchant_fraud_rate",
        "fraud_probability",
        F.lit(model.threshold).alias("threshold"),
        flag(F.col("fraud_probability") >= model.threshold).alias("alert"),
    )


def _load_or_build_features(
    warehouse: Warehouse, data_dir: str, version: str
) -> DataFrame:
    """Load a version's stored features, or build them from its clean export, falling back to staging."""
    feature_table = warehouse.table(FEATURE_TABLE)
    export = warehouse.export(CLEAN_EXPORT)
    if feature_table.newest(version):
        return feature_table.read(version)
    clean_df = (
        export.read(version)
        if export.newest(version)
        else load_modelling_rows(warehouse.spark, data_dir)
    )
    return features.feature_matrix(materialize(clean_df))


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = DEFAULT_VERSION,
    tree_settings: TreeSettings = FOREST,
) -> DataFrame:
    """Train the random forest, tune its threshold, and score every transaction.

    Each transaction gets a probability, a risk band and three reason codes. The job starts from the version's stored
    features or clean export, falling back to staging. The model is saved, and the scores are published as a table,
    a versioned CSV export and an all-string table.
    """
    warehouse = Warehouse(spark, output)
    input_fingerprint = fingerprint(STAGED.read(spark, data_dir))
    with scratch_scope():
        features_df = _load_or_build_features(warehouse, data_dir, version)
        scores_df = publish_scores(
            warehouse, features_df, version, tree_settings, input_fingerprint
        )
    return scores_df.select(
        "transaction_id", "fraud_label", "split", *SCORE_COLUMNS, "threshold"
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = LOGISTIC_MODEL,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Score newly delivered transactions with a saved model, without refitting.

    If the version does not exist yet, it is first trained on staging and saved. The version `current` resolves to
    the one selected by `retrain_and_promote`.
    """
    scoring_model = load_or_train_model(
        Warehouse(spark, output),
        model,
        version,
        lambda: materialize(load_modelling_rows(spark, data_dir)),
    )
    return score_new_transactions(
        scoring_model, STAGED.read(spark, data_dir), DELIVERIES.read(spark, data_dir)
    )


def export_scores_as_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Overwrite the reporting table of logged scores, with all values cast to strings of at most 255 characters.

    If `jdbc_url` is set, the `logged_scores` table in that database is also overwritten.
    """
    scores_df = SCORE_LOG.read(spark, data_dir).withColumn("risk_band", risk_band())
    export_df = publish_text_table(Warehouse(spark, output), "logged_scores", scores_df)
    if jdbc_url:
        export_text_to_database(export_df, jdbc_url, "logged_scores")
    return export_df
