"""Jobs that detect feature drift and decide whether to promote a retrained model."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.measures import is_labelled
from paysieve.models import splits, trees
from paysieve.models.predictors import PREDICTORS, model_inputs
from paysieve.models.registry import (
    FOREST_MODEL,
    PROMOTION_REPORT,
    ScoringModel,
    tune_threshold,
)
from paysieve.models.trees import FOREST, TreeSettings
from paysieve.operators import drift, evaluation, features, revisions
from paysieve.plans.behaviour import FEATURE_TABLE, publish_features
from paysieve.plans.curation import CLEAN_EXPORT, export_clean_rows
from paysieve.plans.shared import load_modelling_rows
from paysieve.runtime import materialize, scratch_scope
from paysieve.schema import RAW_COLUMNS
from paysieve.sources.inputs import DELIVERIES, STAGED
from paysieve.sources.warehouse import Warehouse

CHAMPION, CHALLENGER = "v1", "v2"


def predictor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each predictor's drift from staging in each delivery's new transactions. Labels are not required."""
    clean_df = materialize(
        load_modelling_rows(spark, data_dir).drop("merchant_id", "ip_address")
    )
    rates = features.category_fraud_rates(clean_df)
    new_df = revisions.compute_new_transaction_features(
        STAGED.read(spark, data_dir), DELIVERIES.read(spark, data_dir), rates
    )
    incoming_df = model_inputs(new_df, ["load_batch_id"]).select(
        "source.load_batch_id", *PREDICTORS
    )
    baseline_df = model_inputs(features.feature_matrix(clean_df, rates))
    return drift.column_drift(baseline_df, incoming_df, "load_batch_id", PREDICTORS)


@scratch_scope()
def _build_version(
    warehouse: Warehouse, version: str, raw: DataFrame, tree_settings: TreeSettings
) -> None:
    """Build and save a version's clean export, features and random forest in order, skipping any that exist."""
    if not warehouse.export(CLEAN_EXPORT).newest(version):
        export_clean_rows(warehouse, raw, version)
    if not warehouse.table(FEATURE_TABLE).newest(version):
        publish_features(warehouse, version)
    if not ScoringModel.exists(warehouse, FOREST_MODEL, version):
        features_df = warehouse.table(FEATURE_TABLE).read(version)
        split = splits.stratified_split(materialize(model_inputs(features_df)))
        forest = trees.fit_forest(split, settings=tree_settings)
        model = ScoringModel(
            forest,
            tune_threshold(forest.score(split.test)),
            features.category_fraud_rates(features_df),
        )
        model.save(warehouse, FOREST_MODEL, version, data_version=version)


def _score_with_each_model(
    warehouse: Warehouse, models: Mapping[str, ScoringModel], holdout_df: DataFrame
) -> DataFrame:
    def score_holdout(version: str, model: ScoringModel) -> DataFrame:
        class_sizes = splits.ClassSizes.of(warehouse.table(FEATURE_TABLE).read(version))
        train_sizes = class_sizes.without(class_sizes.held_out())
        inputs_df = model_inputs(
            features.with_category_rate(holdout_df, model.category_rates)
        )
        return (
            model.classifier.or_constant(train_sizes)
            .score(inputs_df)
            .select(
                F.lit(version).alias("model_version"),
                "transaction_id",
                "fraud_label",
                "avg_amount_7d",
                "merchant_fraud_rate",
                "fraud_probability",
                F.lit(sum(train_sizes)).cast("bigint").alias("train_rows"),
                F.lit(model.threshold).alias("threshold"),
            )
        )

    return materialize(
        reduce(DataFrame.union, map(score_holdout, models, models.values()))
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tree_settings: TreeSettings = FOREST,
) -> DataFrame:
    """Retrain with the deliveries, compare champion and challenger on the latest one, and promote the better model.

    `v1` is trained on staging; `v2` also uses all deliveries but the latest, whose new labelled transactions form
    the holdout set. `v2` is promoted only if its average precision is higher. The outcome is written to the
    `promotion` report, and both versions remain loadable.
    """
    warehouse = Warehouse(spark, output)
    staged = STAGED.read(spark, data_dir)
    delivered = DELIVERIES.read(spark, data_dir)
    is_latest_batch = F.col("load_batch_id") == F.lit(
        delivered.agg(F.max("load_batch_id")).first()[0]
    )
    challenger_raw_df = staged.union(
        delivered.filter(~is_latest_batch).select(*RAW_COLUMNS)
    )
    models = {}
    for version, raw_df in {CHAMPION: staged, CHALLENGER: challenger_raw_df}.items():
        _build_version(warehouse, version, raw_df, tree_settings)
        models[version] = ScoringModel.load(warehouse, FOREST_MODEL, version)

    new_df = revisions.compute_new_transaction_features(
        staged, delivered, models[CHAMPION].category_rates
    )
    scores_df = _score_with_each_model(
        warehouse,
        models,
        materialize(
            new_df.filter(is_latest_batch & is_labelled()).drop("load_batch_id")
        ),
    )
    # Round so that floating-point error from summation order cannot break a tie between equal models.
    rounded_precision = F.round("average_precision", 12)
    metrics_df = evaluation.ranking_metrics(scores_df, ["model_version"]).select(
        "model_version", rounded_precision
    )
    avg_precision = dict.fromkeys(models) | dict(metrics_df.collect())
    best_version = (
        CHALLENGER
        if (avg_precision[CHALLENGER] or 0) > (avg_precision[CHAMPION] or 0)
        else CHAMPION
    )
    warehouse.report(
        PROMOTION_REPORT, current_version=best_version, average_precision=avg_precision
    )

    precision_col = F.when(
        F.col("model_version") == CHAMPION, avg_precision[CHAMPION]
    ).otherwise(avg_precision[CHALLENGER])
    return scores_df.withColumns(
        {
            "average_precision": precision_col.cast("double"),
            "current_version": F.lit(best_version),
        }
    )
