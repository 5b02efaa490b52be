"""Jobs that monitor deployed models using their logged scores."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.times import event_date, week_start
from paysieve.models import calibration
from paysieve.operators import drift, evaluation
from paysieve.sources.inputs import MODEL_SETTINGS, SCORE_LOG

MODEL_GROUP_KEYS = ("model_version",)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC and average precision."""
    return evaluation.ranking_metrics(SCORE_LOG.read(spark, data_dir), MODEL_GROUP_KEYS)


def approx_auc_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC-AUC per channel to within 0.005, to find where it underperforms."""
    return evaluation.approx_roc_auc(
        SCORE_LOG.read(spark, data_dir), [*MODEL_GROUP_KEYS, "channel"]
    )


def weekly_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision by week."""
    scores_df = SCORE_LOG.read(spark, data_dir).withColumn(
        "week_start", week_start(event_date())
    )
    return evaluation.ranking_metrics(
        scores_df, [*MODEL_GROUP_KEYS, "week_start"]
    ).drop("roc_auc")


def threshold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume, precision, recall and detected fraud amount by model and threshold."""
    return evaluation.threshold_impact(
        SCORE_LOG.read(spark, data_dir), MODEL_GROUP_KEYS
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's F1-optimal threshold alongside its current operating threshold."""
    optimal_df = evaluation.best_threshold(
        SCORE_LOG.read(spark, data_dir), MODEL_GROUP_KEYS
    )
    return evaluation.with_operating_threshold(
        optimal_df, MODEL_SETTINGS.read(spark, data_dir), "current_threshold"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix at its operating threshold."""
    scores_df = SCORE_LOG.read(spark, data_dir)
    settings_df = MODEL_SETTINGS.read(spark, data_dir)
    return evaluation.confusion_matrix(
        evaluation.with_operating_threshold(scores_df, settings_df), MODEL_GROUP_KEYS
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1 for each model at its operating threshold."""
    return evaluation.classification_report(
        confusion_matrix(spark, data_dir), MODEL_GROUP_KEYS
    )


def band_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probability with the observed fraud rate, per risk band."""
    return evaluation.band_calibration(
        SCORE_LOG.read(spark, data_dir), MODEL_GROUP_KEYS
    )


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to observed fraud rates, and compute the expected loss per row."""
    return calibration.calibrate_scores(SCORE_LOG.read(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fraud probability by day, week and month."""
    return drift.mean_score_by_period(SCORE_LOG.read(spark, data_dir))


def score_stability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each week's scores, with the first month as baseline."""
    return drift.stability_index(SCORE_LOG.read(spark, data_dir))


def score_ks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each week's scores, with the first month as baseline."""
    return drift.ks_distance(SCORE_LOG.read(spark, data_dir))
