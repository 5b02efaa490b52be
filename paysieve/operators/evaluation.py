"""Evaluate how well scores separate fraudulent from genuine payments.

The metrics take rows with `fraud_probability` and `fraud_label`, use only those that are both labelled and
scored, and are reported per `by` group. Results are not rounded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.measures import (
    MONEY_TOTAL,
    amount_total,
    is_fraud,
    is_labelled,
    safe_divide,
)
from paysieve.functions.risk import (
    DEFAULT_THRESHOLD,
    THRESHOLD_PERCENTS,
    is_scored,
    risk_band,
)
from paysieve.operators.lookups import lookup
from paysieve.operators.ordered import running_totals
from paysieve.runtime import materialize


def filter_evaluable(scored: DataFrame) -> DataFrame:
    return scored.filter(is_labelled() & is_scored())


def _share_of_pairs(pair_count_expr: str) -> Column:
    """Return the sum of `pair_count_expr` as a fraction of all (fraud, genuine) row pairs."""
    return F.expr(
        f"try_divide(sum({pair_count_expr}), CAST(sum(fraud) AS double) * sum(txns - fraud))"
    )


def _roc_measures() -> list[Column]:
    return [
        F.expr("zeroifnull(sum(txns)) AS labelled_txns"),
        F.expr("zeroifnull(sum(fraud)) AS fraud_txns"),
        _share_of_pairs("(txns - fraud) * (running_fraud - fraud / 2)").alias(
            "roc_auc"
        ),
    ]


def ranking_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC-AUC, with ties counting as half, and non-interpolated average precision.

    Results differ from Spark's evaluator, which bins the scores and interpolates the precision-recall curve.
    """
    evaluable = filter_evaluable(scored).select(
        *by, "fraud_label", F.negative("fraud_probability").alias("highest_first")
    )
    cumulative = running_totals(
        evaluable,
        by,
        ["highest_first"],
        txns=F.count("*"),
        fraud=F.count_if(is_fraud()),
    )
    average_precision = F.expr(
        "try_divide(sum(fraud * (running_fraud / running_txns)), sum(fraud))"
    )
    return cumulative.groupBy(*by).agg(
        *_roc_measures(), average_precision.alias("average_precision")
    )


def approx_roc_auc(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.005, bins: int = 2048
) -> DataFrame:
    """Estimate ROC-AUC within `tolerance`, normally in one scan that shuffles only a histogram per group.

    Only pairs in the same bin can be miscounted, each by one half, so the histogram also gives an error bound.
    Groups whose scores are too concentrated to meet the tolerance fall back to the exact calculation.
    """
    probability = F.col("fraud_probability")
    histogram = (
        filter_evaluable(scored)
        .groupBy(*by, F.floor(probability * bins).alias("bin"))
        .agg(
            F.count("*").alias("txns"),
            F.count_if(is_fraud()).alias("fraud"),
            (F.min(probability) < F.max(probability)).alias("blurred"),
        )
        .withColumn(
            "running_fraud",
            F.sum("fraud").over(Window.partitionBy(*by).orderBy(F.desc("bin"))),
        )
    )
    error_bound = F.zeroifnull(
        _share_of_pairs("IF(blurred, (txns - fraud) * (fraud / 2), 0)")
    )
    estimates = materialize(
        histogram.groupBy(*by).agg(
            *_roc_measures(), (error_bound < tolerance).alias("close")
        )
    )
    precise = estimates.filter("close").drop("close")
    imprecise = estimates.filter("NOT close")
    if imprecise.isEmpty():
        return precise
    fallback_rows = lookup(
        scored.select(*by, "fraud_probability", "fraud_label"),
        imprecise,
        by,
        "left_semi",
        null_safe=True,
    )
    return precise.unionByName(
        ranking_metrics(materialize(fallback_rows), by).drop("average_precision")
    )


def threshold_impact(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute alert volume, precision, recall, F1 and the fraud amount caught at every candidate threshold.

    Rows are first aggregated by score rounded down to 0.01, so only those totals are exploded across thresholds.
    """
    # Floating-point error can push score * 100 across an integer boundary, so check the result by dividing.
    rounded_pct = F.rint(F.col("fraud_probability") * 100).cast("int")
    floor_pct = rounded_pct - (F.col("fraud_probability") < rounded_pct / 100).cast(
        "int"
    )
    histogram = (
        filter_evaluable(scored)
        .groupBy(*by, floor_pct.alias("reached"))
        .agg(
            F.count("*").alias("txns"),
            F.count_if(is_fraud()).alias("fraud"),
            amount_total(is_fraud()).alias("loss"),
        )
    )
    candidates = F.sequence(F.lit(THRESHOLD_PERCENTS[0]), F.lit(THRESHOLD_PERCENTS[-1]))
    alerts, tp, loss = (
        F.expr(f"sum(IF(reached >= candidate, {name}, 0))")
        for name in ("txns", "fraud", "loss")
    )
    return (
        histogram.withColumn("candidate", F.explode(candidates))
        .groupBy(*by, (F.col("candidate") / 100).alias("threshold"))
        .agg(
            alerts.alias("alerts"),
            tp.alias("tp"),
            (alerts - tp).alias("fp"),
            (F.sum("fraud") - tp).alias("fn"),
            safe_divide(tp, alerts).alias("precision"),
            safe_divide(tp, F.sum("fraud")).alias("recall"),
            safe_divide(2 * tp, alerts + F.sum("fraud")).alias("f1"),
            loss.cast(MONEY_TOTAL).alias("fraud_amount_caught"),
        )
    )


def best_threshold(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the candidate threshold with the highest F1, breaking ties by the lowest threshold."""
    best = F.min_by("threshold", F.struct(F.negative("f1"), "threshold"))
    return (
        threshold_impact(scored, by)
        .groupBy(*by)
        .agg(best.alias("best_threshold"), F.max("f1").alias("best_f1"))
    )


def with_operating_threshold(
    df: DataFrame, settings: DataFrame, name: str = "threshold"
) -> DataFrame:
    """Add the alert threshold for each row's `model_version`, or the default for a model without settings."""
    thresholds = settings.select("model_version", F.col("alert_threshold").alias(name))
    return lookup(df, thresholds, ["model_version"]).withColumn(
        name, F.coalesce(name, F.lit(DEFAULT_THRESHOLD))
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows by actual and predicted class, predicting fraud at or above each row's `threshold`."""
    alert = F.expr("fraud_probability >= threshold")
    fraud = is_fraud()
    cells = {
        "tn": ~alert & ~fraud,
        "fp": alert & ~fraud,
        "fn": ~alert & fraud,
        "tp": alert & fraud,
    }
    counts = [F.count_if(condition).alias(name) for name, condition in cells.items()]
    return filter_evaluable(scored).groupBy(*by, "threshold").agg(*counts)


def classification_report(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1, macro and weighted averages, and accuracy from a confusion matrix."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    genuine_count = tn + fp
    fraud_count = tp + fn
    total_count = tn + fp + fn + tp

    def compute_class_metrics(
        correct: Column, predicted: Column, support: Column
    ) -> list[Column]:
        f1 = safe_divide(2 * correct, predicted + support)
        return [safe_divide(correct, predicted), safe_divide(correct, support), f1]

    genuine = compute_class_metrics(tn, tn + fn, genuine_count)
    fraud = compute_class_metrics(tp, tp + fp, fraud_count)
    metric_pairs = list(zip(genuine, fraud, strict=True))
    macro_averages = [(neg + pos) / 2 for neg, pos in metric_pairs]
    weighted_averages = [
        (neg * genuine_count + pos * fraud_count) / total_count
        for neg, pos in metric_pairs
    ]
    entries = {
        "genuine": [*genuine, genuine_count],
        "fraud": [*fraud, fraud_count],
        "accuracy": [F.lit(None), F.lit(None), (tn + tp) / total_count, total_count],
        "macro_avg": [*macro_averages, total_count],
        "weighted_avg": [*weighted_averages, total_count],
    }
    cells = [
        cell for name, values in entries.items() for cell in (F.lit(name), *values)
    ]
    report_rows = F.stack(F.lit(len(entries)), *cells).alias(
        "entry", "precision", "recall", "f1", "support"
    )
    return matrix.select(*by, report_rows)


def band_calibration(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the mean predicted probability and observed fraud rate per risk band."""
    return (
        filter_evaluable(scored)
        .groupBy(*by, risk_band().alias("risk_band"))
        .agg(
            F.count("*").alias("labelled_txns"),
            F.count_if(is_fraud()).alias("fraud_txns"),
            F.avg("fraud_probability").alias("mean_probability"),
            F.avg("fraud_label").alias("observed_fraud_rate"),
        )
    )
