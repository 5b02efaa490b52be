"""Jobs that build the fraud team's dashboards and work queues from logged scores or random forest scores."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.errors import require
from paysieve.functions.measures import combined_fraud_measures, fraud_measures
from paysieve.functions.risk import risk_band
from paysieve.functions.times import event_date
from paysieve.models.registry import FOREST_MODEL, ScoringModel
from paysieve.models.trees import FOREST, TreeSettings
from paysieve.operators import analytics, dashboards, drift, evaluation, rules
from paysieve.operators.deliveries import fingerprint
from paysieve.operators.keyed import join_null_safe
from paysieve.operators.lookups import lookup
from paysieve.plans import scoring
from paysieve.plans.monitoring import MODEL_GROUP_KEYS
from paysieve.runtime import scratch_scope
from paysieve.sources.inputs import SCORE_LOG, STAGED
from paysieve.sources.warehouse import DEFAULT_VERSION, Warehouse

_CASE_COLUMNS = (
    "customer_id",
    "transaction_datetime",
    "transaction_amount",
    "merchant_category",
    "channel",
    "customer_region",
    "fraud_label",
    "split",
    "fraud_probability",
)


def require_matching_totals(
    overview_df: DataFrame, concentration_df: DataFrame, drilldown_df: DataFrame
) -> None:
    """Raise unless totals match across the daily rows, the overall row, each dimension and each drill-down level."""
    measures = ["total_txns", "fraud_txns", "fraud_loss"]
    breakdowns_df = (
        overview_df.selectExpr(
            "IF(transaction_date IS NULL, 'overall', 'days') AS breakdown", *measures
        )
        .union(concentration_df.select("dimension", *measures))
        .union(drilldown_df.selectExpr("concat('depth ', depth)", *measures))
    )
    totals = {
        row[0]: row[1:]
        for row in breakdowns_df.groupBy("breakdown")
        .agg(*combined_fraud_measures())
        .collect()
    }
    require(
        len(set(totals.values())) == 1, f"the dashboards' totals disagree: {totals}"
    )


def _validate_dashboards(scored: DataFrame, tables: Mapping[str, DataFrame]) -> None:
    overview_df = tables["executive_overview"]
    require_matching_totals(
        overview_df, tables["fraud_concentration"], tables["risk_drilldown"]
    )
    expected = scored.agg(
        *fraud_measures(), F.count(risk_band()).alias("banded")
    ).first()
    banded = tables["band_distribution"].agg(F.sum("txn_count")).scalar()
    actual = (
        overview_df.filter("transaction_date IS NULL")
        .withColumn("banded", banded)
        .select(*expected.asDict())
        .first()
    )
    require(
        actual == expected,
        f"the dashboards show {actual} where the scores have {expected}",
    )


@scratch_scope()
def publish_dashboards(
    warehouse: Warehouse,
    scored: DataFrame,
    more: Mapping[str, Callable[[], DataFrame]] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the `dashboards` tables, plus any extra tables in `more`, if the totals reconcile with the scores.

    If the scores have a `split` column, model quality metrics are computed on the test set only.
    """
    holdout_df = (
        scored.filter("split = 'test'") if "split" in scored.columns else scored
    )
    builders = {
        "executive_overview": lambda: dashboards.executive_overview(scored),
        "fraud_concentration": lambda: dashboards.fraud_concentration(scored),
        "investigation_queue": lambda: dashboards.investigation_queue(scored),
        "band_distribution": lambda: dashboards.band_distribution(scored),
        "sla_volumes": lambda: dashboards.sla_volumes(scored),
        "risk_drilldown": lambda: dashboards.risk_drilldown(scored),
        "anomaly_points": lambda: dashboards.anomaly_points(scored),
        "ranking_metrics": lambda: evaluation.ranking_metrics(
            holdout_df, MODEL_GROUP_KEYS
        ),
        "category_channel_heatmap": lambda: dashboards.category_channel_heatmap(scored),
        "threshold_impact": lambda: evaluation.threshold_impact(
            holdout_df, MODEL_GROUP_KEYS
        ),
        "band_calibration": lambda: evaluation.band_calibration(
            holdout_df, MODEL_GROUP_KEYS
        ),
        "score_drift": lambda: drift.mean_score_by_period(scored),
    }
    tables = warehouse.publish_all(
        "dashboards",
        {**builders, **(more or {})},
        partial(_validate_dashboards, scored),
    )
    for name in tables:
        warehouse.register(f"dashboards.{name}")
    return tables


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the datasets behind the four dashboards, and return the daily executive overview."""
    return publish_dashboards(
        Warehouse(spark, output), SCORE_LOG.read(spark, data_dir)
    )["executive_overview"]


def workbench_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = DEFAULT_VERSION,
    tree_settings: TreeSettings = FOREST,
) -> DataFrame:
    """Publish dashboards from random forest scores, and return each case's route, reason codes and queue position.

    The model is trained only if the warehouse has no scores for this version and input.
    """
    warehouse = Warehouse(spark, output)
    scores_table = warehouse.table(scoring.SCORES_TABLE)
    stored_fingerprint = scores_table.source(version)
    if stored_fingerprint is None or stored_fingerprint != fingerprint(
        STAGED.read(spark, data_dir)
    ):
        scoring.train_and_score(spark, data_dir, warehouse.root, version, tree_settings)
    scores_df = scores_table.read(version)
    threshold = ScoringModel.saved_threshold(warehouse, FOREST_MODEL, version)

    test_df = scores_df.filter("split = 'test'").withColumn(
        "threshold", F.lit(threshold)
    )
    confusion_df = evaluation.confusion_matrix(test_df, MODEL_GROUP_KEYS)
    extra_builders = {
        "switching_analysis": lambda: analytics.switching_analysis(scores_df),
        "feature_importances": lambda: warehouse.export("feature_importances").read(
            version
        ),
        "classification_report": lambda: evaluation.classification_report(
            confusion_df, MODEL_GROUP_KEYS
        ),
    }
    tables = publish_dashboards(warehouse, scores_df, extra_builders)

    cases_df = rules.case_routing(
        scores_df, [*_CASE_COLUMNS, "reason_codes"]
    ).withColumn("transaction_date", event_date())
    queue_df = tables["investigation_queue"].selectExpr(
        "transaction_id", "position AS queue_position"
    )
    join_keys = ["transaction_date", "risk_band"]
    volumes_df = tables["sla_volumes"].selectExpr(
        *join_keys, "case_count AS day_band_cases"
    )
    cases_df = join_null_safe(
        lookup(cases_df, volumes_df, join_keys, null_safe=True),
        queue_df,
        ["transaction_id"],
        "left",
    )
    triage_columns = [
        "risk_band",
        "reason_codes",
        "route",
        "rule_score",
        "queue_position",
        "day_band_cases",
    ]
    return cases_df.select("transaction_id", *_CASE_COLUMNS, *triage_columns)


def case_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each scored transaction a risk band and route it to manual review, rule checks or monitoring."""
    return rules.case_routing(SCORE_LOG.read(spark, data_dir))


def band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scored transactions per risk band."""
    return dashboards.band_distribution(SCORE_LOG.read(spark, data_dir))


def investigation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all high-risk transactions by investigation priority."""
    return dashboards.investigation_queue(SCORE_LOG.read(spark, data_dir))


def sla_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily case volume and amount per risk band, for workload planning."""
    return dashboards.sla_volumes(SCORE_LOG.read(spark, data_dir))


def fraud_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of fraud loss for each region, merchant category and channel."""
    return dashboards.fraud_concentration(SCORE_LOG.read(spark, data_dir))


def risk_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fraud measures by risk band, region, merchant category and channel, with subtotals."""
    return dashboards.risk_drilldown(SCORE_LOG.read(spark, data_dir))


def category_channel_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the fraud rate by merchant category and channel."""
    return dashboards.category_channel_heatmap(SCORE_LOG.read(spark, data_dir))


def anomaly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scored transaction's amount with the customer's trailing mean, alongside its fraud probability."""
    return dashboards.anomaly_points(SCORE_LOG.read(spark, data_dir))
