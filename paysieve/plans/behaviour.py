"""Jobs that derive features and alerts from each customer's behaviour."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import analytics, features, rules, time_windows
from paysieve.plans.curation import CLEAN_EXPORT
from paysieve.plans.shared import load_modelling_rows
from paysieve.runtime import materialize, materialize_if_needed, scratch_scope
from paysieve.schema import IDENTIFIERS
from paysieve.sources.warehouse import DEFAULT_VERSION, Warehouse

FEATURE_TABLE = "marts.feature_matrix"


@scratch_scope()
def publish_features(warehouse: Warehouse, version: str) -> DataFrame:
    """Build features from a version of the clean export. Write them as a table with IDs and as CSV without."""
    clean = materialize(warehouse.export(CLEAN_EXPORT).read(version))
    matrix = warehouse.table(FEATURE_TABLE).replace(
        features.feature_matrix(clean), version
    )
    exported = warehouse.export("feature_matrix").put(
        version, matrix.drop(*IDENTIFIERS)
    )
    row_count, fraud_rate_pct = matrix.selectExpr(
        "count(*)", "100 * avg(fraud_label)"
    ).first()
    warehouse.report(
        "feature_matrix",
        rows=row_count,
        columns=len(exported.columns),
        fraud_rate_pct=fraud_rate_pct,
    )
    return matrix


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Derive the twelve behaviour, time, merchant, device and region features and export them as versioned CSV.

    Reads the given version of the clean export, creating it from staging first if it does not exist.
    """
    warehouse = Warehouse(spark, output)
    if not warehouse.export(CLEAN_EXPORT).newest(version):
        warehouse.export(CLEAN_EXPORT).put(
            version, load_modelling_rows(spark, data_dir)
        )
    gap_features = ["time_since_last_txn", *features.GAP_FLAGS]
    other_features = [name for name in features.FEATURES if name not in gap_features]
    return publish_features(warehouse, version).select(
        *analytics.HISTORY_COLUMNS, *gap_features, *other_features
    )


def switching_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud among transactions with and without a new device or a region change."""
    clean = materialize_if_needed(
        load_modelling_rows(spark, data_dir, [*features.HISTORY_INPUTS, "fraud_label"])
    )
    return analytics.switching_analysis(features.with_history_features(clean))


def time_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute velocity and spending features per transaction over sliding windows of ten minutes to seven days."""
    return time_windows.time_window_features(
        load_modelling_rows(spark, data_dir, time_windows.INPUT_COLUMNS)
    )


def abnormal_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for amounts more than three times the customer's trailing mean."""
    return rules.abnormal_amount_alerts(
        load_modelling_rows(spark, data_dir, analytics.HISTORY_COLUMNS)
    )


def rapid_switch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for device or region changes within an hour of the customer's previous transaction."""
    return rules.rapid_switch_alerts(
        load_modelling_rows(spark, data_dir, [*features.HISTORY_INPUTS, "fraud_label"])
    )
