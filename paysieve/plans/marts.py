"""Jobs that build the analyst marts: the wide view, trends, customer behaviour and rule flags.

If `output` points to a warehouse with a clean table, the individual reports read only the columns they need from it,
and so cover all files and deliveries merged into it. Otherwise they clean the staging data first.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.errors import require
from paysieve.functions.measures import combined_fraud_measures, fraud_measures
from paysieve.operators import analytics, linkage, rules, star
from paysieve.operators.analytics import HISTORY_COLUMNS
from paysieve.plans.shared import load_analyst_rows, load_warehouse_rows
from paysieve.plans.star_loads import (
    VIEW_NAME,
    refresh_warehouse,
    load_star,
    read_star,
    register_star,
)
from paysieve.runtime import materialize, materialize_if_needed, scratch_scope
from paysieve.sources.warehouse import Warehouse

RULE_FLAGS_TABLE = "marts.rule_flags"
RULE_INPUTS = (
    "transaction_id",
    "customer_id",
    "transaction_amount",
    "is_international",
    "previous_fraud_flag",
    "fraud_label",
)
_MEASURE_COLUMNS = ("transaction_datetime", "transaction_amount", "fraud_label")
# Maps each analyst pack report to its builder, which takes the wide view, and the column used for control totals.
ANALYST_REPORTS = {
    "daily_trend": (analytics.daily_trend, "fraud_rate_pct"),
    "weekly_trend": (analytics.weekly_trend, "fraud_loss"),
    "velocity_last4": (analytics.velocity_last4, "txn_count_last4"),
    "high_velocity": (analytics.high_velocity, "fraud_label"),
    "amount_deviation": (analytics.amount_deviation, "deviation"),
    "multi_device_or_region": (analytics.multi_device_or_region, "region_count"),
    "merchant_category_risk": (analytics.category_risk, "fraud_rate_pct"),
    "cohort_fraud": (analytics.cohort_fraud, "total_txns"),
    "rule_flags": (rules.rule_flags, "total_rule_score"),
    "investigation_summary": (
        lambda df: rules.investigation_summary(rules.rule_flags(df)),
        "transaction_amount",
    ),
}


def register_view(warehouse: Warehouse) -> None:
    """Register the stored star schema and wide view in the catalog, plus a temp view under the unqualified name."""
    warehouse.spark.table(register_star(warehouse)).createOrReplaceTempView(VIEW_NAME)


def publish_rule_flags(warehouse: Warehouse, star_schema: star.Star) -> DataFrame:
    return warehouse.publish(
        RULE_FLAGS_TABLE, rules.rule_flags(star_schema.select(RULE_INPUTS))
    )


def _compute_flags_without_star(
    spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    columns = dict.fromkeys(
        [
            *RULE_INPUTS,
            *star.RECENCY_ORDER,
            *star.CUSTOMER.attributes,
            *star.GEO.business_key,
        ]
    )
    clean_df = materialize_if_needed(
        load_analyst_rows(spark, data_dir, output, list(columns))
    )
    return rules.rule_flags(
        star.conform_to_dimensions(clean_df, [star.CUSTOMER, star.GEO])
    )


def analytics_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the star schema and denormalize it into the wide view `fraud_analytics`."""
    warehouse = Warehouse(spark, output)
    star_schema = load_star(warehouse, load_warehouse_rows(spark, data_dir))
    register_view(warehouse)
    return star_schema.select()


def investigation_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the star schema, view and rule flags from staging, and return the top 50 transactions to investigate."""
    warehouse = Warehouse(spark, output)
    star_schema = load_star(warehouse, load_warehouse_rows(spark, data_dir))
    register_view(warehouse)
    return rules.investigation_summary(publish_rule_flags(warehouse, star_schema))


@scratch_scope()
def rule_flags(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the rule flags table with each transaction's three flags and rule score."""
    flags_df = _compute_flags_without_star(spark, data_dir, output)
    return (
        Warehouse(spark, output).publish(RULE_FLAGS_TABLE, flags_df).drop("fraud_label")
    )


def rule_effectiveness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest the rules and their combinations, comparing alert volume with fraud detected."""
    return rules.rule_effectiveness(
        _compute_flags_without_star(spark, data_dir, output)
    )


def daily_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate fraud volume, rate and loss by day."""
    return analytics.daily_trend(
        load_analyst_rows(spark, data_dir, output, _MEASURE_COLUMNS)
    )


def weekly_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate transaction count, fraud count and loss by week of the year."""
    return analytics.weekly_trend(
        load_analyst_rows(spark, data_dir, output, _MEASURE_COLUMNS)
    )


def velocity_last4(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a rolling count over each customer's last four transactions."""
    return analytics.velocity_last4(
        load_analyst_rows(spark, data_dir, output, HISTORY_COLUMNS)
    )


def high_velocity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return transactions whose rolling count over the customer's last six reaches the velocity threshold."""
    return analytics.high_velocity(
        load_analyst_rows(spark, data_dir, output, HISTORY_COLUMNS)
    )


def amount_deviation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each amount's deviation from the customer's all-time mean."""
    return analytics.amount_deviation(
        load_analyst_rows(spark, data_dir, output, HISTORY_COLUMNS)
    )


def multi_device_or_region(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return customers who transacted from more than one device or region."""
    clean_df = load_analyst_rows(
        spark, data_dir, output, ["customer_id", "device_id", *star.GEO.business_key]
    )
    return analytics.multi_device_or_region(
        star.conform_to_dimensions(clean_df, [star.GEO])
    )


def merchant_category_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank merchant categories by fraud loss, using clean data."""
    columns = ["transaction_id", "merchant_id", "merchant_category", *_MEASURE_COLUMNS]
    return analytics.merchant_category_risk(
        load_analyst_rows(spark, data_dir, output, columns)
    )


def cohort_fraud(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate customers' lifetime transaction and fraud counts by the month of their first transaction."""
    return analytics.cohort_fraud(
        load_analyst_rows(spark, data_dir, output, HISTORY_COLUMNS)
    )


def shared_device_groups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return groups of customers linked through shared devices, with each group's fraud count."""
    device_usage_df = load_analyst_rows(
        spark, data_dir, output, ["customer_id", "device_id", "fraud_label"]
    )
    return linkage.shared_device_groups(device_usage_df)


def _validate_report_totals(fact: DataFrame, reports: Mapping[str, DataFrame]) -> None:
    expected = fact.agg(*fraud_measures()).first()
    for name in ("daily_trend", "weekly_trend", "merchant_category_risk"):
        report_df = reports[f"report_{name}"].withColumnRenamed(
            "fraud_loss_exposure", "fraud_loss"
        )
        actual = report_df.agg(*combined_fraud_measures()).first()
        require(
            actual == expected,
            f"{name} adds up to {actual} where the fact has {expected}",
        )


def analyst_pack_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all ten analyst reports from the stored warehouse, and return the control totals for each.

    Any pending files and deliveries are loaded first. The reports are published as `marts.report_<name>` only if
    the daily, weekly and category totals reconcile with the fact table.
    """
    warehouse = Warehouse(spark, output)
    with scratch_scope():
        view_df = materialize(spark.table(refresh_warehouse(warehouse, data_dir)))
        builders = {
            f"report_{name}": partial(build, view_df)
            for name, (build, _) in ANALYST_REPORTS.items()
        }
        reports = warehouse.publish_all(
            "marts",
            builders,
            partial(_validate_report_totals, read_star(warehouse).fact),
        )

    def compute_totals(name: str, column: str) -> DataFrame:
        value = F.col(column).cast("decimal(38,6)")
        return reports[f"report_{name}"].agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(F.abs(value))).alias("control_total"),
            F.min(value).alias("control_min"),
            F.max(value).alias("control_max"),
        )

    return reduce(
        DataFrame.union,
        (compute_totals(name, column) for name, (_, column) in ANALYST_REPORTS.items()),
    )
