"""Rule-based detection: flags, the investigation list, back-tests and behavioural alerts."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from paysieve.functions.measures import amount_total, is_fraud, is_labelled, safe_divide
from paysieve.functions.risk import HIGH_AMOUNT, flag, risk_band, rule_columns
from paysieve.functions.times import HOUR, epoch_seconds
from paysieve.operators.features import (
    apply_customer_window,
    trailing_mean,
    with_trailing_amounts,
)
from paysieve.operators.profiling import top_rows
from paysieve.runtime import materialize_if_needed

FLAG_COLUMNS = (
    "rule_high_amount",
    "rule_international",
    "rule_prior_fraud",
    "total_rule_score",
)
ALERT_CONDITIONS = {
    "high_amount": "rule_high_amount = 1",
    "international": "rule_international = 1",
    "prior_fraud": "rule_prior_fraud = 1",
    "any_rule": "total_rule_score >= 1",
    "two_rules": "total_rule_score >= 2",
    "all_rules": "total_rule_score >= 3",
}
ROUTES = {"High": "manual_review", "Medium": "rule_check", "Low": "monitor"}


def with_rule_flags(
    df: DataFrame, high_amount_threshold: int | Decimal = HIGH_AMOUNT
) -> DataFrame:
    return df.withColumns(rule_columns(high_amount_threshold))


def rule_flags(view: DataFrame) -> DataFrame:
    """Return each transaction's rule flags and score. The fraud label is included to avoid a downstream join."""
    flagged_df = with_rule_flags(view)
    return flagged_df.select(
        "transaction_id",
        "customer_id",
        "transaction_amount",
        *FLAG_COLUMNS,
        "fraud_label",
    )


def investigation_summary(flags: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top transactions by rule score, then amount. Null ids are excluded as they cannot be investigated."""
    cases = flags.filter("transaction_id IS NOT NULL").select(
        "transaction_id",
        "customer_id",
        "total_rule_score",
        "transaction_amount",
        "fraud_label",
    )
    return top_rows(
        cases,
        [F.desc("total_rule_score"), F.desc("transaction_amount"), "transaction_id"],
        limit,
    )


def rule_effectiveness(flags: DataFrame) -> DataFrame:
    """Back-test each rule and rule combination on labelled transactions: alerts, fraud caught, precision and recall."""
    fraud_condition = is_fraud()

    def build_rule_metrics(rule_name: str, alert_condition: Column) -> Column:
        alert_count = F.count_if(alert_condition)
        true_positives = F.count_if(alert_condition & fraud_condition)
        return F.struct(
            F.lit(rule_name).alias("rule_name"),
            alert_count.alias("alerts"),
            true_positives.alias("fraud_alerts"),
            amount_total(alert_condition & fraud_condition).alias(
                "fraud_amount_caught"
            ),
            safe_divide(true_positives, alert_count).alias("precision"),
            safe_divide(true_positives, F.count_if(fraud_condition)).alias("recall"),
        )

    results = F.array(
        *[
            build_rule_metrics(name, F.expr(condition))
            for name, condition in ALERT_CONDITIONS.items()
        ]
    )
    return (
        flags.filter(is_labelled())
        .agg(results.alias("results"))
        .select(F.inline("results"))
    )


def case_routing(
    scored_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Route each scored transaction by its risk band. Only the Medium band gets the secondary rule check."""
    routes = F.map_from_arrays(F.lit(list(ROUTES)), F.lit(list(ROUTES.values())))
    band = F.col("risk_band")
    return scored_df.withColumn("risk_band", risk_band()).select(
        "transaction_id",
        band,
        F.coalesce(routes[band], F.lit("unscored")).alias("route"),
        F.when(band == "Medium", rule_columns()["total_rule_score"]).alias(
            "rule_score"
        ),
        *passthrough_cols,
    )


def _filter_known_customers(clean_df: DataFrame, *columns: str) -> DataFrame:
    filtered_df = clean_df.filter("customer_id IS NOT NULL")
    return materialize_if_needed(
        filtered_df.select(
            "transaction_id",
            "customer_id",
            "transaction_datetime",
            *columns,
            "fraud_label",
        )
    )


def abnormal_amount_alerts(clean_df: DataFrame, factor: int = 3) -> DataFrame:
    """Return transactions above `factor` times the customer's trailing mean amount, compared in exact decimals."""
    amount = F.col("transaction_amount")
    return (
        with_trailing_amounts(_filter_known_customers(clean_df, "transaction_amount"))
        .filter(amount * F.col("trailing_rows") > F.col("trailing_total") * factor)
        .select(
            "transaction_id",
            "customer_id",
            "transaction_datetime",
            amount,
            trailing_mean().alias("avg_amount_7d"),
            (amount / trailing_mean()).alias("amount_ratio"),
            "fraud_label",
        )
    )


def rapid_switch_alerts(clean_df: DataFrame, max_gap_seconds: int = HOUR) -> DataFrame:
    """Return transactions that switch device or region within `max_gap_seconds` of the customer's previous one."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        event_seconds = epoch_seconds("transaction_datetime")
        return {
            "previous_transaction_id": F.lag("transaction_id").over(window),
            "gap_seconds": event_seconds - F.lag(event_seconds).over(window),
            "device_changed": flag(
                F.col("device_id") != F.lag("device_id").over(window)
            ),
            "region_changed": flag(
                F.col("customer_region") != F.lag("customer_region").over(window)
            ),
        }

    lagged_df = apply_customer_window(
        _filter_known_customers(clean_df, "device_id", "customer_region"),
        1,
        build_lag_columns,
    )
    return lagged_df.filter(
        f"gap_seconds <= {max_gap_seconds} AND device_changed + region_changed > 0"
    ).select(
        "transaction_id",
        "customer_id",
        "previous_transaction_id",
        "gap_seconds",
        "device_changed",
        "region_changed",
        "fraud_label",
    )
