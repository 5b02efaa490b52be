"""Analytical queries for fraud hotspots, trends and anomalous customer behaviour.

`hotspots` takes raw records; the other queries take the wide view or the clean table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.measures import (
    combined_fraud_measures,
    fraud_measures,
    is_fraud,
)
from paysieve.functions.times import event_date, week_number
from paysieve.operators.lookups import lookup
from paysieve.operators.ordered import add_lookback_columns, add_row_numbers
from paysieve.operators.star import RECENCY_ORDER
from paysieve.runtime import materialize, materialize_if_needed

HOTSPOT_COLUMNS = ("channel", "merchant_category", "customer_region", "payment_method")
HISTORY_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_datetime",
    "transaction_amount",
    "fraud_label",
)
SUSPICIOUS_VELOCITY = 6


def measures_by_segment(
    df: DataFrame, columns: Sequence[str], loss_col: str = "fraud_loss"
) -> DataFrame:
    """Aggregate fraud measures per value (`segment`) of each column (`dimension`) in a single scan."""
    segments = df.unpivot(
        ["transaction_amount", "fraud_label"], list(columns), "dimension", "segment"
    )
    return segments.groupBy("dimension", "segment").agg(*fraud_measures(loss_col))


def hotspots(raw: DataFrame, columns: Sequence[str] = HOTSPOT_COLUMNS) -> DataFrame:
    """Rank each column's values by fraud rate, then loss. Free-text columns can have high cardinality."""
    segments = materialize(measures_by_segment(raw, columns, "fraud_loss_exposure"))
    sort_keys = [
        F.negative("fraud_rate_pct"),
        F.negative("fraud_loss_exposure"),
        "segment",
    ]
    return add_row_numbers(segments, ["dimension"], sort_keys, "position")


def daily_trend(transactions: DataFrame) -> DataFrame:
    """Aggregate fraud measures by day. Days without transactions are omitted."""
    return transactions.groupBy(event_date().alias("transaction_date")).agg(
        *fraud_measures("fraud_loss_exposure")
    )


def weekly_trend(transactions: DataFrame) -> DataFrame:
    """Aggregate volume, fraud cases and loss by week of the year. Years are combined to show seasonality."""
    by_week = transactions.groupBy(week_number(event_date()).alias("week_number"))
    return by_week.agg(*fraud_measures()).drop("fraud_rate_pct")


def with_velocity(
    transactions: DataFrame, frame_rows: int, output_col: str
) -> DataFrame:
    """Add the customer's transaction count over a trailing window of `frame_rows` rows, regardless of elapsed time.

    Transactions with a null `customer_id` are treated as a single customer.
    """
    return add_lookback_columns(
        materialize_if_needed(transactions.select(*HISTORY_COLUMNS)),
        ["customer_id"],
        RECENCY_ORDER,
        frame_rows - 1,
        lambda window: {
            output_col: F.least(F.row_number().over(window), F.lit(frame_rows))
        },
    )


def velocity_last4(transactions: DataFrame) -> DataFrame:
    """Return each transaction with a rolling count over the customer's last four transactions."""
    return with_velocity(transactions, 4, "txn_count_last4").select(
        "transaction_id",
        "customer_id",
        "transaction_datetime",
        "txn_count_last4",
        "transaction_amount",
        "fraud_label",
    )


def high_velocity(
    transactions: DataFrame, level: int = SUSPICIOUS_VELOCITY
) -> DataFrame:
    """Return the transactions with a velocity score of at least `level`."""
    suspicious = with_velocity(transactions, level, "velocity_score").filter(
        F.col("velocity_score") >= level
    )
    return suspicious.select(
        "transaction_id",
        "customer_id",
        "transaction_datetime",
        "velocity_score",
        "fraud_label",
    )


def amount_deviation(transactions: DataFrame) -> DataFrame:
    """Compute each amount's deviation from the customer's all-time mean, excluding rows with a null `customer_id`."""
    columns = ["transaction_id", "customer_id", "transaction_amount"]
    customer_txns = materialize_if_needed(
        transactions.filter("customer_id IS NOT NULL").select(*columns, "fraud_label")
    )
    means = materialize(
        customer_txns.groupBy("customer_id").agg(
            F.avg("transaction_amount").alias("avg_amt")
        )
    )
    deviation = F.expr(
        "CAST(transaction_amount - avg_amt AS decimal(22,6)) AS deviation"
    )
    return lookup(customer_txns, means, ["customer_id"]).select(
        *columns, "avg_amt", deviation, "fraud_label"
    )


def multi_device_or_region(view: DataFrame) -> DataFrame:
    """Return the customers with transactions from more than one device or region."""
    return (
        view.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.count_distinct("device_id").alias("device_count"),
            F.count_distinct("customer_region").alias("region_count"),
        )
        .filter("device_count > 1 OR region_count > 1")
    )


def _rank_by_loss(categories: DataFrame) -> DataFrame:
    return add_row_numbers(
        materialize(categories),
        [],
        [F.negative("fraud_loss"), "merchant_category"],
        "position",
    )


def category_risk(view: DataFrame) -> DataFrame:
    """Rank the merchant categories in the wide view by fraud loss."""
    return _rank_by_loss(view.groupBy("merchant_category").agg(*fraud_measures()))


def merchant_category_risk(transactions: DataFrame) -> DataFrame:
    """Compute `category_risk` from clean transactions, attributing each to its merchant's latest category.

    Pre-aggregating by merchant finds that category without a join back to the transactions.
    """
    latest_category = F.max(F.struct(*RECENCY_ORDER, "merchant_category"))[
        "merchant_category"
    ]
    merchants = transactions.groupBy("merchant_id").agg(
        F.when(F.isnotnull("merchant_id"), latest_category).alias("merchant_category"),
        *fraud_measures()
    )
    return _rank_by_loss(
        merchants.groupBy("merchant_category").agg(*combined_fraud_measures())
    )


def cohort_fraud(transactions: DataFrame) -> DataFrame:
    """Sum lifetime transaction and fraud counts by cohort: the month of the year of a customer's first transaction."""
    customers = (
        transactions.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.month(F.min("transaction_datetime")).alias("cohort_month"),
            F.count("transaction_id").alias("total_txns"),
            F.count_if(is_fraud()).alias("fraud_txns"),
        )
    )
    return customers.groupBy("cohort_month").agg(
        *[F.sum(name).alias(name) for name in ("total_txns", "fraud_txns")]
    )


def switching_analysis(features: DataFrame) -> DataFrame:
    """Aggregate fraud measures by the new-device and region-change flags."""
    return features.groupBy("new_device_flag", "geo_switch_flag").agg(*fraud_measures())
