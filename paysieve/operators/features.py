"""Compute behavioural features from clean transactions.

Models and dashboards depend on the column names, although several are misleading: the three "counts" are
flags based on the time since the previous transaction, and "7d" and "24h" refer to the last seven and
five transactions. See `time_windows` for features over actual time ranges.

Inputs are read several times and should be materialized; see `ordered`.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from paysieve.functions.risk import flag
from paysieve.functions.times import DAY, HOUR, MINUTE, epoch_seconds
from paysieve.operators.lookups import lookup
from paysieve.operators.ordered import add_lookback_columns
from paysieve.runtime import materialize

HISTORY_ORDER = ("transaction_datetime", "transaction_id")
MEAN_ROWS, MAX_ROWS = 7, 5
GAP_FLAGS = {
    "count_last_10min": 10 * MINUTE,
    "txn_count_1h": HOUR,
    "txn_count_24h": DAY,
}
SATURDAY = 5
FEATURES = (
    "txn_count_1h",
    "txn_count_24h",
    "avg_amount_7d",
    "max_amount_24h",
    "txn_hour",
    "txn_day",
    "is_weekend",
    "merchant_fraud_rate",
    "new_device_flag",
    "geo_switch_flag",
    "time_since_last_txn",
    "count_last_10min",
)
# All input columns required by the history features.
HISTORY_INPUTS = (
    *HISTORY_ORDER,
    "customer_id",
    "transaction_amount",
    "device_id",
    "customer_region",
)


def apply_customer_window(
    transactions: DataFrame,
    depth: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    first_of: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply `add_lookback_columns` per customer. A transaction with a null customer gets its own window partition.

    The `within` columns are additional partition keys.
    """
    keyed = transactions.withColumn(
        "_alone", F.when(F.isnull("customer_id"), F.col("transaction_id"))
    )
    partition_keys = [*within, "customer_id", "_alone"]
    return add_lookback_columns(
        keyed, partition_keys, HISTORY_ORDER, depth, build_columns, first_of
    ).drop("_alone")


def _trailing_amounts(history: WindowSpec) -> dict[str, Column]:
    return {
        "trailing_total": F.sum("transaction_amount").over(
            history.rowsBetween(1 - MEAN_ROWS, 0)
        ),
        "trailing_rows": F.least(F.row_number().over(history), F.lit(MEAN_ROWS)),
    }


def with_trailing_amounts(transactions: DataFrame) -> DataFrame:
    """Add the exact sum (`trailing_total`) and count (`trailing_rows`) of the customer's last seven amounts."""
    return apply_customer_window(transactions, MEAN_ROWS - 1, _trailing_amounts)


def trailing_mean() -> Column:
    return F.expr("CAST(trailing_total AS double) / trailing_rows")


def with_history_features(
    transactions: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the features that depend on the customer's earlier transactions, shuffling the rows only once."""

    def build_columns(history: WindowSpec) -> dict[str, Column]:
        unix_time = epoch_seconds("transaction_datetime")
        return {
            **_trailing_amounts(history),
            "time_since_last_txn": (
                unix_time - F.coalesce(F.lag(unix_time).over(history), unix_time)
            ).cast("double"),
            "max_amount_24h": F.max("transaction_amount")
            .over(history.rowsBetween(1 - MAX_ROWS, 0))
            .cast("double"),
            "geo_switch_flag": 1
            - flag(F.col("customer_region") == F.lag("customer_region").over(history)),
        }

    gap_seconds = F.col("time_since_last_txn")
    return (
        apply_customer_window(
            transactions,
            MEAN_ROWS - 1,
            build_columns,
            first_of="device_id",
            within=within,
        )
        .withColumns(
            {
                name: flag(gap_seconds <= max_seconds)
                for name, max_seconds in GAP_FLAGS.items()
            }
        )
        .withColumns(
            {
                "avg_amount_7d": trailing_mean(),
                "new_device_flag": flag(F.col("is_first")),
            }
        )
        .drop("is_first")
    )


def calendar_features(time: Column | str = "transaction_datetime") -> dict[str, Column]:
    """Return the hour, day of the week (Monday is 0) and weekend flag columns."""
    return {
        "txn_hour": F.hour(time),
        "txn_day": F.weekday(time),
        "is_weekend": flag(F.weekday(time) >= SATURDAY),
    }


def category_fraud_rates(transactions: DataFrame) -> DataFrame:
    """Return the fraud rate per merchant category, materialized as free-text categories have unbounded cardinality."""
    by_category = transactions.filter("merchant_category IS NOT NULL").groupBy(
        "merchant_category"
    )
    return materialize(
        by_category.agg(F.avg("fraud_label").alias("merchant_fraud_rate"))
    )


def with_category_rate(
    transactions: DataFrame, rates: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Add or replace `merchant_fraud_rate`, null for categories missing from `rates`. See `lookup` for `stored`."""
    return lookup(
        transactions.drop("merchant_fraud_rate"),
        rates,
        ["merchant_category"],
        stored=stored,
    )


def feature_matrix(clean: DataFrame, rates: DataFrame | None = None) -> DataFrame:
    """Return the clean columns and the twelve features.

    By default, category rates are computed from all of `clean`. Pass the training set's rates to avoid
    leaking test labels, or a saved model's rates to score new data.
    """
    rates = category_fraud_rates(clean) if rates is None else rates
    enriched = with_category_rate(
        with_history_features(clean).withColumns(calendar_features()), rates, clean
    )
    return enriched.select(*clean.columns, *FEATURES)
