"""Fraud measures shared by all reports. Amounts and percentages use decimal types to avoid floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL = "decimal(38,2)"
PERCENT = "decimal(10,2)"


def is_fraud() -> Column:
    return F.expr("fraud_label = 1")


def is_labelled() -> Column:
    """Return whether the case is resolved as fraud or genuine."""
    return F.expr("fraud_label IN (0, 1)")


def amount_total(condition: Column | None = None) -> Column:
    """Sum `transaction_amount` over the rows matching `condition`, returning 0 if there are none."""
    amount = F.col("transaction_amount")
    return F.coalesce(
        F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)
    ).cast(MONEY_TOTAL)


def percent(count: Column, total: Column, round_half_even: bool = False) -> Column:
    """Return `count` as a percentage of `total` to two decimals (half-up by default), or null if `total` is 0."""
    unrounded = F.try_divide(
        (count * 100).cast("decimal(19,0)"), total.cast("decimal(19,0)")
    )
    return (F.bround(unrounded, 2) if round_half_even else unrounded).cast(PERCENT)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def fraud_measures(loss_alias: str = "fraud_loss") -> list[Column]:
    """Return aggregates for volume, fraud count, fraud rate and loss. Volume includes unresolved cases."""
    fraudulent = is_fraud()
    total = F.count("*")
    fraud = F.count_if(fraudulent)
    return [
        total.alias("total_txns"),
        fraud.alias("fraud_txns"),
        percent(fraud, total).alias("fraud_rate_pct"),
        amount_total(fraudulent).alias(loss_alias),
    ]


def combined_fraud_measures() -> list[Column]:
    """Return aggregates that roll up `fraud_measures` rows to a coarser grain."""
    total = F.zeroifnull(F.sum("total_txns"))
    fraud = F.zeroifnull(F.sum("fraud_txns"))
    return [
        total.alias("total_txns"),
        fraud.alias("fraud_txns"),
        percent(fraud, total).alias("fraud_rate_pct"),
        F.zeroifnull(F.sum("fraud_loss")).cast(MONEY_TOTAL).alias("fraud_loss"),
    ]
