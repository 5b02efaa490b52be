"""Build the datasets for the executive, operations and pattern dashboards from scored transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.measures import (
    amount_total,
    combined_fraud_measures,
    fraud_measures,
    is_fraud,
    percent,
)
from paysieve.functions.risk import BANDS, is_high_risk, is_scored, risk_band
from paysieve.functions.times import event_date
from paysieve.operators.analytics import measures_by_segment
from paysieve.operators.features import trailing_mean, with_trailing_amounts
from paysieve.operators.ordered import add_row_numbers

SEGMENT_COLUMNS = ("customer_region", "merchant_category", "channel")
USUAL_CHANNELS = ("web", "app", "pos", "atm", "phone")
QUEUE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_datetime",
    "transaction_amount",
    "merchant_category",
    "channel",
    "fraud_probability",
)


def executive_overview(scored: DataFrame) -> DataFrame:
    """Return daily fraud measures and the high-risk percentage, plus a grand total row with a null date."""
    daily = scored.groupBy(event_date().alias("transaction_date")).agg(
        *fraud_measures(), F.count_if(is_high_risk()).alias("high_risk_txns")
    )
    overall = daily.agg(
        *combined_fraud_measures(),
        F.zeroifnull(F.sum("high_risk_txns")).alias("high_risk_txns"),
    )
    high_risk_pct = percent(F.col("high_risk_txns"), F.col("total_txns"))
    return daily.unionByName(overall, allowMissingColumns=True).withColumn(
        "high_risk_pct", high_risk_pct
    )


def fraud_concentration(
    scored: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Return fraud measures per region, category and channel, with each segment's share of the total loss."""
    total_loss = scored.agg(amount_total(is_fraud()).cast("double")).scalar()
    loss_share = F.try_divide(F.col("fraud_loss").cast("double"), total_loss)
    return measures_by_segment(scored, columns).withColumn("loss_share", loss_share)


def risk_drilldown(
    scored: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Roll up fraud measures by risk band and then `columns`. `depth` distinguishes subtotals from null values."""
    dimensions = ["risk_band", *columns]
    detail = (
        scored.withColumn("risk_band", risk_band())
        .groupBy(*dimensions)
        .agg(*fraud_measures())
    )
    depth = (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth")
    return (
        detail.rollup(*dimensions)
        .agg(depth, *combined_fraud_measures())
        .select("depth", *detail.columns)
    )


def band_distribution(scored: DataFrame) -> DataFrame:
    """Count transactions per risk band, including empty bands and excluding failed scores."""
    counts = scored.select(risk_band().alias("band")).agg(
        F.count("band").alias("banded"),
        *[F.count_if(F.col("band") == band).alias(band) for band in BANDS],
    )
    per_band = counts.unpivot("banded", list(BANDS), "risk_band", "txn_count")
    return per_band.withColumn(
        "share_pct", percent(F.col("txn_count"), F.col("banded"))
    ).drop("banded")


def investigation_queue(
    scored: DataFrame, columns: Sequence[str] = QUEUE_COLUMNS
) -> DataFrame:
    """Rank all high-risk transactions by fraud probability and then amount, both descending.

    The output includes `reason_codes` if the input has that column.
    """
    columns = [
        *columns,
        *{"reason_codes"}.intersection(scored.columns).difference(columns),
    ]
    priority_order = [
        F.negative("fraud_probability"),
        F.negative("transaction_amount"),
        "transaction_id",
    ]
    queue = add_row_numbers(
        scored.filter(is_high_risk()).select(*columns), [], priority_order, "position"
    )
    return queue.select("position", *columns)


def sla_volumes(scored: DataFrame) -> DataFrame:
    """Return the case count and total amount per day and risk band. Failed scores have a null band."""
    grouped = scored.groupBy(
        event_date().alias("transaction_date"), risk_band().alias("risk_band")
    )
    return grouped.agg(
        F.count("*").alias("case_count"), amount_total().alias("case_amount")
    )


def category_channel_heatmap(
    scored: DataFrame, channels: Sequence[str] = USUAL_CHANNELS
) -> DataFrame:
    """Return the fraud rate per merchant category, with one column per listed channel and one for all others."""
    channel = F.col("channel")
    conditions = {name: channel == name for name in channels} | {
        "other": ~channel.isin(*channels).eqNullSafe(True)
    }
    rates = [
        percent(F.count_if(in_channel & is_fraud()), F.count_if(in_channel)).alias(
            f"rate_{name}"
        )
        for name, in_channel in conditions.items()
    ]
    return scored.groupBy("merchant_category").agg(
        F.count("*").alias("total_txns"), *rates
    )


def anomaly_points(scored: DataFrame) -> DataFrame:
    """Compare each amount with the customer's trailing mean, and include the fraud probability and label."""
    return with_trailing_amounts(scored).select(
        "transaction_id",
        "transaction_amount",
        trailing_mean().alias("avg_amount_7d"),
        F.try_divide("transaction_amount", trailing_mean()).alias("amount_ratio"),
        F.when(is_scored(), F.col("fraud_probability")).alias("fraud_probability"),
        "fraud_label",
    )
