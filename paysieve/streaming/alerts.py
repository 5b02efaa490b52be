"""Alerts and monitoring metrics computed from streams of records and scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.risk import is_high_risk, is_scored
from paysieve.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    event_date,
    floor_to,
    from_epoch_seconds,
)
from paysieve.operators.cleaning import filter_valid_records
from paysieve.operators.evaluation import with_operating_threshold
from paysieve.operators.lookups import lookup
from paysieve.operators.rules import FLAG_COLUMNS, with_rule_flags
from paysieve.operators.skew import estimate_explode_partitions
from paysieve.runtime import materialize
from paysieve.sources.tables import KeyedTable, AppendLog
from paysieve.streaming.state import append_unseen, filter_to_batch_days

VELOCITY_WINDOW = HOUR
VELOCITY_SLIDE = 10 * MINUTE
VELOCITY_ALERT_COUNT = 2


def _epoch_day(seconds: Column) -> Column:
    return F.floor(seconds / DAY).cast("int").alias("day")


def raise_rule_alerts(alerts: AppendLog, records: DataFrame, batch_id: int) -> None:
    """Append one alert per distinct valid record that triggers a rule.

    Alerts are deduplicated against the table itself. Spark's streaming deduplication would keep a second copy
    in the state store indefinitely, and would shuffle all duplicates of a heavily resent record to one task.
    """
    flagged_df = with_rule_flags(filter_valid_records(records)).filter(
        "total_rule_score >= 1"
    )
    columns = [
        "transaction_id",
        "customer_id",
        "transaction_datetime",
        "transaction_amount",
        *FLAG_COLUMNS,
    ]
    append_unseen(
        alerts,
        flagged_df.select(*columns, _epoch_day(epoch_seconds("transaction_datetime"))),
        batch_id,
    )


def score_monitor(scores_df: DataFrame, settings: DataFrame) -> DataFrame:
    """Aggregate running volumes, failures, mean score and alert counts per model version and day."""
    has_score = is_scored()
    probability = F.col("fraud_probability")
    return (
        with_operating_threshold(scores_df, settings)
        .groupBy("model_version", event_date().alias("transaction_date"))
        .agg(
            F.count_if(has_score).alias("scored_txns"),
            (F.count("*") - F.count_if(has_score)).alias("failed_txns"),
            F.avg(F.when(has_score, probability)).alias("mean_probability"),
            F.count_if(has_score & is_high_risk()).alias("high_risk_txns"),
            F.count_if(has_score & (probability >= F.col("threshold"))).alias("alerts"),
        )
    )


def _find_high_velocity_windows(payments: DataFrame) -> DataFrame:
    """Return the sliding windows with an `is_new` payment and enough distinct transactions to trigger an alert.

    `payments` should be materialized. Records are pre-aggregated per transaction before being exploded into
    windows, which limits how much transaction ID data is shuffled.
    """
    last_start = floor_to(F.col("second"), VELOCITY_SLIDE).alias("last_start")
    window_starts = F.array(
        *[
            F.col("last_start") - offset
            for offset in range(0, VELOCITY_WINDOW, VELOCITY_SLIDE)
        ]
    )
    agg_exprs = F.max("max_amount").alias("max_amount"), F.bool_or("is_new").alias(
        "is_new"
    )
    transaction_key = ["customer_id", "transaction_id"]
    return (
        payments.withColumnRenamed("transaction_amount", "max_amount")
        .groupBy(*transaction_key, last_start)
        .agg(*agg_exprs)
        .repartition(estimate_explode_partitions(payments), *transaction_key)
        .withColumn("start", F.explode(window_starts))
        .groupBy(*transaction_key, "start")
        .agg(*agg_exprs)
        .groupBy("customer_id", "start")
        .agg(F.count("*").alias("txn_count"), *agg_exprs)
        .filter(f"is_new AND txn_count >= {VELOCITY_ALERT_COUNT}")
        .select(
            "customer_id",
            from_epoch_seconds(F.col("start")).alias("window_start"),
            from_epoch_seconds(F.col("start") + VELOCITY_WINDOW).alias("window_end"),
            "txn_count",
            "max_amount",
        )
    )


def _filter_nearby_payments(history_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return historical payments in the same or an adjacent hour as one of the customer's incoming payments."""
    hour = floor_to(F.col("second"), VELOCITY_WINDOW)
    nearby_hour = F.explode(
        F.array(hour - VELOCITY_WINDOW, hour, hour + VELOCITY_WINDOW)
    )
    hours_df = materialize(
        incoming_df.select("customer_id", nearby_hour.alias("hour")).distinct()
    )
    pruned_df = filter_to_batch_days(history_df, hours_df, _epoch_day(F.col("hour")))
    return lookup(
        pruned_df.withColumn("hour", hour),
        hours_df,
        ["customer_id", "hour"],
        "left_semi",
    ).drop("hour")


def update_velocity_alerts(
    payments: AppendLog, alerts: KeyedTable, records: DataFrame, batch_id: int
) -> None:
    """Recompute the windows affected by a micro-batch and upsert their velocity alerts.

    Exact distinct counts without a watermark require retaining every payment. A narrow table stores
    each one once, whereas the state store would keep a copy per window.
    """
    valid_df = filter_valid_records(records).dropna(
        subset=["customer_id", "transaction_id"]
    )
    events_df = valid_df.withColumn("second", epoch_seconds("transaction_datetime"))
    narrow_df = events_df.select(
        "customer_id",
        "transaction_id",
        "transaction_amount",
        "second",
        _epoch_day(F.col("second")),
    )
    incoming_df = payments.append(batch_id, narrow_df)
    candidates_df = incoming_df.withColumn("is_new", F.lit(True))
    if (history_df := payments.before(batch_id)) is not None:
        nearby_df = materialize(_filter_nearby_payments(history_df, incoming_df))
        candidates_df = candidates_df.unionByName(
            nearby_df.withColumn("is_new", F.lit(False))
        )
    alerts.upsert(batch_id, _find_high_velocity_windows(candidates_df))
