"""Velocity and spending features over time-based sliding windows.

Spark re-aggregates a sliding RANGE frame for every row, which is quadratic for a high-volume account, and
processes each account in one task. To avoid this, payments are pre-aggregated per customer and second, then
partitioned by customer and week. A week has 604,800 seconds, so window partition size is bounded.
Within a week only expanding frames are used, which cost O(1) per row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.times import DAY, HOUR, MINUTE, WEEK, epoch_seconds, floor_to
from paysieve.operators.lookups import lookup
from paysieve.operators.skew import estimate_explode_partitions
from paysieve.runtime import materialize

ID_COLUMNS = ("transaction_id", "customer_id", "transaction_datetime")
INPUT_COLUMNS = (*ID_COLUMNS, "transaction_amount")
COUNT_WINDOW_SECONDS = {"txns_10min": 10 * MINUTE, "txns_60min": HOUR, "txns_24h": DAY}


def _build_window_events(per_second_df: DataFrame, tasks: int) -> DataFrame:
    """Explode each per-second aggregate into an arrival event and one expiry event per window length.

    `span` is 0 for the arrival; an expiry falls on the last second the window still includes the row. Each row
    is replicated to the next week, where `open_for` restricts it to the windows that extend into that week.
    """
    week_start = floor_to(F.col("second"), WEEK)
    return (
        per_second_df.withColumn(
            "week", F.explode(F.array(week_start, week_start + WEEK))
        )
        .repartition(tasks, "customer_id", "week")
        .withColumn("span", F.explode(F.lit([0, *COUNT_WINDOW_SECONDS.values(), WEEK])))
        .withColumns(
            {"at": F.expr("second + span"), "open_for": F.expr("week - second")}
        )
        .filter(f"span = 0 OR at - week BETWEEN 0 AND {WEEK - 1}")
    )


def _with_sliding_sums(events: DataFrame) -> DataFrame:
    """Add sliding sums, computed as the running sum of arrivals minus expiries."""
    window = (
        Window.partitionBy("customer_id", "week")
        .orderBy("at", "span")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def sliding_sum(column: str, seconds: int) -> Column:
        delta = f"CASE WHEN span = 0 AND open_for <= {seconds} THEN {column} WHEN span = {seconds} THEN -{column} END"
        return F.sum(F.expr(delta)).over(window)

    counts = {
        name: sliding_sum("txns", seconds)
        for name, seconds in COUNT_WINDOW_SECONDS.items()
    }
    return events.withColumns(
        {
            **counts,
            "txns_7d": sliding_sum("txns", WEEK),
            "total_7d": sliding_sum("total", WEEK),
        }
    )


def _with_sliding_maximum(events: DataFrame) -> DataFrame:
    """Add the 24-hour sliding maximum from the current day's arrivals and the previous day's unexpired rows."""
    window = Window.partitionBy("customer_id", "week", "day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    current_day_max = F.max(F.expr("IF(span = 0, largest, NULL)")).over(
        window.orderBy("at", "span")
    )
    previous_day_max = F.max(F.expr("IF(span > 0, largest, NULL)")).over(
        window.orderBy(F.desc("at"), F.desc("span"))
    )
    return (
        events.filter(f"span IN (0, {DAY}) AND at >= week")
        .withColumn("day", floor_to(F.col("at"), DAY))
        .withColumn(
            "max_amount_last_24h", F.greatest(current_day_max, previous_day_max)
        )
    )


def time_window_features(clean: DataFrame) -> DataFrame:
    """Compute the customer's counts, maximum amount and mean amount over the windows ending at each transaction.

    Window bounds are inclusive. A transaction with a null customer ID is aggregated on its own. Clean
    timestamps have whole-second precision.
    """
    amount = F.col("transaction_amount")
    payments = materialize(clean.select(*INPUT_COLUMNS)).withColumn(
        "second", epoch_seconds("transaction_datetime")
    )
    per_second_df = (
        payments.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "second")
        .agg(
            F.count("*").alias("txns"),
            F.sum(amount).alias("total"),
            F.max(amount).alias("largest"),
        )
    )
    window_stats = _with_sliding_maximum(
        _with_sliding_sums(
            _build_window_events(per_second_df, estimate_explode_partitions(payments))
        )
    ).filter("span = 0")
    return lookup(payments, window_stats, ["customer_id", "second"]).select(
        *ID_COLUMNS,
        *[F.coalesce(name, F.lit(1)).alias(name) for name in COUNT_WINDOW_SECONDS],
        F.coalesce("max_amount_last_24h", amount).alias("max_amount_last_24h"),
        F.coalesce(
            F.expr("CAST(total_7d AS double) / txns_7d"), amount.cast("double")
        ).alias("avg_amount_last_7d"),
    )
