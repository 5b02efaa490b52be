"""Streaming state, stored in tables that each micro-batch updates.

Each micro-batch is pre-aggregated before it is merged with the stored state. This avoids processing a hot
key record by record in a single task, as a per-key state function would.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators.cleaning import filter_valid_records
from paysieve.operators.features import MAX_ROWS, MEAN_ROWS
from paysieve.operators.keyed import with_keys_of, without_keys_of
from paysieve.runtime import materialize
from paysieve.sources.tables import KeyedTable, AppendLog

EVENT_COLUMNS = (
    "transaction_datetime",
    "transaction_id",
    "transaction_amount",
    "device_id",
    "customer_region",
)


def by_day(rows: DataFrame) -> DataFrame:
    """Range-partition and sort `rows` by `day` so that each output file covers only a few days."""
    return rows.repartitionByRange(
        "day", F.xxhash64(*rows.columns)
    ).sortWithinPartitions("day")


def filter_to_batch_days(
    history_df: DataFrame, batch_df: DataFrame, day_expr: Column
) -> DataFrame:
    """Filter `history_df` to the days in the batch, using a literal IN list so the scan can skip other files."""
    days = batch_df.select(day_expr).distinct().collect()
    return history_df.filter(
        f"day IN ({', '.join(str(day) for day, in days) or 'NULL'})"
    )


def append_unseen(append_log: AppendLog, rows: DataFrame, batch_id: int) -> DataFrame:
    """Deduplicate `rows` within the batch and against earlier micro-batches, then append and return the new ones.

    If `rows` has a `day` column, only the matching days of the log are read.
    """
    new_df = rows.distinct()
    history_df = append_log.before(batch_id)
    if history_df is not None:
        new_df = materialize(new_df)
        if "day" in rows.columns:
            history_df = filter_to_batch_days(history_df, new_df, F.col("day"))
        # Semi-join the log with the batch first to avoid shuffling the entire log.
        new_df = without_keys_of(
            new_df,
            materialize(with_keys_of(history_df, new_df, rows.columns)),
            rows.columns,
        )
    return append_log.append(batch_id, new_df)


def update_customer_state(
    customers: KeyedTable, devices: AppendLog, records: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch into each customer's latest seven distinct events and distinct device count.

    Both merges are order-independent, so late and duplicate records need no special handling.
    """
    events_df = materialize(
        filter_valid_records(records)
        .filter("customer_id IS NOT NULL")
        .select("customer_id", *EVENT_COLUMNS)
    )
    recency_window = Window.partitionBy("customer_id").orderBy(
        *map(F.desc, EVENT_COLUMNS)
    )
    recent_df = (
        events_df.distinct()
        .withColumn("place", F.row_number().over(recency_window))
        .filter(f"place <= {MEAN_ROWS}")
    )
    device_usage_df = events_df.filter("device_id IS NOT NULL").select(
        "customer_id", "device_id"
    )
    partial_state_df = recent_df.select(
        "customer_id", F.array(F.struct(*EVENT_COLUMNS)).alias("recent_events")
    ).unionByName(
        append_unseen(devices, device_usage_df, batch_id).select(
            "customer_id", F.lit(1).alias("device_count")
        ),
        allowMissingColumns=True,
    )
    if customers.batches():
        batch_keys_df = materialize(events_df.select("customer_id").distinct())
        partial_state_df = partial_state_df.unionByName(
            customers.matching(batch_keys_df, partial_state_df.columns)
        )

    sorted_events = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list("recent_events"))), asc=False
    )
    merged_df = partial_state_df.groupBy("customer_id").agg(
        F.slice(sorted_events, 1, MEAN_ROWS).alias("recent_events"),
        F.zeroifnull(F.sum("device_count")).alias("device_count"),
    )
    latest_event = F.col("recent_events")[0]
    amounts = F.col("recent_events.transaction_amount")
    state_df = merged_df.select(
        "customer_id",
        latest_event["transaction_datetime"].alias("last_seen"),
        latest_event["device_id"].alias("last_device_id"),
        latest_event["customer_region"].alias("last_region"),
        (
            F.aggregate(amounts, F.lit(0.0), lambda acc, x: acc + x) / F.size(amounts)
        ).alias("avg_amount_last7"),
        F.array_max(F.slice(amounts, 1, MAX_ROWS)).alias("max_amount_last5"),
        "device_count",
        "recent_events",
    )
    customers.upsert(batch_id, state_df)
