"""Compute incremental changes to the clean table, daily trend and customer dimension from later deliveries.

Records carry a `load_batch_id`. All pending batches are processed in one pass against the stored rows,
producing exactly the same changes per batch as applying the batches sequentially. Records are first
deduplicated per key and batch, so a window partition never holds more rows than there are batches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.measures import MONEY_TOTAL
from paysieve.functions.text import record_hash
from paysieve.operators import cleaning
from paysieve.operators.keyed import content_hash, greatest_per_key
from paysieve.operators.lookups import lookup
from paysieve.operators.ordered import add_row_numbers
from paysieve.operators.star import CUSTOMER
from paysieve.runtime import materialize
from paysieve.schema import CLEAN_COLUMNS, FIRST_BATCH, RAW_COLUMNS

# Columns that determine whether a stored version is superseded, then those needed to retract it from the trend.
VERSION_SUMMARY = (
    "transaction_datetime",
    "load_batch_id",
    "transaction_amount",
    "fraud_label",
)
TREND_MEASURES = ("total_txns", "fraud_txns", "fraud_loss")
CUSTOMER_DIM_COLUMNS = (
    "customer_key",
    "customer_id",
    *CUSTOMER.attributes,
    "last_seen",
    "first_batch_id",
)


def as_first_batch(staged: DataFrame) -> DataFrame:
    return staged.withColumn("load_batch_id", F.lit(FIRST_BATCH).cast("bigint"))


def batch_ids(deliveries: DataFrame) -> list[int]:
    """Return the distinct batch ids in ascending order."""
    return sorted(
        row.load_batch_id
        for row in deliveries.select("load_batch_id").distinct().collect()
    )


def union_batches(staged: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union the staged and delivered raw records, each with its `load_batch_id`."""
    return as_first_batch(staged).unionByName(deliveries.drop("ingestion_dt"))


def _fingerprint() -> Column:
    """Return an order-independent checksum aggregate that changes if a raw record is added, removed or modified."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(content_hash(RAW_COLUMNS).cast("decimal(28,0)"))
    )


def fingerprint(records: DataFrame) -> str:
    return records.agg(_fingerprint()).first()[0]


def batch_fingerprints(records: DataFrame) -> dict[int, str]:
    """Return the `fingerprint` of each batch, keyed by batch id."""
    return dict(records.groupBy("load_batch_id").agg(_fingerprint()).collect())


def change_status(staged: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Classify each delivered record as `new`, `changed` or `resent` using its audit hash."""
    delivered = deliveries.filter("transaction_id IS NOT NULL").select(
        *RAW_COLUMNS, "load_batch_id"
    )
    delivered_ids = materialize(delivered.select("transaction_id").distinct())
    versions = materialize(
        delivered.unionByName(
            lookup(
                as_first_batch(staged), delivered_ids, ["transaction_id"], "left_semi"
            )
        )
        .groupBy(
            "load_batch_id",
            "transaction_id",
            record_hash("transaction_timestamp").alias("record_hash"),
        )
        .agg(F.count("*").alias("copies"))
    )
    # An id can have any number of versions, so find its first batch with an aggregate and join instead of a window.
    id_first_batch = materialize(
        versions.groupBy("transaction_id").agg(F.min("load_batch_id").alias("id_since"))
    )
    hash_first_batch = F.min("load_batch_id").over(
        Window.partitionBy("transaction_id", "record_hash")
    )
    batch = F.col("load_batch_id")
    delivered_versions = versions.withColumn("hash_since", hash_first_batch).filter(
        batch > FIRST_BATCH
    )
    status = (
        F.when(F.col("hash_since") < batch, "resent")
        .when(F.col("id_since") < batch, "changed")
        .otherwise("new")
    )
    joined = lookup(
        delivered_versions, id_first_batch, ["transaction_id"], stored=versions
    )
    return joined.select(*versions.columns, status.alias("status"))


def deduplicate_within_batches(records: DataFrame) -> DataFrame:
    """Return the latest record per transaction and batch, valid or not, with the clean table's columns."""
    parsed = cleaning.with_event_time(records).select(*CLEAN_COLUMNS, "load_batch_id")
    return cleaning.nullify_implausible_age(
        cleaning.get_latest_stored_versions(parsed, within=["load_batch_id"])
    )


def _with_change_type(versions: DataFrame, previous: Column) -> DataFrame:
    was_valid = F.expr(
        "previous.transaction_datetime IS NOT NULL AND previous.transaction_amount > 0"
    )
    is_valid = cleaning.is_sound()
    change_type = (
        F.when(was_valid & is_valid, "updated")
        .when(was_valid, "deleted")
        .when(is_valid, "inserted")
    )
    return versions.withColumn("previous", previous).withColumn("change", change_type)


def initial_versions(staged: DataFrame) -> DataFrame:
    """Return the deduplicated staged load in the output schema of `get_superseding_versions`."""
    return _with_change_type(
        deduplicate_within_batches(as_first_batch(staged)),
        F.when(F.lit(False), F.struct(*VERSION_SUMMARY)),
    )


def get_superseding_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the deduplicated `incoming` versions that become current: no earlier batch has a later timestamp.

    Each row has a summary of the `previous` version and the `change` to the clean table: inserted, updated,
    deleted or null. Invalid versions are retained because they must still supersede older, late-arriving records.
    """
    window = (
        Window.partitionBy("transaction_id")
        .orderBy("load_batch_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary = F.struct(*VERSION_SUMMARY)
    candidates = incoming.withColumn("_arrived", F.lit(True)).unionByName(
        stored, allowMissingColumns=True
    )
    supersedes = F.isnull("previous") | (summary > F.col("previous"))
    return (
        _with_change_type(candidates, F.max(summary).over(window))
        .filter(F.col("_arrived") & supersedes)
        .drop("_arrived")
    )


def restated_days(changes: DataFrame, trend: DataFrame | None) -> DataFrame:
    """Return the daily totals changed by each batch of `get_superseding_versions`, as of that batch.

    Each change subtracts the previous version from its day and adds the new version to its own day, so
    unchanged transactions are never read.
    """
    additions = changes.filter("change IN ('inserted', 'updated')").select(
        *VERSION_SUMMARY, F.lit(1).alias("sign")
    )
    retractions = changes.filter("change IN ('updated', 'deleted')").select(
        *[
            name if name == "load_batch_id" else f"previous.{name}"
            for name in VERSION_SUMMARY
        ],
        F.lit(-1).alias("sign"),
    )
    deltas = (
        additions.unionByName(retractions)
        .groupBy(
            "load_batch_id", F.to_date("transaction_datetime").alias("transaction_date")
        )
        .agg(
            F.expr("sum(sign) AS total_txns"),
            F.expr("sum(IF(fraud_label = 1, sign, 0)) AS fraud_txns"),
            F.expr("sum(IF(fraud_label = 1, sign * transaction_amount, 0))")
            .cast(MONEY_TOTAL)
            .alias("fraud_loss"),
        )
        .withColumn(
            "_restated", F.expr("total_txns <> 0 OR fraud_txns <> 0 OR fraud_loss <> 0")
        )
    )
    if trend is not None:
        deltas = deltas.unionByName(trend, allowMissingColumns=True)
    cumulative_window = Window.partitionBy("transaction_date").orderBy("load_batch_id")
    totals = deltas.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in TREND_MEASURES}
    )
    return totals.filter("_restated").drop("_restated")


def latest_customer_attributes(records: DataFrame) -> DataFrame:
    """Return the attributes from each customer's latest valid record in each batch."""
    valid = cleaning.filter_valid_records(
        records.select(*RAW_COLUMNS, "load_batch_id")
    ).filter("customer_id IS NOT NULL")
    latest = greatest_per_key(
        valid, ["customer_id", "load_batch_id"], ["transaction_datetime"]
    )
    return cleaning.nullify_implausible_age(latest).select(
        "customer_id",
        *CUSTOMER.attributes,
        F.col("transaction_datetime").alias("last_seen"),
        "load_batch_id",
    )


def customer_upserts(
    incoming: DataFrame, stored: DataFrame | None, last_key: int
) -> DataFrame:
    """Return the dimension rows that each batch upserts. New customers get surrogate keys after `last_key`."""
    null_key = F.lit(None).cast("bigint")
    candidates = incoming.withColumns(
        {"customer_key": null_key, "first_batch_id": F.col("load_batch_id")}
    )
    if stored is not None:
        candidates = candidates.unionByName(stored)
    window = Window.partitionBy("customer_id").orderBy("load_batch_id")
    upserts = materialize(
        candidates.withColumns(
            {
                "_applies": F.isnull("customer_key")
                & (F.col("last_seen") == F.max("last_seen").over(window)),
                "customer_key": F.max("customer_key").over(window),
                "first_batch_id": F.min("first_batch_id").over(window),
            }
        ).filter("_applies")
    )
    inserts = upserts.filter("customer_key IS NULL AND first_batch_id = load_batch_id")
    key_offsets = add_row_numbers(
        inserts, [], ["first_batch_id", "customer_id"], "place"
    ).select("customer_id", "place")
    return (
        upserts.join(key_offsets, "customer_id", "left")
        .withColumn(
            "customer_key", F.coalesce("customer_key", F.col("place") + last_key)
        )
        .select(*CUSTOMER_DIM_COLUMNS, "load_batch_id")
    )
