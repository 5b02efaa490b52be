"""Deduplicate and validate raw records, keeping one valid row per transaction.

The warehouse and modelling rules differ when a transaction's latest record has an invalid amount: the warehouse
treats the transaction as voided and drops it, while modelling falls back to the latest valid record.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.times import parse_timestamp
from paysieve.operators.keyed import content_hash, greatest_per_key
from paysieve.operators.lookups import lookup
from paysieve.operators.prefilter import split_duplicate_candidates
from paysieve.runtime import fits_broadcast, materialize
from paysieve.schema import (
    CLEAN_COLUMNS,
    EXPORT_COLUMNS,
    FIRST_BATCH,
    RAW_COLUMNS,
    SOURCE_SYSTEM,
)

MIN_AGE, MAX_AGE = 18, 100
_DEDUP_ORDER = ("transaction_datetime", "customer_id", "transaction_amount")


def has_invalid_timestamp() -> Column:
    return F.isnull("transaction_datetime")


def has_invalid_amount() -> Column:
    return F.expr("transaction_amount IS NULL OR transaction_amount <= 0")


def has_plausible_age() -> Column:
    return F.col("customer_age").between(MIN_AGE, MAX_AGE)


def is_sound() -> Column:
    """Return whether a record has a valid timestamp and a positive amount."""
    return ~(has_invalid_amount() | has_invalid_timestamp())


def version_rank() -> Column:
    """Return the prefix of the deduplication sort key that determines the selected timestamp and amount."""
    return F.struct(*_DEDUP_ORDER)


def with_event_time(raw: DataFrame) -> DataFrame:
    """Add `transaction_datetime`, null where the timestamp text is invalid."""
    return raw.withColumn(
        "transaction_datetime", parse_timestamp("transaction_timestamp")
    )


def with_timestamp_text(clean: DataFrame) -> DataFrame:
    """Rebuild `transaction_timestamp`. Valid timestamps have one format, so the string need not be retained."""
    return clean.withColumn(
        "transaction_timestamp", F.col("transaction_datetime").cast("string")
    )


def filter_valid_records(raw: DataFrame) -> DataFrame:
    return with_event_time(raw).filter(is_sound())


def nullify_implausible_age(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "customer_age", F.when(has_plausible_age(), F.col("customer_age"))
    )


def get_latest_versions(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest record per transaction. The other columns break ties, so arrival order is irrelevant."""
    return greatest_per_key(
        records, ["transaction_id", *within], ["transaction_datetime"]
    )


def get_latest_stored_versions(
    records: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Apply `get_latest_versions` to re-readable input. In a large table, unique records bypass the shuffle."""
    if records.isStreaming or fits_broadcast(records):
        return get_latest_versions(records, within)
    duplicate_candidates, unique_records = split_duplicate_candidates(
        records, ["transaction_id", *within]
    )
    return unique_records.union(get_latest_versions(duplicate_candidates, within))


def _required_dedup_columns(columns: Sequence[str]) -> Sequence[str]:
    """Return `columns` and all preceding tie-breakers. Later columns cannot affect the result and are pruned."""
    last_index = max(map(CLEAN_COLUMNS.index, [*columns, "transaction_amount"]))
    return CLEAN_COLUMNS[: last_index + 1]


def _get_latest_projected(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `get_latest_versions` for `columns` without shuffling columns that only break ties.

    A hash replaces those tie-breakers. It identifies the rare ids whose latest records differ in one of them, and
    only those ids are then compared in full.
    """
    required = _required_dedup_columns(columns)
    payload_columns = [
        name
        for name in required
        if name in columns and name not in ("transaction_id", *_DEDUP_ORDER)
    ]
    hashed_columns = [
        name
        for name in required
        if name not in ("transaction_id", *_DEDUP_ORDER, *payload_columns)
    ]
    if len(hashed_columns) <= len(payload_columns):
        return get_latest_stored_versions(records.select(*required))

    max_hash_row = F.max(F.struct(*_DEDUP_ORDER, "_rest", *payload_columns))
    min_hash_row = F.max(F.struct(*_DEDUP_ORDER, F.bitwise_not("_rest").alias("_rest")))
    latest = materialize(
        records.withColumn("_rest", content_hash(hashed_columns))
        .groupBy("transaction_id")
        .agg(
            max_hash_row.alias("_best"),
            (max_hash_row["_rest"] == F.bitwise_not(min_hash_row["_rest"])).alias(
                "_decided"
            ),
        )
        .select(
            "transaction_id",
            *(f"_best.{name}" for name in (*_DEDUP_ORDER, *payload_columns)),
            "_decided",
        )
    )
    resolved = latest.filter("_decided").drop("_decided")
    unresolved = latest.filter("NOT _decided")
    if unresolved.isEmpty():
        return resolved
    unresolved_ids = materialize(unresolved.select("transaction_id"))
    tied_records = lookup(
        records.select(*required),
        unresolved_ids,
        ["transaction_id"],
        "left_semi",
        null_safe=True,
    )
    return resolved.union(
        materialize(get_latest_versions(tied_records).select(*resolved.columns))
    )


def _finalize_columns(latest: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        nullify_implausible_age(latest) if "customer_age" in columns else latest
    ).select(*columns)


def clean_for_warehouse(
    raw: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return each transaction's latest record if it is valid. The parsed timestamp replaces the string."""
    latest = _get_latest_projected(with_event_time(raw), columns)
    return _finalize_columns(latest.filter(is_sound()), columns)


def clean_for_modelling(
    raw: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Return each transaction's latest valid record, by default with both the string and parsed timestamps."""
    parsed_columns = [name for name in columns if name != "transaction_timestamp"]
    latest = _get_latest_projected(filter_valid_records(raw), parsed_columns)
    return _finalize_columns(with_timestamp_text(latest), columns)


def with_lineage(
    df: DataFrame, batch_id: int | Column = FIRST_BATCH, source: str = SOURCE_SYSTEM
) -> DataFrame:
    """Add lineage columns: ingestion time, source system and load batch id."""
    return df.withColumns(
        {
            "ingestion_dt": F.localtimestamp(),
            "source_system": F.lit(source),
            "load_batch_id": F.lit(batch_id).cast("bigint"),
        }
    )


def rejected_records(raw: DataFrame) -> DataFrame:
    """Return every raw record that `clean_for_warehouse` removes, with its `reject_reason`.

    Only records that are invalid or have a duplicate id are ranked. Each gets a unique row id, so one of
    any number of exact duplicates can be selected without shuffling them all to a single task.
    """
    duplicate_ids = materialize(
        raw.groupBy("transaction_id")
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    candidates = materialize(
        lookup(with_event_time(raw), duplicate_ids, ["transaction_id"], null_safe=True)
        .filter(F.isnotnull("_copies") | ~is_sound())
        .select(
            *RAW_COLUMNS,
            "transaction_datetime",
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    latest_row_ids = get_latest_versions(candidates).select(
        "_row", F.lit(True).alias("_chosen")
    )
    reason = (
        F.when(F.isnull("_chosen"), "duplicate")
        .when(has_invalid_timestamp(), "invalid_timestamp")
        .when(has_invalid_amount(), "invalid_amount")
    )
    classified = candidates.join(latest_row_ids, "_row", "left").select(
        *RAW_COLUMNS, reason.alias("reject_reason")
    )
    return classified.filter("reject_reason IS NOT NULL")


def cleaner_disagreement(raw: DataFrame) -> DataFrame:
    """Return transactions kept for modelling but dropped from the warehouse, with the record each rule selected."""
    selected_versions = (
        with_event_time(raw)
        .groupBy("transaction_id")
        .agg(
            F.max(F.when(is_sound(), version_rank())).alias("kept"),
            F.max(version_rank()).alias("newest"),
        )
    )
    return selected_versions.filter("kept < newest").selectExpr(
        "transaction_id",
        "kept.transaction_datetime AS kept_datetime",
        "kept.transaction_amount AS kept_amount",
        "newest.transaction_datetime AS newest_datetime",
        "newest.transaction_amount AS newest_amount",
    )
