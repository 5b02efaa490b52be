"""Jobs that incrementally merge delivered batches into stored tables.

Each job tracks its applied batches and a fingerprint of their records. A rerun resumes from the first unfinished
batch, and is a no-op if there is none. Where batch order matters, the job fails if a batch arrives out of order or
has gained records since it was applied.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.errors import require
from paysieve.operators import cleaning, deliveries, features, revisions
from paysieve.operators.keyed import with_keys_of
from paysieve.plans.shared import CLEAN_TABLE
from paysieve.runtime import materialize, scratch_scope
from paysieve.schema import CLEAN_COLUMNS, FIRST_BATCH
from paysieve.sources.inputs import DELIVERIES, STAGED
from paysieve.sources.tables import KeyedTable
from paysieve.sources.warehouse import Warehouse
from paysieve.streaming import ingest

CHANGE_KINDS = ("inserted", "updated", "deleted")


def _filter_by_batch_ids(rows: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
    return rows.filter(F.col("load_batch_id").isin(list(batch_ids)))


def _upsert_batches(
    table: KeyedTable,
    rows: DataFrame,
    batch_ids: Sequence[int],
    fingerprints: Mapping[int, str],
) -> None:
    """Materialize the changes once and upsert them batch by batch. Sorting lets each scan skip the other batches."""
    changes_df = materialize(rows.sortWithinPartitions("load_batch_id"))
    for batch_id in batch_ids:
        table.upsert(
            batch_id,
            _filter_by_batch_ids(changes_df, [batch_id]),
            fingerprints[batch_id],
        )


def get_applied_fingerprints(table: KeyedTable) -> dict[int, str]:
    """Return the fingerprint of each batch applied to the table."""
    return {batch_id: table.source(batch_id) for batch_id in table.batches()}


@scratch_scope()
def merge_deliveries(
    warehouse: Warehouse, staged: DataFrame, delivered: DataFrame
) -> KeyedTable:
    """Upsert pending batches into the table of current transaction versions, including voided transactions.

    Files ingested into this warehouse's staging layer are treated as part of the first batch.
    """
    accepted_table = warehouse.table(ingest.ACCEPTED_TABLE)
    staged = (
        staged.unionByName(accepted_table.read()) if accepted_table.newest() else staged
    )
    versions = warehouse.keyed_table("curated.transaction_versions", ["transaction_id"])
    fingerprints = deliveries.batch_fingerprints(
        deliveries.union_batches(staged, delivered)
    )
    versions.upsert(
        FIRST_BATCH, deliveries.initial_versions(staged), fingerprints.get(FIRST_BATCH)
    )
    if pending := versions.unapplied(fingerprints):
        deduped_df = materialize(
            deliveries.deduplicate_within_batches(
                _filter_by_batch_ids(delivered, pending)
            )
        )
        existing_df = versions.matching(
            deduped_df, [*versions.key, *deliveries.VERSION_SUMMARY]
        )
        _upsert_batches(
            versions,
            deliveries.get_superseding_versions(existing_df, deduped_df),
            pending,
            fingerprints,
        )
    return versions


def get_merged_rows(versions: KeyedTable) -> DataFrame:
    """Return the rows of the clean table as of the latest batch."""
    valid_df = versions.read([*CLEAN_COLUMNS, "load_batch_id"]).filter(
        cleaning.is_sound()
    )
    return cleaning.with_lineage(valid_df, F.col("load_batch_id"))


def merge_load_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge deliveries into the clean table batch by batch, applying inserts, corrections and voids.

    The result matches a full rebuild and is published as the clean table that the analyst jobs read. Per-batch
    change counts are written to the `merge` report.
    """
    warehouse = Warehouse(spark, output)
    versions = merge_deliveries(
        warehouse, STAGED.read(spark, data_dir), DELIVERIES.read(spark, data_dir)
    )
    clean_table = warehouse.table(CLEAN_TABLE)
    if clean_table.source() != versions.batches():
        clean_table.draft(get_merged_rows(versions), source=versions.batches()).commit()
    count_exprs = [
        F.count_if(F.col("change") == kind).alias(kind) for kind in CHANGE_KINDS
    ]
    counts_by_batch = {
        str(batch_id): dict.fromkeys(CHANGE_KINDS, 0) for batch_id in versions.batches()
    }
    for batch_id, *counts in (
        versions.changes(counts_by_batch)
        .groupBy("load_batch_id")
        .agg(*count_exprs)
        .collect()
    ):
        counts_by_batch[str(batch_id)] = dict(zip(CHANGE_KINDS, counts, strict=True))
    warehouse.report("merge", **counts_by_batch)
    return clean_table.read().select(*CLEAN_COLUMNS, "load_batch_id")


@scratch_scope()
def daily_trend_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the daily fraud trend with late-arriving and corrected records, and return each batch's restated days."""
    warehouse = Warehouse(spark, output)
    versions = merge_deliveries(
        warehouse, STAGED.read(spark, data_dir), DELIVERIES.read(spark, data_dir)
    )
    trend = warehouse.keyed_table("marts.daily_trend", ["transaction_date"])
    if pending := trend.pending(versions.batches()):
        restated_df = deliveries.restated_days(
            versions.changes(pending), trend.read() if trend.batches() else None
        )
        _upsert_batches(trend, restated_df, pending, get_applied_fingerprints(versions))
    return trend.changes(trend.batches())


def batch_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery's records as new, changed or resent unchanged by comparing audit hashes."""
    return deliveries.change_status(
        STAGED.read(spark, data_dir), DELIVERIES.read(spark, data_dir)
    )


@scratch_scope()
def customer_dimension_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert deliveries into the customer dimension, preserving existing surrogate keys."""
    records_df = deliveries.union_batches(
        STAGED.read(spark, data_dir), DELIVERIES.read(spark, data_dir)
    )
    customers = Warehouse(spark, output).keyed_table(
        "curated.current_customers", ["customer_id"]
    )
    fingerprints = {FIRST_BATCH: None} | deliveries.batch_fingerprints(records_df)
    if pending := customers.unapplied(fingerprints):
        incoming_df = deliveries.latest_customer_attributes(
            _filter_by_batch_ids(records_df, pending)
        )
        existing_df, max_key = None, 0
        if applied := customers.batches():
            incoming_df = materialize(incoming_df)
            existing_df = customers.matching(incoming_df)
            max_key = (
                customers.changes(applied).agg(F.max("customer_key")).first()[0] or 0
            )
        _upsert_batches(
            customers,
            deliveries.customer_upserts(incoming_df, existing_df, max_key),
            pending,
            fingerprints,
        )

    key_map_df = (
        customers.changes(customers.batches())
        .select("customer_id", "customer_key")
        .distinct()
    )
    counts = key_map_df.selectExpr(
        "count(*)", "count(DISTINCT customer_id)", "count(DISTINCT customer_key)"
    ).first()
    require(
        len(set(counts)) == 1,
        f"customer ids and keys do not match one to one: {counts}",
    )
    return customers.read(deliveries.CUSTOMER_DIM_COLUMNS)


def _sync_features(
    stored: KeyedTable, history: KeyedTable, existing_df: DataFrame | None = None
) -> None:
    """Apply the latest history batch to the feature table, unless it is already applied.

    Pass the previous versions of that batch's transactions as `existing_df` to avoid looking them up in the history.
    """
    batch_id = history.batches()[-1]
    if not stored.pending([batch_id]):
        return
    if batch_id == FIRST_BATCH:
        changes_df = features.with_history_features(
            history.read(features.HISTORY_INPUTS)
        )
    else:
        previous_df = history.read_before_last_batch(features.HISTORY_INPUTS)
        revised_df = history.changes([batch_id]).select(*previous_df.columns)
        replaced_df = with_keys_of(
            previous_df if existing_df is None else existing_df,
            revised_df,
            revisions.ID,
        )
        recomputed_df = revisions.recompute_affected_features(
            previous_df, revised_df, replaced_df
        )
        recomputed_df = materialize(
            recomputed_df.select(*revisions.STORED_FEATURE_COLUMNS)
        )
        changes_df = revisions.detect_feature_changes(
            recomputed_df, stored.matching(recomputed_df)
        )
    stored.upsert(batch_id, changes_df.select(*revisions.STORED_FEATURE_COLUMNS))


@scratch_scope()
def feature_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the stored history features from deliveries, and return the rows that differ from the initial load.

    This includes older transactions whose history was changed by a late-arriving or corrected record. Delivery order
    does not matter: each run applies all deliveries that are new or have gained records as a single batch.
    """
    warehouse = Warehouse(spark, output)
    staged = STAGED.read(spark, data_dir)
    delivered = DELIVERIES.read(spark, data_dir)
    history = warehouse.keyed_table("curated.feature_history", revisions.ID)
    feature_table = warehouse.keyed_table("marts.history_features", revisions.ID)
    fingerprints = deliveries.batch_fingerprints(
        deliveries.union_batches(staged, delivered)
    )
    initial_fingerprint = fingerprints.pop(FIRST_BATCH, None)
    if history.unapplied({FIRST_BATCH: initial_fingerprint}):
        history.upsert(
            FIRST_BATCH, revisions.get_latest_valid_records(staged), initial_fingerprint
        )
    _sync_features(feature_table, history)

    applied = {
        fp for batch_id in history.batches()[1:] for fp in history.source(batch_id)
    }
    if pending := {
        batch_id: fp for batch_id, fp in fingerprints.items() if fp not in applied
    }:
        incoming_df = materialize(
            revisions.get_latest_valid_records(_filter_by_batch_ids(delivered, pending))
        )
        next_batch_id = max(history.batches()[-1] + 1, *pending)
        existing_df = materialize(history.matching(incoming_df))
        history.upsert(
            next_batch_id,
            revisions.get_rows_to_upsert(incoming_df, existing_df),
            list(pending.values()),
        )
        _sync_features(feature_table, history, existing_df)

    initial_df = feature_table.changes([FIRST_BATCH])
    later_batches = feature_table.batches()[1:]
    updated_df = (
        feature_table.latest_changes(later_batches)
        if later_batches
        else initial_df.limit(0)
    )
    changes_df = revisions.detect_feature_changes(updated_df, initial_df).filter(
        "status IS NOT NULL"
    )
    return changes_df.select(
        "transaction_id", "status", "customer_id", *revisions.HISTORY_FEATURES
    )
