"""Incremental updates to the clean modelling transactions and their history features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.operators import cleaning
from paysieve.operators.deliveries import union_batches
from paysieve.operators.features import (
    HISTORY_INPUTS,
    HISTORY_ORDER,
    MEAN_ROWS,
    feature_matrix,
    with_history_features,
)
from paysieve.operators.keyed import greatest_per_key, join_null_safe, without_keys_of
from paysieve.operators.lookups import lookup
from paysieve.operators.prefilter import split_by_candidate_keys
from paysieve.runtime import materialize
from paysieve.schema import CLEAN_COLUMNS, FIRST_BATCH

ID = ("transaction_id",)
HISTORY_FEATURES = (
    "time_since_last_txn",
    "avg_amount_7d",
    "max_amount_24h",
    "new_device_flag",
    "geo_switch_flag",
)
# The mean's numerator and denominator are stored too, so that means can be compared exactly.
STORED_FEATURE_COLUMNS = (
    "transaction_id",
    "customer_id",
    *HISTORY_FEATURES,
    "trailing_total",
    "trailing_rows",
)
_TIE_BREAKER_COLUMNS = (
    "reported_age" if name == "customer_age" else name
    for name in CLEAN_COLUMNS
    if name not in ID
)
_VERSION_ORDER = tuple(dict.fromkeys(["transaction_datetime", *_TIE_BREAKER_COLUMNS]))


def get_latest_valid_records(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid record per transaction. `reported_age` keeps the original age for later tie-breaking."""
    latest_df = cleaning.get_latest_versions(
        cleaning.filter_valid_records(raw).select(*CLEAN_COLUMNS, *within), within
    )
    return cleaning.nullify_implausible_age(
        latest_df.withColumn("reported_age", F.col("customer_age"))
    )


def newest_among(clean: DataFrame) -> DataFrame:
    """Deduplicate `get_latest_valid_records` output across batches, keeping each transaction's latest version."""
    return greatest_per_key(clean, ID, _VERSION_ORDER)


def get_affected_history(history: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the `history` rows that share a transaction id or customer with `incoming_df`, in a single scan.

    Rows with a matching transaction id are flagged as `contested`. The others serve only as context and keep
    just their `HISTORY_INPUTS`. `incoming_df` should be materialized.
    """
    ids, customers = (
        incoming_df.select(name).distinct() for name in (*ID, "customer_id")
    )
    remaining_columns = F.when(
        F.col("_same_id"), F.struct(*history.drop(*HISTORY_INPUTS).columns)
    ).alias("_rest")
    flagged_df = join_null_safe(
        history, ids.withColumn("_same_id", F.lit(True)), ID, "left"
    ).select(*HISTORY_INPUTS, remaining_columns)
    flagged_df = lookup(
        flagged_df,
        customers.withColumn("_same_customer", F.lit(True)),
        ["customer_id"],
        stored=incoming_df,
    )
    affected_df = flagged_df.withColumn("contested", F.isnotnull("_rest")).filter(
        "contested OR _same_customer"
    )
    return affected_df.select(*HISTORY_INPUTS, "_rest.*", "contested")


def to_export_schema(clean: DataFrame) -> DataFrame:
    """Convert `get_latest_valid_records` output to the clean export schema."""
    return cleaning.with_timestamp_text(clean).drop("reported_age")


def build_version_history(incoming_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each transaction's successive versions, with `replaced_in` set to the superseding batch, if any.

    The stored version comes first, with a null `load_batch_id`, followed by each incoming record that outranks
    all earlier ones. Exact duplicates are dropped. There is one incoming record per id and batch, which bounds
    the window size.
    """
    version_rank = F.struct(*_VERSION_ORDER)
    batch_window = Window.partitionBy(*ID).orderBy("load_batch_id")
    max_previous_rank = F.max(version_rank).over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        incoming_df.unionByName(stored, allowMissingColumns=True)
        .withColumn("_outranked", version_rank <= max_previous_rank)
        .filter("_outranked IS NOT TRUE")
        .select(
            *incoming_df.columns,
            F.lead("load_batch_id").over(batch_window).alias("replaced_in"),
        )
    )


def get_latest_incoming_versions(versions: DataFrame) -> DataFrame:
    """Return the incoming versions from `build_version_history` that have not been superseded."""
    return versions.filter("load_batch_id IS NOT NULL AND replaced_in IS NULL").drop(
        "load_batch_id", "replaced_in"
    )


def get_rows_to_upsert(incoming_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of a single batch that are new or supersede the stored row with the same id."""
    return get_latest_incoming_versions(
        build_version_history(incoming_df.withColumn("load_batch_id", F.lit(0)), stored)
    )


def _compute_features_since(
    revised_df: DataFrame, history: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute history features for `revised_df` and for `history` rows at or after their customer's `_since` time.

    Features only look back. Before that time, the last six rows per device provide all the context that
    later rows need, and each task drops the rest before the shuffle.
    """
    history = history.withColumn(
        "_wanted", F.expr("transaction_datetime >= _since")
    ).drop("_since")
    latest_first = Window.partitionBy(*within, "customer_id", "device_id").orderBy(
        *map(F.desc, HISTORY_ORDER)
    )
    lookback_df = history.filter("NOT _wanted").withColumn(
        "_place", F.row_number().over(latest_first)
    )
    feature_inputs = (
        revised_df.withColumn("_wanted", F.lit(True))
        .unionByName(history.filter("_wanted"), allowMissingColumns=True)
        .unionByName(
            lookback_df.filter(f"_place < {MEAN_ROWS}").drop("_place"),
            allowMissingColumns=True,
        )
    )
    return (
        with_history_features(materialize(feature_inputs), within)
        .filter("_wanted")
        .drop("_wanted")
    )


def recompute_affected_features(
    history: DataFrame, revised_df: DataFrame, replaced_df: DataFrame
) -> DataFrame:
    """Recompute history features for the revised rows and every `history` row they may affect.

    `replaced_df` holds the previous versions of the rows in `revised_df`.
    """
    changes_df = revised_df.select("customer_id", "transaction_datetime")
    changes_df = changes_df.unionByName(replaced_df.select(*changes_df.columns))
    earliest_changes = materialize(
        changes_df.groupBy("customer_id").agg(
            F.min("transaction_datetime").alias("_since")
        )
    )
    customer_history = lookup(
        without_keys_of(history, revised_df, ID),
        earliest_changes,
        ["customer_id"],
        "inner",
        stored=history,
    )
    return _compute_features_since(revised_df, materialize(customer_history))


def compute_point_in_time_features(
    history: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each incoming version with its history features as of the end of its own batch.

    All batches are processed in one pass: a customer's history is replicated for each `_moment` (a batch in
    which they have an incoming record), using the versions that were current then. `versions` is the
    materialized output of `build_version_history`, and `history` holds only transactions that are not in it.
    """
    incoming_df = versions.filter("load_batch_id IS NOT NULL").withColumn(
        "_moment", F.col("load_batch_id")
    )
    customer_batches = materialize(
        incoming_df.groupBy("customer_id", "_moment")
        .agg(F.min("transaction_datetime").alias("_since"))
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("_moment", "_since")).alias("_moments"))
    )
    all_versions = versions.select(*history.columns, "load_batch_id", "replaced_in")
    all_versions = all_versions.unionByName(history, allowMissingColumns=True)
    history_snapshots = (
        lookup(all_versions, customer_batches, ["customer_id"], "inner", stored=history)
        .select(*all_versions.columns, F.inline("_moments"))
        .filter(
            "(load_batch_id >= _moment) IS NOT TRUE AND (replaced_in <= _moment) IS NOT TRUE"
        )
    )
    features_df = _compute_features_since(
        incoming_df, history_snapshots, within=["_moment"]
    )
    return features_df.filter("load_batch_id = _moment").drop("_moment", "replaced_in")


def compute_new_transaction_features(
    staged_df: DataFrame, delivered_df: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build the feature matrix for transactions absent from staging, each with its earliest `load_batch_id`.

    Histories span both tables. A prefilter first removes most customers that have no new transactions.
    """
    combined_df = union_batches(staged_df, delivered_df)
    is_new = F.col("load_batch_id") > FIRST_BATCH
    first_seen = (
        combined_df.groupBy(*ID)
        .agg(F.min("load_batch_id").alias("load_batch_id"))
        .dropna()
    )
    first_seen = materialize(first_seen.filter(is_new))
    clean_df = materialize(
        cleaning.clean_for_modelling(combined_df).drop("merchant_id", "ip_address")
    )
    candidates, existing_df = split_by_candidate_keys(clean_df, first_seen, ID)
    candidates = materialize(candidates.join(first_seen, list(ID), "left"))
    all_transactions = candidates.unionByName(existing_df, allowMissingColumns=True)
    histories, _ = split_by_candidate_keys(
        all_transactions, candidates.filter(is_new), ["customer_id"]
    )
    return feature_matrix(materialize(histories), rates).filter(is_new)


def detect_feature_changes(after: DataFrame, before: DataFrame) -> DataFrame:
    """Return the rows of `after` that differ from `before`.

    `status` is "new" for a new transaction, "changed" if a feature differs, or null if only the customer
    changed or the same mean was computed over different rows.
    """
    feature_struct = F.struct(*STORED_FEATURE_COLUMNS)
    change_conditions = [
        f"{name} <> _old.{name}" for name in HISTORY_FEATURES if name != "avg_amount_7d"
    ]
    change_conditions.append(
        "trailing_total * _old.trailing_rows <> _old.trailing_total * trailing_rows"
    )
    status = F.when(F.isnull("_old"), "new").when(
        F.expr(" OR ".join(change_conditions)), "changed"
    )
    joined_df = join_null_safe(
        after, before.select(*ID, feature_struct.alias("_old")), ID, "left"
    )
    return joined_df.filter(~feature_struct.eqNullSafe(F.col("_old"))).select(
        *STORED_FEATURE_COLUMNS, status.alias("status")
    )
