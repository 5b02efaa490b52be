"""Score streaming records with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.risk import flag, risk_band
from paysieve.models.predictors import model_inputs
from paysieve.models.registry import ScoringModel
from paysieve.operators import features, revisions
from paysieve.operators.cleaning import nullify_implausible_age, filter_valid_records
from paysieve.runtime import materialize
from paysieve.sources.tables import KeyedTable, AppendLog

# Features available from a single record, without a history lookup.
RECORD_LEVEL_PREDICTORS = (
    "transaction_amount",
    "customer_age",
    "account_age_days",
    "is_international",
    "previous_fraud_flag",
    "txn_hour",
    "txn_dayofweek",
    "is_weekend",
    "merchant_fraud_rate",
)


def score_records(model: ScoringModel, records: DataFrame) -> DataFrame:
    """Score each valid record using only record-level features and assign its risk band."""
    features_df = features.with_category_rate(
        nullify_implausible_age(filter_valid_records(records)), model.category_rates
    )
    passthrough_columns = [
        "load_batch_id",
        "transaction_datetime",
        "transaction_amount",
    ]
    scored_df = model.classifier.score(
        model_inputs(features_df.drop("ingestion_dt"), passthrough_columns)
    )
    band = risk_band().alias("risk_band")
    return scored_df.select(
        "transaction_id", "source.*", "fraud_label", "fraud_probability", band
    )


def score_with_history(
    model: ScoringModel,
    history: KeyedTable,
    scores: AppendLog,
    records: DataFrame,
    batch_id: int,
) -> None:
    """Score a micro-batch's new and revised transactions with the full model, then upsert them into `history`.

    Features are point-in-time correct: they match a batch run over all data up to and including the record's load
    batch, late records included. Duplicate and stale records are not rescored, and scores are never updated.
    """
    if not history.pending([batch_id]):
        return
    incoming_df = materialize(
        revisions.get_latest_valid_records(records, within=["load_batch_id"])
    )
    affected_df = materialize(
        revisions.get_affected_history(history.read(), incoming_df)
    )
    versions_df = materialize(
        revisions.build_version_history(
            incoming_df, affected_df.filter("contested").drop("contested")
        )
    )
    context_df = affected_df.filter("NOT contested").select(*features.HISTORY_INPUTS)
    point_in_time_df = materialize(
        revisions.compute_point_in_time_features(context_df, versions_df)
    )
    features_df = features.with_category_rate(
        revisions.to_export_schema(point_in_time_df), model.category_rates
    )

    passthrough_columns = [
        "load_batch_id",
        "customer_id",
        "transaction_datetime",
        "transaction_amount",
    ]
    inputs_df = model_inputs(
        features_df.withColumns(features.calendar_features()),
        [*passthrough_columns, *revisions.HISTORY_FEATURES],
    )
    scored_df = model.classifier.score(inputs_df).select(
        "transaction_id",
        "source.*",
        "fraud_label",
        "fraud_probability",
        risk_band().alias("risk_band"),
        flag(F.col("fraud_probability") >= model.threshold).alias("alert"),
    )
    scores.append(batch_id, scored_df)
    history.upsert(batch_id, revisions.get_latest_incoming_versions(versions_df))
