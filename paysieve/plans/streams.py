"""Structured Streaming jobs over the input tables.

Each job processes the available files and returns its output table. Rerunning with the same output
resumes from the checkpoint. Unless a job documents otherwise, results are independent of arrival order,
micro-batch boundaries and restarts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.risk import DEFAULT_THRESHOLD
from paysieve.models.logistic import fit_logistic
from paysieve.models.predictors import model_inputs
from paysieve.models.registry import LOGISTIC_MODEL, ScoringModel
from paysieve.models.splits import train_only_split
from paysieve.operators import features, revisions
from paysieve.plans.scoring import load_or_train_model
from paysieve.plans.shared import load_modelling_rows
from paysieve.runtime import materialize, scratch_scope
from paysieve.schema import CLEAN_COLUMNS
from paysieve.sources.inputs import (
    DELIVERIES,
    LANDING_LINES,
    MODEL_SETTINGS,
    SCORE_LOG,
    STAGED,
)
from paysieve.sources.tables import AppendLog
from paysieve.sources.warehouse import DEFAULT_VERSION, Warehouse
from paysieve.streaming import alerts, ingest, scoring, state
from paysieve.streaming.runner import BEFORE_STREAM, run_stream

RECORD_MODEL = "record_only"
STREAMED_TABLE = "curated.streamed_transactions"


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage incoming lines, quarantine malformed ones and track data quality counts per file."""
    warehouse = Warehouse(spark, output)
    ingest.stage_lines(
        warehouse, "landing_lines", LANDING_LINES.stream(spark, data_dir)
    )
    return ingest.aggregate_file_counts(warehouse)


def streamed_transactions(warehouse: Warehouse) -> DataFrame:
    """Read the latest version of each transaction from the table maintained by `stream_clean_upsert`."""
    return revisions.newest_among(warehouse.table(STREAMED_TABLE).read()).select(
        *CLEAN_COLUMNS
    )


def stream_clean_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a clean table with the latest valid version of each transaction, regardless of arrival order.

    Version precedence depends only on record values, so micro-batches append without reading existing data.
    Versions are deduplicated on read or during compaction.
    """
    warehouse = Warehouse(spark, output)
    clean_log = AppendLog(
        warehouse.table(STREAMED_TABLE), compact=revisions.newest_among
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        clean_log.append(batch_id, revisions.get_latest_valid_records(batch_df))

    run_stream(warehouse, "clean_upsert", STAGED.stream(spark, data_dir), upsert_batch)
    return streamed_transactions(warehouse)


def stream_rule_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise rule alerts for incoming records. Duplicates alert only once, while revised records alert again."""
    warehouse = Warehouse(spark, output)
    alert_log = AppendLog(warehouse.table("marts.rule_alerts"), compact=state.by_day)
    run_stream(
        warehouse,
        "rule_alerts",
        STAGED.stream(spark, data_dir),
        partial(alerts.raise_rule_alerts, alert_log),
    )
    return alert_log.read().drop("day")


def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of one-hour sliding windows in which a customer made several transactions."""
    warehouse = Warehouse(spark, output)
    alert_table = warehouse.keyed_table(
        "marts.velocity_alerts", ["customer_id", "window_start"]
    )
    payment_log = AppendLog(
        warehouse.table("curated.velocity_payments"), compact=state.by_day
    )
    update_alerts = partial(alerts.update_velocity_alerts, payment_log, alert_table)
    run_stream(
        warehouse, "velocity_alerts", STAGED.stream(spark, data_dir), update_alerts
    )
    return alert_table.read()


def stream_customer_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each customer's current behavioural features for real-time scoring."""
    warehouse = Warehouse(spark, output)
    state_table = warehouse.keyed_table("marts.customer_state", ["customer_id"])
    update_state = partial(
        state.update_customer_state,
        state_table,
        AppendLog(warehouse.table("curated.customer_devices")),
    )
    run_stream(
        warehouse, "customer_state", STAGED.stream(spark, data_dir), update_state
    )
    return state_table.read().drop("recent_events")


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track alert volume, failures and mean score per model and day from the score stream."""
    warehouse = Warehouse(spark, output)
    monitor_table = warehouse.keyed_table(
        "marts.score_monitor", ["model_version", "transaction_date"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate a replayed micro-batch even if it is already committed, or the state store would miss its updates.
        monitor_table.upsert(batch_id, materialize(batch_df))

    stream_df = alerts.score_monitor(
        SCORE_LOG.stream(spark, data_dir), MODEL_SETTINGS.read(spark, data_dir)
    )
    run_stream(
        warehouse, "score_monitor", stream_df, upsert_batch, output_mode="update"
    )
    return monitor_table.read()


@scratch_scope()
def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Assign scores and risk bands for real-time alerting, using a saved model with record-level features.

    If the model version does not exist, it is first trained on the staging data and saved.
    """
    warehouse = Warehouse(spark, output)
    if not ScoringModel.exists(warehouse, RECORD_MODEL, version):
        clean_df = materialize(load_modelling_rows(spark, data_dir))
        fraud_rates = features.category_fraud_rates(clean_df)
        train_split = train_only_split(
            model_inputs(features.with_category_rate(clean_df, fraud_rates))
        )
        classifier = fit_logistic(
            train_split, scoring.RECORD_LEVEL_PREDICTORS
        ).or_constant(train_split.train_sizes)
        ScoringModel(classifier, DEFAULT_THRESHOLD, fraud_rates).save(
            warehouse, RECORD_MODEL, version
        )

    model = ScoringModel.load(warehouse, RECORD_MODEL, version)
    score_log = AppendLog(warehouse.table("marts.record_scores"))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        score_log.append(batch_id, scoring.score_records(model, batch_df))

    run_stream(
        warehouse, "model_scoring", DELIVERIES.stream(spark, data_dir), score_batch
    )
    return score_log.read()


def stream_history_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str = LOGISTIC_MODEL,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Score each transaction on arrival, using all 25 predictors and the customer history available at that time.

    Returns one row per new or revised transaction in each delivery. The staging data seeds the history and is used
    to train the model if its version does not exist. Scores depend on arrival order by design.
    """
    warehouse = Warehouse(spark, output)
    history_table = warehouse.keyed_table("curated.scoring_history", revisions.ID)
    history_table.upsert(
        BEFORE_STREAM, revisions.get_latest_valid_records(STAGED.read(spark, data_dir))
    )
    staged_df = revisions.to_export_schema(history_table.changes([BEFORE_STREAM]))
    scoring_model = load_or_train_model(warehouse, model, version, lambda: staged_df)
    score_log = AppendLog(warehouse.table("marts.history_scores"))
    score_batch = partial(
        scoring.score_with_history, scoring_model, history_table, score_log
    )
    run_stream(
        warehouse, "history_scoring", DELIVERIES.stream(spark, data_dir), score_batch
    )
    return score_log.read()
