"""Data quality and cleaning jobs for staged records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators import cleaning, quality
from paysieve.operators.deliveries import batch_ids
from paysieve.plans.shared import CLEAN_TABLE
from paysieve.runtime import run_concurrently, materialize, scratch_scope
from paysieve.sources.inputs import DELIVERIES, STAGED
from paysieve.sources.warehouse import DEFAULT_VERSION, Warehouse

QUALITY_LOG = "curated.quality_log"
CLEAN_EXPORT = "clean_transactions"


def _write_quality_log(
    warehouse: Warehouse,
    run_id: int,
    section: str,
    counts: DataFrame,
    metrics: Sequence[str],
) -> None:
    entries = quality.build_log_entries(
        counts.withColumn("qc_run_id", F.lit(run_id).cast("int")),
        metrics,
        ["qc_run_id"],
    )
    warehouse.table(QUALITY_LOG).put(f"{run_id}-{section}", entries)


def record_quality(warehouse: Warehouse, raw: DataFrame, run_id: int) -> DataFrame:
    """Write a run's rule results and clean row count to the quality log, and return the persisted entries."""
    counts = materialize(quality.compute_quality_counts(raw))
    _write_quality_log(warehouse, run_id, "rules", counts, quality.RULES)
    _write_quality_log(warehouse, run_id, "cleaning", counts, ["clean_rows"])
    return warehouse.table(QUALITY_LOG).read().filter(F.col("qc_run_id") == run_id)


def publish_clean_table(warehouse: Warehouse, raw: DataFrame, run_id: int) -> DataFrame:
    """Overwrite the warehouse's clean table and log its row count under `run_id`."""
    clean = warehouse.publish(
        CLEAN_TABLE, cleaning.with_lineage(cleaning.clean_for_warehouse(raw))
    )
    _write_quality_log(
        warehouse,
        run_id,
        "cleaning",
        clean.agg(F.count("*").alias("clean_rows")),
        ["clean_rows"],
    )
    warehouse.report("curated_clean", raw_rows=raw.count(), clean_rows=clean.count())
    return clean


def export_clean_rows(warehouse: Warehouse, raw: DataFrame, version: str) -> DataFrame:
    """Export the clean modelling rows as versioned CSV, report cleaning counts, and return the persisted rows."""
    results = run_concurrently(
        warehouse.spark,
        {
            "export": lambda: warehouse.export(CLEAN_EXPORT).put(
                version, cleaning.clean_for_modelling(raw)
            ),
            "counters": lambda: quality.cleaning_counters(raw).first(),
        },
    )
    warehouse.report("clean_export", version=version, **results["counters"].asDict())
    return results["export"]


@scratch_scope()
def quality_check_run(
    spark: SparkSession, data_dir: str, output: str | None = None, run_id: int = 1
) -> DataFrame:
    """Evaluate the five quality rules, count the clean rows, and write the results to the quality log.

    Rerunning with the same run ID overwrites only that run's entries.
    """
    log_df = record_quality(
        Warehouse(spark, output), STAGED.read(spark, data_dir), run_id
    )
    return log_df.select("qc_run_id", "rule_name", "failed_count")


def quality_log_by_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Log quality results per batch, so that failures can be tracked across loads.

    Rechecking a batch overwrites only that batch's entries.
    """
    deliveries = DELIVERIES.read(spark, data_dir)
    load_times = deliveries.groupBy("load_batch_id").agg(
        F.max("ingestion_dt").alias("ingestion_dt")
    )
    counts = quality.compute_quality_counts(
        deliveries, ["load_batch_id"]
    ).withColumnRenamed("raw_rows", "batch_rows")
    batch_cols = ["load_batch_id", "ingestion_dt", "batch_rows"]
    entries = materialize(
        quality.build_log_entries(
            counts.join(load_times, "load_batch_id"), quality.RULES, batch_cols
        )
    )

    log_table = Warehouse(spark, output).table("curated.delivery_quality_log")
    for batch_id in batch_ids(entries):
        log_table.put(batch_id, entries.filter(F.col("load_batch_id") == batch_id))
    log_df = log_table.read() if log_table.newest() else entries
    return log_df.select(
        "load_batch_id", "rule_name", "ingestion_dt", "batch_rows", "failed_count"
    )


def curated_clean(
    spark: SparkSession, data_dir: str, output: str | None = None, run_id: int = 1
) -> DataFrame:
    """Overwrite the clean table with each transaction's latest record, unless its timestamp or amount is invalid."""
    return publish_clean_table(
        Warehouse(spark, output), STAGED.read(spark, data_dir), run_id
    ).drop("ingestion_dt")


def clean_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Export each transaction's latest valid record as a versioned CSV dataset for modelling."""
    return export_clean_rows(
        Warehouse(spark, output), STAGED.read(spark, data_dir), version
    )


def cleaning_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, invalid and retained records when cleaning for modelling, without writing anything."""
    return quality.cleaning_counters(STAGED.read(spark, data_dir))


@scratch_scope()
def rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every staged record that warehouse cleaning removes, with its rejection reason."""
    rejected = cleaning.rejected_records(STAGED.read(spark, data_dir))
    return Warehouse(spark, output).publish("quarantine.rejected_records", rejected)


def cleaner_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions kept for modelling but excluded from the warehouse, to reconcile their row counts."""
    return cleaning.cleaner_disagreement(STAGED.read(spark, data_dir))
