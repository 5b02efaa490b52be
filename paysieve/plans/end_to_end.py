"""Resumable end-to-end pipeline, from file ingestion to scoring."""

from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.errors import require
from paysieve.functions.measures import amount_total
from paysieve.models.trees import FOREST, TreeSettings
from paysieve.plans import behaviour, curation, ingestion, marts, scoring, star_loads
from paysieve.runtime import run_concurrently, scratch_scope, create_small_dataframe
from paysieve.sources.inputs import LANDING_LINES, STAGED
from paysieve.sources.warehouse import Warehouse

STAGING_TABLE = "staging.transactions"

# Control totals: a table's row count and its total amount as a string (None if it has no amounts).
type Totals = list[int | str | None]


def _compute_control_totals(table: DataFrame) -> Totals:
    amount = amount_total() if "transaction_amount" in table.columns else F.lit(None)
    return list(table.agg(F.count("*"), amount.cast("string")).first())


class _PipelineRun:
    """Checkpoints a run's completed stages and their control totals in the warehouse.

    A different run ID overwrites the tables, so it invalidates the checkpoints of earlier runs.
    """

    def __init__(self, warehouse: Warehouse, run_id: int):
        self.warehouse = warehouse
        self.run_id = run_id
        self.version = f"v{run_id}"
        last_run = warehouse.reported("run")
        self._token = (
            last_run["token"]
            if last_run and last_run["run_id"] == run_id
            else uuid4().hex
        )
        warehouse.report("run", run_id=run_id, token=self._token)

    def stage(
        self,
        name: str,
        write: Callable[[], DataFrame | Mapping[str, DataFrame]],
        expected: Callable[[], Totals],
    ) -> dict[str, Totals]:
        """Run a stage unless it has already completed, and return the control totals of its output tables.

        The stage completes only if the persisted table `name` has the `expected` row count and, if given, amount.
        """
        checkpoint = self.warehouse.reported(f"stage_{name}")
        if checkpoint and checkpoint["token"] == self._token:
            return checkpoint["totals"]
        result = write()
        tables = result if isinstance(result, Mapping) else {name: result}
        totals = run_concurrently(
            self.warehouse.spark,
            {
                key: partial(_compute_control_totals, table)
                for key, table in tables.items()
            },
        )
        target = expected()
        require(
            totals[name][: len(target)] == target,
            f"{name} has totals {totals[name]} where {target} were due",
        )
        self.warehouse.report(f"stage_{name}", token=self._token, totals=totals)
        return totals


def _build_marts(run: _PipelineRun, staging: DataFrame) -> dict[str, Totals]:
    warehouse = run.warehouse

    def check_quality() -> Totals:
        log_df = curation.record_quality(warehouse, staging, run.run_id)
        return [log_df.filter("rule_name = 'clean_rows'").first().failed_count]

    def load_star() -> dict[str, DataFrame]:
        star = star_loads.load_star(
            warehouse, warehouse.table(curation.CLEAN_TABLE).read()
        )
        return {
            f"dim_{dimension.name}": table
            for dimension, table in star.dimensions.items()
        } | {"fact": star.fact}

    def write_rule_flags() -> DataFrame:
        marts.register_view(warehouse)
        return marts.publish_rule_flags(warehouse, star_loads.read_star(warehouse))

    write_clean_table = partial(
        curation.publish_clean_table, warehouse, staging, run.run_id
    )
    totals = run.stage("curated_clean", write_clean_table, expected=check_quality)
    totals |= run.stage("fact", load_star, expected=lambda: totals["curated_clean"])
    return totals | run.stage(
        "rule_flags", write_rule_flags, expected=lambda: totals["fact"]
    )


def _build_scores(
    run: _PipelineRun, staging: DataFrame, tree_settings: TreeSettings
) -> dict[str, Totals]:
    warehouse, version = run.warehouse, run.version

    def write_scores() -> DataFrame:
        matrix = warehouse.table(behaviour.FEATURE_TABLE).read(version)
        return scoring.publish_scores(warehouse, matrix, version, tree_settings)

    write_export = partial(curation.export_clean_rows, warehouse, staging, version)
    write_features = partial(behaviour.publish_features, warehouse, version)
    totals = run.stage(
        "clean_export",
        write_export,
        expected=lambda: [warehouse.reported("clean_export")["clean_rows"]],
    )
    totals |= run.stage(
        "feature_matrix", write_features, expected=lambda: totals["clean_export"]
    )
    return totals | run.stage(
        "scores", write_scores, expected=lambda: totals["feature_matrix"]
    )


@scratch_scope()
def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_id: int = 1,
    tree_settings: TreeSettings = FOREST,
) -> DataFrame:
    """Run quality checks, the star schema load, rules, features and scoring on staged records and landing files.

    Returns each table's row count and total amount, and fails if they do not reconcile between
    stages. Rerunning with the same output and run ID skips completed stages.
    """
    warehouse = Warehouse(spark, output)
    run = _PipelineRun(warehouse, run_id)
    staged = STAGED.read(spark, data_dir)

    def write_staging() -> DataFrame:
        ingested = ingestion.load_delivered_lines(
            warehouse, LANDING_LINES.read(spark, data_dir)
        )
        return warehouse.publish(STAGING_TABLE, staged.unionByName(ingested))

    def count_input_records() -> Totals:
        return [staged.count() + warehouse.reported("ingestion")["accepted_lines"]]

    totals = run.stage("staging", write_staging, expected=count_input_records)
    staging = warehouse.table(STAGING_TABLE).read()
    branches = {
        "marts": partial(_build_marts, run, staging),
        "scores": partial(_build_scores, run, staging, tree_settings),
    }
    for branch_totals in run_concurrently(spark, branches).values():
        totals |= branch_totals
    rows = [
        (name, count, amount and Decimal(amount))
        for name, (count, amount) in totals.items()
    ]
    return create_small_dataframe(
        spark, rows, "table_name string, row_count bigint, total_amount decimal(38,2)"
    )
