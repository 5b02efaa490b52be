"""Jobs that ingest delivered CSV files into staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.errors import require
from paysieve.operators.lines import FILE_COUNTS
from paysieve.sources.inputs import LANDING_LINES
from paysieve.sources.landing import land_lines, stream_landed_lines
from paysieve.sources.warehouse import Warehouse
from paysieve.streaming import ingest

EXAMPLE_ROWS = 5


def load_landing_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Stage the folder's unprocessed files, and return all records staged from files so far."""
    ingest.stage_lines(
        warehouse,
        "landing_files",
        stream_landed_lines(warehouse.spark, folder),
        once=True,
    )
    staged = warehouse.table(ingest.ACCEPTED_TABLE).read()
    row_count = staged.count()
    file_counts_df = warehouse.table(ingest.FILE_COUNTS_TABLE).read()
    totals = file_counts_df.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in FILE_COUNTS]
    ).first()
    require(
        row_count == totals.accepted_lines,
        f"{row_count} rows staged from {totals.accepted_lines} good lines",
    )
    examples = [row.asDict() for row in staged.take(EXAMPLE_ROWS)]
    warehouse.report(
        "ingestion", staged_rows=row_count, **totals.asDict(), examples=examples
    )
    return staged


def load_delivered_lines(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
    """Write delivered lines to the warehouse's `landing` folder, stage them, and reconcile line counts per file."""
    folder = warehouse.path("landing")
    land_lines(lines_df, folder)
    staged = load_landing_folder(warehouse, folder)
    counts_df = (
        lines_df.groupBy("file_name")
        .count()
        .join(ingest.aggregate_file_counts(warehouse), "file_name", "left")
    )
    incomplete_file = counts_df.filter("count > zeroifnull(total_lines)").first()
    require(
        incomplete_file is None,
        f"some lines of a file were neither accepted, rejected nor skipped: {incomplete_file}",
    )
    return staged


def ingest_landing_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load delivered files into staging using the declared schema, and quarantine malformed lines.

    A rerun loads only new lines, including those added to previously loaded files.
    """
    return load_delivered_lines(
        Warehouse(spark, output), LANDING_LINES.read(spark, data_dir)
    )
