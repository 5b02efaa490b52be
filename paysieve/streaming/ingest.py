"""Streaming ingestion of raw lines into the staging layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators import lines
from paysieve.runtime import cached, run_concurrently
from paysieve.sources.warehouse import Warehouse
from paysieve.streaming.runner import run_stream

ACCEPTED_TABLE = "staging.delivered_transactions"
REJECTED_TABLE = "quarantine.malformed_lines"
FILE_COUNTS_TABLE = "staging.file_counts"


def stage_lines(
    warehouse: Warehouse, stream_name: str, stream_df: DataFrame, once: bool = False
) -> None:
    """Append well-formed lines and per-file line counts to staging, and malformed lines to quarantine."""

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(lines.parse_lines(batch_df)) as parsed_df:
            outputs = {
                ACCEPTED_TABLE: lines.get_accepted_records(parsed_df),
                REJECTED_TABLE: lines.rejected_lines(parsed_df),
                FILE_COUNTS_TABLE: lines.file_counts(parsed_df),
            }
            tag = f"{stream_name}.{batch_id}"
            write_tasks = {
                table: partial(warehouse.table(table).put, tag, df)
                for table, df in outputs.items()
            }
            run_concurrently(warehouse.spark, write_tasks)

    run_stream(
        warehouse,
        stream_name,
        stream_df.select("file_name", "line_text"),
        stage_batch,
        once=once,
    )


def aggregate_file_counts(warehouse: Warehouse) -> DataFrame:
    """Sum each file's line counts across all micro-batches."""
    counts_df = warehouse.table(FILE_COUNTS_TABLE).read()
    return counts_df.groupBy("file_name").agg(
        *[F.sum(column).alias(column) for column in lines.FILE_COUNTS]
    )
