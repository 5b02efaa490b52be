"""Run streaming queries with exactly-once writes to warehouse tables.

Spark tracks progress in the warehouse's `checkpoints` directory and replays an incomplete micro-batch
with the same batch ID. Handlers tag their writes with that ID, so a replay overwrites or skips the output of
the first attempt. No stream uses a watermark: payments can arrive weeks late and must not be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from paysieve.runtime import scratch_scope
from paysieve.sources.files import HadoopFileSystem
from paysieve.sources.warehouse import Warehouse

# If unset, a stream processes the available data and stops. If set (e.g. "1 minute"), it keeps running.
INTERVAL_SETTING = "spark.paysieve.triggerInterval"
# Micro-batch IDs start at 0. Negative IDs mark the initial state and the empty placeholder batch used until a file arrives.
BEFORE_STREAM, NOTHING_YET = -2, -1


def run_stream(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    once: bool = False,
) -> None:
    """Call `process_batch` with each micro-batch and its ID, resuming from the checkpoint for `stream_name`.

    With `once`, the stream runs as a batch job step: it ignores the trigger interval and stops once caught up.
    If no file has ever arrived, `process_batch` receives an empty batch so that readers find empty tables.
    """
    interval = None if once else warehouse.spark.conf.get(INTERVAL_SETTING, None)
    checkpoint_path = warehouse.path(f"checkpoints.{stream_name}")
    query = (
        stream_df.writeStream.foreachBatch(scratch_scope()(process_batch))
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not HadoopFileSystem(warehouse.spark, checkpoint_path).glob(
        f"{checkpoint_path}/offsets/[0-9]*"
    ):
        process_batch(
            warehouse.spark.createDataFrame([], stream_df.schema).limit(0), NOTHING_YET
        )
