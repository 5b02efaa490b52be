"""Partition sizing, and bounded sampling to detect skewed groups that are too large for one task."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# A slice is a chunk of one group that is assigned to a task as a unit.
SLICE_ROWS_SETTING = "spark.paysieve.sliceRows"
DEFAULT_SLICE_ROWS = 20_000
MIN_SLICE_ROWS = 8
# Slices grow past the configured size to stay within these limits, bounding the sample and the data collected from it.
MAX_SLICES_PER_PARTITION, MAX_SLICES = 16, 50_000
SAMPLES_PER_SLICE = 32
TASK_ROWS_SETTING = "spark.paysieve.taskRows"
DEFAULT_TASK_ROWS = 100_000
SORT_ROWS_SETTING = "spark.paysieve.sortRows"
DEFAULT_SORT_ROWS = 1_000_000


@dataclass(frozen=True)
class SliceSample:
    """A sample in which `per_slice` rows represent one slice of a table with `total` rows."""

    rows: DataFrame
    per_slice: int
    total: int


def _get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Estimate the partitions needed to sort `row_count` rows in memory, or return None if the session has enough.

    Adaptive query execution coalesces small partitions, but leaves uniformly oversized ones to spill.
    """
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(SORT_ROWS_SETTING, str(DEFAULT_SORT_ROWS)))
    )
    return num_partitions if num_partitions > _get_shuffle_partitions(spark) else None


def spread(df: DataFrame, num_partitions: int | None, *keys: str) -> DataFrame:
    """Repartition by `keys` if `num_partitions` is set, replacing the shuffle a join or window on them would need."""
    return df.repartition(num_partitions, *keys) if num_partitions else df


def sample_slices(df: DataFrame, min_rows: int = 0) -> SliceSample | None:
    """Sample a materialized DataFrame with at least `min_rows` per slice, or return None if it fits in one slice."""
    spark, row_count = df.sparkSession, df.count()
    target_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    num_partitions = estimate_sort_partitions(
        spark, row_count
    ) or _get_shuffle_partitions(spark)
    max_slices = min(MAX_SLICES, MAX_SLICES_PER_PARTITION * num_partitions) / max(
        1, min_rows / SAMPLES_PER_SLICE
    )
    slice_rows = max(
        target_slice_rows, MIN_SLICE_ROWS, min_rows, math.ceil(row_count / max_slices)
    )
    if row_count <= slice_rows:
        return None
    samples_per_slice = min(max(SAMPLES_PER_SLICE, min_rows), slice_rows)
    return SliceSample(
        df.sample(fraction=samples_per_slice / slice_rows, seed=0),
        samples_per_slice,
        row_count,
    )


def estimate_explode_partitions(materialized_df: DataFrame) -> int:
    """Estimate the partition count for a step that explodes each row into several and holds them in memory.

    Spark sizes partitions by shuffle bytes, which are a poor predictor of such a step's memory usage.
    """
    spark = materialized_df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(materialized_df.count() / rows_per_task),
    )
