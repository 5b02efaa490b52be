"""Utilities for session setup, shared scratch storage and running Spark jobs concurrently."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.sources.files import HadoopFileSystem

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Without this, adaptive query execution cannot detect skew in shuffles with more than 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Jobs run many short queries, so avoid recompiling generated code and capturing Python call sites.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8
# Spark's default codec barely compresses IDs and hashes, which make up most of a transaction record.
PARQUET_OPTIONS = {"compression": "zstd"}

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. All jobs also accept an externally created session."""
    builder = SparkSession.builder.appName("paysieve").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, from `spark.checkpoint.dir` or the SparkContext.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="paysieve-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch files created in this scope on exit. Only warehouse tables are safe to use afterwards."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_scope.reset, _scratch_scope.set(cleanup_stack))
        yield


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage, deleted when the enclosing `scratch_scope` or the application exits."""
    scratch_dir = f"{get_shared_folder(spark)}/paysieve-scratch-{uuid4().hex}"
    cleanup = HadoopFileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    if cleanup_stack := _scratch_scope.get():
        cleanup_stack.callback(cleanup)
    return f"{scratch_dir}/data"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and return a DataFrame backed by those files.

    The result survives executor loss, supports column pruning in later passes and gives
    Spark accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize `rows` for reuse, unless the plan contains only scans, projections, filters and unions."""
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    plan_nodes = re.findall(r"^[ :+-]*(\w+)", plan, re.MULTILINE)
    return (
        rows
        if {"Relation", "Project", "Filter", "Union"}.issuperset(plan_nodes)
        else materialize(rows)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on the source files, without running a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently[K, V](
    spark: SparkSession, jobs: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
        return {name: future.result() for name, future in futures.items()}
