"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysieve.llm import arrays
from paysieve.llm.text import CHUNK_BYTES, TextBatch, chunk_slices, text_chunks
from paysieve.runtime import new_scratch_path, scratch_scope

# Documents are keyed by id and text hash, to distinguish rows that share an id.
KEY = ["id", "version"]
# Replaces a null `doc_id` so that it sorts last.
NULL_ID_SENTINEL = (1 << 63) - 1

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep row groups small: a row can be megabytes in size, and a reader may load a whole row group at once.
_STORE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_COUNT_BUFFER_ROWS = 1 << 20

Columns = Sequence[np.ndarray | pa.Array | list]


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to a new `path` or shared scratch space and read them back, so the result survives executor loss.

    The upstream shuffle files are no longer needed, so Spark is told to clean them up immediately.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.options(**_STORE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def store_and_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Store the result of `build_df` and delete its intermediate scratch files."""
    path = new_scratch_path(spark)
    with scratch_scope():
        return store(build_df(), path)


def key_columns() -> list[Column]:
    id_col = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL))
    return [id_col.alias("id"), F.xxhash64("text").alias("version")]


def as_doc_id(column: str | Column) -> Column:
    return F.nullif(column, F.lit(NULL_ID_SENTINEL))


def temp_column_name() -> str:
    return f"_{uuid4().hex}"


def join_results(
    docs: DataFrame, results: DataFrame, how: str = "left", *, once: bool = False
) -> DataFrame:
    """Join `results`, which must have one row per `KEY`, onto `docs`. If `once` is set, deduplicate by `KEY`."""
    join_keys = [temp_column_name() for _ in KEY]
    result_col = temp_column_name()
    value_cols = [name for name in results.columns if name not in KEY]
    joined = docs.withColumns(dict(zip(join_keys, key_columns(), strict=True))).join(
        results.select(*KEY, F.struct(*value_cols)).toDF(*join_keys, result_col),
        join_keys,
        how,
    )
    if once:
        row_num_col = temp_column_name()
        joined = joined.withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)),
        )
        joined = joined.where(F.col(row_num_col) == 1).drop(row_num_col)
    return joined.withColumns(
        {name: F.col(result_col)[name] for name in value_cols}
    ).drop(*join_keys, result_col)


def _arrow_schema(spark: SparkSession, schema_ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Also set a small Arrow batch size unless the session has one."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    typed_columns = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_columns, schema=schema)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns."""
    schema = _arrow_schema(rows.sparkSession, schema_ddl)
    return rows.mapInArrow(
        lambda batches: (_batch(columns, schema) for columns in func(batches)),
        schema_ddl,
    )


def map_groups(
    rows: DataFrame, key: str, func: Callable[[int, pa.Table], Columns], schema_ddl: str
) -> DataFrame:
    """Run `applyInArrow` with a function that returns plain columns. The caller must bound the group size."""
    schema = _arrow_schema(rows.sparkSession, schema_ddl)
    return rows.groupBy(key).applyInArrow(
        lambda keys, group: pa.table(_batch(func(keys[0].as_py(), group), schema)),
        schema_ddl,
    )


def annotate(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema_ddl: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the `schema_ddl` columns computed by `func(texts, *inputs)`. Only `text` and `inputs` are sent to Python."""
    schema = _arrow_schema(docs.sparkSession, schema_ddl)

    @F.arrow_udf(StructType.fromDDL(schema_ddl))
    def evaluate(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = (
            func(TextBatch(texts[chunk]), *(column[chunk] for column in extra_columns))
            for chunk in chunk_slices(texts, chunk_bytes)
        )
        return pa.concat_arrays(
            [_batch(result, schema).to_struct_array() for result in results]
        )

    # Wrap the UDF in `explode` so that a filter on its result does not evaluate it a second time.
    result_col = temp_column_name()
    evaluated = docs.withColumn(
        result_col, F.explode(F.array(evaluate(F.col("text").cast("string"), *inputs)))
    )
    return evaluated.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def count_keys(
    rows: DataFrame, count_chunk: Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Count the occurrences (`n`) of each 64-bit `key` per integer `group`, applying `count_chunk` to each text chunk.

    Each task pre-aggregates its keys, so frequent keys do not skew the shuffle.
    """

    def merge_counts(group: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> Columns:
        keys, counts = map(np.concatenate, zip(*parts, strict=True))
        order = arrays.stable_argsort(keys)
        runs = arrays.run_offsets(keys[order])
        return (
            np.full(len(runs) - 1, group),
            keys[order[runs[:-1]]].view(np.int64),
            arrays.segment_sums(counts[order], runs),
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffers, buffered_rows = {}, 0
        for batch in batches:
            groups = batch["group"].to_numpy()
            for group in np.unique(groups):
                for texts, _ in text_chunks([batch.filter(groups == group)]):
                    keys, counts = count_chunk(texts)
                    buffers.setdefault(group, []).append((keys, counts))
                    buffered_rows += len(keys)
            if buffered_rows >= _COUNT_BUFFER_ROWS:
                yield from map(merge_counts, buffers, buffers.values())
                buffers, buffered_rows = {}, 0
        yield from map(merge_counts, buffers, buffers.values())

    partial_counts = map_partitions(
        rows.select("group", "text"), count_partition, "group int, key long, n long"
    )
    return partial_counts.groupBy("group", "key").agg(F.sum("n").alias("n"))
