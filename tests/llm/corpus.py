"""Small test corpora. All texts, insults and chat turns in this directory are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paysieve.llm import queries
from paysieve.llm.text import TextBatch
from paysieve.runtime import create_small_dataframe
from tests.comparison import assert_same_rows

LONG_DOCUMENT_TEXT = " ".join(
    f"long{i}" + ".\n" * (i % 17 == 0) for i in range(130_000)
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "word",
    "123 !!",
    "ÉÀ ß İ \x00\x1c a b 雑貨 \U0001f4b3\n\n",
]
EDGE_CASE_TEXTS += ["x" * 5000, "a " * 900]
# Covers a duplicate row, different texts with the same ID, a null ID and a text spanning multiple chunks.
EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, LONG_DOCUMENT_TEXT], 9000),
    *[(9100, "one row that is here twice")] * 2,
    (9100, "another text under that id"),
    (None, "a text without an id"),
]


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_text_batch(texts: Iterable[str | None]) -> TextBatch:
    return TextBatch(pa.array(list(texts), pa.string()))


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    extra_schema: str = "",
    clashing: Iterable[str] = (),
) -> DataFrame:
    """Build documents with ID, text and `extra_schema` fields, plus columns that collide with operator-internal names."""
    colliding_columns = dict.fromkeys(
        ["id", "version", "group", "key", "label", "size", "a.b", *clashing]
    )
    df = create_small_dataframe(
        spark, rows, "doc_id long, text string" + extra_schema
    ).repartition(3)
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in colliding_columns))


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, label int")


def assert_rows_preserved(result_df: DataFrame, input_rows: Sequence[Sequence]) -> None:
    """Assert that each input row appears exactly once with its original columns unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    actual_rows = result_df.select("doc_id", "text", "id", "version", "`a.b`").collect()
    assert_same_rows(
        actual_rows, [(*row[:2], "own", "own", "own") for row in input_rows]
    )


def assert_matches_sql(spark: SparkSession, query_name: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.definition(query_name))
        result_df = getattr(queries, query_name)(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
