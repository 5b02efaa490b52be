"""Helpers for comparing Spark results with each other and with reference SQL queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from paysieve.plans import definitions
from tests.samples import TABLES, make_arrow_table

SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def query(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` on the input tables in DuckDB and return the result's Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for name, table in TABLES.items():
            path = Path(table.path(data_dir))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
            else:
                connection.register(name, make_arrow_table(name, []))
        result = connection.sql(sql)
        spark_types = [
            SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def run_reference_query(query_name: str, data_dir: str) -> list[dict]:
    dtypes, rows = query(definitions.sql(query_name), data_dir)
    return [dict(zip(dict(dtypes), row, strict=True)) for row in rows]


def _in_order(rows: Iterable[Sequence]) -> list[Sequence]:
    def sort_key(row: Sequence) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return [
            "" if isinstance(value, float) else repr(value) for value in row
        ], floats

    return sorted(rows, key=sort_key)


def _values_match(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12)
    return first == second


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a tolerance."""
    actual = _in_order(actual)
    expected = _in_order(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {tuple(row)}, wanted {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    expected_dtypes, expected_rows = query(definitions.sql(query_name), data_dir)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"got {result_df.dtypes}, wanted {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected_rows)


def values(df: DataFrame, column: str) -> list:
    return [row[0] for row in df.select(column).collect()]
