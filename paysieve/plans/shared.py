"""Shared loaders for the cleaned staging data that most jobs start from."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.operators import cleaning
from paysieve.schema import CLEAN_COLUMNS, EXPORT_COLUMNS
from paysieve.sources.inputs import STAGED
from paysieve.sources.warehouse import Warehouse

CLEAN_TABLE = "curated.clean_transactions"


def load_warehouse_rows(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Read the staging table and apply the warehouse cleaning rules."""
    return cleaning.clean_for_warehouse(STAGED.read(spark, data_dir), columns)


def load_analyst_rows(
    spark: SparkSession, data_dir: str, output: str | None, columns: Sequence[str]
) -> DataFrame:
    """Read `columns` from the clean table in the `output` warehouse, falling back to cleaning the staging table."""
    if output and (clean_table := Warehouse(spark, output).table(CLEAN_TABLE)).newest():
        return clean_table.read().select(*columns)
    return load_warehouse_rows(spark, data_dir, columns)


def load_modelling_rows(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Read the staging table and clean it for feature engineering and modelling."""
    return cleaning.clean_for_modelling(STAGED.read(spark, data_dir), columns)
