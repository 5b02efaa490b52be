"""Export tables with all columns as strings to the Spark catalog or an external database for reporting tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.text import as_text
from paysieve.sources.warehouse import Warehouse

MAX_TEXT_LENGTH = 255


def split_text_rows(
    df: DataFrame, max_length: int = MAX_TEXT_LENGTH
) -> tuple[DataFrame, DataFrame]:
    """Cast all columns to strings and split the rows into those within `max_length` and those that would be truncated."""
    text_df = df.select(*[as_text(field).alias(field.name) for field in df.schema])
    lengths = [F.length(name) for name, dtype in df.dtypes if dtype == "string"]
    is_oversized = F.array_max(F.array(F.lit(0), *lengths)) > max_length
    return text_df.filter(~is_oversized), text_df.filter(is_oversized)


def publish_text_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite `marts.<name>` with `df` cast to strings, and return the registered catalog table.

    Rows with oversized values go to `quarantine.<name>`. They are computed only if the export has fewer rows than `df`.
    """
    valid_df, oversized_df = split_text_rows(df)
    draft = warehouse.table(f"marts.{name}").draft(valid_df)
    warehouse.publish(
        f"quarantine.{name}",
        oversized_df if draft.rows.count() < df.count() else oversized_df.limit(0),
    )
    draft.commit()
    catalog_name = warehouse.register(f"marts.{name}")
    exported_df = warehouse.spark.table(catalog_name)
    warehouse.report(
        f"export_{name}", table=catalog_name, exported_rows=exported_df.count()
    )
    return exported_df


def export_text_to_database(
    df: DataFrame,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    connections: int = 16,
) -> DataFrame:
    """Overwrite a JDBC table with `df` cast to strings, and return the rows rejected for oversized values."""
    valid_df, oversized_df = split_text_rows(df)
    column_types = ", ".join(
        f"{name} VARCHAR({MAX_TEXT_LENGTH})" for name in df.columns
    )
    jdbc_properties = {
        "createTableColumnTypes": column_types,
        "batchsize": "10000",
        **(options or {}),
    }
    valid_df.repartition(connections).write.jdbc(
        url, table, mode="overwrite", properties=jdbc_properties
    )
    return oversized_df
