"""Conversions between typed values and strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampNTZType,
)

from paysieve.functions.times import format_timestamp

# Stricter than a cast, which would also accept "NaN", "Infinity", "1d" and hexadecimal floats.
_NUMERIC_PATTERN = r"\A *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def record_hash(ts_col: Column | str) -> Column:
    """Return the audit hash: SHA-1 of the concatenated ids, amount and timestamp, treating nulls as empty strings."""
    return F.upper(
        F.sha1(
            F.concat_ws(
                "",
                "transaction_id",
                "customer_id",
                "merchant_id",
                "transaction_amount",
                ts_col,
            )
        )
    )


def as_number(field: StructField) -> Column:
    """Cast a column to a finite double. Strings must be decimal numbers; null and invalid values become 0."""
    column = F.col(field.name)
    number = column.try_cast("double")
    if isinstance(field.dataType, StringType):
        number = F.when(column.rlike(_NUMERIC_PATTERN), number)
    if isinstance(field.dataType, StringType | DoubleType | FloatType):
        number = F.when(F.abs(number) < float("inf"), number)
    return F.coalesce(number, F.lit(0.0))


def as_text(field: StructField) -> Column:
    """Cast a column to a string that round-trips to the same value. Null stays null, and NaN becomes null."""
    if isinstance(field.dataType, TimestampNTZType):
        return format_timestamp(field.name)
    column = F.col(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        column = F.when(~F.isnan(column), column)
    return column.cast("string")
