"""Convert a feature matrix into numeric model inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from paysieve.errors import require
from paysieve.functions.text import as_number
from paysieve.operators.features import FEATURES, HISTORY_INPUTS, calendar_features
from paysieve.schema import IDENTIFIERS, RAW_COLUMNS

LABEL = "fraud_label"
CATEGORIES = (
    "currency",
    "merchant_category",
    "payment_method",
    "channel",
    "device_type",
    "customer_region",
)
PREDICTORS = (
    *(name for name in RAW_COLUMNS if name not in (*IDENTIFIERS, LABEL)),
    *FEATURES,
    "txn_dayofweek",
)


def non_numeric_columns(features: DataFrame) -> list[str]:
    """Return the candidate predictor columns that are not numeric. Only the schema is inspected."""
    candidates = features.drop(*IDENTIFIERS, LABEL).schema
    return [
        field.name
        for field in candidates
        if not isinstance(field.dataType, NumericType)
    ]


def cast_unused_text_columns(transactions: DataFrame) -> DataFrame:
    """Cast string columns that no feature depends on to numbers, as `model_inputs` would, to reduce data size."""
    unused_fields = transactions.drop(
        *IDENTIFIERS, *HISTORY_INPUTS, "merchant_category"
    ).schema
    return transactions.withColumns(
        {
            field.name: as_number(field)
            for field in unused_fields
            if isinstance(field.dataType, StringType)
        }
    )


def expand_datetime_columns(features: DataFrame) -> DataFrame:
    """Replace whichever of `transaction_datetime` and `transaction_date` are there by their calendar parts.

    With a `transaction_date`, `txn_day` becomes the day of the month.
    """
    calendar_cols = {}
    if "transaction_datetime" in features.columns:
        calendar_cols |= calendar_features(
            F.col("transaction_datetime").try_cast("timestamp_ntz")
        )
        calendar_cols["txn_dayofweek"] = calendar_cols.pop("txn_day")
    if "transaction_date" in features.columns:
        date = F.col("transaction_date").try_cast("date")
        calendar_cols |= {"txn_month": F.month(date), "txn_day": F.dayofmonth(date)}
    return features.withColumns(calendar_cols).drop(
        "transaction_datetime", "transaction_date"
    )


def model_inputs(features: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the transaction id and label, and cast every other non-identifier column to a finite double.

    Categorical columns are not encoded, so they become 0. The original values of the `carry` columns are
    also passed through in the `source` struct.
    """
    passthrough_cols = ["transaction_id", LABEL]
    if carry:
        features = features.withColumn("source", F.struct(*carry))
        passthrough_cols.append("source")
    expanded = expand_datetime_columns(features)
    numeric_cols = [
        as_number(field).alias(field.name)
        for field in expanded.drop(*IDENTIFIERS, *passthrough_cols).schema
    ]
    return expanded.select(*passthrough_cols, *numeric_cols)


def require_complete(inputs: DataFrame, predictors: Sequence[str] = PREDICTORS) -> None:
    """Raise an error if any predictor is null, NaN or infinite."""
    all_finite = " AND ".join(
        f"abs({name}) < double('Infinity')" for name in predictors
    )
    require(
        inputs.filter(f"({all_finite}) IS NOT TRUE").isEmpty(),
        "a predictor is missing or not finite",
    )
