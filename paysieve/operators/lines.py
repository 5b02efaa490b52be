"""Parse delivered CSV lines against the declared schema.

Spark's CSV parser tolerates stray quotes and accepts numbers such as "+1" or "1e3". Payment records need
strict parsing, so each line is validated against the exact grammar instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.cleaning import (
    has_invalid_amount,
    has_invalid_timestamp,
    with_event_time,
)
from paysieve.schema import RAW_COLUMNS, RAW_FIELDS

HEADER = ",".join(RAW_COLUMNS)
STATUSES = ("accepted", "rejected", "skipped")
FILE_COUNTS = (
    "total_lines",
    *(f"{status}_lines" for status in STATUSES),
    "invalid_timestamp_rows",
    "invalid_amount_rows",
)

# Possessive quantifiers keep matching linear in the length of a line.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_NUMERIC_PATTERNS = {"int": r"\A-?\d++\z", "decimal(18,2)": r"\A-?\d++(?:\.\d\d?)?\z"}


def _split_csv_fields(line: Column) -> Column:
    """Split a line into unquoted fields, with empty fields as null. Return null if the line has a stray quote."""
    unquoted = F.transform(
        F.regexp_extract_all(
            F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
        ),
        lambda field: F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        ),
    )
    has_valid_quoting = line.rlike(
        rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)*+(?:{_CSV_FIELD_PATTERN})\z"
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, unquoted
    )
    return F.transform(fields, lambda field: F.when(field != "", field))


def _cast_field(field: Column, dtype: str) -> Column:
    return (
        F.when(field.rlike(_NUMERIC_PATTERNS[dtype]), field.try_cast(dtype))
        if dtype in _NUMERIC_PATTERNS
        else field
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line_text` into typed columns, adding a `status` and, for rejected lines, a `reject_reason`."""
    line = F.col("line_text")
    raw_values = {
        name: F.get("_fields", index) for index, name in enumerate(RAW_COLUMNS)
    }
    is_skipped = line.isin("", HEADER)
    reason = F.when(is_skipped, None).when(F.isnull("_fields"), "stray_quote")
    reason = reason.when(F.size("_fields") != len(RAW_COLUMNS), "field_count")
    for name, dtype in RAW_FIELDS.items():
        if dtype in _NUMERIC_PATTERNS:
            reason = reason.when(
                raw_values[name].isNotNull() & F.isnull(name), f"bad_{name}"
            )
    status = (
        F.when(is_skipped, "skipped")
        .when(F.isnull("reject_reason"), "accepted")
        .otherwise("rejected")
    )
    return (
        lines.withColumn("_fields", _split_csv_fields(line))
        .withColumns(
            {
                name: _cast_field(raw_values[name], dtype)
                for name, dtype in RAW_FIELDS.items()
            }
        )
        .withColumn("reject_reason", reason)
        .withColumn("status", status)
        .drop("_fields")
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter("status = 'accepted'").select(*RAW_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their original text and reject reason."""
    return parsed.filter("status = 'rejected'").drop("status", *RAW_COLUMNS)


def file_counts(parsed: DataFrame) -> DataFrame:
    """Count each file's lines by status, and its accepted records with an invalid timestamp or amount."""
    status = F.col("status")
    is_accepted = status == "accepted"
    invalid_conditions = [
        is_accepted & has_invalid_timestamp(),
        is_accepted & has_invalid_amount(),
    ]
    conditions = [
        F.lit(True),
        *(status == name for name in STATUSES),
        *invalid_conditions,
    ]
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in zip(FILE_COUNTS, conditions, strict=True)
    ]
    return with_event_time(parsed).groupBy("file_name").agg(*counts)
