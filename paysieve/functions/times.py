"""Helpers for timestamps without a time zone. They avoid Spark's formatting and truncation functions,
which convert through the session time zone and shift timestamps that fall in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800

# Only yyyy-MM-dd HH:mm:ss is valid. A cast alone would also accept dates, fractional seconds and padding.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text_col: str) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss string column, returning null for other formats and invalid timestamps."""
    column = F.col(text_col)
    return F.when(column.rlike(_TIMESTAMP_PATTERN), column.try_cast("timestamp_ntz"))


def format_timestamp(ts_col: str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, with six decimal places if it has fractional seconds."""
    text = F.col(ts_col).cast("string")
    with_micros = F.concat_ws(
        ".",
        F.substring_index(text, ".", 1),
        F.rpad(F.substring_index(text, ".", -1), 6, "0"),
    )
    return F.when(text.contains("."), with_micros).otherwise(text)


def epoch_seconds(ts_col: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (F.col(ts_col) - F.expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    return F.expr(_EPOCH) + seconds.cast("interval second")


def floor_to(seconds: Column, step: int) -> Column:
    """Round `seconds` down to a multiple of `step`, including negative (pre-1970) values."""
    return seconds - F.pmod(seconds, F.lit(step))


def event_date() -> Column:
    return F.to_date("transaction_datetime")


def week_number(date: Column) -> Column:
    """Return the week of the year (1 to 54). Week 1 starts on 1 January, and later weeks start on Sunday."""
    return F.ceil((F.dayofyear(date) - F.dayofweek(date)) / 7).cast("int") + 1


def week_start(date: Column) -> Column:
    """Return the Sunday on or before `date`."""
    return F.date_sub(date, F.dayofweek(date) - 1)
