"""Data quality rules for raw records. The rules are independent, so one record can fail several."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators import cleaning

RULES = (
    "invalid_timestamp",
    "invalid_amount",
    "invalid_age",
    "duplicate_id",
    "missing_keys",
)
RULE_DESCRIPTIONS = {
    "invalid_timestamp": "time is missing, or not a real time written as yyyy-MM-dd HH:mm:ss",
    "invalid_amount": "amount is missing, zero or negative",
    "invalid_age": f"age is missing or outside {cleaning.MIN_AGE}..{cleaning.MAX_AGE}; cleaning blanks it",
    "duplicate_id": "records beyond the first of their transaction id",
    "missing_keys": "customer, merchant or device id is missing; the record is kept",
    "clean_rows": "not a failure: the rows left by warehouse cleaning",
}


def build_row_level_rules() -> dict[str, Column]:
    """Return the failure condition of each row-level rule, keyed by rule name."""
    return {
        "invalid_timestamp": cleaning.has_invalid_timestamp(),
        "invalid_amount": cleaning.has_invalid_amount(),
        "invalid_age": ~cleaning.has_plausible_age().eqNullSafe(True),
        "missing_keys": F.expr(
            "customer_id IS NULL OR merchant_id IS NULL OR device_id IS NULL"
        ),
    }


def compute_quality_counts(
    raw_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with `raw_rows`, the failure count of each rule and the row counts after cleaning.

    `clean_rows` counts the rows kept by warehouse cleaning and `modelling_rows` those kept for modelling.
    All counts come from one scan and one shuffle of a few narrow columns.
    """
    rules = build_row_level_rules()
    per_transaction = (
        cleaning.with_event_time(raw_df)
        .groupBy(*group_cols, "transaction_id")
        .agg(
            F.count("*").alias("raw_rows"),
            (F.count("*") - 1).alias("duplicate_id"),
            *[F.count_if(condition).alias(name) for name, condition in rules.items()],
            F.max(cleaning.version_rank()).alias("newest"),
            F.bool_or(cleaning.is_sound()).alias("any_sound"),
        )
        .select("*", "newest.*")
    )
    return per_transaction.groupBy(*group_cols).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in ("raw_rows", *RULES)],
        F.count_if(cleaning.is_sound()).alias("clean_rows"),
        F.count_if("any_sound").alias("modelling_rows"),
    )


def build_log_entries(
    counts: DataFrame, measures: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot count columns into log rows with `rule_name`, `failed_count`, `notes` and the timestamp `qc_dt`."""
    notes = F.map_from_arrays(
        F.lit(list(RULE_DESCRIPTIONS)), F.lit(list(RULE_DESCRIPTIONS.values()))
    )
    entries = counts.unpivot(list(id_cols), list(measures), "rule_name", "failed_count")
    return entries.withColumns(
        {"notes": notes[F.col("rule_name")], "qc_dt": F.localtimestamp()}
    )


def cleaning_counters(raw_df: DataFrame) -> DataFrame:
    """Return one row of raw, invalid, duplicate and retained record counts for the modelling data."""
    return compute_quality_counts(raw_df).selectExpr(
        "raw_rows",
        "invalid_timestamp AS invalid_timestamp_rows",
        "invalid_amount AS invalid_amount_rows",
        "duplicate_id AS duplicate_transaction_id_rows",
        "modelling_rows AS clean_rows",
    )
