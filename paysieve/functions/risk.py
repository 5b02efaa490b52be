"""The fraud team's rules, risk bands and alert thresholds."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_AMOUNT = 10_000

# Each probability band has an exclusive lower bound and an inclusive upper bound.
BANDS = ("Low", "Medium", "High")
BAND_EDGES = (-0.01, 0.3, 0.7, 1.01)

# Default alert threshold for models without settings, and candidate thresholds for tuning (in percent).
DEFAULT_THRESHOLD = 0.59
THRESHOLD_PERCENTS = range(5, 96)


def flag(condition: Column) -> Column:
    """Return 1 if `condition` is true and 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("int")


def rule_columns(amount_threshold: int | Decimal = HIGH_AMOUNT) -> dict[str, Column]:
    """Return the three rule flags and their sum. Null inputs do not trigger a rule, and currency is ignored."""
    flags = {
        "rule_high_amount": flag(F.col("transaction_amount") > amount_threshold),
        "rule_international": flag(F.col("is_international") == 1),
        "rule_prior_fraud": flag(F.col("previous_fraud_flag") == 1),
    }
    return {**flags, "total_rule_score": sum(flags.values())}


def risk_band(
    probability_col: str = "fraud_probability", edges: tuple[float, ...] = BAND_EDGES
) -> Column:
    """Map a probability to its risk band. Invalid scores such as null, NaN or -1 map to null."""
    score = F.col(probability_col)
    band = F.when(score <= edges[0], None)
    for name, upper_edge in zip(BANDS, edges[1:], strict=True):
        band = band.when(score <= upper_edge, name)
    return band


def is_high_risk() -> Column:
    """Return whether the score is in the High band, as a range filter that supports Parquet predicate pushdown."""
    score = F.col("fraud_probability")
    return (score > BAND_EDGES[-2]) & (score <= BAND_EDGES[-1])


def is_scored() -> Column:
    """Return whether the score is a valid probability in [0, 1]."""
    return F.col("fraud_probability").between(0.0, 1.0)
