"""Reason codes: the top contributing predictors, which an investigator should review first."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_COUNT = 3
# Fallback weights for use without a fitted model: the predictors that usually matter most in the random forest.
DEFAULT_WEIGHTS = {
    "previous_fraud_flag": 0.30,
    "avg_amount_7d": 0.20,
    "max_amount_24h": 0.16,
    "account_age_days": 0.13,
    "transaction_amount": 0.11,
    "is_international": 0.10,
}
# Added to every range to avoid division by zero, so that a constant predictor scales to 0.
RANGE_EPSILON = 1e-9


def minmax_scale(inputs: DataFrame, predictors: Sequence[str]) -> dict[str, Column]:
    """Return an expression per predictor that min-max scales it to [0, 1] over all rows."""
    ranges = inputs.selectExpr(
        *[
            f"array(zeroifnull(min({name})), zeroifnull(max({name})))"
            for name in predictors
        ]
    )
    return {
        name: (F.col(name) - min_value) / (max_value - min_value + RANGE_EPSILON)
        for name, (min_value, max_value) in zip(predictors, ranges.first(), strict=True)
    }


def with_top_contributions(
    df: DataFrame, contributions: Mapping[str, Column], top_n: int = REASON_COUNT
) -> DataFrame:
    """Add the names of the `top_n` largest contributions as `reason_codes`, and their values as `contribution_<rank>`.

    Ties are broken by name.
    """
    # Sorting the values alone and looking up their names afterwards is many times faster than sorting pairs.
    names = sorted(contributions)
    values = F.array(*[contributions[name] for name in names])
    # Adding zero normalises -0.0 to 0.0, so that the two sort as equal.
    ranked = df.withColumn("_values", F.transform(values, lambda value: value + 0.0))
    ranked = ranked.withColumn("_sorted", F.sort_array("_values"))
    ranks = range(1, min(top_n, len(names)) + 1)
    ranked = ranked.withColumns(
        {f"contribution_{rank}": F.element_at("_sorted", -rank) for rank in ranks}
    )
    for rank in ranks:
        offset = (
            f"IF(contribution_{rank} = contribution_{rank - 1}, _at_{rank - 1}, 0)"
            if rank > 1
            else "0"
        )
        position = f"{offset} + array_position(slice(_values, {offset} + 1, {len(names)}), contribution_{rank})"
        ranked = ranked.withColumn(f"_at_{rank}", F.expr(position).cast("int"))
    codes = F.concat_ws(
        ", ", *[F.element_at(F.lit(names), F.col(f"_at_{rank}")) for rank in ranks]
    )
    return ranked.select(
        *df.columns,
        codes.alias("reason_codes"),
        *[f"contribution_{rank}" for rank in ranks],
    )


def with_reason_codes(
    inputs: DataFrame, weights: Mapping[str, float] = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add reason codes, ranking predictors by weight times min-max scaled value.

    This is cheap but ignores the direction of an effect: a low value never yields a large contribution.
    See `shapley` for exact attributions.
    """
    scaled = minmax_scale(inputs, list(weights))
    return with_top_contributions(
        inputs, {name: scaled[name] * weight for name, weight in weights.items()}
    )
