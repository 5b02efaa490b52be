"""Measure score and feature drift over time. No labels are needed, so this works before cases are resolved."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.risk import is_scored
from paysieve.functions.times import event_date, week_start
from paysieve.operators.lookups import lookup
from paysieve.operators.ordered import running_totals
from paysieve.runtime import materialize

STABILITY_BINS = 10
DRIFT_DECIMALS = 6
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_BIN_SHARE = 0.0001


def _dated_scores(scored: DataFrame) -> DataFrame:
    return scored.filter(is_scored()).select(
        event_date().alias("date"), F.col("fraud_probability").alias("score")
    )


def _comparison_week(df: DataFrame) -> Column:
    """Return each date's week start, or null for dates in the baseline (the earliest calendar month)."""
    baseline_end = df.agg(F.last_day(F.min("date")).cast("string")).first()[0]
    return F.when(
        F.col("date") > F.lit(baseline_end).cast("date"), week_start(F.col("date"))
    ).alias("week_start")


def mean_score_by_period(scored: DataFrame) -> DataFrame:
    """Return the mean probability per day, week and month. Weeks and months are rolled up from daily totals."""
    date = F.col("date")
    period_starts = {
        "day": date,
        "week": week_start(date),
        "month": F.trunc(date, "month"),
    }
    daily = (
        _dated_scores(scored)
        .groupBy("date")
        .agg(F.count("*").alias("txns"), F.sum("score").alias("total"))
    )
    return (
        daily.withColumns(period_starts)
        .unpivot(["txns", "total"], list(period_starts), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("txns").alias("scored_txns"),
            (F.sum("total") / F.sum("txns")).alias("mean_probability"),
        )
    )


def _bin_shares(bins: int) -> Column:
    """Aggregate the `bin` and `count` columns into an array of per-bin shares."""
    shares = (
        F.expr(f"sum(IF(bin = {index}, count, 0)) / sum(count)")
        for index in range(bins)
    )
    return F.array(
        *(F.greatest(share, F.lit(MIN_BIN_SHARE)) for share in shares)
    ).alias("shares")


def _psi() -> Column:
    """Compute the population stability index (PSI) of `shares` against `baseline`."""
    terms = F.zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term).alias("psi")


def stability_index(scored: DataFrame, bins: int = STABILITY_BINS) -> DataFrame:
    """Compute each week's PSI against the first month. A score on a bin edge falls in the lower bin."""
    bin_index = sum(
        (F.col("score") > edge / bins).cast("int") for edge in range(1, bins)
    )
    histogram = materialize(
        _dated_scores(scored).groupBy("date", bin_index.alias("bin")).count()
    )
    periods = histogram.groupBy(_comparison_week(histogram)).agg(
        F.sum("count").alias("scored_txns"), _bin_shares(bins)
    )
    return (
        periods.filter("week_start IS NOT NULL")
        .withColumn(
            "baseline", periods.filter("week_start IS NULL").select("shares").scalar()
        )
        .select("week_start", "scored_txns", _psi())
    )


def _ks_statistics(
    counts: DataFrame, within: Sequence[str], sample_col: str
) -> DataFrame:
    """Compute each sample's `size` and exact two-sample Kolmogorov-Smirnov distance from the baseline.

    `counts` is materialized, with a `count` per `value` and `sample_col` (null for the baseline). A sample's empirical
    CDF is flat between its values, so the maximum difference occurs at or just before one of them. The baseline CDF
    is therefore evaluated at those values in one pooled ranking, instead of being replicated for each sample.
    """
    in_baseline = F.isnull(sample_col)
    group_keys = [*within, sample_col]
    sizes = counts.groupBy(*group_keys).agg(F.sum("count").alias("size"))
    sizes = sizes.withColumn(
        "baseline",
        F.max(F.when(in_baseline, F.col("size"))).over(Window.partitionBy(*within)),
    )

    # Sort each baseline value both before and after equal sample values to get the <= and < cumulative counts.
    sides = F.explode(F.when(in_baseline, F.lit([-1, 1])).otherwise(F.lit([0])))
    pooled = running_totals(
        counts.withColumn("side", sides),
        within,
        ["value", "side", sample_col],
        txns=F.sum("count"),
        up_to=F.expr("sum(IF(side = -1, count, 0))"),
        below=F.expr("sum(IF(side = 1, count, 0))"),
    )
    order_columns = ["value", "running_up_to", "running_below"]
    sample_counts = materialize(
        pooled.filter("side = 0").select(*group_keys, *order_columns, "txns")
    )
    cdf_diff = F.greatest(
        F.expr("abs(running_txns / size - running_up_to / baseline)"),
        F.expr("abs((running_txns - txns) / size - running_below / baseline)"),
    )
    cumulative = running_totals(
        sample_counts, group_keys, order_columns, txns=F.sum("txns")
    )
    joined = lookup(cumulative, materialize(sizes), group_keys, stored=sample_counts)
    return joined.groupBy(*group_keys, "size").agg(
        F.max(cdf_diff).alias("ks_distance"), F.max("baseline").alias("baseline")
    )


def ks_distance(scored: DataFrame) -> DataFrame:
    """Compute each week's exact two-sample Kolmogorov-Smirnov distance from the first month."""
    scores = _dated_scores(scored)
    counts = materialize(
        scores.groupBy(_comparison_week(scores), F.col("score").alias("value")).count()
    )
    ks_stats = _ks_statistics(counts, [], "week_start")
    return ks_stats.selectExpr(
        "week_start", "size AS scored_txns", "baseline AS baseline_txns", "ks_distance"
    )


def _quantile_edges(baseline: DataFrame, bins: int) -> DataFrame:
    """Return each feature's distinct bin edges: the smallest values whose CDF reaches k / bins, for 0 < k < bins."""
    cumulative = running_totals(baseline, ["feature"], ["value"], txns=F.sum("count"))
    sizes = F.broadcast(baseline.groupBy("feature").agg(F.sum("count").alias("size")))
    is_bin_edge = f"least({bins} * running_txns DIV size, {bins - 1}) > {bins} * (running_txns - txns) DIV size"
    edges = cumulative.join(sizes, "feature").filter(is_bin_edge)
    return edges.groupBy("feature").agg(F.collect_list("value").alias("edges"))


def column_drift(
    baseline: DataFrame,
    current: DataFrame,
    sample_col: str,
    columns: Sequence[str],
    bins: int = STABILITY_BINS,
) -> DataFrame:
    """Measure drift from the baseline for each column (`feature`) and each `sample_col` group in `current`.

    Values are rounded to six decimals. `psi` uses right-closed bins at the baseline's exact quantiles, and
    `ks_distance` is exact. An empty baseline returns no rows. Broadcast tables have only one row per feature.
    """
    combined = current.select(sample_col, *columns).unionByName(
        baseline.select(*columns), allowMissingColumns=True
    )
    # Rounding is slow, so aggregate identical values first.
    raw_counts = (
        combined.unpivot(sample_col, list(columns), "feature", "value")
        .groupBy("feature", sample_col, "value")
        .count()
    )
    rounded = raw_counts.groupBy(
        "feature", sample_col, F.round("value", DRIFT_DECIMALS).alias("value")
    )
    counts = materialize(rounded.agg(F.sum("count").alias("count")))

    edges = F.broadcast(_quantile_edges(counts.filter(F.isnull(sample_col)), bins))
    binned = counts.join(edges, "feature").withColumn(
        "bin", F.expr("size(filter(edges, edge -> edge < value))")
    )
    shares = materialize(binned.groupBy("feature", sample_col).agg(_bin_shares(bins)))
    expected = F.broadcast(
        shares.filter(F.isnull(sample_col)).selectExpr("feature", "shares AS baseline")
    )
    psi_values = shares.join(expected, "feature").select("feature", sample_col, _psi())
    metrics = _ks_statistics(counts, ["feature"], sample_col).join(
        psi_values, ["feature", sample_col]
    )
    return metrics.selectExpr(
        sample_col, "feature", "size AS txn_count", "psi", "ks_distance"
    )
