"""Exact isotonic calibration of scores against observed fraud.

The curve is fitted with the pool adjacent violators algorithm (PAVA), which merges adjacent scores whose fraud rates
do not increase. Merge order does not matter, so blocks of consecutive scores are pooled independently and then merged
hierarchically. Pooled rates within a block are strictly increasing, so n rows yield at most about n ** (2 / 3) pools.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.measures import is_fraud
from paysieve.functions.risk import is_scored
from paysieve.operators.evaluation import filter_evaluable
from paysieve.operators.ordered import running_sums, running_totals
from paysieve.runtime import materialize

BLOCK_ROWS = 500_000
_BLOCKS_PER_MERGE = 64


def fit_isotonic_curves(scored: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Fit a step function per `model_version`. Each step starts at `score` and has probability `fraud` / `txns`."""

    def pool_violators(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("score")
        pools: list[tuple[int, int, int]] = []
        for start, (txns, fraud) in enumerate(
            zip(block.txns.tolist(), block.fraud.tolist(), strict=True)
        ):
            while pools and pools[-1][2] * txns >= fraud * pools[-1][1]:
                start, prev_txns, prev_fraud = pools.pop()
                txns, fraud = txns + prev_txns, fraud + prev_fraud
            pools.append((start, txns, fraud))
        starts, txns, fraud = map(list, zip(*pools, strict=True))
        return block.iloc[starts].assign(txns=txns, fraud=fraud)

    evaluable = filter_evaluable(scored).select(
        "model_version", F.col("fraud_probability").alias("score"), "fraud_label"
    )
    score_counts = running_totals(
        evaluable,
        ["model_version"],
        ["score"],
        txns=F.count("*"),
        fraud=F.count_if(is_fraud()),
    )
    pools = score_counts.selectExpr(
        "model_version", "score", "txns", "fraud", "running_txns - txns AS rows_before"
    )
    block_sizes = [block_rows]
    row_count = evaluable.count()
    while block_sizes[-1] < row_count:
        block_sizes.append(block_sizes[-1] * _BLOCKS_PER_MERGE)
    for size in block_sizes:
        pools = pools.groupBy(
            "model_version", F.expr(f"rows_before DIV {size}")
        ).applyInPandas(pool_violators, pools.schema)
    return pools.drop("rows_before")


def calibrate_scores(scored: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute `calibrated_probability` and `expected_loss` per row; null if the score is invalid or the model has no curve.

    Curve steps are encoded as deltas of `txns` and `fraud` and sorted together with the rows, so a running sum assigns
    each row its exact step, regardless of tied scores.
    """
    score_window = Window.partitionBy("model_version").orderBy("score")
    deltas = materialize(
        fit_isotonic_curves(scored, block_rows).select(
            "model_version",
            F.when(F.lag("score").over(score_window).isNull(), -1.0)
            .otherwise(F.col("score"))
            .alias("fraud_probability"),
            F.lit(False).alias("is_row"),
            *(
                (F.col(name) - F.lag(name, default=0).over(score_window)).alias(name)
                for name in ("txns", "fraud")
            ),
        )
    )
    columns = [
        "transaction_id",
        "model_version",
        "fraud_label",
        "transaction_amount",
        "fraud_probability",
    ]
    transactions = scored.withColumn(
        "fraud_probability", F.when(is_scored(), F.col("fraud_probability"))
    ).select(*columns)
    combined = transactions.withColumn("is_row", F.lit(True)).unionByName(
        deltas, allowMissingColumns=True
    )
    sort_keys = ["fraud_probability", "is_row", "transaction_id"]
    with_step_counts = running_sums(
        combined, ["model_version"], sort_keys, ["txns", "fraud"]
    ).where("is_row")
    probability = F.col("fraud") / F.col("txns")
    loss = probability * F.col("transaction_amount")
    return with_step_counts.select(
        *columns,
        probability.alias("calibrated_probability"),
        loss.alias("expected_loss"),
    )
