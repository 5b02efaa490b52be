"""Time window features are computed across more partitions as payment volume grows."""

from pyspark.sql import functions as F

from paysieve.operators import time_windows
from paysieve.operators.skew import TASK_ROWS_SETTING
from tests.comparison import values


def test_events_per_partition_are_bounded(spark, configure, monkeypatch):
    configure(TASK_ROWS_SETTING, 100)
    original_fn = time_windows._with_sliding_sums
    captured_dfs = []
    monkeypatch.setattr(
        time_windows,
        "_with_sliding_sums",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    payments_df = spark.range(4000).selectExpr(
        "string(id) AS transaction_id",
        "string(id) AS customer_id",
        "timestamp_ntz'2024-01-05 10:00:00' AS transaction_datetime",
        "CAST(id AS decimal(18,2)) AS transaction_amount",
    )
    assert (
        values(time_windows.time_window_features(payments_df), "txns_24h") == [1] * 4000
    )
    partition_sizes = values(
        captured_dfs[0].groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < sum(partition_sizes) / 20
