"""Sliced window operators match plain Python results and distribute a skewed key across tasks."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from paysieve.operators import analytics, ordered
from paysieve.operators.skew import SLICE_ROWS_SETTING
from tests.comparison import assert_same_rows, values

SCHEMA = "key string, at timestamp_ntz, id int, amount bigint, device string"


def nulls_first_key(*items):
    return [(item is not None, item) for item in items]


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    timestamps = [
        None,
        *(
            datetime(2024, 3, 10, 2) + timedelta(microseconds=offset)
            for offset in range(40)
        ),
    ]
    keys = ["hot"] * 8 + [None] * 4 + ["", "\U0001f4b3", 'q"\\', "cold"]
    devices = [None, *map(str, range(60))]
    return [
        (
            rng.choice(keys),
            rng.choice(timestamps),
            n,
            rng.randrange(-5, 50),
            rng.choice(devices),
        )
        for n in range(700)
    ]


@pytest.fixture(scope="module")
def histories(events):
    groups = defaultdict(list)
    for event in sorted(events, key=lambda event: nulls_first_key(*event[1:3])):
        groups[event[0]].append(event)
    return list(groups.values())


@pytest.fixture(params=[8, 50, 100_000])
def slice_rows(request, configure):
    configure(SLICE_ROWS_SETTING, request.param)


def test_lookback_spans_slice_boundaries(spark, events, histories, slice_rows):
    def build_columns(window):
        return {
            "before": F.lag("id").over(window),
            "total": F.sum("amount").over(window.rowsBetween(-8, 0)),
        }

    result = ordered.add_lookback_columns(
        spark.createDataFrame(events, SCHEMA),
        ["key"],
        ["at", "id"],
        8,
        build_columns,
        "device",
    )
    expected = [
        (
            event[2],
            history[index - 1][2] if index else None,
            sum(previous[3] for previous in history[max(index - 8, 0) : index + 1]),
            event[4] not in [previous[4] for previous in history[:index]],
        )
        for history in histories
        for index, event in enumerate(history)
    ]
    assert_same_rows(
        result.select("id", "before", "total", "is_first").collect(), expected
    )


def test_row_numbers_per_group(spark, events, histories, slice_rows):
    result = ordered.add_row_numbers(
        spark.createDataFrame(events, SCHEMA), ["key"], ["at", "id"], "place"
    )
    expected = [
        (event[2], row_number)
        for history in histories
        for row_number, event in enumerate(history, 1)
    ]
    assert_same_rows(result.select("id", "place").collect(), expected)


def test_global_row_numbers_with_ties(spark, events, slice_rows):
    result = ordered.add_row_numbers(
        spark.createDataFrame(events, SCHEMA), [], [-F.col("amount")], "place"
    )
    expected = enumerate(sorted((event[3] for event in events), reverse=True), 1)
    assert_same_rows(result.select("place", "amount").collect(), expected)


def test_running_totals_aggregate_tied_rows(spark, events, histories, slice_rows):
    result = ordered.running_totals(
        spark.createDataFrame(events, SCHEMA), ["key"], ["at"], total=F.sum("amount")
    )
    expected = []
    for history in histories:
        sums = defaultdict(int)
        for key, timestamp, _, amount, _ in history:
            sums[key, timestamp] += amount
        expected += [
            (*group, sums[group], total)
            for group, total in zip(sums, accumulate(sums.values()), strict=True)
        ]
    assert_same_rows(result.collect(), expected)


def test_skewed_key_with_one_timestamp_is_distributed_across_tasks(spark, configure):
    configure(SLICE_ROWS_SETTING, 500)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(60_000).selectExpr(
        "IF(id < 0, 'other', 'guest') AS key", "id DIV 60000 AS at", "id"
    )
    result = ordered.add_lookback_columns(
        df,
        ["key"],
        ["at", "id"],
        1,
        lambda window: {"before": F.lag("id").over(window)},
    )
    partition_counts = (
        result.filter("before = id - 1").groupBy(F.spark_partition_id()).count()
    )
    assert sum(values(partition_counts, "count")) == 59_999
    assert max(values(partition_counts, "count")) < 60_000 / 4


@pytest.mark.parametrize("level", [20, 50])
def test_velocity_with_lookback_larger_than_slice(spark, tiny_slices, level):
    history_df = spark.range(400).selectExpr(
        "string(id) AS transaction_id",
        "'guest' AS customer_id",
        "id AS transaction_datetime",
    )
    history_df = history_df.withColumns(
        {"transaction_amount": F.lit(1), "fraud_label": F.lit(0)}
    )
    suspicious_df = analytics.high_velocity(history_df, level)
    assert sorted(values(suspicious_df, "transaction_datetime")) == list(
        range(level - 1, 400)
    )


def test_dense_keys_are_consecutive_with_duplicate_rows_and_empty_partitions(spark):
    df = (
        spark.range(0, 1000, numPartitions=10)
        .filter("id BETWEEN 150 AND 420 OR id > 900")
        .selectExpr("1 AS same")
    )
    assert sorted(values(ordered.dense_keys(df, "key"), "key")) == list(
        range(1, df.count() + 1)
    )


@pytest.mark.parametrize("first_of", [None, "device"])
def test_large_table_is_sorted_in_more_partitions_with_one_shuffle(
    spark, events, tiny_slices, configure, capsys, first_of
):
    def build_lookback_df():
        df = spark.createDataFrame(events, SCHEMA)
        return ordered.add_lookback_columns(
            df,
            ["key"],
            ["at", "id"],
            1,
            lambda window: {"lag": F.lag("id").over(window)},
            first_of,
        )

    expected = build_lookback_df().collect()
    configure("spark.paysieve.sortRows", 50)
    result = build_lookback_df()
    result.explain()
    assert capsys.readouterr().out.count("hashpartitioning(_slot") == 1
    assert result.rdd.getNumPartitions() == 14
    assert_same_rows(result.collect(), expected)
