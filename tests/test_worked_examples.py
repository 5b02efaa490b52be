"""Hand-computed examples that catch bugs shared by a job and its reference SQL query."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paysieve.functions.measures import percent
from paysieve.functions.risk import risk_band
from paysieve.functions.text import record_hash
from paysieve.functions.times import week_number
from paysieve.models import predictors, reasons
from paysieve.operators import analytics, cleaning, evaluation, features, rules
from paysieve.runtime import create_small_dataframe
from tests.comparison import values
from tests.samples import make_raw_df, make_record

HISTORY = [
    ("2024-01-05 10:00:00", 900, "d1", "N"),
    ("2024-01-05 10:10:00", 100, "d1", "N"),
    ("2024-01-05 10:20:01", 200, "d2", "S"),
    ("2024-01-05 11:20:01", 400, "d1", "S"),
    ("2024-01-05 12:20:02", 400, None, None),
    ("2024-01-06 12:20:02", 100, None, None),
    ("2024-01-07 12:20:03", 700, "d2", "S"),
    ("2024-01-08 12:20:03", 200, "d3", "S"),
]
HISTORY_FEATURES = {
    "time_since_last_txn": [0, 600, 601, 3600, 3601, 86400, 86401, 86400],
    "count_last_10min": [1, 1, 0, 0, 0, 0, 0, 0],
    "txn_count_1h": [1, 1, 1, 1, 0, 0, 0, 0],
    "txn_count_24h": [1, 1, 1, 1, 1, 1, 0, 1],
    "avg_amount_7d": [900, 500, 400, 400, 400, 350, 400, 300],
    "max_amount_24h": [900, 900, 900, 900, 900, 400, 700, 700],
    "txn_hour": [10, 10, 10, 11, 12, 12, 12, 12],
    "txn_day": [4, 4, 4, 4, 4, 5, 6, 0],
    "is_weekend": [0, 0, 0, 0, 0, 1, 1, 0],
    "new_device_flag": [1, 0, 1, 0, 1, 0, 0, 1],
    "geo_switch_flag": [1, 0, 1, 0, 1, 1, 1, 0],
}


@pytest.fixture
def history(spark):
    columns = [
        "transaction_timestamp",
        "transaction_amount",
        "device_id",
        "customer_region",
    ]
    records = [
        make_record(transaction_id=f"t{n}", **dict(zip(columns, row, strict=True)))
        for n, row in enumerate(HISTORY)
    ]
    return cleaning.clean_for_modelling(make_raw_df(spark, records))


def test_feature_matrix_for_single_customer(history):
    rows = features.feature_matrix(history).orderBy("transaction_id").collect()
    assert {
        name: [row[name] for row in rows] for name in HISTORY_FEATURES
    } == HISTORY_FEATURES


def test_high_velocity_ignores_time_between_transactions(history):
    assert sorted(values(analytics.high_velocity(history), "transaction_id")) == [
        "t5",
        "t6",
        "t7",
    ]


def test_evaluation_metrics_match_hand_computed_values(spark):
    scores = [
        (0.10, 0, Decimal(1)),
        (0.35, 1, Decimal(2)),
        (0.40, 0, Decimal(4)),
        (0.80, 1, Decimal(8)),
    ]
    scores_df = create_small_dataframe(
        spark,
        scores,
        "fraud_probability double, fraud_label int, transaction_amount decimal(18,2)",
    )
    assert tuple(evaluation.ranking_metrics(scores_df).first()) == pytest.approx(
        (4, 2, 0.75, 5 / 6)
    )
    assert tuple(evaluation.best_threshold(scores_df).first()) == (0.11, 0.8)
    assert tuple(
        evaluation.confusion_matrix(
            scores_df.withColumn("threshold", F.lit(0.11))
        ).first()
    ) == (0.11, 1, 1, 0, 2)


def test_week_number_increments_on_sundays(spark):
    expected, week = {}, 0
    for day in (date(1999, 1, 1) + timedelta(offset) for offset in range(32 * 365)):
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        expected[day] = week
    days_df = create_small_dataframe(spark, [[day] for day in expected], "day date")
    assert dict(days_df.select("day", week_number(F.col("day"))).collect()) == expected
    assert max(expected.values()) == 54


def test_percent_rounds_half_up_or_half_even(spark):
    counts_df = create_small_dataframe(
        spark, [(1, 800), (3, 800), (1, 3), (0, 0)], "part bigint, whole bigint"
    )
    result_df = counts_df.select(
        *[
            percent(F.col("part"), F.col("whole"), to_even).cast("string")
            for to_even in (False, True)
        ]
    )
    assert list(map(tuple, result_df.collect())) == [
        ("0.13", "0.12"),
        ("0.38", "0.38"),
        ("33.33", "33.33"),
        (None, None),
    ]


def test_risk_band_upper_bounds_are_inclusive(spark):
    expected = {
        -0.01: None,
        0.0: "Low",
        0.3: "Low",
        0.3001: "Medium",
        0.7: "Medium",
        0.7001: "High",
        1.02: None,
    }
    scores_df = create_small_dataframe(
        spark, [[score] for score in expected], "fraud_probability double"
    )
    assert dict(scores_df.select("*", risk_band()).collect()) == expected


def test_high_amount_rule_threshold_is_exclusive(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_record(transaction_amount=amount)
            for amount in ("10000.00", "10000.01", None)
        ],
    )
    assert values(rules.with_rule_flags(raw_df), "rule_high_amount") == [0, 1, 0]


def test_record_hash_concatenates_fields_without_delimiter(spark):
    fields = {
        "transaction_id": "a",
        "merchant_id": "bc",
        "transaction_amount": None,
        "transaction_timestamp": None,
    }
    raw_df = make_raw_df(
        spark,
        [
            make_record(customer_id=None, **fields),
            make_record(customer_id="", **fields),
        ],
    )
    sha1_of_abc = "A9993E364706816ABA3E25717850C26C9CD0D89D"
    assert (
        values(raw_df.withColumn("hash", record_hash("transaction_timestamp")), "hash")
        == [sha1_of_abc] * 2
    )


def test_string_predictors_parse_as_decimal_numbers_or_default_to_zero(spark):
    expected = {
        "web": 0,
        "12": 12,
        " -1.5e2 ": -150,
        ".5": 0.5,
        "NaN": 0,
        "1e999": 0,
        "1d": 0,
        "": 0,
        None: 0,
    }
    raw_df = make_raw_df(spark, [make_record(channel=text) for text in expected])
    assert values(predictors.model_inputs(raw_df), "channel") == list(expected.values())


def test_date_column_is_encoded_as_month_and_day_of_month(history):
    features_df = features.feature_matrix(history).withColumn(
        "transaction_date", F.lit("2024-02-29")
    )
    inputs_df = predictors.model_inputs(features_df)
    assert "transaction_date" in predictors.non_numeric_columns(features_df)
    assert "transaction_date" not in inputs_df.columns
    assert tuple(inputs_df.select("txn_month", "txn_day").first()) == (2, 29)


def test_reason_codes_break_ties_by_name_and_ignore_constants(spark):
    inputs_df = create_small_dataframe(
        spark,
        [(0, 0, 7, 0), (1, 1, 7, 1), (0, 1, 7, 1)],
        "d double, c double, b double, a double",
    )
    result_df = reasons.with_reason_codes(
        inputs_df, {"d": 0.3, "c": 0.1, "b": 0.5, "a": 0.1}
    )
    assert values(result_df, "reason_codes") == ["a, b, c", "d, a, c", "a, c, b"]
