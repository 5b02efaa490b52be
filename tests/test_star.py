"""Tests for star schema keys, table contents, the analytics view, and consistency after a failed load."""

import re

import pytest
from pyspark.sql import functions as F

from paysieve.errors import ValidationError
from paysieve.operators import star
from paysieve.plans import marts, star_loads
from paysieve.plans.catalog import JOBS
from paysieve.plans.shared import load_warehouse_rows
from tests import samples
from tests.comparison import assert_matches_definition, values


def assert_numbered_from_one(df, key_column):
    keys = values(df, key_column)
    assert sorted(keys) == list(range(1, len(keys) + 1))


@pytest.mark.parametrize(
    "dimension", star.DIMENSIONS, ids=lambda dimension: dimension.name
)
def test_dimension_matches_reference_and_has_consecutive_keys(
    spark, awkward_dir, configure, dimension
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = JOBS[f"dim_{dimension.name}"](spark, awkward_dir)
    assert_matches_definition(
        table.drop(dimension.key), f"{dimension.name}_members", awkward_dir
    )
    assert_numbered_from_one(table, dimension.key)


def test_small_dimension_attributes_are_joined_after_shuffle(spark, capsys):
    fact_df = spark.range(9).selectExpr(
        *(f"id AS {key}" for key in ("transaction_key", *star.FACT_KEYS))
    )
    dimensions = {
        star.CHANNEL: spark.range(9).selectExpr(
            "id AS channel_key", "string(id) AS payment_method"
        ),
        star.CUSTOMER: spark.range(10**8).selectExpr(
            "id AS customer_key", "string(id) AS customer_id"
        ),
    }
    star.Star(fact_df.withColumn("record_hash", F.lit("AB")), dimensions).select(
        ["customer_id", "payment_method"]
    ).explain("formatted")
    shuffle_inputs = re.findall(r" Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and "payment_method" not in "".join(shuffle_inputs)


def test_readers_see_previous_star_when_load_duplicates_rows(
    spark, awkward_dir, small_dir, warehouse, monkeypatch
):
    star_loads.warehouse_reload(spark, awkward_dir, warehouse.root)
    build_fact = star.fact_table
    monkeypatch.setattr(
        star, "fact_table", lambda *args: build_fact(*args).union(build_fact(*args))
    )
    with pytest.raises(ValidationError, match="row counts differ"):
        star_loads.warehouse_reload(spark, small_dir, warehouse.root)

    marts.register_view(warehouse)
    assert_matches_definition(
        spark.sql(f"SELECT * FROM {marts.VIEW_NAME}"), "analytics_view", awkward_dir
    )


def test_strict_load_rejects_conflicting_attributes(spark, awkward_dir, warehouse):
    with pytest.raises(ValidationError, match="conflicting attributes"):
        star_loads.load_star(
            warehouse, load_warehouse_rows(spark, awkward_dir), strict=True
        )
    assert warehouse.table(star_loads.FACT_TABLE).newest() is None


def test_only_failed_lookups_map_to_unknown_members(spark, awkward_dir, warehouse):
    loaded_star = star_loads.load_star(
        warehouse, load_warehouse_rows(spark, awkward_dir)
    )
    assert set(values(loaded_star.broken_keys(), "key")) == {None}

    star_loads.repair_unknown_members(warehouse, loaded_star)
    repaired_star = star_loads.read_star(warehouse)
    assert repaired_star.broken_keys().isEmpty()
    assert (
        repaired_star.fact.replace(star.UNKNOWN_KEY, None, list(star.FACT_KEYS))
        .exceptAll(loaded_star.fact)
        .isEmpty()
    )
    for dimension, table in repaired_star.dimensions.items():
        assert table.filter(F.col(dimension.key) == star.UNKNOWN_KEY).count() == 1

    star_with_orphans = star.Star(
        repaired_star.fact.withColumn("geo_key", F.lit(10**6)), repaired_star.dimensions
    )
    assert values(star_with_orphans.broken_keys(), "key_name") == ["geo_key"]


def test_load_does_not_materialize_derivable_values(
    spark, awkward_dir, warehouse, monkeypatch
):
    original_dense_keys = star_loads.dense_keys
    captured_dfs = []
    monkeypatch.setattr(
        star_loads,
        "dense_keys",
        lambda df, name: captured_dfs.append(df) or original_dense_keys(df, name),
    )
    metrics_df = star_loads.warehouse_validation(spark, awkward_dir, warehouse.root)
    assert_matches_definition(metrics_df, "warehouse_validation", awkward_dir)
    assert ["record_hash" in df.columns for df in captured_dfs] == [False, False]
    [raw_df] = [df for df in captured_dfs if "transaction_timestamp" in df.columns]
    assert set(
        values(
            raw_df.filter("transaction_timestamp IS NOT NULL"), "transaction_datetime"
        )
    ) == {None}


def test_date_parts_are_derived_after_shuffle(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    timestamp_expr = "TIMESTAMP_NTZ '2024-03-10 02:30:00' + id * INTERVAL 200 DAYS AS transaction_datetime"
    time_df = star.build_dimension_table(
        spark.range(3).selectExpr(timestamp_expr), star.TIME
    )
    fact_df = spark.range(4).selectExpr(
        "id AS transaction_key", "nullif(id, 0) AS time_key", "'AB' AS record_hash"
    )
    date_parts = [
        "transaction_date",
        "transaction_hour",
        "transaction_month",
        "transaction_year",
    ]
    result = star.Star(fact_df, {star.TIME: time_df}).select(date_parts)
    result.explain("formatted")
    shuffle_inputs = re.findall(r" Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and "transaction_year" not in "".join(shuffle_inputs)
    assert set(map(tuple, result.collect())) == {
        *map(tuple, time_df.select(*date_parts).collect()),
        (None,) * 4,
    }


def test_integrity_check_counts_individual_keys_only_near_violations(
    spark, monkeypatch
):
    keys_df = spark.range(-1, 1000, numPartitions=1)
    fact_df = keys_df.selectExpr(*(f"id AS {key}" for key in star.FACT_KEYS)).replace(
        5, None, "geo_key"
    )
    dimensions = {
        dimension: keys_df.toDF(dimension.key) for dimension in star.DIMENSIONS
    }
    dimensions[star.TIME] = dimensions[star.TIME].replace(127, 126)
    dimensions[star.DEVICE] = dimensions[star.DEVICE].filter("device_key >= 0")
    original_lookup, results = star.lookup, []
    monkeypatch.setattr(
        star,
        "lookup",
        lambda *args, **kwargs: results.append(original_lookup(*args, **kwargs))
        or results[-1],
    )
    assert sorted(
        map(tuple, star.Star(fact_df, dimensions).broken_keys().collect())
    ) == [
        ("device_key", -1, 1, 0),
        ("geo_key", None, 1, 0),
        ("time_key", 126, 1, 2),
        ("time_key", 127, 1, 0),
    ]
    assert [df.count() for df in results] == [130]


def test_rule_input_join_uses_more_partitions_for_large_fact_table(
    spark, awkward_dir, warehouse, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 2)
    configure(
        "spark.paysieve.sortRows",
        load_warehouse_rows(spark, awkward_dir).count() // 3 + 1,
    )
    summary_df = marts.investigation_summary(spark, awkward_dir, warehouse.root)
    assert_matches_definition(summary_df, "investigation_summary", awkward_dir)
    assert len(warehouse.table(marts.RULE_FLAGS_TABLE).read().inputFiles()) == 3


def test_large_load_ranks_only_latest_transactions_per_member(
    spark, warehouse, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    timestamps = [f"2024-03-{day:02d} 12:00:00" for day in (*range(1, 21), 20)]
    records = [
        samples.make_record(
            transaction_id=f"t{index:02d}",
            transaction_timestamp=timestamp,
            account_age_days=index,
        )
        for index, timestamp in enumerate(timestamps)
    ]
    null_timestamp_fields = {"customer_id": "c2", "transaction_timestamp": None}
    records += [
        samples.make_record(
            transaction_id=f"u{days}", account_age_days=days, **null_timestamp_fields
        )
        for days in (1, 2)
    ]
    original_greatest_per_key = star.greatest_per_key
    ranked_row_counts = {}

    def count_and_rank(df, keys, order):
        ranked_row_counts[keys] = df.count()
        return original_greatest_per_key(df, keys, order)

    monkeypatch.setattr(star, "greatest_per_key", count_and_rank)
    loaded_star = star_loads.load_raw_star(
        warehouse, samples.make_raw_df(spark, records)
    )
    assert ranked_row_counts == {
        ("customer_id",): 4,
        ("merchant_id",): 2,
        ("device_id",): 2,
    }
    assert sorted(
        values(loaded_star.dimensions[star.CUSTOMER], "account_age_days")
    ) == [2, 20]
    assert loaded_star.fact.filter("customer_key IS NOT NULL").count() == len(records)
