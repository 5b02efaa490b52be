"""Test that salted lookups match regular joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from paysieve.operators.keyed import join_null_safe, with_keys_of, without_keys_of
from paysieve.operators.lookups import lookup, lookup_all
from paysieve.runtime import materialize
from tests.comparison import assert_same_rows, values


@pytest.fixture
def rows(spark):
    key_expr = "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN id WHEN 3 THEN id % 50 ELSE 7 END"
    return spark.range(0, 6000, numPartitions=40).selectExpr(
        f"CAST({key_expr} AS int) AS key", "id"
    )


@pytest.fixture
def table(spark):
    return materialize(
        spark.range(3000).selectExpr("nullif(id, 0) AS key", "id * 2 AS value")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(rows, table, tiny_slices, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        lookup(rows, table, ["key"], how).collect(),
        rows.join(table, "key", how).collect(),
    )
    assert_same_rows(
        lookup(rows, table, ["key"], how, null_safe=True).collect(),
        join_null_safe(rows, table, ["key"], how).collect(),
    )


def test_hot_key_is_spread_across_partitions_without_aqe(
    rows, table, tiny_slices, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)

    def get_max_partition_rows(joined_df):
        return max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))

    assert get_max_partition_rows(rows.join(table, "key", "left")) >= 3600
    assert get_max_partition_rows(lookup(rows, table, ["key"])) < 1500


@pytest.mark.parametrize("broadcast_threshold", [-1, 10**7])
def test_key_filters_split_rows_into_matched_and_unmatched(
    rows, table, configure, broadcast_threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    keys = set(values(table, "key"))
    all_rows = rows.collect()
    matched, unmatched = (
        key_filter(rows, table, ["key"]).collect()
        for key_filter in (with_keys_of, without_keys_of)
    )
    assert_same_rows(matched, [row for row in all_rows if row.key in keys])
    assert_same_rows(unmatched, [row for row in all_rows if row.key not in keys])


def test_lookups_by_row_id_match_regular_joins(rows, table, tiny_slices, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = rows.withColumn("other", F.expr("nullif(id % 4000, 5)"))
    other_table = table.toDF("other", "other_value")
    actual_df = lookup_all(rows, {("key",): table, ("other",): other_table}, "id")
    expected_df = rows.join(table, "key", "left").join(other_table, "other", "left")
    assert_same_rows(
        actual_df.select(*expected_df.columns).collect(), expected_df.collect()
    )


@pytest.mark.parametrize(("row_id", "shuffles"), [("id", 7), (None, 4)])
def test_lookup_partition_count_scales_with_row_count(
    rows, table, tiny_slices, configure, capsys, row_id, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.paysieve.sortRows", 500)
    rows = rows.withColumn("other", F.expr("nullif(id % 4000, 5)"))
    other_table = table.toDF("other", "other_value")
    rows = rows.withColumn("key", F.col("key").cast("bigint")).coalesce(4)
    actual_df = lookup_all(rows, {("key",): table, ("other",): other_table}, row_id)
    actual_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == shuffles
    assert actual_df.rdd.getNumPartitions() == 12
    expected_df = rows.join(table, "key", "left").join(other_table, "other", "left")
    assert_same_rows(
        actual_df.select(*expected_df.columns).collect(), expected_df.collect()
    )
