"""Prefiltering before a shuffle never drops rows, even when the bitmap is saturated."""

import pytest

from paysieve.operators import cleaning, prefilter
from paysieve.sources.inputs import STAGED
from tests.comparison import assert_same_rows, values


@pytest.fixture
def rows(spark):
    return spark.range(300, numPartitions=3).selectExpr(
        "nullif(string(id % 290), '0') AS key", "id"
    )


def test_only_duplicate_keys_are_candidates(rows):
    candidates_df, unique_df = prefilter.split_duplicate_candidates(rows, ["key"])
    assert sorted(values(candidates_df, "id")) == [*range(10), *range(290, 300)]
    assert sorted(values(unique_df, "id")) == list(range(10, 290))


def test_undersized_bitmap_adds_false_positives_but_drops_no_rows(rows, monkeypatch):
    monkeypatch.setattr(prefilter, "BITMAP_WORDS", 1)
    keys_df = rows.filter("id < 40")
    candidates, non_candidates = (
        df.collect() for df in prefilter.split_by_candidate_keys(rows, keys_df, ["key"])
    )
    assert_same_rows(candidates + non_candidates, rows.collect())
    assert {row.key for row in candidates} > set(values(keys_df, "key"))
    assert {row.key for row in candidates}.isdisjoint(row.key for row in non_candidates)


@pytest.mark.parametrize(
    "clean", [cleaning.clean_for_warehouse, cleaning.clean_for_modelling]
)
def test_large_table_cleaning_gives_same_result_without_shuffling_unique_rows(
    spark, awkward_dir, configure, capsys, clean
):
    raw_df = STAGED.read(spark, awkward_dir)
    expected = clean(raw_df).collect()
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    clean(raw_df).explain()
    plan = capsys.readouterr().out
    assert "Union" in plan[: plan.index("Exchange")]
    assert_same_rows(clean(raw_df).collect(), expected)


def test_keyed_table_prefilters_rows_for_large_upsert(
    spark, warehouse, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    table = warehouse.keyed_table("curated.versions", ["key"])
    table.upsert(
        1, spark.range(50).selectExpr("nullif(id, 0) AS key", "'old' AS value")
    )
    table.upsert(
        2, spark.range(-1, 2).selectExpr("nullif(id, 0) AS key", "'new' AS value")
    )
    table.read().explain()
    assert "bit_or" in capsys.readouterr().out
    upserted = [(-1, "new"), (None, "new"), (1, "new")]
    assert_same_rows(
        table.read().collect(), upserted + [(key, "old") for key in range(2, 50)]
    )
    keys_df = spark.range(-2, 3).selectExpr("int(nullif(id, 0)) AS key")
    assert_same_rows(table.matching(keys_df).collect(), [*upserted, (2, "old")])
