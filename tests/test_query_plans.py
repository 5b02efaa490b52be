"""Regression tests for the query plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from paysieve.plans.catalog import JOBS
from paysieve.runtime import materialize
from paysieve.sources.reporting import publish_text_table


@pytest.fixture
def plan_of(spark, small_dir, tiny_slices, capsys, monkeypatch):
    """Return a function that captures the query plans of a job's intermediate writes and final result."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)

    def explain_job(job_name):
        JOBS[job_name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_deduplication_partially_aggregates_and_prunes_columns_before_shuffle(plan_of):
    plan = plan_of("daily_trend")
    assert plan.index("partial_max") < plan.index("hashpartitioning(transaction_id")
    assert re.findall(r"hashpartitioning\((\w+)", plan) == [
        "transaction_id",
        "_groupingexpression",
    ]
    assert "ip_address" not in "".join(re.findall(r"partial_max.*", plan))


def test_history_features_share_one_shuffle(plan_of):
    assert plan_of("switching_analysis").count("hashpartitioning(_slot") == 1


def test_time_based_windows_avoid_sliding_frames(plan_of):
    lower_bounds = re.findall(
        r"specifiedwindowframe\(\w+, ([^,]+),", plan_of("time_window_features")
    )
    assert set(lower_bounds) == {"unboundedpreceding$()"}


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "GreaterThan(fraud_probability,0.7)" in plan_of("investigation_queue")
    assert "ReadSchema: struct<fraud_probability:double>" in plan_of(
        "band_distribution"
    )
    assert "ip_address" not in plan_of("cleaner_disagreement")


def test_text_export_skips_oversized_value_scan_when_no_rows_are_rejected(
    spark, warehouse, capsys, monkeypatch
):
    original_publish = warehouse.publish
    monkeypatch.setattr(
        warehouse,
        "publish",
        lambda name, df: df.explain() or original_publish(name, df),
    )
    df = materialize(spark.range(3).selectExpr("string(id) AS text"))
    assert publish_text_table(warehouse, "short", df).count() == 3
    assert "FileScan" not in capsys.readouterr().out
    assert warehouse.table("quarantine.short").read().collect() == []
