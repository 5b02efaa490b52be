"""Tests for the warehouse side effects of reporting jobs and for the CLI."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from paysieve import cli
from paysieve.errors import ValidationError
from paysieve.operators import dashboards
from paysieve.plans import behaviour, operations, scoring
from paysieve.plans.catalog import JOBS
from paysieve.runtime import create_small_dataframe
from paysieve.schema import IDENTIFIERS
from paysieve.sources.reporting import export_text_to_database
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    run_reference_query,
)


def test_feature_export_excludes_identifiers(spark, awkward_dir, warehouse):
    row_count = behaviour.feature_matrix(
        spark, awkward_dir, warehouse.root, "v7"
    ).count()
    exported_df = warehouse.export("feature_matrix").read("v7")
    assert set(exported_df.columns).isdisjoint(IDENTIFIERS)
    report = warehouse.reported("feature_matrix")
    assert (
        (exported_df.count(), len(exported_df.columns))
        == (report["rows"], report["columns"])
        == (row_count, 26)
    )


def test_dashboard_refresh_overwrites_all_tables_and_reconciles_totals(
    spark, small_dir, awkward_dir, warehouse
):
    operations.dashboard_refresh(spark, small_dir, warehouse.root)
    overview_df = operations.dashboard_refresh(spark, awkward_dir, warehouse.root)
    names = [
        "fraud_concentration",
        "risk_drilldown",
        "investigation_queue",
        "band_distribution",
        "sla_volumes",
    ]
    names += [
        "category_channel_heatmap",
        "anomaly_points",
        "ranking_metrics",
        "threshold_impact",
        "band_calibration",
    ]
    tables = {
        name: spark.table(f"warehouse_dashboards.{name}")
        for name in [*names, "score_drift"]
    }
    for name, table in tables.items():
        assert_matches_definition(table, name, awkward_dir)

    incomplete_df = tables["fraud_concentration"].filter("segment <> 'web'")
    with pytest.raises(ValidationError, match="disagree"):
        operations.require_matching_totals(
            overview_df, incomplete_df, tables["risk_drilldown"]
        )


def test_dashboards_that_fail_validation_are_not_committed(
    spark, awkward_dir, warehouse, monkeypatch
):
    original_distribution = dashboards.band_distribution
    monkeypatch.setattr(
        dashboards,
        "band_distribution",
        lambda df: original_distribution(df.filter("fraud_label = 1")),
    )
    with pytest.raises(ValidationError, match="where the scores have"):
        operations.dashboard_refresh(spark, awkward_dir, warehouse.root)
    assert warehouse.table("dashboards.executive_overview").newest() is None


def test_text_export_overwrites_table_without_truncating_values(
    spark, small_dir, awkward_dir, warehouse
):
    scoring.export_scores_as_text(spark, small_dir, warehouse.root)
    scoring.export_scores_as_text(spark, awkward_dir, warehouse.root)
    report = warehouse.reported("export_logged_scores")
    table = spark.table(report["table"])
    assert {dtype for _, dtype in table.dtypes} == {"string"}
    typed_df = table.withColumn(
        "fraud_probability", F.col("fraud_probability").cast("double")
    )
    assert_matches_definition(typed_df, "exportable_scores", awkward_dir)

    quarantined_df = warehouse.table("quarantine.logged_scores").read()
    assert report["exported_rows"] + quarantined_df.count() == len(
        run_reference_query("banded_scores", awkward_dir)
    )


def test_database_export_writes_rows_within_length_limit_via_jdbc(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, *args, **kwargs: calls.append((writer._df, args, kwargs)),
    )
    df = create_small_dataframe(
        spark,
        [("a", 0.5), (None, float("nan")), ("x" * 256, 1.0)],
        "name string, score double",
    )
    oversized_df = export_text_to_database(df, "jdbc:example://reports", "marts.scores")

    [(written_df, args, kwargs)] = calls
    assert_same_rows(written_df.collect(), [("a", "0.5"), (None, None)])
    assert (args, kwargs["mode"]) == (
        ("jdbc:example://reports", "marts.scores"),
        "overwrite",
    )
    assert (
        kwargs["properties"]["createTableColumnTypes"]
        == "name VARCHAR(255), score VARCHAR(255)"
    )
    assert oversized_df.count() == 1


def test_cli_forwards_jdbc_url_and_tree_parameters(
    spark, awkward_dir, tmp_path, monkeypatch
):
    targets = []
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda writer, *args, **kwargs: targets.append(args)
    )
    cli.main(
        [
            "run",
            "export_scores_as_text",
            "--input",
            awkward_dir,
            "--jdbc-url",
            "jdbc:example://reports",
        ]
    )
    assert targets == [("jdbc:example://reports", "logged_scores")]

    result_path = str(tmp_path / "result")
    cli.main(
        [
            "run",
            "forest_importances",
            "--input",
            awkward_dir,
            "--trees",
            "1",
            "--depth",
            "1",
            "--save",
            result_path,
        ]
    )
    assert spark.read.parquet(result_path).filter("importance > 0").count() == 1


def test_cli_lists_only_unused_directories_as_superseded(
    spark, warehouse, monkeypatch, capsys
):
    tags_by_table = {
        "curated.dim_geo": ["old", "live", "stopped"],
        "marts.fact_transactions": ["old", "live"],
        "marts.scores": ["v1", "v1", "v2"],
    }
    for name, tags in tags_by_table.items():
        for tag in tags:
            warehouse.table(name).replace(spark.range(1), tag)
    warehouse.keyed_table("curated.state", ["id"]).upsert(1, spark.range(1))
    warehouse.publish("curated.state", warehouse.table("curated.state").read())
    warehouse.report("load", rows=1)

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["superseded", "--output", warehouse.root])
    assert capsys.readouterr().out.split() == [
        warehouse.table(name).commits()[0].path for name in tags_by_table
    ]


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

    result_path = str(tmp_path / "result")
    path_args = ["--input", small_dir, "--output", str(tmp_path), "--save", result_path]
    cli.main(["run", "quality_check_run", "--run-id", "9", *path_args])
    assert {row.qc_run_id for row in spark.read.parquet(result_path).collect()} == {9}

    with pytest.raises(SystemExit):
        cli.main(["run", "daily_trend", "--input", small_dir, "--run-id", "9"])
    assert "does not take --run-id" in capsys.readouterr().err
