"""Test that batches produce the same tables whether loaded separately, together, twice or after a failure."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from paysieve.errors import ValidationError
from paysieve.operators import revisions
from paysieve.plans import curation, incremental, marts
from tests import samples
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    run_reference_query,
)
from tests.faults import stopped_at
from tests.samples import make_delivery_record, make_record


@pytest.fixture(scope="module")
def growing_dirs(tmp_path_factory):
    """Return one directory per batch, each holding the cumulative input up to that batch."""
    tables = samples.make_edge_case_tables()
    return [
        samples.write_tables(
            tmp_path_factory.mktemp("deliveries"),
            stg_transactions=tables["stg_transactions"],
            txn_batches=[
                row
                for row in tables["txn_batches"]
                if row["load_batch_id"] <= max_batch_id
            ],
        )
        for max_batch_id in (2, 3, 10)
    ]


@pytest.mark.parametrize(
    "job", [incremental.merge_load_batches, incremental.daily_trend_restatement]
)
def test_incremental_runs_and_replay_match_definition(
    spark, growing_dirs, warehouse, job
):
    for data_dir in [*growing_dirs, growing_dirs[-1]]:
        assert_matches_definition(
            job(spark, data_dir, warehouse.root), job.__name__, data_dir
        )


@pytest.mark.parametrize(
    ("job", "table", "batch_id"),
    [
        (incremental.merge_load_batches, "curated.transaction_versions", 3),
        (incremental.daily_trend_restatement, "marts.daily_trend", 3),
        (incremental.feature_backfill, "curated.feature_history", 10),
        (incremental.feature_backfill, "marts.history_features", 10),
    ],
)
def test_job_resumes_after_failure_and_preserves_commits(
    spark, awkward_dir, warehouse, job, table, batch_id
):
    with stopped_at(table, batch_id):
        job(spark, awkward_dir, warehouse.root)
    prior_commits = warehouse.table(table).commits()
    assert_matches_definition(
        job(spark, awkward_dir, warehouse.root), job.__name__, awkward_dir
    )
    assert warehouse.table(table).live()[: len(prior_commits)] == prior_commits


@pytest.mark.parametrize(
    "job",
    [
        incremental.merge_load_batches,
        incremental.daily_trend_restatement,
        incremental.customer_dimension_upsert,
    ],
)
def test_modifying_applied_batch_raises_validation_error(
    spark, tmp_path, warehouse, job
):
    def run_job(dir_name, staged, deliveries):
        data_dir = samples.write_tables(
            tmp_path / dir_name, stg_transactions=staged, txn_batches=deliveries
        )
        job(spark, data_dir, warehouse.root)

    run_job("first", [make_record()], [make_delivery_record(2)])
    with pytest.raises(ValidationError, match="batch 2 has other records"):
        run_job(
            "more_delivered",
            [make_record()],
            [make_delivery_record(2), make_delivery_record(2, transaction_id="t2")],
        )
    with pytest.raises(ValidationError, match="batch 1 has other records"):
        run_job("other_staged", [make_record(fraud_label=1)], [make_delivery_record(2)])


def test_merge_updates_clean_table_read_by_marts(spark, tmp_path, warehouse, capsys):
    deliveries = [make_delivery_record(2, transaction_id="t2")]
    data_dir = samples.write_tables(
        tmp_path, stg_transactions=[make_record()], txn_batches=deliveries
    )
    curation.curated_clean(spark, data_dir, warehouse.root)
    incremental.merge_load_batches(spark, data_dir, warehouse.root)
    trend_df = marts.daily_trend(spark, data_dir, warehouse.root)
    assert trend_df.first().total_txns == 2
    trend_df.explain("formatted")
    assert (
        "ReadSchema: struct<transaction_datetime:timestamp_ntz,transaction_amount"
        in capsys.readouterr().out
    )


def test_tombstone_suppresses_older_records_but_not_newer_ones(
    spark, tmp_path, warehouse
):
    def make_timestamp(hour):
        return f"2024-01-05 {hour}:00:00"

    deliveries = [
        make_delivery_record(
            2, transaction_timestamp=make_timestamp(12), transaction_amount=0
        ),
        make_delivery_record(
            3, transaction_timestamp=make_timestamp(11), transaction_amount=30
        ),
        make_delivery_record(
            4, transaction_timestamp=make_timestamp(12), transaction_amount=40
        ),
        make_delivery_record(
            5, transaction_timestamp=make_timestamp(12), transaction_amount=5
        ),
    ]
    data_dir = samples.write_tables(
        tmp_path / "input", stg_transactions=[make_record()], txn_batches=deliveries
    )
    assert (
        incremental.merge_load_batches(spark, data_dir, warehouse.root)
        .first()
        .transaction_amount
        == 5
    )
    changes = [
        [action for action, count in counts.items() if count]
        for counts in warehouse.reported("merge").values()
    ]
    assert changes == [["inserted"], ["deleted"], [], ["inserted"], ["updated"]]


def test_customer_surrogate_keys_are_stable_and_match_single_run(
    spark, growing_dirs, warehouse, tiny_slices
):
    surrogate_keys = {}
    for data_dir in [*growing_dirs, growing_dirs[-1]]:
        customers_df = incremental.customer_dimension_upsert(
            spark, data_dir, warehouse.root
        )
        assert_matches_definition(
            customers_df.drop("customer_key"), "current_customers", data_dir
        )
        rows = customers_df.orderBy("customer_key").collect()
        assert [row.customer_key for row in rows] == list(range(1, len(rows) + 1))
        assert [row.first_batch_id for row in rows] == sorted(
            row.first_batch_id for row in rows
        )
        assert all(
            surrogate_keys.setdefault(row.customer_id, row.customer_key)
            == row.customer_key
            for row in rows
        )
    assert_same_rows(
        incremental.customer_dimension_upsert(spark, growing_dirs[-1]).collect(), rows
    )


def test_out_of_order_backfill_matches_full_recomputation(
    spark, tmp_path, warehouse, tiny_slices
):
    columns = ["transaction_id", "customer_id", *revisions.HISTORY_FEATURES]
    tables = samples.make_edge_case_tables()
    latest_first = sorted(tables["txn_batches"], key=lambda row: -row["load_batch_id"])
    # Load batch 10 and part of batch 3, then the rest of batch 3 and late-arriving batch 2, then no new data.
    for run_index, row_count in enumerate([130, len(latest_first), len(latest_first)]):
        data_dir = samples.write_tables(
            tmp_path / str(run_index),
            **tables | {"txn_batches": latest_first[:row_count]},
        )
        updates_df = incremental.feature_backfill(spark, data_dir, warehouse.root)
        assert_matches_definition(updates_df, "feature_backfill", data_dir)
        stored_df = warehouse.keyed_table("marts.history_features", revisions.ID).read(
            columns
        )
        expected_rows = [
            row
            for row in run_reference_query("history_features", data_dir)
            if row["scope"] == "pooled"
        ]
        assert_same_rows(
            stored_df.collect(),
            [[row[name] for name in columns] for row in expected_rows],
        )


def test_backfill_scans_history_once_by_id_and_once_by_customer(
    spark, growing_dirs, warehouse, capsys, monkeypatch
):
    def wrap_with_explain(write):
        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain("formatted")
            write(writer, *args, **kwargs)

        return explain_and_write

    incremental.feature_backfill(spark, growing_dirs[0], warehouse.root)
    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, wrap_with_explain(getattr(DataFrameWriter, method))
        )
    updates_df = incremental.feature_backfill(spark, growing_dirs[1], warehouse.root)
    assert (
        len(
            re.findall(r"Location: .*feature_history/00000001", capsys.readouterr().out)
        )
        == 2
    )
    assert_matches_definition(updates_df, "feature_backfill", growing_dirs[1])


def test_change_to_customer_id_only_is_stored_but_not_reported(
    spark, tmp_path, warehouse
):
    reassigned = make_delivery_record(
        2, customer_id="c2", transaction_timestamp="2024-01-06 10:00:00"
    )
    data_dir = samples.write_tables(
        tmp_path / "input", stg_transactions=[make_record()], txn_batches=[reassigned]
    )
    assert incremental.feature_backfill(spark, data_dir, warehouse.root).isEmpty()
    assert (
        warehouse.keyed_table("marts.history_features", revisions.ID)
        .read()
        .first()
        .customer_id
        == "c2"
    )
