"""An incrementally loaded star schema matches a full reload from the final cleaned table."""

from decimal import Decimal

import pytest

from paysieve.operators import star
from paysieve.plans import marts, star_loads
from tests import samples
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    run_reference_query,
)
from tests.faults import stopped_at
from tests.samples import make_delivery_record, make_record


@pytest.fixture(scope="module")
def stages(tmp_path_factory, awkward_dir):
    """Return (input dir, merged rows, dir with only those rows staged) after batch 2 and after the final batch."""
    tables = samples.make_edge_case_tables()
    snapshots = []
    first_batch = tables["stg_transactions"] + run_reference_query(
        "ingest_landing_files", awkward_dir
    )
    for max_batch_id in (2, 10):
        stage_dir = tmp_path_factory.mktemp("stage")
        stage_tables = tables | {
            "txn_batches": [
                row
                for row in tables["txn_batches"]
                if row["load_batch_id"] <= max_batch_id
            ]
        }
        combined_dir = samples.write_tables(
            stage_dir / "pooled", **stage_tables | {"stg_transactions": first_batch}
        )
        merged_rows = run_reference_query("merge_load_batches", combined_dir)
        staged_rows = [
            row | {"transaction_timestamp": str(row["transaction_datetime"])}
            for row in merged_rows
        ]
        rebuilt_dir = samples.write_tables(
            stage_dir / "rebuilt", stg_transactions=staged_rows
        )
        snapshots.append(
            (
                samples.write_tables(stage_dir / "input", **stage_tables),
                merged_rows,
                rebuilt_dir,
            )
        )
    return snapshots


def test_incremental_load_updates_view_and_reports_and_preserves_surrogate_keys(
    spark, stages, warehouse
):
    keys = {}
    for data_dir, merged_rows, rebuilt_dir in stages:
        if keys:
            with stopped_at(star_loads.FACT_TABLE):
                star_loads.warehouse_incremental_load(spark, data_dir, warehouse.root)
        loaded_df = star_loads.warehouse_incremental_load(
            spark, data_dir, warehouse.root
        )
        assert_matches_definition(
            loaded_df.select(*star.VIEW_COLUMNS), "analytics_view", rebuilt_dir
        )
        audit_columns = ["transaction_id", "merchant_id", "load_batch_id"]
        assert_same_rows(
            loaded_df.select(*audit_columns).collect(),
            [[row[name] for name in audit_columns] for row in merged_rows],
        )

        stored_star = star_loads.read_star(warehouse)
        fact_df = stored_star.with_business_keys()
        assert_matches_definition(
            fact_df.drop("transaction_key", *star.FACT_KEYS), "clean_facts", rebuilt_dir
        )
        assert stored_star.fact.select("transaction_key").distinct().count() == len(
            merged_rows
        )
        previous_keys = keys
        keys = {
            (dimension.name, row[0]): row[1:]
            for dimension, table in stored_star.dimensions.items()
            for row in table.select(dimension.key, *dimension.business_key).collect()
        }
        assert previous_keys.items() <= keys.items()

    commits = warehouse.table(star_loads.FACT_TABLE).commits()
    totals = {
        row.report: row[1:]
        for row in marts.analyst_pack_run(spark, data_dir, warehouse.root).collect()
    }
    assert warehouse.table(star_loads.FACT_TABLE).commits() == commits
    for name, (_, column) in marts.ANALYST_REPORTS.items():
        rows = run_reference_query(name, rebuilt_dir)
        non_null_values = [
            Decimal(row[column]) for row in rows if row[column] is not None
        ]
        assert totals[name] == (
            len(rows),
            sum(map(abs, non_null_values)),
            min(non_null_values),
            max(non_null_values),
        )


def test_dimension_attributes_revert_when_latest_transaction_is_reassigned(
    spark, tmp_path, warehouse
):
    def make_timestamp(day):
        return f"2024-01-0{day} 10:00:00"

    staged_rows = [
        make_record(),
        make_record(
            transaction_id="t2",
            transaction_timestamp=make_timestamp(6),
            merchant_category="fuel",
        ),
    ]
    deliveries = [
        make_delivery_record(
            2,
            transaction_id="t2",
            transaction_timestamp=make_timestamp(7),
            merchant_id="z",
        ),
        make_delivery_record(
            3,
            transaction_id="t2",
            transaction_timestamp=make_timestamp(8),
            merchant_id="a",
            merchant_category="travel",
        ),
    ]

    def run_load(job, dir_name, **tables):
        return job(
            spark,
            samples.write_tables(
                tmp_path / dir_name, stg_transactions=staged_rows, **tables
            ),
            warehouse.root,
        )

    run_load(star_loads.warehouse_reload, "full")
    assert (
        run_load(star_loads.warehouse_incremental_load, "before")
        .first()
        .merchant_category
        == "fuel"
    )
    updated_df = run_load(
        star_loads.warehouse_incremental_load, "after", txn_batches=deliveries
    )
    actual = updated_df.select(
        "merchant_id", "merchant_category", "merchant_key"
    ).collect()
    assert_same_rows(actual, [("m1", "grocery", 1), ("a", "travel", 3)])
