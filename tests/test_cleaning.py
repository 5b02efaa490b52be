"""Test data quality rules and the warehouse and modelling cleaners against hand-computed results."""

import pytest

from paysieve.operators import cleaning, quality
from paysieve.plans import curation
from paysieve.sources.inputs import STAGED
from tests.comparison import assert_same_rows, values
from tests.samples import make_raw_df, make_record

CASES = [
    ("a", "2024-01-01 10:00:00", 10, 18),
    ("b", "2024-01-01 10:00:00", 20, 100),
    ("b", "2024-01-01 11:00:00", -5, 100),
    ("c", "not-a-date", 30, 40),
    ("c", "2024-01-02 09:00:00", 31, 40),
    ("d", "2024-01-03 09:00:00", None, None),
    ("e", "2024-01-04 09:00:00", 50, 17),
    ("f", "2024-02-30 00:00:00", 0, 101),
]


@pytest.fixture
def raw(spark):
    columns = [
        "transaction_id",
        "transaction_timestamp",
        "transaction_amount",
        "customer_age",
    ]
    return make_raw_df(
        spark, [make_record(**dict(zip(columns, case, strict=True))) for case in CASES]
    )


def kept(clean_df):
    return sorted(
        map(
            tuple,
            clean_df.select(
                "transaction_id", "transaction_amount", "customer_age"
            ).collect(),
        )
    )


def test_newer_invalid_amount_voids_transaction_in_warehouse_only(raw):
    assert kept(cleaning.clean_for_warehouse(raw)) == [
        ("a", 10, 18),
        ("c", 31, 40),
        ("e", 50, None),
    ]
    assert kept(cleaning.clean_for_modelling(raw)) == [
        ("a", 10, 18),
        ("b", 20, 100),
        ("c", 31, 40),
        ("e", 50, None),
    ]
    assert values(cleaning.cleaner_disagreement(raw), "transaction_id") == ["b"]


def test_deduplication_breaks_ties_on_raw_age(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_record(customer_age=40, fraud_label=1),
            make_record(customer_age=150, fraud_label=0),
        ],
    )
    assert tuple(
        cleaning.clean_for_warehouse(raw_df)
        .select("customer_age", "fraud_label")
        .first()
    ) == (None, 0)


def test_cleaning_ignores_row_order_and_duplicates_and_is_idempotent(
    spark, awkward_dir
):
    raw_df = STAGED.read(spark, awkward_dir)
    clean_df = cleaning.clean_for_modelling(raw_df)
    assert_same_rows(
        cleaning.clean_for_modelling(raw_df.union(raw_df).repartition(7)).collect(),
        clean_df.collect(),
    )
    assert_same_rows(
        cleaning.clean_for_modelling(clean_df).collect(), clean_df.collect()
    )


def test_rerun_overwrites_only_its_own_quality_log_rows(warehouse, raw):
    curation.record_quality(warehouse, raw, run_id=1)
    curation.record_quality(warehouse, raw, run_id=2)
    curation.record_quality(warehouse, raw.filter("transaction_id = 'a'"), run_id=1)
    curation.publish_clean_table(warehouse, raw, run_id=2)

    log_df = warehouse.table(curation.QUALITY_LOG).read()
    assert log_df.dropna().count() == 12
    clean_counts_df = log_df.filter("rule_name = 'clean_rows'").select(
        "qc_run_id", "failed_count"
    )
    assert_same_rows(clean_counts_df.collect(), [(1, 1), (2, 3)])
    assert warehouse.reported("curated_clean") == {"raw_rows": 8, "clean_rows": 3}
    assert (
        warehouse.table(curation.CLEAN_TABLE)
        .read()
        .filter("ingestion_dt IS NOT NULL")
        .count()
        == 3
    )


def test_quality_log_by_batch_is_idempotent(spark, warehouse, awkward_dir):
    first_run_rows = curation.quality_log_by_batch(
        spark, awkward_dir, warehouse.root
    ).collect()
    assert_same_rows(
        curation.quality_log_by_batch(spark, awkward_dir, warehouse.root).collect(),
        first_run_rows,
    )


def test_overwriting_export_version_preserves_other_versions(warehouse, raw):
    curation.export_clean_rows(warehouse, raw, "v1")
    assert list(warehouse.reported("clean_export").values()) == ["v1", 8, 2, 3, 2, 4]
    curation.export_clean_rows(warehouse, raw, "v2")
    curation.export_clean_rows(warehouse, raw.filter("transaction_id = 'a'"), "v1")
    export = warehouse.export(curation.CLEAN_EXPORT)
    assert (export.read("v1").count(), export.read("v2").count()) == (1, 4)
