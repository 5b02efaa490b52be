"""Warehouse table writes are atomic, and data round-trips unchanged."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from paysieve.errors import ValidationError, require
from paysieve.runtime import (
    run_concurrently,
    materialize,
    scratch_scope,
    get_shared_folder,
    create_small_dataframe,
)
from paysieve.sources import tables
from tests.comparison import assert_same_rows, values
from tests.samples import EDGE_CASE_TEXTS


def make_key_value_df(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def test_table_can_be_overwritten_from_its_own_data(spark, warehouse):
    original_df = warehouse.publish("marts.numbers", spark.range(3))
    warehouse.publish(
        "marts.numbers",
        warehouse.table("marts.numbers").read().selectExpr("id + 10 AS id"),
    )
    assert sorted(values(warehouse.table("marts.numbers").read(), "id")) == [10, 11, 12]
    assert sorted(values(original_df, "id")) == [0, 1, 2]


def test_failed_write_or_validation_preserves_existing_data(spark, warehouse):
    table = warehouse.table("marts.numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('broken')) AS id")
        )
    with pytest.raises(ValidationError):
        table.replace(
            spark.range(9), check=lambda df: require(df.count() == 3, "wrong size")
        )
    assert table.read().count() == 3


def test_put_overwrites_only_the_part_with_the_same_tag(spark, warehouse):
    table = warehouse.table("curated.log")
    table.put("a", make_key_value_df(spark, ("a", 1)))
    table.put("b.1", make_key_value_df(spark, ("b", 1)))
    table.put("a", make_key_value_df(spark, ("a", 2)))
    assert_same_rows(table.read().collect(), [("a", 2), ("b", 1)])
    assert_same_rows(table.read("b.1").collect(), [("b", 1)])


def test_missing_tables_and_unsafe_tags_raise_errors(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("marts.nothing").read()
    with pytest.raises(FileNotFoundError, match="v9"):
        warehouse.export("nothing").read("v9")
    with pytest.raises(ValueError, match="may hold only"):
        warehouse.export("rows").put("../elsewhere", spark.range(1))


def test_upserts_survive_replays_and_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "MANY_UPSERTS", 3)
    table = warehouse.keyed_table("curated.state", ["key"])
    expected = {}
    for batch_id, keys in enumerate(
        [["a", "b", None], ["a"], [], [None, ""], ["b", "c"], ["b"]]
    ):
        table.upsert(
            batch_id, make_key_value_df(spark, *[(key, -batch_id) for key in keys])
        )
        table.upsert(0, make_key_value_df(spark, ("a", 99)))
        expected |= dict.fromkeys(keys, -batch_id)
        assert_same_rows(table.read().collect(), expected.items())
    assert len(warehouse.table("curated.state").live()) == 3
    assert_same_rows(
        table.matching(
            make_key_value_df(spark, (None, 0), ("b", 0), ("z", 0))
        ).collect(),
        [(None, -3), ("b", -5)],
    )
    assert_same_rows(table.changes([1]).collect(), [("a", -1)])


def test_latest_changes_does_not_scan_the_first_batch(spark, warehouse):
    table = warehouse.keyed_table("curated.state", ["key"])
    for batch_id, keys in enumerate([["a", "b", None], ["a", None], [None, "c"]]):
        table.upsert(
            batch_id, make_key_value_df(spark, *[(key, -batch_id) for key in keys])
        )
    latest_df = table.latest_changes([1, 2])
    assert_same_rows(latest_df.collect(), [("a", -1), (None, -2), ("c", -2)])
    assert set(latest_df.inputFiles()).isdisjoint(table.changes([0]).inputFiles())


def test_append_log_is_compacted_and_replay_overwrites_only_its_own_batch(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MANY_UPSERTS", 2)
    log = tables.AppendLog(warehouse.table("curated.log"))
    for batch_id in range(5):
        log.append(batch_id, make_key_value_df(spark, ("stopped", batch_id)))
        log.append(batch_id, make_key_value_df(spark, ("a", batch_id)))
    assert_same_rows(log.read().collect(), [("a", batch_id) for batch_id in range(5)])
    assert sorted(values(log.before(4), "value")) == [0, 1, 2, 3]
    assert len(warehouse.table("curated.log").live()) <= 3


def test_upsert_rejects_out_of_order_batch(spark, warehouse):
    table = warehouse.keyed_table("curated.state", ["key"])
    table.upsert(3, make_key_value_df(spark, ("a", 1)))
    with pytest.raises(ValidationError, match="batch 2"):
        table.upsert(2, make_key_value_df(spark, ("b", 1)))


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(texts=st.lists(st.none() | st.text() | st.text('",\\\n\r \t#'), min_size=40))
@example(
    texts=[
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        "\n",
        "\r",
        "a\r\nb",
        " padded ",
        "﻿mark",
        "\0",
        "first",
    ]
)
def test_csv_export_round_trips_all_values(spark, warehouse, texts):
    typed_values = (Decimal("-0.05"), datetime(2024, 3, 10, 2, 30, 0, 1), 0.1 + 0.2)
    rows = [*((text, *typed_values, text) for text in texts), (None,) * 5]
    schema = "first string, amount decimal(18,2), at timestamp_ntz, share double, last string"
    warehouse.export("texts").put("v1", create_small_dataframe(spark, rows, schema))
    assert_same_rows(warehouse.export("texts").read("v1").collect(), rows)


def test_reported_returns_latest_metrics(warehouse):
    assert warehouse.reported("load") is None
    warehouse.report("load", rows=1)
    warehouse.report("load", rows=2, amount=Decimal("1.50"), name="雑貨")
    assert warehouse.reported("load") == {"rows": 2, "amount": "1.50", "name": "雑貨"}


def test_scratch_uses_shared_folder_and_scope_deletes_only_its_own_files(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_path = create_scratch_file()
    with scratch_scope():
        scoped_paths = [
            create_scratch_file(),
            run_concurrently(spark, {"thread": create_scratch_file})["thread"],
        ]
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and unscoped_path.is_relative_to(
        urlparse(get_shared_folder(spark)).path
    )


def test_stored_hashes_compress_to_near_their_binary_size(spark, warehouse):
    hashes_df = spark.range(20_000, numPartitions=1).selectExpr(
        "sha1(string(id)) AS record_hash"
    )
    for stored_df in (
        materialize(hashes_df),
        warehouse.publish("marts.hashes", hashes_df),
    ):
        assert (
            sum(
                Path(urlparse(file).path).stat().st_size
                for file in stored_df.inputFiles()
            )
            < 25 * 20_000
        )
