"""Streaming jobs produce the same tables regardless of arrival order, batching or restarts."""

import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest

from paysieve.models.registry import ScoringModel
from paysieve.operators import revisions
from paysieve.operators.evaluation import ranking_metrics
from paysieve.operators.revisions import HISTORY_FEATURES
from paysieve.operators.skew import TASK_ROWS_SETTING
from paysieve.plans import ingestion, scoring, streams
from paysieve.plans.catalog import JOBS
from paysieve.runtime import materialize
from paysieve.sources.inputs import DELIVERIES, FILES_PER_TRIGGER_SETTING, STAGED
from paysieve.streaming import state
from paysieve.streaming.alerts import _find_high_velocity_windows
from paysieve.streaming.runner import INTERVAL_SETTING
from paysieve.streaming.scoring import score_records
from tests import samples
from tests.comparison import (
    assert_matches_definition,
    assert_same_rows,
    run_reference_query,
    values,
)
from tests.faults import stopped_at

STREAMS = [
    (streams.stream_file_ingest, "landing_lines", "staging.file_counts"),
    (streams.stream_clean_upsert, "stg_transactions", "curated.streamed_transactions"),
    (streams.stream_rule_alerts, "stg_transactions", "marts.rule_alerts"),
    (streams.stream_velocity_alerts, "stg_transactions", "marts.velocity_alerts"),
    (streams.stream_customer_state, "stg_transactions", "marts.customer_state"),
    (streams.stream_score_monitor, "score_log", "marts.score_monitor"),
]


@pytest.mark.parametrize(("job", "source", "table"), STREAMS)
def test_handles_out_of_order_data_and_restarts(
    spark, tmp_path, warehouse, configure, job, source, table
):
    configure(FILES_PER_TRIGGER_SETTING, 1)
    input_dir = tmp_path / "input"
    tables = samples.make_edge_case_tables()
    rows = random.Random(1).sample(tables[source], len(tables[source]))
    samples.add_file(input_dir, "model_settings", tables["model_settings"])
    for file_index in range(3):
        samples.add_file(input_dir, source, rows[file_index::4])

    with stopped_at(table, 1):
        job(spark, str(input_dir), warehouse.root)
    with stopped_at(table, 2, committed=True):
        job(spark, str(input_dir), warehouse.root)
    assert_matches_definition(
        job(spark, str(input_dir), warehouse.root), job.__name__, str(input_dir)
    )

    samples.add_file(input_dir, source, [])
    samples.add_file(input_dir, source, rows[3::4])
    assert_matches_definition(
        job(spark, str(input_dir), warehouse.root), job.__name__, str(input_dir)
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_starts_with_no_input_files(spark, tmp_path, warehouse, name):
    input_dir = tmp_path / "input"
    for table in samples.TABLES:
        (input_dir / f"{table}.parquet").mkdir(parents=True)
    assert JOBS[name](spark, str(input_dir), warehouse.root).isEmpty()
    if name == "stream_velocity_alerts":
        records = [samples.make_record(), samples.make_record(transaction_id="t2")]
        samples.add_file(input_dir, STAGED.name, records)
        reference_dir = samples.write_tables(
            tmp_path / "complete", stg_transactions=records
        )
        assert_matches_definition(
            JOBS[name](spark, str(input_dir), warehouse.root), name, reference_dir
        )


def test_batch_day_filter_is_pushed_down(spark, capsys):
    log_df = materialize(spark.range(100).selectExpr("int(id) AS day"))
    filtered_df = state.filter_to_batch_days(
        log_df, log_df.filter("day IN (3, 99)"), log_df.day
    )
    filtered_df.explain("formatted")
    assert "PushedFilters: [In(day, [3,99])]" in capsys.readouterr().out


def test_payments_are_repartitioned_before_window_explode(spark, configure, capsys):
    configure(TASK_ROWS_SETTING, 10)
    columns = [
        "'c1' AS customer_id",
        "id AS transaction_id",
        "1 AS transaction_amount",
        "id AS second",
    ]
    _find_high_velocity_windows(
        materialize(spark.range(5000).selectExpr(*columns, "true AS is_new"))
    ).explain()
    plan_after_explode, plan_before_explode = capsys.readouterr().out.split(
        "Generate explode"
    )
    assert re.search(
        r"hashpartitioning\(customer_id#\w+, transaction_id#\w+, 500\)",
        plan_before_explode,
    )
    assert not re.search(r"hashpartitioning\(.*transaction_id", plan_after_explode)


def test_affected_history_keeps_all_columns_only_for_conflicting_rows(spark):
    records = [
        samples.make_record(),
        samples.make_record(transaction_id=None),
        samples.make_record(transaction_id="t2"),
    ]
    records.append(samples.make_record(transaction_id="t3", customer_id="c2"))
    history_df = materialize(
        revisions.get_latest_valid_records(samples.make_raw_df(spark, records))
    )
    incoming_df = materialize(
        history_df.filter("NOT transaction_id <=> 't2' AND customer_id = 'c1'")
    )
    affected_df = revisions.get_affected_history(history_df, incoming_df)
    assert_same_rows(
        affected_df.filter("contested").select(*history_df.columns).collect(),
        incoming_df.collect(),
    )
    assert_same_rows(
        affected_df.filter("NOT contested")
        .select("transaction_id", "merchant_id")
        .collect(),
        [("t2", None)],
    )


def test_trigger_interval_keeps_stream_running_but_file_load_terminates(
    spark, tmp_path, warehouse, configure
):
    configure(INTERVAL_SETTING, "200 milliseconds")
    input_dir = tmp_path / "input"
    alerts = warehouse.table("marts.rule_alerts")

    def add_transaction_file(number):
        samples.add_file(
            input_dir,
            STAGED.name,
            [samples.make_record(transaction_id=f"t{number}", is_international=1)],
        )

    def wait_for_commits(num_commits):
        deadline = time.monotonic() + 120
        while len(alerts.commits()) < num_commits:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    add_transaction_file(1)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            streams.stream_rule_alerts, spark, str(input_dir), warehouse.root
        )
        try:
            wait_for_commits(1)
            add_transaction_file(2)
            wait_for_commits(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(values(alerts.read(), "transaction_id")) == ["t1", "t2"]

    (tmp_path / "landing").mkdir()
    assert ingestion.load_landing_folder(warehouse, str(tmp_path / "landing")).isEmpty()


def test_streamed_scores_equal_batch_scores_and_ignore_the_label(
    spark, tmp_path, warehouse, configure
):
    configure(FILES_PER_TRIGGER_SETTING, 1)
    input_dir = tmp_path / "input"
    tables = samples.make_edge_case_tables()
    samples.add_file(input_dir, STAGED.name, tables[STAGED.name])
    for file_index in range(3):
        samples.add_file(
            input_dir, DELIVERIES.name, tables[DELIVERIES.name][file_index::3]
        )

    with stopped_at("marts.record_scores", 1, committed=True):
        streams.stream_model_scoring(spark, str(input_dir), warehouse.root)
    stream_scores_df = streams.stream_model_scoring(
        spark, str(input_dir), warehouse.root
    )

    model = ScoringModel.load(warehouse, streams.RECORD_MODEL, "v1")
    relabelled_df = DELIVERIES.read(spark, str(input_dir)).replace(
        {0: 1, 1: 0}, subset="fraud_label"
    )
    batch_scores_df = score_records(model, relabelled_df)
    assert_same_rows(
        stream_scores_df.drop("fraud_label").collect(),
        batch_scores_df.drop("fraud_label").collect(),
    )
    records = run_reference_query("all_records", str(input_dir))
    assert stream_scores_df.count() == sum(
        row["is_sound"] and row["load_batch_id"] > 1 for row in records
    )


def test_record_level_model_detects_fraud_in_unseen_transactions(spark, medium_dir):
    scores_df = streams.stream_model_scoring(spark, medium_dir)
    unseen_df = scores_df.join(
        STAGED.read(spark, medium_dir), "transaction_id", "left_anti"
    )
    assert ranking_metrics(unseen_df).first().roc_auc >= 0.65


def test_history_scoring_uses_point_in_time_features(
    spark, tmp_path, warehouse, tiny_slices
):
    tables = samples.make_edge_case_tables()
    columns = ["transaction_id", *HISTORY_FEATURES]

    def get_deliveries(*batch_ids):
        return [
            row for row in tables[DELIVERIES.name] if row["load_batch_id"] in batch_ids
        ]

    def compute_features_as_of(batch_id):
        tables_as_of = tables | {DELIVERIES.name: get_deliveries(*range(batch_id + 1))}
        rows = run_reference_query(
            "history_features",
            samples.write_tables(tmp_path / f"after{batch_id}", **tables_as_of),
        )
        return {
            tuple(row[name] for name in STAGED.fields): row
            for row in rows
            if row["scope"] == "pooled"
        }

    snapshots = {
        batch_id: compute_features_as_of(batch_id) for batch_id in (1, 2, 3, 10)
    }
    expected = [
        [batch_id, *(row[name] for name in columns)]
        for previous_batch_id, batch_id in pairwise(snapshots)
        for version, row in snapshots[batch_id].items()
        if version not in snapshots[previous_batch_id]
    ]

    input_dir = tmp_path / "input"
    samples.add_file(input_dir, STAGED.name, tables[STAGED.name])
    samples.add_file(input_dir, DELIVERIES.name, get_deliveries(2, 3))
    with stopped_at("curated.scoring_history", 0):
        streams.stream_history_scoring(spark, str(input_dir), warehouse.root)
    samples.add_file(input_dir, DELIVERIES.name, get_deliveries(10))
    stream_scores_df = streams.stream_history_scoring(
        spark, str(input_dir), warehouse.root
    )
    assert_same_rows(
        stream_scores_df.select("load_batch_id", *columns).collect(), expected
    )

    # The last delivery was scored against the full history, so its scores match the batch job with the same saved model.
    batch_df = scoring.saved_model_scoring(spark, str(input_dir), warehouse.root)
    latest_df = stream_scores_df.filter("load_batch_id = 10")
    score_pairs = (
        latest_df.join(batch_df, "transaction_id")
        .select(latest_df.fraud_probability, batch_df.fraud_probability)
        .collect()
    )
    assert score_pairs
    assert all(
        stream_score == pytest.approx(batch_score)
        for stream_score, batch_score in score_pairs
    )
