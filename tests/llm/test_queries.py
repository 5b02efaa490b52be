"""Test that every job returns one row per document, even with blank texts and conflicting input column names."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from paysieve.llm import queries

JOBS = [
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.quality_rule_verdicts,
    queries.substring_dedup,
    queries.language_predictions,
    queries.packed_pieces,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.quality_scores,
]
IDS = list(range(12))


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    tables = {
        "documents": {
            "doc_id": IDS,
            "text": [None, "", " \n"] * 4,
            "lang": ["en", None] * 6,
        },
        "labels": {"doc_id": IDS, "quality": [0, 1] * 6, "toxic": [1, None, 0, 0] * 3},
        "benchmark": {"item_id": IDS, "text": ["a b", None] * 6},
    }
    conflicting_columns = dict.fromkeys(
        ["score", "held_out", "label", "count", "n", "lot", "first", "length", "Kept"],
        IDS,
    )
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | conflicting_columns), data_dir / f"{name}.parquet"
        )
    with ThreadPoolExecutor(5) as pool:
        return {
            job: pool.submit(
                lambda job=job: job(spark.newSession(), str(data_dir)).collect()
            )
            for job in JOBS
        }


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_row_per_blank_document(outcomes, job):
    rows = outcomes[job].result()
    assert sorted(row.doc_id for row in rows) == IDS
    assert all(
        value is not None
        for row in rows
        for name, value in row.asDict().items()
        if "distance" not in name
    )
