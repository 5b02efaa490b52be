"""Test that each corpus pipeline stage processes the output of the previous stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysieve.runtime import materialize, create_small_dataframe
from tests.comparison import values
from tests.llm.corpus import EDGE_CASE_ROWS, documents


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = create_small_dataframe(
        spark, [(1, "This made-up question leaked")], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def make_corpus_df(spark, rows):
    conflicting_columns = [
        "others",
        "kept",
        "lang_pred",
        "n_words",
        "contaminated",
        "kept_text",
    ]
    return documents(spark, rows, ", lang string", conflicting_columns).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def test_each_stage_affects_only_expected_documents(spark, folder):
    rng = random.Random(14)
    a, b, c, d = (
        " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(100))
        for _ in range(4)
    )
    texts = {
        1: a,
        2: f"{a} more",
        3: f"{b}\n{a}",
        4: f"{c} this made up question LEAKED",
        5: d,
        6: a[:359],
        7: "雑話",
    }
    rows = [
        (doc_id, text, None if doc_id == 7 else "en")
        for doc_id, text in [*texts.items(), *EDGE_CASE_ROWS]
    ]
    docs_df = original_df = make_corpus_df(spark, rows)

    # The first six edge-case rows are dropped because they have no letters or too little overlap with the corpus.
    dropped_ids_by_stage = [{7, *range(9000, 9006)}, {2}, {6}, {4}]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        input_ids = set(values(docs_df, "doc_id"))
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == original_df.dtypes
        assert input_ids - set(values(docs_df, "doc_id")) == dropped_ids
    [changed_row] = docs_df.exceptAll(original_df).collect()
    assert (changed_row.doc_id, changed_row.text, changed_row.n_chars) == (
        3,
        f"{b}\n",
        len(b) + 1,
    )
    assert values(docs_df, "doc_id").count(9100) == 2

    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert pieces_df.filter("start = 0").count() == docs_df.count()


def test_handles_empty_input(spark, folder):
    make_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
