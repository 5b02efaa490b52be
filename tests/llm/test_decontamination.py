"""Test index-based decontamination against a brute-force scan of every document for every n-gram."""

import random
import re

import pytest

from paysieve.llm import decontamination
from paysieve.runtime import create_small_dataframe
from tests.comparison import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_matches_sql,
    assert_rows_preserved,
    documents,
    random_words,
)


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string")


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_reference_matches(text, items, window, slop):
    """Return the words of `text` and the (item ID, word position) pairs covered by benchmark matches."""
    words, matches = split(text), set()
    vocabulary = set(words)
    for item_id, item_text in items:
        for ngram in (
            split(item_text)[i : i + window]
            for i in range(max(len(split(item_text)) - window + 1, 1))
        ):
            for start in (
                range(len(words)) if ngram and vocabulary.issuperset(ngram) else ()
            ):
                remaining = list(ngram) if words[start] == ngram[0] else [None]
                for position in range(
                    start, min(start + len(ngram) + slop, len(words))
                ):
                    remaining = remaining[words[position] == remaining[0] :]
                    if not remaining:
                        matches |= {
                            (item_id, covered) for covered in range(start, position + 1)
                        }
                        break
    return words, matches


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    items = [
        (item_id, " ".join(random_words(rng, rng.randrange(3, 12), 5)))
        for item_id in range(12)
    ]
    items += [(20, None), (21, "?!"), (22, "WORD"), (None, "w4 w4 w4")]
    items += [items[0], (0, "A a, a a a"), (23, "long7 long8")]
    texts = [
        rng.choice([" ", ", ", "-"])
        .join(random_words(rng, rng.randrange(60), 5))
        .title()
        for _ in range(120)
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS], items


@pytest.mark.parametrize(("window", "slop"), [(4, 0), (10, 0), (5, 2)])
def test_contamination_matches_brute_force_scan(spark, corpus, window, slop):
    rows, items = corpus
    docs_df = documents(spark, rows, clashing=["hits", "n_words", "item_id"])
    report_df = decontamination.find_contamination(
        docs_df, benchmark(spark, items), window, slop
    )
    expected = []
    for doc_id, text in rows:
        words, matches = find_reference_matches(text, items, window, slop)
        item_ids = sorted({item_id for item_id, _ in matches} - {None})
        expected.append(
            (
                doc_id,
                len(words),
                len({position for _, position in matches}),
                item_ids,
                bool(matches),
            )
        )
    assert_same_rows(
        report_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        ).collect(),
        expected,
    )
    assert_rows_preserved(report_df, rows)


def test_searches_persisted_index_with_small_segments_and_blocks(
    spark, corpus, tmp_path
):
    rows, items = corpus
    decontamination.build_index(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=500
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    matches_df = decontamination.search(
        index_df, benchmark(spark, items), 4, block_bytes=120
    )
    actual = {
        (row.doc_id, row.item_id, position)
        for row in matches_df.collect()
        for position in range(row.start, row.end)
    }
    assert actual == {
        (doc_id, *pair)
        for doc_id, text in rows
        for pair in find_reference_matches(text, items, 4, 0)[1]
    }


def test_handles_empty_documents_or_benchmark(spark):
    assert decontamination.find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    report_df = decontamination.find_contamination(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    )
    assert values(report_df, "contaminated") == [False]


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(spark, "benchmark_contamination", small_dir)
