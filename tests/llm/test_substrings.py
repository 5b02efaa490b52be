"""Test substring deduplication against a brute-force lookup table of all word n-grams."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm import arrays, substrings
from paysieve.llm.fm_index import FMIndex, WaveletTree
from paysieve.llm.substrings import ShardingConfig
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_rows_preserved,
    documents,
    random_words,
    words_of,
)

TINY_SHARDS = ShardingConfig(max_segments_per_anchor=4, shard_bytes=2000)


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    indexed=st.lists(st.text("123", max_size=30), max_size=6),
    asked=st.lists(
        st.tuples(st.text("1112230", max_size=20), st.integers(0, 8)),
        min_size=1,
        max_size=5,
    ),
    depth=st.integers(1, 9),
)
def test_matching_statistics_match_naive_search(indexed, asked, depth):
    indexed = [*indexed, "123"]
    symbols = np.array(list("0".join([*indexed, ""])), np.int32)
    index = FMIndex(
        symbols,
        np.repeat(np.arange(len(indexed)), [len(text) + 1 for text in indexed]),
        depth,
    )
    query_texts, doc_id_limits = zip(*asked, strict=True)
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, query_texts))))
    actual = zip(
        *index.matching_statistics(
            np.array(list("".join(query_texts)), np.int32),
            offsets,
            np.array(doc_id_limits),
        )
    )

    def find_longest_match(query, limit):
        lengths = range(1, len(query) + 1)
        matches = [
            (n, doc_id)
            for doc_id, text in enumerate(indexed[:limit])
            for n in lengths
            if query[:n] in text
        ]
        return min(matches, key=lambda match: (-match[0], match[1]), default=None)

    expected = [
        find_longest_match(text[start : start + depth], limit)
        for text, limit in asked
        for start in range(len(text))
    ]
    assert [match if match[0] else None for match in actual] == expected


def test_wavelet_tree_bits_per_symbol_is_close_to_entropy():
    _, symbols, counts = np.unique(
        np.random.default_rng(0).zipf(1.5, 50_000),
        return_inverse=True,
        return_counts=True,
    )
    entropy = -(counts / len(symbols) * np.log2(counts / len(symbols))).sum()
    assert WaveletTree(symbols).bits / len(symbols) < entropy + 2 < np.log2(len(counts))


def deduplicate_by_brute_force(rows, window):
    def sort_key(row):
        return float("inf") if row[0] is None else row[0]

    def hash_ngrams(words):
        return (
            hash(tuple(words[start : start + window]))
            for start in range(len(words) - window + 1)
        )

    first_doc_by_hash = {}
    for row in sorted(rows, key=sort_key, reverse=True):
        first_doc_by_hash |= dict.fromkeys(hash_ngrams(words_of(row[1])), sort_key(row))
    for row in rows:
        words = words_of(row[1])
        starts = [
            start
            for start, key in enumerate(hash_ngrams(words))
            if first_doc_by_hash[key] < sort_key(row)
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield row[0], len(words), len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


@pytest.mark.parametrize(("window", "sharding"), [(50, None), (8, TINY_SHARDS)])
def test_deduplication_matches_brute_force(
    spark, configure, tiny_slices, window, sharding
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1 if sharding else 10**7)
    rng = random.Random(8)
    passages = [
        random_words(rng, length)
        for length in (window - 1, window, window + 1, 4 * window)
    ] + [["a", "b"] * window]
    texts = []
    for _ in range(120):
        passage = rng.choice(passages)
        words = (
            random_words(rng, rng.randrange(40), 3)
            + passage[rng.choice([0, 0, 3]) :]
            + random_words(rng, rng.randrange(40), 3)
        )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        )
    rows = list(zip(rng.sample(range(-60, 400), 130), texts + texts[:10], strict=True))
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        (9500, "a " * 300),
    ]

    deduplicated_df = substrings.remove_repeats(
        documents(spark, rows, clashing=["n_words", "start"]), window, sharding
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.kept_text))
        for row in deduplicated_df.collect()
    ]
    assert_same_rows(actual, deduplicate_by_brute_force(rows, window))
    assert deduplicated_df.filter("n_removed = 0 AND NOT kept_text <=> text").isEmpty()
    assert_rows_preserved(deduplicated_df, rows)


def test_spans_reference_earliest_source_and_removal_preserves_newlines(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, "x\na b  c y"), (3, "a b c y")])
    assert_same_rows(
        substrings.repeated_spans(docs_df, 3).collect(),
        [(2, 1, 4, 1), (3, 0, 3, 1), (3, 1, 4, 2)],
    )
    deduplicated_df = substrings.remove_repeats(docs_df, 3).select(
        "doc_id", "kept_text"
    )
    assert dict(deduplicated_df.collect()) == {1: "a b c", 2: "x\ny", 3: ""}


def test_segment_with_many_sources_does_not_cause_join_fanout(spark, monkeypatch):
    rng = random.Random(3)
    original_lookup = substrings.lookup
    fanout_ratios = []
    words = [f"w{word_id}" for word_id in rng.sample(range(1000), 40)]
    rows = list(
        enumerate(
            [" ".join(words[start : start + 8]) for start in range(33)]
            + [" ".join(words)] * 20
        )
    )

    def lookup_spy(left_df, *args):
        joined_df = original_lookup(left_df, *args)
        fanout_ratios.append(joined_df.count() / left_df.count())
        return joined_df

    monkeypatch.setattr(substrings, "lookup", lookup_spy)
    deduplicated_rows = substrings.remove_repeats(documents(spark, rows), 8).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.kept_text))
        for row in deduplicated_rows
    ]
    assert_same_rows(actual, deduplicate_by_brute_force(rows, 8))
    assert max(fanout_ratios) <= 1


def test_handles_empty_input(spark):
    assert substrings.remove_repeats(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(spark, "substring_dedup", small_dir)
