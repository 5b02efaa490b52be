"""Test MinHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from paysieve.llm import near_duplicates
from paysieve.llm.components import connected_components
from paysieve.llm.near_duplicates import MinHash
from paysieve.runtime import materialize, create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_matches_sql,
    assert_rows_preserved,
    make_text_batch,
    documents,
    random_words,
    words_of,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def shingles(text):
    words = words_of(ascii_lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def group_by_brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    ]


def replace_random_words(rng, words, n_edits):
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"new{rng.random()}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def test_groups_match_brute_force(spark, configure, tiny_slices):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(2)
    base = random_words(rng, 120)
    passage = random_words(rng, 60)
    stream = random_words(rng, 400)
    texts = [replace_random_words(rng, base, rng.randrange(6)) for _ in range(90)]
    texts += [passage + random_words(rng, rng.randrange(4, 40)) for _ in range(90)]
    texts += [stream[start : start + 100] for start in range(0, 300, 12)]
    # The first pair is exactly at the Jaccard similarity threshold; the second is just below it.
    texts += [
        stream[:7],
        stream[:8],
        base[:15],
        base[:19],
        ["Short", "TEXT"],
        ["short", "text"],
        ["É"],
        ["é"],
    ]
    rows = [
        *zip(
            rng.sample(range(-50, 500), len(texts)), map(" ".join, texts), strict=True
        ),
        *EDGE_CASE_ROWS,
        (None, "WORD"),
    ]

    groups_df = near_duplicates.find_groups(
        documents(spark, rows, clashing=["kept", "component_id", "node"])
    )
    assert_same_rows(
        groups_df.select(*RESULT_COLUMNS).collect(), group_by_brute_force(rows)
    )
    assert_rows_preserved(groups_df, rows)


def test_shared_passage_does_not_cause_quadratic_candidate_pairs(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    original_store = near_duplicates.store

    def store_spy(df):
        stored_df = original_store(df)
        if stored_df.columns == ["a", "b"]:
            pair_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(near_duplicates, "store", store_spy)
    passage = random_words(rng, 100)
    rows = [
        (doc_id, " ".join(passage + random_words(rng, 25))) for doc_id in range(1500)
    ]
    deduplicated_df = near_duplicates.deduplicate(
        documents(spark, [*rows, rows[0], (5000, rows[1][1])])
    )
    assert_rows_preserved(deduplicated_df, rows)
    assert 0 < sum(pair_counts) < 20 * len(rows)


@pytest.mark.parametrize("length", [12, 40, 2000])
def test_signatures_estimate_jaccard_similarity(length):
    rng = random.Random(length)
    minhash = MinHash()
    errors = []
    for _ in range(40):
        words = random_words(rng, length, 10**6)
        texts = [
            " ".join(words),
            " ".join(replace_random_words(rng, words, max(1, length // 30))),
        ]
        signature_a, signature_b = minhash.signatures(
            *minhash.shingle_sets(make_text_batch(texts))
        )
        shingles_a, shingles_b = map(shingles, texts)
        assert signature_a.all()
        errors.append(
            (signature_a == signature_b).mean()
            - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-1, -1),
    ]
    edges_df = materialize(
        create_small_dataframe(
            spark, rng.sample(edges, len(edges)), "a long, b long"
        ).repartition(6)
    )
    components = (
        connected_components(edges_df, links_per_task=120)
        .toPandas()
        .groupby("component")
        .node.agg(frozenset)
    )
    assert set(components) == {
        frozenset(chain),
        frozenset(range(1000, 1200)),
        frozenset([-1]),
    }


def test_handles_empty_input(spark):
    assert near_duplicates.find_groups(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, small_dir):
    assert_matches_sql(spark, "near_duplicate_groups", small_dir)
