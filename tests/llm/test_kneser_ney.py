"""Test the Kneser-Ney language model against a recursive, dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from paysieve.llm import kneser_ney, queries
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LONG_DOCUMENT_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_rows_preserved,
    documents,
    words_of,
)

START, END = ("start",), ("end",)


def tokenize(text):
    return [*words_of(ascii_lower(text)), END]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.frequencies = Counter(token for text in texts for token in tokenize(text))
        self.counts = {}
        self.discounts = {}
        self.totals = Counter()
        self.spare = defaultdict(float)
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            counts_of_counts = Counter(ngram_counts.values())
            self.discounts[length] = (
                0,
                *kneser_ney.estimate_discounts(
                    *(counts_of_counts[n] for n in (1, 2, 3, 4))
                ),
            )
            for ngram, count in ngram_counts.items():
                self.totals[ngram[:-1]] += count
                self.spare[ngram[:-1]] += self.discounts[length][min(count, 3)]
            self.counts |= ngram_counts
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[start:] for start in range(self.order)), strict=False)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.frequencies) + 1)
        )
        count = self.counts.get(ngram, 0)
        total = self.totals[ngram[:-1]]
        if not total:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.spare[ngram[:-1]] * lower_order_prob
        ) / total

    def scores(self, text):
        counts = [self.frequencies[token] for token in tokenize(text)]
        smoothed_total = self.frequencies.total() + 0.1 * (len(self.frequencies) + 1)
        unigram_log_prob = sum(
            math.log10((count + 0.1) / smoothed_total) for count in counts
        )
        log_prob = sum(
            math.log10(self.probability(ngram)) for ngram in self.grams(text)
        )
        return len(counts), sum(map(bool, counts)), unigram_log_prob, log_prob


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(60)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(("order", "shard_entries"), [(1, 10**6), (3, 400), (4, 10**6)])
def test_scores_match_reference_model(spark, tmp_path, order, shard_entries):
    training_rows = [
        *enumerate(generate_zipf_texts(1, 150)),
        *(row for row in EDGE_CASE_ROWS if row[1] != LONG_DOCUMENT_TEXT),
    ]
    model_dir = str(tmp_path / "the model")
    model = kneser_ney.fit(
        documents(spark, training_rows),
        model_dir,
        order=order,
        shard_entries=shard_entries,
    )
    assert kneser_ney.load(spark, model_dir) == model

    rows = [
        *training_rows[:20],
        *enumerate(generate_zipf_texts(2, 30), 500),
        *EDGE_CASE_ROWS,
    ]
    scored_df = kneser_ney.score(documents(spark, rows, clashing=["perplexity"]), model)
    reference = ReferenceKneserNey([text for _, text in training_rows], order)
    actual_df = scored_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        "unigram_log10_probability",
        "log10_probability",
    )
    assert_same_rows(
        actual_df.collect(),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )
    assert_rows_preserved(scored_df, rows)


@pytest.mark.parametrize("id_bits", [21, 32, 40])
def test_ngram_counts_are_aggregated_across_partitions(spark, id_bits):
    max_id = (1 << id_bits) - 1

    def generate_records(batches):
        for _ in batches:
            yield list(
                np.array(
                    [
                        (max_id, max_id, max_id, 1),
                        (max_id, 1, 2, 3),
                        (max_id, max_id, max_id, 1),
                    ],
                    np.uint64,
                ).T
            )

    counts_df = kneser_ney._sum_ngrams(
        spark.range(4, numPartitions=4), generate_records, 3, 1, 1000, id_bits
    )
    bit_layout = kneser_ney._id_bit_layout(3, id_bits)
    actual = [
        (*(row[key] >> shift & max_id for key, shift in bit_layout), row.count0)
        for row in counts_df.collect()
    ]
    assert sorted(actual) == [(max_id, 1, 2, 12), (max_id, max_id, max_id, 8)]


def test_each_task_aggregates_one_ngram_bucket(spark):
    def generate_records(batches):
        for _ in batches:
            yield [np.arange(4000, dtype=np.uint64), np.ones(4000, np.uint64)]

    counts_df = kneser_ney._sum_ngrams(
        spark.range(2, numPartitions=2), generate_records, 1, 1, 20, 16
    )
    partition_sizes = [
        size
        for _, size in counts_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 300


def test_multi_pass_counting_matches_reference_model(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_MIN_BUCKETS_PER_PASS", 1)
    rows = list(enumerate(generate_zipf_texts(3, 40)))
    docs_df = documents(spark, rows)
    reference = ReferenceKneserNey([text for _, text in rows], 2)
    scored_df = kneser_ney.score(
        docs_df, kneser_ney.fit(docs_df, order=2, shard_entries=250)
    )
    actual_df = scored_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        "unigram_log10_probability",
        "log10_probability",
    )
    assert_same_rows(
        actual_df.collect(),
        [(doc_id, *reference.scores(text)) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    "context", [(START, START), (START, "w1"), ("w1", "w2"), ("unseen", "w1")]
)
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceKneserNey(generate_zipf_texts(1, 150), 3)
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.frequencies, "unseen"]
    ) == pytest.approx(1)


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(100, 50, 20, 10) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.estimate_discounts(9, 1, 50, 1)
        == kneser_ney.estimate_discounts(5, 0, 0, 0)
        == (0.5, 1.0, 1.5)
    )


def test_handles_empty_input(spark):
    model = kneser_ney.fit(documents(spark, []))
    assert kneser_ney.score(documents(spark, []), model).isEmpty()
    row = kneser_ney.score(documents(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.log10_probability, row.perplexity) == (
        3,
        0,
        0,
        1,
    )


def test_held_out_documents_are_excluded_from_training(spark, small_dir):
    scores_pdf = queries.language_model_scores(spark, small_dir).toPandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    training_pdf = scores_pdf[~scores_pdf.held_out]
    assert (
        set(scores_pdf.train_tokens)
        == {training_pdf.n_tokens.sum()}
        == {training_pdf.n_known.sum()}
    )
    assert held_out_pdf.perplexity.median() > 10 * training_pdf.perplexity.median()


def test_ngram_counting_uses_one_shuffle_and_no_aggregate_operator(spark, capsys):
    def generate_records(batches):
        for _ in batches:
            yield [np.arange(500, dtype=np.uint64), np.ones(500, np.uint64)]

    counts_df = kneser_ney._sum_ngrams(
        spark.range(3, numPartitions=3), generate_records, 1, 1, 4, 16
    )
    counts_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan
    assert sorted(counts_df.collect()) == [(word_id, 3) for word_id in range(500)]
