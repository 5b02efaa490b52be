"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent factor vector. A text's logit is the sum of its term weights plus the
pairwise dot products of their factors, so two words that are non-toxic on their own, such as an insult and the name
of a group, can be toxic together. Features are binary and not normalized by text length, so abuse cannot be diluted.

Feature hashing maps terms to a fixed number of buckets, which bounds the model size without dropping any term.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from paysieve.llm import arrays, frames
from paysieve.llm.text import ALPHANUMERIC, TextBatch, sliding_uint64
from paysieve.llm.training import Adam, RowwiseRMSProp, labelled_sample, sigmoid

STEM_BYTES = (4, 6)
TERM_BITS = 22

_STEPS = 600
_BATCH_ROWS = 256
_LEARNING_RATE = 0.05
# Pairwise interactions far outnumber terms, so they need stronger regularization.
_PAIR_PENALTY = 10
# The document frequency below which a term is rare, and the term count above which a text is long.
_RARE_TEXTS, _LONG_TERMS = 1000, 256


def _terms(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text, term) pairs sorted by text. Terms are words and their stems, which generalize to unseen forms."""
    words = texts.words(ALPHANUMERIC, lower=True)
    text_indices = [words.owners]
    hashes = [words.hashes]
    prefixes = sliding_uint64(words.data)[words.starts]
    for length in STEM_BYTES:
        stemmed = np.flatnonzero(words.ends - words.starts >= length)
        text_indices.append(words.owners[stemmed])
        hashes.append(arrays.mix64(prefixes[stemmed] << (64 - 8 * length)))
    pairs = np.sort(
        np.concatenate(text_indices).view(np.uint64) << TERM_BITS
        | np.concatenate(hashes) >> (64 - TERM_BITS)
    )
    pairs = pairs[arrays.run_starts(pairs)].view(np.int64)
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model with `weights` and `factors` for the hash buckets in `terms`. Buckets unseen in training contribute 0."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @cached_property
    def _places(self) -> np.ndarray:
        return _build_term_index(self.terms)

    @cached_property
    def _alone(self) -> np.ndarray:
        return self.weights - _squared_norms(self.factors) / 2

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        text_indices, terms = _terms(texts)
        term_indices = self._places[terms]
        text_indices = text_indices[term_indices >= 0]
        term_indices = term_indices[term_indices >= 0]
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        # The sum of pairwise dot products equals (||sum(v)||^2 - sum(||v||^2)) / 2.
        term_scores = arrays.segment_sums(
            self._alone[term_indices].astype(float), offsets
        )
        pooled_scores = (
            _squared_norms(
                arrays.segment_sums(
                    self.factors.take(term_indices, axis=0).astype(float), offsets
                )
            )
            / 2
        )
        return sigmoid(self.bias + term_scores + pooled_scores)


def _build_term_index(terms: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its index in `terms`, or -1 if absent."""
    term_index = np.full(1 << TERM_BITS, -1, np.int32)
    term_index[terms] = np.arange(len(terms))
    return term_index


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _class_counts(
    rows: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct terms in `rows` and their document frequencies in the non-toxic and toxic classes."""
    counts = np.zeros((2, 1 << TERM_BITS), np.int32)
    for row, label in zip(rows, labels, strict=True):
        counts[int(label)][row] += 1
    terms = np.flatnonzero(counts.any(axis=0))
    return terms, counts[:, terms].astype(np.float32)


def _train(
    rows: Sequence[np.ndarray], labels: np.ndarray, rank: int, penalty: float
) -> FactorizationMachine:
    """Minimize log loss with an elastic net penalty on the weights and a smoothed group lasso on the factors.

    Each weight is scaled by how much more often its term occurs in toxic texts (Wang and Manning, 2012), so that a few
    examples of a slur outweigh noise. The factor penalty grows with a term's frequency, as its gradient noise does,
    which stops the many interactions in a long non-toxic text from accumulating. Factors of rare terms are penalized
    more and factor gradients from long texts are down-weighted, or the interactions would overfit individual texts.

    `rows` holds each text's terms. Each step updates only the terms in its mini-batch, so a term's penalty is scaled
    by the expected number of steps between its updates.
    """
    rng = np.random.default_rng(0)
    batch_size = min(_BATCH_ROWS, len(labels))
    terms, (neg_counts, pos_counts) = _class_counts(rows, labels)
    term_index = _build_term_index(terms)
    batch_term_index = np.zeros(1 << TERM_BITS, np.int32)
    scale = np.log1p(
        (pos_counts / labels.mean() + 1) / (neg_counts / (1 - labels.mean()) + 1)
    )
    bias = np.log(labels.mean() / (1 - labels.mean()))
    weights = np.zeros(len(terms), np.float32)
    rarity = 1 + _RARE_TEXTS / (neg_counts + pos_counts)
    factors = (
        0.01 * rng.standard_normal((len(terms), rank), np.float32) / rarity[:, None]
    )
    bias_optimizer = Adam()
    weight_optimizer = RowwiseRMSProp(len(terms))
    factor_optimizer = RowwiseRMSProp(len(terms))
    update_intervals = 1 / (
        1 - (1 - batch_size / len(labels)) ** (neg_counts + pos_counts)
    )
    weight_penalties = update_intervals * penalty / min(len(labels), 20 * _BATCH_ROWS)
    factor_penalties = (
        _PAIR_PENALTY
        * weight_penalties
        * rarity
        * np.sqrt(neg_counts + pos_counts + 100)
    )

    for step in range(_STEPS):
        batch = rng.choice(len(labels), batch_size, replace=False)
        batch_rows = [rows[i] for i in batch]
        batch_terms, lengths = np.concatenate(batch_rows).astype(np.int64), np.array(
            [len(row) for row in batch_rows]
        )
        sorted_terms = np.sort(batch_terms)
        offsets = arrays.lengths_to_offsets(lengths)
        unique_terms = sorted_terms[arrays.run_starts(sorted_terms)]
        batch_term_index[unique_terms] = np.arange(len(unique_terms))
        active, inputs = term_index[unique_terms].astype(np.int64), batch_term_index[
            batch_terms
        ].astype(np.int64)
        weight = weights[active]
        vectors = factors.take(active, axis=0)
        weight_penalty = weight_penalties[active]

        sq_norms = _squared_norms(vectors)
        pooled = np.zeros((len(batch), rank), np.float32)
        for dim in range(rank):
            pooled[:, dim] = arrays.segment_sums(vectors[:, dim].take(inputs), offsets)
        logits = (
            bias
            + arrays.segment_sums(
                (weight * scale[active] - sq_norms / 2)[inputs], offsets
            )
            + _squared_norms(pooled) / 2
        )
        errors = (sigmoid(logits) - labels[batch]) / len(batch)
        text_grads = np.vstack(
            [errors, errors / np.maximum(1, lengths / _LONG_TERMS) * pooled.T]
        ).astype(float)
        term_grads = np.array(
            [np.bincount(inputs, row.repeat(lengths)) for row in text_grads], np.float32
        )
        term_errors = term_grads[0]
        factor_grad = term_grads[1:].T - term_grads[0][:, None] * vectors
        learning_rate = _LEARNING_RATE * (1 - step / _STEPS)

        bias -= bias_optimizer.step(errors.sum(), learning_rate)[0]
        weight_grad = term_errors * scale[active] + weight_penalty * weight
        step_sizes = weight_optimizer.step(active, weight_grad**2, learning_rate)
        weight -= step_sizes * weight_grad
        weights[active] = np.sign(weight) * np.maximum(
            np.abs(weight) - step_sizes * weight_penalty, 0
        )
        step_sizes = factor_optimizer.step(
            active, _squared_norms(factor_grad) / max(rank, 1), learning_rate / 2
        )
        # Shrinking by division cannot overshoot 0, however large a rare term's accumulated penalty is.
        shrinkage = 1 + step_sizes * factor_penalties[active] / (np.sqrt(sq_norms) + 1)
        vectors = (vectors - step_sizes[:, None] * factor_grad) / shrinkage[:, None]
        # Flush tiny values to zero, since subnormal floats would slow every later step.
        factors[active] = vectors * (np.abs(vectors) > 1e-12)

    return FactorizationMachine(terms, float(bias), weights * scale, factors)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 50_000,
    rank: int = 8,
    penalty: float = 0.1,
) -> FactorizationMachine:
    """Fit a model on `labels` (`doc_id`, and `label` 1 for toxic or 0), sampled and cleaned by `labelled_sample`.

    Spark hashes all terms of at most `max_training_rows` distinct texts; training then needs four bytes per distinct
    term per text. `rank` is the factor dimension, and 0 gives a linear model. If either class has no examples, the
    model predicts the smoothed toxic rate for every text, or 0.5 if the sample is empty.
    """

    def hash_terms(texts: TextBatch) -> frames.Columns:
        text_indices, terms = _terms(texts)
        return [
            arrays.to_binary_array(
                terms.astype(np.int32),
                np.searchsorted(text_indices, np.arange(len(texts) + 1)),
            )
        ]

    sample = frames.annotate(
        labelled_sample(docs, labels, max_training_rows), hash_terms, "terms binary"
    )
    table = sample.drop("text").toArrow()
    rows = [np.frombuffer(row.as_buffer(), np.int32) for row in table["terms"]]
    order = np.argsort(table["lot"].to_numpy())
    targets = table["label"].to_numpy()[order].astype(np.float32)
    num_positives = int(targets.sum())
    if not 0 < num_positives < len(rows) or not any(map(len, rows)):
        prior = np.log((num_positives + 0.5) / (len(rows) - num_positives + 0.5))
        return FactorizationMachine(
            np.zeros(0, np.int64), prior, np.zeros(0), np.zeros((0, rank))
        )
    return _train([rows[i] for i in order], targets, rank, penalty)


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, based only on the full text. Null or empty text gets the model's base rate."""
    return frames.annotate(
        docs, lambda texts: [model.probabilities(texts)], "toxicity double"
    )
