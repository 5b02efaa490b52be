"""Document quality scoring with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's unary potential for "good" is linear in its own features and those of the adjacent lines; a pairwise coupling
rewards adjacent lines for having the same label. A document's quality is the length-weighted mean of its lines'
marginal probabilities of being good. Labels exist only at document level, so the CRF is trained to make that mean
predict the label, and the line labels stay latent.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays, frames
from paysieve.llm.text import CLASS_INDEX, TextBatch
from paysieve.llm.training import Adam, labelled_sample
from paysieve.runtime import scratch_scope

FEATURES = (
    *CLASS_INDEX,
    "log_word_length",
    "stuttered_words",
    "words_in_repeated_phrases",
    "repeats_earlier_line",
    "ends_sentence",
    "is_blank",
    "log_length",
)

_STEPS, _LEARNING_RATE = 60, 0.15
# Keeps the products of potentials within the range of a double.
_MAX_LOG_POTENTIAL = 100.0


def line_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of `FEATURES` per line, and the offsets of each text's lines."""
    lines, words = texts.lines(), texts.words()
    bounds = np.append(lines.starts, len(texts.data))
    class_counts = texts.class_counts(bounds)
    word_offsets = np.searchsorted(words.starts, bounds)
    char_counts = class_counts.sum(axis=1)
    word_counts = np.diff(word_offsets)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(values, word_offsets) / np.maximum(word_counts, 1)

    features = [
        class_counts / np.maximum(char_counts, 1)[:, None],
        np.log1p(mean_over_words(words.ends - words.starts)),
        mean_over_words(~arrays.run_starts(words.hashes, words.owners)),
        mean_over_words(words.in_repeated_windows(3)),
        lines.seen_before() & (word_counts > 0),
        np.isin(np.frombuffer(texts.data, np.uint8)[lines.ends - 1], list(b".!?")),
        word_counts == 0,
        np.log1p(char_counts),
    ]
    return np.column_stack(features), lines.offsets


def _length_shares(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each line's fraction of its text's characters, including line terminators."""
    lengths = np.exp(features[:, FEATURES.index("log_length")])
    return lengths / np.repeat(arrays.segment_sums(lengths, offsets), np.diff(offsets))


def _add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Stack a bias term, each line's features, and the feature deltas of the previous and next lines."""
    prev_delta = np.roll(features, 1, axis=0) - features
    next_delta = np.roll(features, -1, axis=0) - features
    prev_delta[offsets[:-1]] = next_delta[offsets[1:] - 1] = 0
    return np.column_stack([np.ones(len(features)), features, prev_delta, next_delta])


def _forward_odds(
    odds: np.ndarray, coupling_factor: float, positions: np.ndarray
) -> np.ndarray:
    """Run the forward pass, returning each line's odds of being good given its text up to that line.

    Each line maps the previous line's odds x to (a x + b) / (c x + 1). These maps compose, so the pass is a prefix
    scan whose number of steps is logarithmic in the line count of the longest text.
    """
    has_prev = positions > 0
    a = odds * has_prev
    b = np.where(has_prev, odds / coupling_factor, odds)
    c = has_prev / coupling_factor
    lines, stride = np.flatnonzero(has_prev), 1
    while len(lines):
        (a1, b1, c1), (a0, b0, c0) = (
            (a[rows], b[rows], c[rows]) for rows in (lines, lines - stride)
        )
        scale = c1 * b0 + 1
        a[lines], b[lines], c[lines] = (
            (a1 * a0 + b1 * c0) / scale,
            (a1 * b0 + b1) / scale,
            (c1 * a0 + c0) / scale,
        )
        stride *= 2
        lines = lines[positions[lines] >= stride]
    return b


def forward_backward(
    potentials: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return each line's marginal probability of being good, and the expected number of same-label adjacent pairs."""
    odds = np.exp(np.clip(potentials, -_MAX_LOG_POTENTIAL, _MAX_LOG_POTENTIAL))
    coupling_factor = np.exp(coupling)
    line_counts = np.diff(offsets)
    positions = arrays.concat_ranges(np.zeros_like(line_counts), line_counts)
    forward = _forward_odds(odds, coupling_factor, positions)
    backward = _forward_odds(
        odds[::-1],
        coupling_factor,
        (np.repeat(line_counts, line_counts) - 1 - positions)[::-1],
    )[::-1]
    marginal_odds = forward * backward / odds
    same = coupling_factor * (forward[:-1] * backward[1:] + 1)
    different = forward[:-1] + backward[1:]
    return (
        marginal_odds / (1 + marginal_odds),
        (same / (same + different))[positions[1:] > 0].sum(),
    )


@dataclass(frozen=True)
class LineCRF:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        inputs = _add_neighbour_features(
            (features - self.centre) / self.spread, offsets
        )
        return forward_backward(
            (inputs * self.weights).sum(axis=1), self.coupling, offsets
        )[0]


def _train(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, penalty: float
) -> LineCRF:
    """Train the CRF by minimising the document-level log loss.

    The gradient is the change in the expected features when the potentials are perturbed by the loss gradient with
    respect to the marginals, so a second forward-backward pass yields it (Domke, "Implicit differentiation by
    perturbation", 2010).
    """
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.05
    inputs = _add_neighbour_features((features - mean) / scale, offsets)
    line_weights = _length_shares(features, offsets)
    parameters = np.zeros(inputs.shape[1] + 1)
    optimizer = Adam()
    for step in range(_STEPS):
        potentials = inputs @ parameters[:-1]
        coupling = parameters[-1]
        marginals, agreements = forward_backward(potentials, coupling, offsets)
        quality = np.clip(
            arrays.segment_sums(marginals * line_weights, offsets), 1e-4, 1 - 1e-4
        )
        marginal_grad = (
            np.repeat((quality - labels) / (quality * (1 - quality)), np.diff(offsets))
            * line_weights
        )
        epsilon = 1e-4 / np.abs(marginal_grad).max()
        perturbed_marginals, perturbed_agreements = forward_backward(
            potentials + epsilon * marginal_grad, coupling, offsets
        )
        gradient = (
            np.append(
                (perturbed_marginals - marginals) @ inputs,
                perturbed_agreements - agreements,
            )
            / epsilon
            + penalty * parameters
        )
        parameters -= optimizer.step(
            gradient / len(labels), _LEARNING_RATE * (1 - step / _STEPS)
        )[0]
    return LineCRF(mean, scale, parameters[:-1], float(parameters[-1]))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 10_000,
    max_training_lines: int = 60_000,
    penalty: float = 0.1,
) -> LineCRF:
    """Fit the CRF on `labels` (`doc_id`, and `label` 1 for good or 0), sampled and cleaned by `labelled_sample`.

    The sample contains at most `max_training_rows` whole documents, with at most `max_training_lines` lines in total.
    If either class is missing, every line gets the smoothed fraction of good examples, or 0.5 for an empty sample.
    """

    def extract_features(texts: TextBatch) -> frames.Columns:
        features, offsets = line_features(texts)
        return np.diff(offsets), arrays.to_binary_array(
            features, offsets * len(FEATURES)
        )

    with scratch_scope():
        sample = frames.annotate(
            labelled_sample(docs, labels, max_training_rows),
            extract_features,
            "lines int, rows binary",
        )
        sample = frames.store(
            sample.drop("text").filter(F.col("lines") <= max_training_lines)
        )
        line_counts = sample.select("lot", "lines").toArrow().sort_by("lot")
        sample_keys = line_counts["lot"].to_numpy()[
            np.cumsum(line_counts["lines"].to_numpy()) <= max_training_lines
        ]
        table = (
            sample.filter(
                F.col("lot") <= int(sample_keys[-1])
                if len(sample_keys)
                else F.lit(False)
            )
            .toArrow()
            .sort_by("lot")
        )

    targets = table["label"].to_numpy()
    if not 0 < targets.sum() < len(targets):
        prior_log_odds = np.log(
            (targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5)
        )
        num_features = len(FEATURES)
        return LineCRF(
            np.zeros(num_features),
            np.ones(num_features),
            np.append(prior_log_odds, np.zeros(3 * num_features)),
            0.0,
        )
    features = np.frombuffer(b"".join(table["rows"].to_pylist())).reshape(
        -1, len(FEATURES)
    )
    return _train(
        features, arrays.lengths_to_offsets(table["lines"].to_numpy()), targets, penalty
    )


def score(docs: DataFrame, model: LineCRF) -> DataFrame:
    """Add `quality`, from 0 to 1, and `line_quality`, each line's probability of being good.

    Both depend only on the document's full text. Null texts and texts without words have a quality of 0.
    """

    def score_batch(texts: TextBatch) -> frames.Columns:
        features, offsets = line_features(texts)
        marginals = model.marginals(features, offsets)
        has_word = (
            arrays.segment_sums(1 - features[:, FEATURES.index("is_blank")], offsets)
            > 0
        )
        quality = (
            np.minimum(
                arrays.segment_sums(
                    marginals * _length_shares(features, offsets), offsets
                ),
                1,
            )
            * has_word
        )
        return quality, arrays.to_list_array(marginals.astype(np.float32), offsets)

    return frames.annotate(
        docs,
        score_batch,
        "quality double, line_quality array<float>",
        chunk_bytes=1 << 18,
    )
