"""Rule-based quality filtering using basic counts and each text's divergence from its language profile.

Each text has two histograms: one over character classes, and one over the language's most common words plus a bin for
all other words. Each is compared with the language's reference distribution by Jensen-Shannon distance, from 0 to 1.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm import arrays, frames
from paysieve.llm.language import declared_languages, language_index
from paysieve.llm.text import ALPHANUMERIC, CLASS_INDEX, TextBatch

MIN_WORDS = 10
REPEAT_WINDOW, MAX_REPEAT_PERCENT = 5, 20

# Shares are quantized on a square-root scale, which gives small values the finest resolution.
_SHARE_LEVELS = 64
_ALL_WORDS = len(CLASS_INDEX) * _SHARE_LEVELS
_FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "reference_lang string, char_distance double, word_distance double, divergent boolean"
)


@dataclass(frozen=True)
class LanguageProfile:
    """Reference distributions for one language. The last entry of `word_shares` covers words not in `common_words`."""

    language: str
    class_shares: np.ndarray
    common_words: np.ndarray
    word_shares: np.ndarray


@dataclass(frozen=True)
class DivergenceLimit:
    """The maximum `distance` for a long text, and the minimum character or word count for the check to apply."""

    distance: float
    min_length: int

    def exceeded(
        self, distances: np.ndarray, lengths: np.ndarray, bins: np.ndarray | int
    ) -> np.ndarray:
        # A sample of size n from the profile itself diverges by about (bins - 1) / (8 n ln 2). Allow twice that.
        noise_margin = 2 * (bins - 1) / (8 * np.log(2) * np.maximum(lengths, 1))
        return (lengths >= self.min_length) & (
            distances**2 > self.distance**2 + noise_margin
        )


CHARACTER_LIMIT = DivergenceLimit(distance=0.2, min_length=200)
WORD_LIMIT = DivergenceLimit(distance=0.15, min_length=50)


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance of each row of `counts` from `reference`, or 1 for an all-zero row."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    totals = counts.sum(axis=1)
    observed = counts / np.maximum(totals, 1)[:, None]
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.where(totals > 0, np.sqrt(np.clip(divergence, 0, 1)), 1.0)


def _reference_counts(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count texts per character class and share level, total words, and each word, keyed to aggregate in one pass."""
    words = texts.words(ALPHANUMERIC, lower=True)
    class_counts = texts.class_counts(texts.offsets)[words.counts > 0]
    levels = np.rint(
        np.sqrt(class_counts / class_counts.sum(axis=1, keepdims=True))
        * (_SHARE_LEVELS - 1)
    ).astype(np.int64)
    level_counts = np.bincount(
        (levels + np.arange(len(CLASS_INDEX)) * _SHARE_LEVELS).ravel(),
        minlength=_ALL_WORDS,
    )
    hashes, counts = np.unique(words.hashes, return_counts=True)
    keys = np.append(np.arange(_ALL_WORDS + 1, dtype=np.uint64), hashes)
    return keys, np.concatenate([level_counts, [len(words)], counts])


def _build_profile(
    language: str, keys: np.ndarray, counts: np.ndarray
) -> LanguageProfile:
    cumulative_counts = counts[:_ALL_WORDS].reshape(-1, _SHARE_LEVELS).cumsum(axis=1)
    medians = (2 * cumulative_counts < cumulative_counts[:, -1:]).sum(axis=1) ** 2.0
    total_words = counts[_ALL_WORDS]
    common_counts = counts[_ALL_WORDS + 1 :]
    word_shares = (
        np.append(common_counts, total_words - common_counts.sum()) / total_words
    )
    return LanguageProfile(
        language,
        medians / max(medians.sum(), 1),
        keys[_ALL_WORDS + 1 :].view(np.uint64),
        word_shares,
    )


def fit(
    docs: DataFrame, *, common_words: int = 24, min_documents: int = 5
) -> list[LanguageProfile]:
    """Build a profile from all documents of each `lang` with at least `min_documents` documents and one word.

    Each character class uses its median share, which is robust to junk documents.
    """
    languages = declared_languages(docs, min_documents)
    labelled = docs.select(language_index(languages).alias("group"), "text").where(
        F.col("group") >= 0
    )
    fixed_keys_first = F.when(
        F.col("key").between(0, _ALL_WORDS), F.col("key")
    ).asc_nulls_last()
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(fixed_keys_first, F.desc("n"), "key")
    )
    ranked = frames.count_keys(labelled, _reference_counts).withColumn("place", rank)
    top_counts = (
        ranked.where(F.col("place") <= _ALL_WORDS + 1 + common_words)
        .toArrow()
        .sort_by("place")
        .to_pandas()
    )
    return [
        _build_profile(languages[lang_idx], rows.key.to_numpy(), rows.n.to_numpy())
        for lang_idx, rows in top_counts.groupby("group")
        if rows.n.any()
    ]


def _base_counts(texts: TextBatch, class_counts: np.ndarray) -> frames.Columns:
    words, lines = texts.words(), texts.lines()
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    return [
        words.counts,
        class_counts.sum(axis=1) - class_counts[:, CLASS_INDEX["space"]],
        class_counts[:, CLASS_INDEX["symbol"]],
        arrays.segment_sums(lines.seen_before() & has_word, lines.offsets),
        arrays.segment_sums(words.in_repeated_windows(REPEAT_WINDOW), words.offsets),
    ]


def _divergence(
    texts: TextBatch,
    class_counts: np.ndarray,
    declared_idx: np.ndarray,
    profiles: list[LanguageProfile],
    limits: tuple[DivergenceLimit, DivergenceLimit],
) -> frames.Columns:
    if not profiles:
        return [*[pa.nulls(len(texts))] * 3, np.zeros(len(texts), bool)]
    words = texts.words(ALPHANUMERIC, lower=True)
    vocabulary = pd.Index(
        np.concatenate([profile.common_words for profile in profiles])
    ).unique()
    vocab_idx = vocabulary.get_indexer(words.hashes)
    cells = (words.owners * len(vocabulary) + vocab_idx)[vocab_idx >= 0]
    counts = np.bincount(cells, minlength=len(texts) * len(vocabulary)).reshape(
        len(texts), -1
    )

    distances = np.full((len(texts), len(profiles), 2), np.inf)
    for lang_idx, profile in enumerate(profiles):
        rows = np.flatnonzero((declared_idx == lang_idx) | (declared_idx < 0))
        common_counts = counts[
            np.ix_(rows, vocabulary.get_indexer(profile.common_words))
        ]
        histograms = np.column_stack(
            [common_counts, words.counts[rows] - common_counts.sum(axis=1)]
        )
        distances[rows, lang_idx, 0] = jensen_shannon(
            class_counts[rows], profile.class_shares
        )
        distances[rows, lang_idx, 1] = jensen_shannon(histograms, profile.word_shares)
    nearest_idx = distances.sum(axis=2).argmin(axis=1)
    char_distances, word_distances = distances[np.arange(len(texts)), nearest_idx].T
    word_bins = np.array([len(profile.word_shares) for profile in profiles])[
        nearest_idx
    ]
    divergent = limits[0].exceeded(
        char_distances, class_counts.sum(axis=1), len(CLASS_INDEX)
    )
    divergent |= limits[1].exceeded(word_distances, words.counts, word_bins)
    return [
        pa.array([profile.language for profile in profiles]).take(nearest_idx),
        char_distances,
        word_distances,
        divergent,
    ]


def apply_quality_rules(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    character_limit: DivergenceLimit = CHARACTER_LIMIT,
    word_limit: DivergenceLimit = WORD_LIMIT,
) -> DataFrame:
    """Add counts, distances and pass/fail flags computed over each full text, without a shuffle.

    Counts use words split on ASCII whitespace: `n_words`, their code points (`word_chars`), `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words inside a repeated
    5-gram). `base_failed` flags texts with fewer than ten words, including null or empty ones, or with over 20% of
    their words repeated. `divergent` means that `char_distance` or `word_distance` from the `reference_lang` profile
    exceeds its limit. `reference_lang` is the row's `lang`, falling back to the nearest language if that is null or
    has no profile. With no profiles, these three columns are null and `divergent` is false. `kept` is true when
    neither flag is set.
    """

    def compute_metrics(texts: TextBatch, declared_idx: pa.Array) -> frames.Columns:
        class_counts = texts.class_counts(texts.offsets)
        divergence = _divergence(
            texts,
            class_counts,
            declared_idx.to_numpy(),
            profiles,
            (character_limit, word_limit),
        )
        return [*_base_counts(texts, class_counts), *divergence]

    with_metrics = frames.annotate(
        docs,
        compute_metrics,
        _FIELDS,
        language_index([profile.language for profile in profiles]),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~F.col("divergent")}
    )
