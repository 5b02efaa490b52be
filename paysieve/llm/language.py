"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its common n-grams. All filters use the same hash functions and are stored slot
by slot, one bit per language, so ANDing an n-gram's slots gives all languages that contain it. The prediction is
the language that contains the largest share of a text's n-grams, after correcting for false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm import arrays, frames
from paysieve.llm.text import TextBatch, sliding_uint64
from paysieve.runtime import scratch_scope

UNDETERMINED = "und"
GRAM_BYTES = (3, 5)
# Exceeds the number of languages in the world, so a column with more distinct values cannot hold language codes.
MAX_LANGUAGES = 8192
MAX_FILTER_BYTES = 64 << 20

_HASH_MULTIPLIERS = arrays.mix64(np.arange(1, 4, dtype=np.uint64)) | 1
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


def declared_languages(docs: DataFrame, min_documents: int = 1) -> list[str]:
    """Return the `lang` values with at least `min_documents` documents, most frequent first."""
    counts = (
        docs.filter("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .filter(F.col("count") >= min_documents)
    )
    languages = [
        row.lang
        for row in counts.orderBy(F.desc("count"), "lang").take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it cannot hold language codes"
        )
    return languages


def language_index(languages: Sequence[str]) -> Column:
    """Return the index of each row's `lang` in `languages`, or -1 if it is not found."""
    language_array = F.lit(list(languages)).cast("array<string>")
    return (
        F.coalesce(F.array_position(language_array, F.col("lang")), F.lit(0)) - 1
    ).cast("int")


def _extract_ngrams(texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the byte n-grams of the lowercased, single-spaced words and their count per text."""
    joined = b"".join(b" %b \0" % text.translate(_LETTERS_ONLY) for text in texts)
    data = np.frombuffer(joined.decode(errors="ignore").lower().encode(), np.uint8)
    data = data[(data != ord(" ")) | arrays.run_starts(data)]
    ends = np.flatnonzero(data == 0)
    windows = sliding_uint64(data.tobytes())[:-1]
    for length in GRAM_BYTES:
        in_bounds = np.ones(len(data), bool)
        in_bounds[np.maximum(ends[:, None] - np.arange(length), 0)] = False
        yield (windows & ((1 << 8 * length) - 1))[in_bounds], np.maximum(
            np.diff(ends, prepend=-1) - length, 0
        )


def _count_ngrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        np.concatenate([ngrams for ngrams, _ in _extract_ngrams(texts)]),
        return_counts=True,
    )


def _hash_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    return (
        (ngrams * multiplier >> (64 - slot_bits)).view(np.int64)
        for multiplier in _HASH_MULTIPLIERS
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. `masks[p, slot]` holds that slot's bits for languages `8p` to `8p + 7`."""

    languages: list[str]
    slot_bits: int
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: TextBatch) -> np.ndarray:
        """Estimate the share of each text's n-grams that each language contains, corrected for false positives."""
        mask_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams, counts in _extract_ngrams(texts):
            slots, bin_offsets = list(_hash_slots(ngrams, self.slot_bits)), np.repeat(
                np.arange(len(texts)) * 256, counts
            )
            for plane, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks[probe] for probe in slots])
                hits[:, plane] += (
                    np.bincount(
                        bin_offsets + hit_masks, minlength=256 * len(texts)
                    ).reshape(-1, 256)
                    @ mask_to_bits
                )
            totals[:, 0] += counts
        hit_rates = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        return np.clip(
            (hit_rates - self.false_positive_rates)
            / np.maximum(1 - self.false_positive_rates, 1e-9),
            0,
            1,
        )


def fit(
    docs: DataFrame,
    *,
    min_rate: float = 1e-6,
    min_ratio: float = 0.1,
    slot_bits: int = 21,
) -> LanguageFilters:
    """Build the filters from the n-gram counts of all documents whose `lang` is not null.

    An n-gram is added to a language's filter if its relative frequency there is at least `min_rate`, which bounds
    the number of entries at any corpus size, and at least `min_ratio` times its highest rate in any language, which
    excludes quotations and mislabelled documents.
    Each filter has `2 ** slot_bits` slots, or fewer if the combined size would exceed `MAX_FILTER_BYTES`.
    """
    languages = declared_languages(docs)
    num_planes = (len(languages) + 7) // 8
    slot_bits = min(
        slot_bits, (MAX_FILTER_BYTES // max(num_planes, 1)).bit_length() - 1
    )

    def compute_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        for batch in batches:
            for slots in _hash_slots(
                batch["key"].to_numpy().view(np.uint64), slot_bits
            ):
                yield batch["group"], slots

    labelled = docs.select(language_index(languages).alias("group"), "text").filter(
        F.col("group") >= 0
    )
    with scratch_scope():
        counts = frames.store(frames.count_keys(labelled, _count_ngrams))
        totals = counts.groupBy("group").agg(F.sum("n").alias("total"))
        frequent_ngrams = (
            counts.join(F.broadcast(totals), "group")
            .withColumn("rate", F.col("n") / F.col("total"))
            .filter(F.col("rate") >= min_rate)
            .withColumn("highest", F.max("rate").over(Window.partitionBy("key")))
            .filter(F.col("rate") >= min_ratio * F.col("highest"))
        )
        slots = frames.map_partitions(
            frequent_ngrams.select("group", "key"),
            compute_slots,
            "language long, slot long",
        )
        set_bits = slots.selectExpr(f"shiftleft(language, {slot_bits}) + slot AS bit")
        bitmap = set_bits.groupBy(F.expr("bit DIV 64 AS word")).agg(
            F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
        )
        bitmap = bitmap.toArrow()

    filters = np.zeros((len(languages), 1 << slot_bits >> 6), np.int64)
    filters.put(bitmap["word"].to_numpy(), bitmap["bits"].to_numpy())
    masks = np.zeros((num_planes, 1 << slot_bits), np.uint8)
    false_positive_rates = np.zeros(len(languages))
    for language_idx, words in enumerate(filters):
        bits = np.unpackbits(words.view(np.uint8), bitorder="little")
        masks[language_idx // 8] |= bits << language_idx % 8
        false_positive_rates[language_idx] = bits.mean() ** len(_HASH_MULTIPLIERS)
    return LanguageFilters(languages, slot_bits, masks, false_positive_rates)


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add `lang_pred` and `lang_score`, the share of the full text's n-grams that the predicted language contains.

    Ties go to the language with more training documents. Texts that are null or have no letters get `und` with a
    score of 0, as do all texts if the filters contain no languages.
    """

    def predict_batch(texts: TextBatch, has_letter: pa.Array) -> frames.Columns:
        scores = np.column_stack([filters.shares(texts), np.zeros(len(texts))])
        best_idx = np.where(
            has_letter.to_numpy(zero_copy_only=False),
            scores.argmax(axis=1),
            len(filters.languages),
        )
        return (
            pa.array([*filters.languages, UNDETERMINED]).take(best_idx),
            scores[np.arange(len(texts)), best_idx],
        )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return frames.annotate(
        docs,
        predict_batch,
        "lang_pred string, lang_score double",
        has_letter,
        chunk_bytes=1 << 18,
    )


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.1
) -> DataFrame:
    """Run `identify_language` and drop documents that are `und` or score below `min_score`."""
    return identify_language(docs, filters).filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= min_score)
    )
