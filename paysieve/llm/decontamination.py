"""Detect benchmark contamination in a corpus using a positional inverted index.

The index is partitioned by document. Each row is a segment covering a few megabytes of documents, with their term
dictionary and word positions. Frequent words are therefore distributed as evenly as the documents, and neither
indexing nor searching shuffles postings. A stored index can be reused for any number of benchmarks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays, frames
from paysieve.llm.frames import KEY
from paysieve.llm.text import ALPHANUMERIC, TextBatch, text_chunks

_INDEX_FIELDS = "id array<long>, version array<long>, n_words array<long>, terms binary, postings binary"


def _build_index_segment(texts: TextBatch, batch: pa.RecordBatch) -> frames.Columns:
    """Build a segment. Postings are `term_id * len(words) + position`, so they form one sorted, delta-encoded array."""
    words = texts.words(ALPHANUMERIC, lower=True)
    term_ids, terms = pd.factorize(words.hashes, sort=True)
    postings = np.sort(term_ids * len(words) + np.arange(len(words)))
    deltas = arrays.downcast_unsigned(np.diff(postings, prepend=0))
    offsets = np.array([0, len(texts)])
    doc_columns = (
        arrays.to_list_array(column, offsets)
        for column in (batch["id"], batch["version"], words.counts)
    )
    return [*doc_columns, [terms.tobytes()], [arrays.compress([deltas])]]


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = 8 << 20
) -> DataFrame:
    """Index every word of `docs`, and store the index as Parquet at a new `path` or in scratch space."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        return (
            _build_index_segment(texts, batch)
            for texts, batch in text_chunks(batches, segment_bytes)
        )

    return frames.store(
        frames.map_partitions(
            docs.select(*frames.key_columns(), "text"), index_partition, _INDEX_FIELDS
        ),
        path,
    )


class _PhraseIndex:
    """Index of distinct benchmark phrases (word n-grams) and the items that contain each one."""

    def __init__(self, items: pa.Table, window: int):
        words = TextBatch(items["text"].combine_chunks()).words(
            ALPHANUMERIC, lower=True
        )
        starts, lengths, offsets = words.shingles(window)
        _, first_idx, phrase_ids = np.unique(
            words.sequence_hashes(starts, lengths),
            return_index=True,
            return_inverse=True,
        )
        self.vocabulary, term_ids = np.unique(words.hashes, return_inverse=True)
        self.lengths = lengths[first_idx]
        # Pad phrases shorter than the window by repeating their last word and its position.
        self.places = np.minimum(np.arange(window), self.lengths[:, None] - 1).astype(
            np.int32
        )
        self.terms = term_ids.astype(np.int32)[starts[first_idx, None] + self.places]
        phrase_item_pairs = np.unique(
            phrase_ids * len(items) + arrays.parent_indices(offsets)
        )
        self.item_ids = items["item_id"].combine_chunks()
        self.items = phrase_item_pairs % max(len(items), 1)
        self.item_offsets = np.searchsorted(
            phrase_item_pairs, np.arange(len(first_idx) + 1) * len(items)
        )


class _IndexSegment:
    """One row of the index, decoded for searching."""

    def __init__(self, row: pa.RecordBatch):
        self.keys = [row[name].flatten() for name in KEY]
        self.offsets = arrays.lengths_to_offsets(row["n_words"].flatten().to_numpy())
        self.size = self.offsets[-1]
        self._terms = np.frombuffer(row["terms"][0].as_py(), np.uint64)
        postings = np.cumsum(
            arrays.decompress(row["postings"][0].as_py())[0], dtype=np.int64
        )
        self._postings = np.append(postings, len(self._terms) * self.size)

    def _next(self, bases: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `positions`, or a value of at least `size` if there is none.

        `bases` identifies each term's posting list by its base value, `term_id * size`.
        """
        return (
            self._postings[
                np.searchsorted(
                    self._postings, bases + np.minimum(positions, self.size)
                )
            ]
            - bases
        )

    def occurrences(
        self, phrases: _PhraseIndex, slop: int, batch_size: int = 1 << 19
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as arrays of phrase ids, start positions and end positions.

        Candidate starts come from the rarest term's posting list and are pruned against the others, rarest first.
        """
        term_ids = np.minimum(
            np.searchsorted(self._terms, phrases.vocabulary), len(self._terms) - 1
        )
        bases = term_ids * self.size
        list_starts, list_ends = np.searchsorted(
            self._postings, [bases, bases + self.size]
        )
        frequencies = np.where(
            self._terms[term_ids] == phrases.vocabulary, list_ends - list_starts, 0
        ).astype(np.int32)
        candidates = np.flatnonzero(frequencies[phrases.terms].all(axis=1))
        term_order = np.argsort(frequencies[phrases.terms[candidates]], axis=1)
        terms, positions = (
            np.take_along_axis(matrix[candidates], term_order, 1)
            for matrix in (phrases.terms, phrases.places)
        )
        start_counts = frequencies[terms[:, 0]]

        for chunk in arrays.slice_by_weight(start_counts, batch_size // (slop + 1)):
            rows = np.repeat(np.arange(chunk.start, chunk.stop), start_counts[chunk])
            starts = (
                self._postings[
                    arrays.concat_ranges(
                        list_starts[terms[chunk, 0]], start_counts[chunk]
                    )
                ]
                % self.size
            )
            starts = (
                (starts - positions[rows, 0])[:, None] - np.arange(slop + 1)
            ).ravel()
            rows = np.repeat(rows, slop + 1)[starts >= 0]
            starts = starts[starts >= 0]
            for term_idx in range(1, terms.shape[1]):
                expected = starts + positions[rows, term_idx]
                within_slop = (
                    self._next(bases[terms[rows, term_idx]], expected)
                    <= expected + slop
                )
                rows = rows[within_slop]
                starts = starts[within_slop]
            yield self._in_order(phrases, candidates[rows], starts, bases, slop)

    def _in_order(
        self,
        phrases: _PhraseIndex,
        phrase_ids: np.ndarray,
        starts: np.ndarray,
        bases: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Keep candidates whose words occur in order within one document, with at most `slop` intervening words."""
        ends = starts + 1
        lengths = phrases.lengths[phrase_ids]
        for term_idx in range(1, phrases.terms.shape[1]):
            ends = np.where(
                term_idx < lengths,
                self._next(bases[phrases.terms[phrase_ids, term_idx]], ends) + 1,
                ends,
            )
        max_ends = np.minimum(
            starts + lengths + slop,
            self.offsets[np.searchsorted(self.offsets, starts, "right")],
        )
        valid = (self._next(bases[phrases.terms[phrase_ids, 0]], starts) == starts) & (
            ends <= max_ends
        )
        return phrase_ids[valid], starts[valid], ends[valid]


def _search_segment(
    segment: _IndexSegment, phrases: _PhraseIndex, slop: int
) -> Iterator[frames.Columns]:
    """Yield a segment's matching spans per benchmark item, merging overlapping spans within each batch."""
    for phrase_ids, starts, ends in segment.occurrences(phrases, slop):
        item_counts = np.diff(phrases.item_offsets)[phrase_ids]
        for chunk in arrays.slice_by_weight(item_counts, 1 << 19):
            # Shift each item's spans into a disjoint range so that a single sort makes its overlaps adjacent.
            shifts = (
                phrases.items[
                    arrays.concat_ranges(
                        phrases.item_offsets[phrase_ids[chunk]], item_counts[chunk]
                    )
                ]
                * segment.size
            )
            span_starts, span_ends = (
                shifts + np.repeat(bound[chunk], item_counts[chunk])
                for bound in (starts, ends)
            )
            order = arrays.stable_argsort(span_starts)
            span_starts = span_starts[order]
            max_ends = np.maximum.accumulate(span_ends[order])
            run_offsets = np.flatnonzero(
                np.concatenate([[True], span_starts[1:] >= max_ends[:-1], [True]])
            )
            item_idx, positions = np.divmod(span_starts[run_offsets[:-1]], segment.size)
            doc_idx = np.searchsorted(segment.offsets, positions, "right") - 1
            hit_starts = positions - segment.offsets[doc_idx]
            hit_ends = (
                hit_starts
                + max_ends[run_offsets[1:] - 1]
                - span_starts[run_offsets[:-1]]
            )
            yield [
                *(key.take(doc_idx) for key in segment.keys),
                phrases.item_ids.take(item_idx),
                hit_starts,
                hit_ends,
            ]


def _search_block(
    index_df: DataFrame, items_df: DataFrame, window: int, slop: int
) -> DataFrame:
    items_table = items_df.toArrow()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        phrases = _PhraseIndex(items_table, window)
        for batch in batches:
            for row in range(len(batch)):
                yield from _search_segment(
                    _IndexSegment(batch[row : row + 1]), phrases, slop
                )

    schema = f"id long, version long, item_id {items_df.schema['item_id'].dataType.simpleString()}, start int, end int"
    return frames.store(
        frames.map_partitions(
            index_df.where(F.length("terms") > 0), search_partition, schema
        )
    )


def search(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Find spans of indexed documents that match `window` consecutive words of a benchmark item (`item_id`, `text`).

    Each row gives the word span [`start`, `end`) of `doc_id` that matches `item_id`; `version` is the hash of the
    document text. Items shorter than `window` are matched in full, and items with no words never match. Up to `slop`
    intervening words are allowed per window. The benchmark is processed in blocks of about `block_bytes`.
    """
    items_df = frames.store(benchmark_df.select("item_id", "text").distinct())
    num_blocks = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    match_dfs = (
        _search_block(index_df, items_df.where(block_id == i), window, slop)
        for i in range(num_blocks)
    )
    return (
        reduce(DataFrame.union, match_dfs)
        .withColumn("id", frames.as_doc_id("id"))
        .withColumnRenamed("id", "doc_id")
    )


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc[0], span["end"])
        return F.array(max_end, acc[1] + max_end - F.greatest(acc[0], span["start"]))

    return F.aggregate(
        spans, F.array(F.lit(0), F.lit(0)), merge_span, lambda acc: acc[1]
    ).cast("long")


def find_contamination(
    docs: DataFrame, benchmark_df: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Add `n_words`, the `hits` from `search`, their `item_ids`, the matched word count `n_hit` and `contaminated`.

    Null text counts as zero words. Duplicate rows get the same result, rows with the same id but different text are
    separate documents, and rows with a null id are still searched. Benchmark items with a null id produce hits but
    are omitted from `item_ids`.
    """

    def build_report() -> DataFrame:
        index_df = build_index(docs)
        matches_df = search(index_df, benchmark_df, window, slop).withColumn(
            "id", frames.key_columns()[0]
        )
        doc_hits_df = matches_df.groupBy(*KEY).agg(
            F.sort_array(F.collect_set(F.struct("start", "end", "item_id"))).alias(
                "hits"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        word_counts_df = index_df.select(
            F.inline(F.arrays_zip(*KEY, "n_words"))
        ).distinct()
        return (
            word_counts_df.join(doc_hits_df, KEY, "left")
            .withColumns(
                {name: F.coalesce(name, F.array()) for name in ("hits", "item_ids")}
            )
            .withColumn("n_hit", _count_covered_words(F.col("hits")))
            .withColumn("contaminated", F.col("n_hit") > 0)
        )

    return frames.join_results(
        docs, frames.store_and_cleanup(docs.sparkSession, build_report)
    )
