"""Substring deduplication: remove passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. A window's anchor
(minimizer) is the minimum hash of its word n-grams, so identical windows have identical anchors. Each document is
split into overlapping segments of consecutive windows that share an anchor. Segments whose anchor occurs in no other
document cannot match. The rest are deduplicated and partitioned by anchor. Each shard is indexed and queried with its
own segments, and spans whose matching statistics reach the window length are joined back to all their documents.

Hot anchors that are too frequent for one shard have their segments split again with longer anchors, most of which
extend beyond the common passage. Any remaining skew falls back to single windows, which are their own anchors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays, frames
from paysieve.llm.fm_index import SEPARATOR, FMIndex
from paysieve.llm.frames import KEY, store
from paysieve.llm.text import TextBatch, text_chunks
from paysieve.operators.lookups import lookup

_SEGMENT = ["anchor", "digest"]
_SEGMENT_FIELDS = "id long, version long, first long, last long, anchor long, digest long, word int, byte int, bytes int"
_MATCH_FIELDS = (
    "anchor long, digest long, spans array<struct<start: int, end: int, source: long>>"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for distributing the search. They do not affect the results.

    `anchor_shares` gives the anchor length for each pass as a fraction of the window. The final fallback is the
    full window.
    """

    anchor_shares: tuple[float, ...] = (0.25, 0.8)
    max_segments_per_anchor: int = 512
    shard_bytes: int = 2 << 20


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_segments(
    texts: TextBatch, rows: pa.RecordBatch, window: int, anchor_words: int
) -> frames.Columns:
    """Split passages into segments and return each segment's passage key, id range, anchor, digest and position."""
    words = texts.words()
    ngrams_per_window = window - anchor_words + 1
    windows = words.windows(window)
    ngram_hashes = words.sequence_hashes(
        np.arange(len(words) - anchor_words + 1), anchor_words
    )
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[windows]
    runs = arrays.run_offsets(anchors, words.owners[windows])
    # Only periodic text keeps an anchor for over `ngrams_per_window` windows. Split those runs to bound segment length.
    first_windows = np.flatnonzero(
        arrays.concat_ranges(np.zeros_like(runs[1:]), np.diff(runs)) % ngrams_per_window
        == 0
    )
    starts = windows[first_windows]
    lengths = np.diff(first_windows, append=len(windows)) + window - 1

    # The plain sum is independent of the polynomial hash, so a window that is its own anchor still has a 128-bit key.
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(words.hashes * (words.hashes >> 32))
    )
    digests = (
        words.sequence_hashes(starts, lengths)
        + prefix_sums[starts + lengths]
        - prefix_sums[starts]
    )
    text_indices = words.owners[starts]
    return [
        *(rows[name].take(text_indices) for name in (*KEY, "first", "last")),
        anchors[first_windows].view(np.int64),
        digests.view(np.int64),
        starts - words.offsets[text_indices],
        words.starts[starts] - texts.offsets[text_indices],
        words.ends[starts + lengths - 1] - words.starts[starts],
    ]


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into shards of about `shard_bytes`, keeping each anchor in a single shard."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        pending = pending.filter(
            arrays.run_starts(*(pending[name].to_numpy() for name in _SEGMENT))
        )
        offsets = arrays.run_offsets(pending["anchor"].to_numpy())
        *complete, remainder = arrays.slice_by_weight(
            arrays.segment_sums(pending["bytes"].to_numpy(), offsets), shard_bytes
        )
        for shard_slice in complete:
            yield pending[offsets[shard_slice.start] : offsets[shard_slice.stop]]
        pending = pending[offsets[remainder.start] :]
    if pending is not None:
        yield pending


def _search_shard(shard: pa.RecordBatch, window: int) -> frames.Columns:
    """Return one row per matching segment, with the spans found before its `last` document and their earliest `source`."""
    words = TextBatch(shard["text"]).words()
    symbols = (pd.factorize(words.hashes)[0] + 1).astype(np.int32)
    doc_ids, doc_indices = np.unique(shard["first"].to_numpy(), return_inverse=True)
    index = FMIndex(
        np.insert(symbols, words.offsets[1:], SEPARATOR),
        np.repeat(doc_indices, words.counts + 1),
        window,
    )
    doc_limits = np.searchsorted(doc_ids, shard["last"].to_numpy())
    lengths, sources = index.matching_statistics(symbols, words.offsets, doc_limits)

    matches = np.flatnonzero(lengths >= window)
    runs = arrays.run_offsets(
        matches - np.arange(len(matches)), sources[matches], words.owners[matches]
    )
    starts = matches[runs[:-1]]
    ends = matches[runs[1:] - 1] + window
    segment_indices = words.owners[starts]
    base_offsets = words.offsets[segment_indices]
    span_offsets = arrays.run_offsets(segment_indices)
    spans = pa.record_batch(
        {
            "start": starts - base_offsets,
            "end": ends - base_offsets,
            "source": doc_ids[sources[starts]],
        }
    )
    return [
        *(shard[name].take(segment_indices[span_offsets[:-1]]) for name in _SEGMENT),
        arrays.to_list_array(spans.to_struct_array(), span_offsets),
    ]


def _find_shared_segments(
    passages: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Locate segments whose anchor occurs in multiple documents, flagging hot anchors as `crowded`."""
    anchor_words = max(1, int(window * min([*sharding.anchor_shares, 1])))

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        return (
            _split_segments(texts, rows, window, anchor_words)
            for texts, rows in text_chunks(batches)
        )

    occurrences = store(
        frames.map_partitions(passages, split_partition, _SEGMENT_FIELDS)
    )
    is_hot = (F.count("*") > sharding.max_segments_per_anchor) & F.lit(
        anchor_words < window
    )
    anchors = occurrences.groupBy("anchor").agg(
        (F.min("first") < F.max("last")).alias("shared"), is_hot.alias("crowded")
    )
    return lookup(
        occurrences, anchors.where("shared").drop("shared"), ["anchor"], "inner"
    )


def _find_matches(
    passages: DataFrame, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Return one row per matching passage, with the word `spans` (`start`, `end`) found in a `source` id below `last`.

    Each passage has a `KEY`, a binary `text`, and the `first` and `last` ids of the documents that contain it.
    """
    occurrences = frames.store_and_cleanup(
        passages.sparkSession, lambda: _find_shared_segments(passages, window, sharding)
    )
    distinct_segments = occurrences.groupBy(*_SEGMENT, "crowded").agg(
        F.min(F.struct("first", *KEY, "byte", "bytes")).alias("place"),
        F.max("last").alias("last"),
    )
    with_text = distinct_segments.select("*", "place.*").join(
        passages.select(*KEY, "text"), KEY
    )
    text = F.col("text").substr(F.col("byte") + 1, F.col("bytes"))
    segments = store(
        with_text.select(
            *_SEGMENT, "first", "last", text.alias("text"), "bytes", "crowded"
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        return (
            _search_shard(shard, window)
            for shard in _iter_shards(batches, sharding.shard_bytes)
        )

    by_anchor = (
        segments.where("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions(*_SEGMENT)
    )
    matches = frames.map_partitions(by_anchor, search_partition, _MATCH_FIELDS)
    hot_segments = segments.where("crowded").selectExpr(
        "anchor AS id", "digest AS version", "first", "last", "text"
    )
    if not hot_segments.isEmpty():
        matches = matches.union(
            _find_matches(
                hot_segments,
                window,
                replace(sharding, anchor_shares=sharding.anchor_shares[1:]),
            )
        )
    # `matches` has one row per segment, so the join cannot fan out, however many source documents its spans have.
    shift_span_sql = "span -> named_struct('start', word + span.start, 'end', word + span.`end`, 'source', span.source)"
    return (
        lookup(occurrences, matches, _SEGMENT, "inner")
        .where("array_min(spans.source) < last")
        .selectExpr(
            *KEY,
            f"transform(filter(spans, span -> span.source < last), {shift_span_sql}) AS spans",
        )
        .groupBy(*KEY)
        .agg(F.flatten(F.collect_set("spans")).alias("spans"))
    )


def _find_document_spans(
    docs: DataFrame, window: int, sharding: ShardingConfig | None
) -> DataFrame:
    keyed_docs = docs.select(
        *frames.key_columns(), F.col("text").cast("binary").alias("text")
    )
    return _find_matches(
        keyed_docs.selectExpr("*", "id AS first", "id AS last"),
        window,
        sharding or ShardingConfig(),
    )


def repeated_spans(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig | None = None
) -> DataFrame:
    """Return the spans that `remove_repeats` removes: words [`start`, `end`) of `doc_id` first occur in `source_id`.

    Word positions are zero-based. Spans may overlap, and a long passage is reported as multiple spans.
    """
    doc_spans = frames.store_and_cleanup(
        docs.sparkSession, lambda: _find_document_spans(docs, window, sharding)
    )
    spans = doc_spans.select("id", F.inline("spans"))
    return spans.select(
        frames.as_doc_id("id").alias("doc_id"),
        "start",
        "end",
        F.col("source").alias("source_id"),
    )


def _remove_spans(texts: TextBatch, spans: pa.Array) -> frames.Columns:
    """Remove the word spans and their trailing whitespace from the texts."""
    words, flat_spans = texts.words(), spans.flatten()
    base_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        base_offsets + flat_spans.field(name).to_numpy() for name in ("start", "end")
    )
    removed_mask = arrays.span_mask(starts, ends, len(words))

    removed_indices = np.flatnonzero(removed_mask)
    runs = arrays.run_offsets(
        removed_indices - np.arange(len(removed_indices)), words.owners[removed_indices]
    )
    run_starts = removed_indices[runs[:-1]]
    run_ends = removed_indices[runs[1:] - 1] + 1
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[run_ends],
        texts.offsets[words.owners[run_starts] + 1] - 1,
    )
    removed_bytes = byte_ends - words.starts[run_starts]
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[arrays.concat_ranges(words.starts[run_starts], removed_bytes)] = (
        keep_mask[texts.offsets[1:] - 1]
    ) = False
    cleaned_lengths = (
        np.diff(texts.offsets)
        - 1
        - arrays.segment_sums(removed_bytes, np.searchsorted(run_starts, words.offsets))
    )
    cleaned = arrays.to_binary_array(
        np.frombuffer(texts.data, np.uint8)[keep_mask],
        arrays.lengths_to_offsets(cleaned_lengths),
    )
    return words.counts, arrays.segment_sums(removed_mask, words.offsets), cleaned


def remove_repeats(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig | None = None
) -> DataFrame:
    """Remove runs of `window` words that also occur in a lower `doc_id`, adding `n_words`, `n_removed` and `kept_text`.

    Words are split on ASCII whitespace and compared by 64-bit hash. Windows are matched against the original input,
    and repeats within one id are kept, so duplicate rows get the same result. The remaining text keeps its whitespace.
    A null text stays null with zero words, and a null id sorts last.
    """
    temp_col = frames.temp_column_name()
    bounds = F.arrays_zip(
        F.col("spans.start").alias("start"), F.col("spans.end").alias("end")
    ).alias(temp_col)
    spans = frames.store_and_cleanup(
        docs.sparkSession,
        lambda: _find_document_spans(docs, window, sharding).select(*KEY, bounds),
    )
    fields = "n_words long, n_removed long, kept_text binary"
    cleaned = frames.annotate(
        frames.join_results(docs, spans), _remove_spans, fields, F.col(temp_col)
    ).drop(temp_col)
    return cleaned.withColumn(
        "kept_text",
        F.when(F.col("text").isNotNull(), F.col("kept_text").cast("string")),
    )
