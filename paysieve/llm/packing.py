"""Order-preserving packing of documents into training sequences, with cuts chosen by dynamic programming.

The corpus is range-partitioned by `doc_id`. Within a range, the documents' tokens are concatenated into one stream,
which is cut into sequences to minimise padding plus cut penalties. A cut at a document boundary is free, one at a
sentence boundary has a small penalty, and one inside a sentence has a larger penalty.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays, frames
from paysieve.llm.frames import KEY
from paysieve.llm.text import text_chunks
from paysieve.llm.tokens import Encoder, sentence_end_mask

# Bounds the sample used to compute range boundaries. At this limit, ranges grow beyond their target size instead.
MAX_RANGES = 1 << 16
_SAMPLES_PER_RANGE = 16
# Longer token streams are packed in several chunks, each ending at a document boundary.
_PACK_CHUNK_BYTES = 6 << 20
_PIECE_FIELDS = "id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """The end-of-document token id, the sequence length and the cut penalties, measured in padding tokens."""

    end_id: int
    sequence_tokens: int = 4096
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 128


def choose_cuts(positions: list[int], penalties: list[int], capacity: int) -> list[int]:
    """Select the minimum-cost cuts from ascending `positions`, including both ends, with no gap above `capacity`.

    A sequence from i to j costs `capacity - (j - i)` plus the penalty at j. The term in i is independent of j, so
    the best predecessor in the sliding window is the head of a monotonic queue, giving linear running time.
    """
    predecessors = {}
    queue = deque([(positions[0], 0)])
    for position, penalty in zip(positions[1:], penalties[1:], strict=True):
        while queue[0][0] < position - capacity:
            queue.popleft()
        predecessors[position], cost = queue[0]
        # The total length is the same for every solution, so lengths are left out of the cost.
        cost += capacity + penalty
        while queue[-1][1] >= cost:
            queue.pop()
        queue.append((position, cost))
    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions and their penalties. Long sentences get extra, evenly spaced candidates."""
    boundaries = np.union1d(doc_offsets, sentence_ends)
    step = max(1, config.sequence_tokens // 64)
    extra_counts = (np.diff(boundaries) - 1) // step
    mid_sentence_cuts = np.repeat(
        boundaries[:-1], extra_counts
    ) + step * arrays.concat_ranges(np.ones_like(extra_counts), extra_counts)
    positions = np.sort(np.concatenate([boundaries, mid_sentence_cuts]))
    penalties = np.full(len(positions), config.sentence_penalty)
    penalties[np.searchsorted(positions, mid_sentence_cuts)] = (
        config.mid_sentence_penalty
    )
    penalties[np.searchsorted(positions, doc_offsets)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_chunk(
    doc_ids: np.ndarray,
    encoded: list[np.ndarray],
    ends_sentence: np.ndarray,
    config: PackingConfig,
    first_sequence_id: int,
) -> frames.Columns:
    tokens = np.concatenate(encoded)
    lengths = np.fromiter(map(len, encoded), np.int64)
    doc_offsets = arrays.lengths_to_offsets(lengths)
    candidates = _candidate_cuts(
        doc_offsets, np.flatnonzero(ends_sentence[tokens]) + 1, config
    )
    cuts = np.array(choose_cuts(*candidates, config.sequence_tokens))
    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(boundaries, starts, "right") - 1
        for boundaries in (doc_offsets, cuts)
    )
    return [
        doc_ids[doc_idx],
        starts - doc_offsets[doc_idx],
        np.diff(piece_offsets),
        lengths[doc_idx],
        first_sequence_id + sequence_idx,
        starts - cuts[sequence_idx],
        arrays.to_binary_array(tokens.astype("<u4"), piece_offsets),
    ]


def _sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.rec.fromarrays([rows[name].to_numpy() for name in KEY])


def _range_boundaries(keyed_docs: DataFrame, range_bytes: int) -> np.ndarray:
    """Return boundary keys about `range_bytes` of text apart, sampled by hash to be independent of partitioning."""
    uniform_hash = F.xxhash64(*KEY) / 2.0**64 + 0.5
    priority = uniform_hash / (F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    sampled_keys = keyed_docs.select(*KEY, priority.alias("priority")).filter(
        F.col("priority") < _SAMPLES_PER_RANGE / range_bytes
    )
    sample = (
        sampled_keys.orderBy("priority")
        .limit(MAX_RANGES * _SAMPLES_PER_RANGE)
        .toArrow()
    )
    return np.sort(_sort_keys(sample))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].copy()


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig,
    range_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    A piece covers `length` tokens of `doc_id` from `start`, out of `doc_tokens` including the end-of-document token.
    It is placed at `offset` in `sequence_id`, and `token_ids` holds its ids as little-endian 32-bit integers. Sequence
    ids increase in document order but are not consecutive. The output is deterministic.

    A null or empty text yields only the end-of-document token. Every row is packed, including duplicates; rows with
    the same id are ordered by text hash, and null ids sort last. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    ends_sentence = sentence_end_mask(tokenizer_json)
    ends_sentence = np.pad(
        ends_sentence, (0, max(0, config.end_id + 1 - len(ends_sentence)))
    )
    token_dtype = np.min_scalar_type(len(ends_sentence) - 1)
    keyed_docs = docs.select(*frames.key_columns(), "text")
    boundaries = _range_boundaries(keyed_docs, range_bytes)
    # Workers reuse a broadcast value across tasks, so the encoder stored in it and its cache are reused too.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[frames.Columns]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        for texts, rows in text_chunks(batches):
            tokens, offsets = tokenizer_bc.value["encoder"].encode(texts)
            terminated_tokens = np.insert(
                tokens.astype(token_dtype), offsets[1:], config.end_id
            )
            encoded = arrays.to_binary_array(
                terminated_tokens, offsets + np.arange(len(offsets))
            )
            yield np.searchsorted(boundaries, _sort_keys(rows)), rows["id"], rows[
                "version"
            ], encoded

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for range_id, documents in groupby(rows, itemgetter("range")):
            next_sequence_id = range_id << 32
            for chunk in arrays.batch_by_weight(
                documents, lambda row: len(row["tokens"]) + 64, _PACK_CHUNK_BYTES
            ):
                doc_ids = np.array([row["id"] for row in chunk])
                encoded = [np.frombuffer(row["tokens"], token_dtype) for row in chunk]
                pieces = _pack_chunk(
                    doc_ids, encoded, ends_sentence, config, next_sequence_id
                )
                *_, sequence_ids, _, _ = pieces
                next_sequence_id = int(sequence_ids[-1]) + 1
                yield pieces

    tokenized = frames.map_partitions(
        keyed_docs,
        tokenize_partition,
        "range int, id long, version long, tokens binary",
    )
    sorted_docs = tokenized.repartition("range").sortWithinPartitions("range", *KEY)
    pieces = frames.map_partitions(sorted_docs, pack_partition, _PIECE_FIELDS)
    return pieces.withColumn("id", frames.as_doc_id("id")).withColumnRenamed(
        "id", "doc_id"
    )


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig, padding_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with padded `token_ids` and the `piece_lengths` for an attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    ).alias("pieces")
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded = F.rpad(
        concatenated,
        4 * config.sequence_tokens,
        F.lit(padding_id.to_bytes(4, "little")),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        padded.alias("token_ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )
