"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) for perplexity scoring.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended. Start tokens pad the context
of the first words. Spark counts the highest-order n-grams over the whole corpus and derives each lower order from
the one above using continuation counts (the number of distinct words that precede an n-gram). Nothing is pruned.

Each n-gram entry also stores its statistics as a context, so scoring takes one lookup per token and order in the
memory-mapped arrays, and no shuffle.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paysieve.llm import arrays, frames
from paysieve.llm.hash_arrays import (
    ShardedHashTable,
    HashTableReader,
    hash_to_bucket,
    write_shard,
)
from paysieve.llm.text import TextBatch, text_chunks
from paysieve.runtime import new_scratch_path, scratch_scope
from paysieve.sources.files import HadoopFileSystem

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too atypical to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Id 0 is reserved for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = np.uint64(1)
_CHUNK_BYTES = 5 << 20
_COUNT_FIELDS = "bucket int, block binary, total long, entries long, n1 long, n2 long, n3 long, n4 long"
_BUFFERED_RECORDS = 1 << 20
# Lower orders are counted in multiple passes because their shuffle data is several times the size of the final counts.
_MAX_PASSES, _MIN_BUCKETS_PER_PASS = 3, 16

# Unsigned columns of equal length: the n-gram's word ids, followed by the counts to sum.
Records = list[np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Table metadata and corpus totals for the model stored in `folder`.

    `vocabulary` holds each token's id and count. `ngrams[n - 1]` holds each n-gram's discounted count and, below the
    highest order, its total count as a context and its backoff weight (the share of that total which discounting
    assigns to the lower order). `root` is the total and backoff weight of the empty context.
    """

    folder: str
    train_tokens: int
    vocabulary_size: int
    root: tuple[float, float]
    vocabulary: ShardedHashTable
    ngrams: list[ShardedHashTable]


def load(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that `fit` wrote to `folder`."""
    metadata = json.loads(
        HadoopFileSystem(spark, folder).read_text(f"{folder}/model.json")
    )
    tables = {
        "vocabulary": ShardedHashTable(**metadata["vocabulary"]),
        "ngrams": [ShardedHashTable(**t) for t in metadata["ngrams"]],
    }
    return LanguageModel(
        **{**metadata, **tables, "folder": folder, "root": tuple(metadata["root"])}
    )


def _worker_path(spark: SparkSession, folder: str) -> str:
    """Return a plain path if `folder` is on a mounted file system, or a URI otherwise."""
    return HadoopFileSystem(spark, folder).qualified(folder).removeprefix("file:")


def _make_reader_factory(
    spark: SparkSession, folder: str, table: ShardedHashTable
) -> Callable[[], HashTableReader]:
    """Return a reader factory for workers. Mounted folders are mapped in place; others are copied to each executor."""
    path = _worker_path(spark, f"{folder}/{table.name}")
    if path.startswith("/"):
        return lambda: HashTableReader(path, table)
    spark.sparkContext.addFile(path, recursive=True)
    return lambda: HashTableReader(SparkFiles.get(table.name), table)


def _tokenize(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words(lower=True)
    return np.insert(
        words.hashes, words.offsets[1:], _END_HASH
    ), words.offsets + np.arange(len(texts) + 1)


def _pad_with_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend start tokens to each text. Return the padded ids and the new positions of the original ids."""
    positions = np.arange(len(ids)) + (arrays.parent_indices(offsets) + 1) * (order - 1)
    padded = np.full(positions[-1] + 1, _START_ID, ids.dtype)
    padded[positions] = ids
    return padded, positions


def _write_table(
    spark: SparkSession,
    folder: str,
    kind: str,
    shards: int,
    width: int,
    write: Callable,
) -> ShardedHashTable:
    """Create a table by calling `write(path)`, which must write the shards and return their ids as a DataFrame."""
    name = f"{kind}{frames.temp_column_name()}"
    HadoopFileSystem(spark, folder).make_folder(f"{folder}/{name}")
    written_shards = (
        write(_worker_path(spark, f"{folder}/{name}")).toArrow()["shard"].to_numpy()
    )
    return ShardedHashTable(
        name, shards, np.setdiff1d(np.arange(shards), written_shards).tolist(), width
    )


def _write_vocabulary(counts: DataFrame, folder: str, shards: int) -> ShardedHashTable:
    """Write the vocabulary table. Frequent tokens get small ids so that the n-grams compress well."""
    shard = F.shiftright(F.shiftrightunsigned("key", 32) * shards, 32)

    def write(path: str) -> DataFrame:
        def write_group(shard: int, tokens: pa.Table) -> frames.Columns:
            hashes = tokens["key"].to_numpy().view(np.uint64)
            order = arrays.stable_argsort(hashes)
            frequencies = tokens["n"].to_numpy()[order]
            ranks = arrays.stable_argsort(
                arrays.stable_argsort(frequencies.max() - frequencies)
            )
            values = np.column_stack(
                [_FIRST_WORD_ID + ranks * shards + shard, frequencies]
            )
            write_shard(path, shard, hashes[order], np.arange(len(order)), values)
            return [[shard]]

        return frames.map_groups(
            counts.select(shard.alias("shard"), "key", "n"),
            "shard",
            write_group,
            "shard int",
        )

    return _write_table(counts.sparkSession, folder, "vocabulary", shards, 2, write)


def _lower_order_ngrams(records: Records, order: int) -> Iterator[Records]:
    """Yield lower-order records: a continuation count for each n-gram's suffix and context statistics for its prefix.

    The value columns are the count, the context total, and the number of words that follow 1, 2 and 3+ times.
    """
    *word_ids, counts = (column[records[order] > 0] for column in records[: order + 1])
    zeros = np.zeros(len(counts), np.uint8)
    count_masks = (counts == 1, counts == 2, counts > 2)
    yield [*word_ids[1:], zeros + 1, zeros, zeros, zeros, zeros]
    yield [
        *word_ids[:-1],
        zeros,
        counts,
        *(mask.view(np.uint8) for mask in count_masks),
    ]


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _NgramCounts:
    """The n-gram counts of one order, stored as one block per bucket until `release` is called.

    `figures` holds the sum of the counts (`total`), the number of n-grams (`entries`) and how many have counts 1 to 4.
    """

    order: int
    buckets: int
    blocks: DataFrame
    figures: Row
    release: Callable[[], None]

    @property
    def discounts(self) -> tuple[float, ...]:
        return estimate_discounts(
            self.figures.n1, self.figures.n2, self.figures.n3, self.figures.n4
        )


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
    """Decompress each `block` into records."""
    return (
        arrays.decompress(block.as_py())
        for batch in batches
        for block in batch["block"]
    )


def _id_bit_layout(order: int, id_bits: int) -> list[tuple[str, int]]:
    """Return the 64-bit column name and bit offset at which each word id is packed."""
    ids_per_column = 64 // id_bits
    return [
        (f"ids{word_idx // ids_per_column}", word_idx % ids_per_column * id_bits)
        for word_idx in range(order)
    ]


def _unpack_ids(packed: frames.Columns, order: int, id_bits: int) -> Records:
    """Unpack word ids from columns packed according to `_id_bit_layout`."""
    layout = _id_bit_layout(order, id_bits)
    columns = dict(zip(dict(layout), packed, strict=True))
    return [columns[key] >> shift & ((1 << id_bits) - 1) for key, shift in layout]


def _sum_by_hash(
    hashes: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, Records]:
    """Group by hash and return a representative row index and the column sums for each group, in hash order."""
    sort_indices = arrays.stable_argsort(hashes)
    runs = arrays.run_offsets(hashes[sort_indices])
    return sort_indices[runs[:-1]], [
        np.diff(arrays.lengths_to_offsets(column[sort_indices])[runs])
        for column in columns
    ]


def _sum_ngrams(
    rows: DataFrame,
    extract_records: Callable,
    order: int,
    width: int,
    num_buckets: int,
    id_bits: int,
    part: range | None = None,
    finalize: Callable[[frames.Columns], frames.Columns] = list,
    schema_ddl: str | None = None,
) -> DataFrame:
    """Aggregate the output of `extract_records` into one row per n-gram, with its packed ids and `width` sums.

    Each bucket (restricted to `part`, if given) gets its own partition, so task memory does not grow with the corpus.
    Each task pre-aggregates its n-grams, so frequent ones do not skew the buckets. Most n-grams occur once and
    shuffling dominates the cost per row, so each bucket's n-grams are batched into array columns for the shuffle.
    `finalize` can convert each bucket's columns, which are sorted by hash, to the schema in `schema_ddl`.
    """
    layout, part = _id_bit_layout(order, id_bits), part or range(num_buckets)
    key_cols = list(dict(layout))
    count_cols = [f"count{i}" for i in range(width)]

    def filter_buckets(records: Records) -> Records:
        if len(part) == num_buckets:
            return records
        bucket = hash_to_bucket(arrays.hash_rows(records[:order]), num_buckets)
        indices = np.flatnonzero((bucket >= part.start) & (bucket < part.stop))
        return [column[indices] for column in records]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        filtered = (
            records
            for records in map(filter_buckets, extract_records(batches))
            if len(records[0])
        )
        for chunks in arrays.batch_by_weight(
            filtered, lambda records: len(records[0]), _BUFFERED_RECORDS
        ):
            columns = [np.concatenate(column) for column in zip(*chunks, strict=True)]
            hashes = arrays.hash_rows(columns[:order])
            indices, sums = _sum_by_hash(hashes, columns[order:])
            packed = {key: np.zeros(len(indices), np.int64) for key in key_cols}
            for ids, (key, shift) in zip(columns[:order], layout, strict=True):
                packed[key] |= ids[indices].astype(np.int64) << shift
            bucket = hash_to_bucket(hashes[indices], num_buckets)
            runs = arrays.run_offsets(bucket)
            yield bucket[runs[:-1]] - part.start, *(
                arrays.to_list_array(column, runs)
                for column in (*packed.values(), *sums)
            )

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
        if batch_list := list(batches):
            columns = (
                pa.concat_arrays([batch[name].flatten() for batch in batch_list])
                for name in key_cols + count_cols
            )
            packed = [next(columns).to_numpy() for _ in key_cols]
            hashes = arrays.hash_rows(_unpack_ids(packed, order, id_bits))
            indices, sums = _sum_by_hash(
                hashes, (column.to_numpy() for column in columns)
            )
            yield finalize([*(column[indices] for column in packed), *sums])

    shuffle_ddl = ", ".join(
        ["bucket int", *(f"{name} array<long>" for name in key_cols + count_cols)]
    )
    by_bucket = frames.map_partitions(rows, pre_aggregate, shuffle_ddl).repartitionById(
        len(part), "bucket"
    )
    return frames.map_partitions(
        by_bucket,
        aggregate_bucket,
        schema_ddl or ", ".join(f"{name} long" for name in key_cols + count_cols),
    )


def _count_ngrams(
    rows: DataFrame,
    extract_records: Callable,
    order: int,
    width: int,
    num_buckets: int,
    id_bits: int,
    passes: int = 1,
) -> _NgramCounts:
    def encode_block(columns: frames.Columns) -> frames.Columns:
        word_ids = _unpack_ids(columns[:-width], order, id_bits)
        bucket = int(
            hash_to_bucket(
                arrays.hash_rows([ids[:1] for ids in word_ids]), num_buckets
            )[0]
        )
        records = [
            arrays.downcast_unsigned(column)
            for column in (*word_ids, *columns[-width:])
        ]
        counts = records[order]
        count_of_counts = np.bincount(
            np.minimum(counts, 5).astype(np.uint8), minlength=5
        )[1:5]
        row = [
            bucket,
            arrays.compress(records),
            int(counts.sum()),
            np.count_nonzero(counts),
            *count_of_counts,
        ]
        return [[value] for value in row]

    def count_bucket_range(part: range) -> DataFrame:
        range_blocks = _sum_ngrams(
            rows,
            extract_records,
            order,
            width,
            num_buckets,
            id_bits,
            part,
            encode_block,
            _COUNT_FIELDS,
        )
        return frames.store(range_blocks, f"{folder}/counts{part.start}")

    folder = new_scratch_path(rows.sparkSession)
    release = HadoopFileSystem(rows.sparkSession, folder).make_temporary_folder(folder)
    step = max(_MIN_BUCKETS_PER_PASS, math.ceil(num_buckets / passes))
    bucket_ranges = (
        range(start, min(start + step, num_buckets))
        for start in range(0, num_buckets, step)
    )
    blocks = reduce(DataFrame.union, map(count_bucket_range, bucket_ranges))
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in blocks.drop("bucket", "block").columns
    )
    return _NgramCounts(
        order,
        num_buckets,
        blocks.select("bucket", "block"),
        blocks.agg(*sums).first(),
        release,
    )


def _count_lower_order(
    higher_order_counts: _NgramCounts, num_buckets: int, id_bits: int
) -> _NgramCounts:
    order = higher_order_counts.order

    def extract_lower_order(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        return (
            records
            for block in _decode_blocks(batches)
            for records in _lower_order_ngrams(block, order)
        )

    return _count_ngrams(
        higher_order_counts.blocks,
        extract_lower_order,
        order - 1,
        5,
        num_buckets,
        id_bits,
        _MAX_PASSES,
    )


def _write_ngrams(
    counts: _NgramCounts, folder: str, discounts: dict[int, tuple]
) -> ShardedHashTable:
    """Write one order's counts as a lookup table, given the `discounts` for every order."""
    order = counts.order

    def write(path: str) -> DataFrame:
        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[frames.Columns]:
            for batch in batches:
                for shard, records in zip(
                    batch["bucket"].to_pylist(), _decode_blocks([batch]), strict=True
                ):
                    codes, uniques = pd.factorize(arrays.hash_rows(records[order:]))
                    unique_indices = np.empty(len(uniques), np.int64)
                    unique_indices[codes] = np.arange(len(codes))
                    count, *context = (
                        column[unique_indices].astype(np.int64)
                        for column in records[order:]
                    )
                    values = [
                        count - np.array([0, *discounts[order]])[np.minimum(count, 3)]
                    ]
                    if context:
                        total, *successor_counts = context
                        values += [
                            total,
                            np.dot(discounts[order + 1], successor_counts)
                            / np.maximum(total, 1),
                        ]
                    write_shard(
                        path,
                        shard,
                        arrays.hash_rows(records[:order]),
                        codes,
                        np.column_stack(values),
                    )
                yield [batch["bucket"]]

        return frames.map_partitions(counts.blocks, write_partition, "shard int")

    width = 3 if order + 1 in discounts else 1
    return _write_table(
        counts.blocks.sparkSession,
        folder,
        f"{order}grams",
        counts.buckets,
        width,
        write,
    )


def fit(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 3,
    shard_entries: int = 1 << 19,
) -> LanguageModel:
    """Train a model on all texts in `docs` and write it to a new shared `folder` or to scratch space.

    Null texts count as empty, and rows are not deduplicated. A task holds about `shard_entries` n-grams at once.
    With no documents, the model contains only the unknown word, with a probability of 1.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = folder or new_scratch_path(spark)

    def get_num_shards(num_entries: int) -> int:
        return max(1, math.ceil(num_entries / shard_entries))

    with scratch_scope():
        single_group = texts.withColumn("group", F.lit(0))
        token_counts = frames.store(
            frames.count_keys(
                single_group, lambda t: np.unique(_tokenize(t)[0], return_counts=True)
            )
        )
        vocabulary_size, num_tokens = token_counts.selectExpr(
            "count(*)", "coalesce(sum(n), 0)"
        ).first()
        vocabulary = _write_vocabulary(
            token_counts, folder, get_num_shards(4 * vocabulary_size)
        )
    open_vocabulary = _make_reader_factory(spark, folder, vocabulary)
    id_bits = (_FIRST_WORD_ID + vocabulary_size * vocabulary.shards).bit_length()

    def extract_highest_order(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        reader = open_vocabulary()
        for chunk, _ in text_chunks(batches):
            hashes, offsets = _tokenize(chunk)
            ids, positions = _pad_with_start_tokens(
                arrays.downcast_unsigned(reader.get(hashes)[:, 0].astype(np.int64)),
                offsets,
                order,
            )
            yield [
                *(ids[positions - lag] for lag in reversed(range(order))),
                np.ones(len(positions), np.uint8),
            ]

    with scratch_scope():
        levels = [
            _count_ngrams(
                texts,
                extract_highest_order,
                order,
                1,
                get_num_shards(num_tokens),
                id_bits,
            )
        ]
        ngrams = []
        while len(levels) < order:
            levels.append(
                _count_lower_order(
                    levels[-1], get_num_shards(2 * levels[-1].figures.entries), id_bits
                )
            )
        discounts = {counts.order: counts.discounts for counts in levels}
        # The tables are larger than the counts, so write them only after all shuffles have finished.
        for counts in levels:
            ngrams.insert(0, _write_ngrams(counts, folder, discounts))
            counts.release()

    total, num_entries, n1, n2, *_ = levels[-1].figures
    backoff_weight = float(np.dot(discounts[1], [n1, n2, num_entries - n1 - n2])) / max(
        total, 1
    )
    model = LanguageModel(
        folder, num_tokens, vocabulary_size, (total, backoff_weight), vocabulary, ngrams
    )
    HadoopFileSystem(spark, folder).write_text(
        f"{folder}/model.json", json.dumps(asdict(model))
    )
    return model


def _score(
    texts: TextBatch,
    model: LanguageModel,
    vocabulary: HashTableReader,
    ngrams: list[HashTableReader],
) -> frames.Columns:
    hashes, offsets = _tokenize(texts)
    ids, frequencies = vocabulary.get(hashes).T
    ids, positions = _pad_with_start_tokens(ids.astype(np.uint64), offsets, len(ngrams))

    probabilities = np.full(len(ids), 1 / (model.vocabulary_size + 1))
    total, backoff_weight = model.root
    keys = np.ones(len(ids), np.uint64)
    for table in ngrams:
        keys = arrays.extend_hashes(np.roll(keys, 1), ids)
        discounted, *context = table.get(keys).T
        probabilities = (
            discounted / np.maximum(total, 1)
            + np.where(total > 0, backoff_weight, 1) * probabilities
        )
        if context:
            total, backoff_weight = (np.roll(column, 1) for column in context)

    smoothed_total = model.train_tokens + BASELINE_SMOOTHING * (
        model.vocabulary_size + 1
    )
    baseline = arrays.segment_sums(
        np.log10((frequencies + BASELINE_SMOOTHING) / smoothed_total), offsets
    )
    log_probability = arrays.segment_sums(np.log10(probabilities[positions]), offsets)
    num_tokens = np.diff(offsets)
    return (
        num_tokens,
        arrays.segment_sums(frequencies > 0, offsets),
        baseline,
        log_probability,
        10 ** (-log_probability / num_tokens),
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `log10_probability` and `perplexity` for each full text. A null or empty text has only its end token.

    Also adds `n_tokens`, the number of in-vocabulary tokens (`n_known`), and `unigram_log10_probability`,
    a baseline that ignores context.
    """
    reader_factories = [
        _make_reader_factory(docs.sparkSession, model.folder, table)
        for table in (model.vocabulary, *model.ngrams)
    ]
    readers: list[HashTableReader] = []

    def score_batch(texts: TextBatch) -> frames.Columns:
        if not readers:
            readers.extend(open_table() for open_table in reader_factories)
        return _score(texts, model, readers[0], readers[1:])

    schema_ddl = "n_tokens long, n_known long, unigram_log10_probability double, log10_probability double, perplexity double"
    return frames.annotate(docs, score_batch, schema_ddl, chunk_bytes=_CHUNK_BYTES)
