"""Bitmap prefilters that separate out rows unaffected by a join or aggregation, without shuffling them.

Key hashes are recorded in a broadcast bitmap of bounded size. Collisions cause false positives, so an exact step
must follow on the candidate rows. A fuller bitmap yields more false positives, but never false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.keyed import key_hash

# Bitmap size in 64-bit words. Each word takes at most one broadcast row.
BITMAP_WORDS = 1 << 20


def _split_by_hashes(
    stored: DataFrame, hashes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    word_index = F.expr(f"pmod(shiftright(_hash, 6), {BITMAP_WORDS})")
    bit_mask = F.expr("shiftleft(1L, int(_hash & 63))")
    bitmap = hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    hashed_df = stored.withColumn("_hash", key_hash(stored, keys))
    probed_df = hashed_df.join(
        F.broadcast(bitmap), word_index == F.col("_word"), "left"
    )
    is_candidate = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return probed_df.filter(is_candidate).select(*stored.columns), probed_df.filter(
        ~is_candidate
    ).select(*stored.columns)


def split_by_candidate_keys(
    stored: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches in `other` and definite non-matches. Nulls match; no key is in both outputs."""
    return _split_by_hashes(
        stored, other.select(key_hash(stored, keys).alias("_hash")), keys
    )


def split_duplicate_candidates(
    stored: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows by key into possible duplicates and unique rows. Nulls match; no key is in both outputs."""
    hash_counts = stored.groupBy(key_hash(stored, keys).alias("_hash")).count()
    return _split_by_hashes(stored, hash_counts.filter("count > 1"), keys)


def filter_max_candidates(
    stored: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Return a superset of the rows with the maximum `order` per key, including ties. Nulls rank lowest.

    For a numeric or time column this needs no sort, and shuffles only the `keys` and `order` columns.
    """
    max_per_key = stored.groupBy(*keys).agg(F.max(order).alias(order))
    return split_by_candidate_keys(stored, max_per_key, [*keys, order])[0]
