"""Deduplicate, join and hash rows by key. All key comparisons are null-safe."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key by `order`, then by the remaining columns in schema order. Nulls sort lowest.

    Partial aggregation reduces a skewed key to one row per task before the shuffle.
    """
    columns = rows.columns
    tie_breakers = [name for name in columns if name not in keys and name not in order]
    max_rows = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *tie_breakers)).alias("_best")
    )
    return max_rows.select(
        *[name if name in keys else f"_best.{name}" for name in columns]
    )


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `rows`."""
    aliases = {name: f"_other_{name}" for name in keys}
    condition = reduce(
        operator.and_,
        [F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()],
    )
    return rows.join(other.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting them to their types in `rows`, so the hash matches on both sides of a join."""
    dtypes = dict(rows.dtypes)
    return F.xxhash64(*[F.col(name).cast(dtypes[name]) for name in keys])


def content_hash(columns: Sequence[str]) -> Column:
    """Hash the columns' values and null flags. `xxhash64` skips nulls, so (x, null) and (null, x) would collide."""
    return F.xxhash64(
        *(part for name in columns for part in (F.col(name), F.isnull(name)))
    )


def with_keys_of(rows: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in the materialized `batch` (semi join). Neither side should have skewed keys."""
    return join_null_safe(rows, batch.select(*keys), keys, "left_semi")


def without_keys_of(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in the materialized `batch` (anti join). Neither side should have skewed keys."""
    return join_null_safe(rows, batch.select(*keys), keys, "left_anti")
