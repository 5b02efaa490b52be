"""Skew-aware joins to lookup tables that have one row per join key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.operators.keyed import join_null_safe, key_hash
from paysieve.operators.skew import sample_slices, estimate_sort_partitions, spread
from paysieve.runtime import fits_broadcast


def _estimate_salt_counts(
    stored: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[Column | None]:
    """Return, per key set, an expression mapping `_key_hash` to a salt count, or None if no key needs salting.

    A key gets one salt per slice of its rows, rounded up to a power of four so that a few set lookups suffice.
    """
    hashes = F.array(*(key_hash(stored, keys) for keys in key_sets)).alias("hashes")
    skip_salting = not key_sets or stored.isStreaming or fits_broadcast(stored)
    sample = None if skip_salting else sample_slices(stored.select(hashes))
    if sample is None:
        return [None] * len(key_sets)
    hot_key_groups = (
        sample.rows.select(F.posexplode("hashes").alias("key_set", "key"))
        .groupBy("key_set", "key")
        .agg(
            F.pow(4.0, F.ceil(F.log(4.0, F.count("*") / sample.per_slice)))
            .cast("int")
            .alias("salts")
        )
        .filter("salts > 1")
        .groupBy("key_set", "salts")
        .agg(F.concat_ws(", ", F.collect_list("key")))
        .collect()
    )
    when_clauses = [""] * len(key_sets)
    for key_set_index, salt_count, hot_key_hashes in hot_key_groups:
        when_clauses[
            key_set_index
        ] += f"WHEN _key_hash IN ({hot_key_hashes}) THEN {salt_count} "
    return [
        F.expr(f"CASE {clause} ELSE 1 END") if clause else None
        for clause in when_clauses
    ]


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_count: Column | None,
    null_safe: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        left = spread(left, tasks, *on)
        right = spread(right, tasks, *on)
        return (
            join_null_safe(left, right, on, how)
            if null_safe
            else left.join(right, on, how)
        )

    if salt_count is None:
        return join(rows, table, list(keys))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key_hash", key_hash(rows, keys))
            .withColumn("_salt", salt)
            .drop("_key_hash")
        )

    # Salt by source partition id: unlike a random number, it is stable across task retries.
    salted_df = with_salt(rows, F.spark_partition_id() % salt_count)
    replicated_df = with_salt(table, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Perform a left, inner, semi or anti join that distributes hot keys across tasks.

    Salting is skipped if either side is known to be under the session's broadcast threshold, so `table`
    should ideally be materialized. Otherwise, sampling detects the hot keys, including null. Their rows are
    salted, and the matching `table` row is replicated for each salt.

    The sample is taken from `rows`. If that is expensive to compute, pass its materialized source as `stored`.
    """
    [salt_count] = (
        [None]
        if fits_broadcast(table)
        else _estimate_salt_counts(rows if stored is None else stored, [keys])
    )
    return _salted_join(rows, table, keys, how, salt_count, null_safe)


def lookup_all(
    stored: DataFrame,
    tables: Mapping[tuple[str, ...], DataFrame],
    row_id: str | None = None,
) -> DataFrame:
    """Left join each lookup table on its keys, sampling `stored` once to detect the hot keys for all joins.

    Given a unique, non-null `row_id`, full rows are shuffled only once, however many tables are too large to
    broadcast: only the id and join keys are joined to each large table, and the results are joined back by id.
    The partition count scales with the row count so that these joins sort in memory.
    """
    large_key_sets = [
        keys for keys, table in tables.items() if not fits_broadcast(table)
    ]
    salt_counts = dict(
        zip(large_key_sets, _estimate_salt_counts(stored, large_key_sets), strict=True)
    )
    joined_df = stored
    deferred_key_sets = large_key_sets if row_id and len(large_key_sets) > 1 else []
    needs_shuffle = (
        large_key_sets and not stored.isStreaming and not fits_broadcast(stored)
    )
    num_partitions = (
        estimate_sort_partitions(stored.sparkSession, stored.count())
        if needs_shuffle
        else None
    )
    for keys, table in tables.items():
        if keys not in deferred_key_sets:
            joined_df = _salted_join(
                joined_df,
                table,
                keys,
                "left",
                salt_counts.get(keys),
                tasks=num_partitions if keys in large_key_sets else None,
            )
    if deferred_key_sets:
        joined_df = spread(joined_df, num_partitions, row_id)
    for keys in deferred_key_sets:
        lookup_result = _salted_join(
            stored.select(row_id, *keys),
            tables[keys],
            keys,
            "left",
            salt_counts[keys],
            tasks=num_partitions,
        )
        joined_df = joined_df.join(
            spread(lookup_result.drop(*keys), num_partitions, row_id), row_id, "left"
        )
    return joined_df
