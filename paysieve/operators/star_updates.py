"""Incremental star schema updates from merged deliveries. Members are never deleted, so keys are never reused."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.text import record_hash
from paysieve.operators import star
from paysieve.operators.cleaning import is_sound, with_lineage
from paysieve.operators.keyed import join_null_safe, with_keys_of, without_keys_of
from paysieve.operators.lookups import lookup
from paysieve.operators.ordered import dense_keys, add_row_numbers
from paysieve.operators.star import UNKNOWN_KEY, Dimension
from paysieve.runtime import materialize

_ID = ["transaction_id"]


def _get_max_key(table: DataFrame | None, key: str) -> int:
    return 0 if table is None else table.agg(F.max(key)).first()[0] or 0


class StarUpdate:
    """Applies one or more batches to the dimension and fact tables.

    `clean` is the stored clean table after the batches, `changes` is their `get_superseding_versions` result, and
    `fact` is the fact table before them.
    """

    def __init__(self, clean: DataFrame, changes: DataFrame, fact: DataFrame | None):
        self._clean = clean
        self._changes = changes
        self._fact = fact
        self._entering = changes.filter(is_sound())
        self._leaving = (
            None if fact is None else materialize(with_keys_of(fact, changes, _ID))
        )

    def _newcomers(
        self, dimension: Dimension, existing_df: DataFrame | None
    ) -> DataFrame:
        """Return the new members, assigning the next surrogate keys in order of the batch they first appeared in."""
        key = dimension.business_key
        first_batches = self._entering.groupBy(*key).agg(
            F.min("load_batch_id").alias("load_batch_id")
        )
        incoming_df = join_null_safe(
            star.members(self._entering, dimension), first_batches, key, "inner"
        )
        new_df = materialize(
            incoming_df
            if existing_df is None
            else without_keys_of(incoming_df, existing_df, key)
        )
        numbered_df = add_row_numbers(
            new_df, [], ["load_batch_id", *key], dimension.key
        )
        surrogate_key = (
            F.col(dimension.key) + _get_max_key(existing_df, dimension.key)
        ).alias(dimension.key)
        return with_lineage(
            numbered_df.select(surrogate_key, *new_df.columns), F.col("load_batch_id")
        )

    def _of_touched_members(
        self, dimension: Dimension, existing_df: DataFrame | None
    ) -> DataFrame:
        """Return the clean transactions of members affected by the changes, or all of them on the initial load."""
        if self._leaving is None:
            return self._clean
        key = list(dimension.business_key)
        previous_members = with_keys_of(
            existing_df, self._leaving.select(dimension.key).distinct(), [dimension.key]
        )
        affected_keys = self._entering.select(*key).union(previous_members.select(*key))
        return lookup(
            self._clean, materialize(affected_keys.distinct()), key, "left_semi"
        )

    def dimension(
        self, dimension: Dimension, existing_df: DataFrame | None, batch_id: int
    ) -> DataFrame:
        """Return the dimension table after upserting the batches up to and including `batch_id`.

        A member with added or removed transactions takes the attributes of its latest remaining transaction. If none
        remains, its attributes are unchanged.
        """
        existing_df = (
            None
            if existing_df is None
            else existing_df.filter(F.col(dimension.key) != UNKNOWN_KEY)
        )
        dim_df = self._newcomers(dimension, existing_df)
        dim_df = dim_df if existing_df is None else existing_df.unionByName(dim_df)
        if not dimension.attributes:
            return dim_df

        key = list(dimension.business_key)
        attributes = F.struct(*dimension.attributes)
        latest_df = with_lineage(
            star.members(self._of_touched_members(dimension, existing_df), dimension),
            batch_id,
        )
        update_columns = latest_df.drop(*key).columns
        source_df = latest_df.select(
            *key,
            attributes.alias("_attributes"),
            F.struct(*update_columns).alias("_row")
        )
        has_changed = F.col("_attributes") != attributes
        updates = {
            name: F.when(has_changed, F.col("_row")[name]).otherwise(F.col(name))
            for name in update_columns
        }
        return (
            dim_df.join(source_df, key, "left")
            .withColumns(updates)
            .select(*dim_df.columns)
        )

    def fact(self, dimensions: Mapping[Dimension, DataFrame]) -> DataFrame:
        """Return the fact table after applying the batches. A corrected transaction keeps its surrogate key."""
        upserts = (
            self._clean
            if self._fact is None
            else with_keys_of(self._clean, self._changes, _ID)
        )
        keyed_df = dense_keys(
            upserts.withColumn("record_hash", record_hash("transaction_datetime")),
            "transaction_key",
        )
        facts = with_lineage(
            star.fact_table(keyed_df, dimensions, ["load_batch_id"]),
            F.col("load_batch_id"),
        )
        if self._fact is None:
            return facts
        existing_keys = self._leaving.select(
            *_ID, F.col("transaction_key").alias("_earlier")
        )
        key = F.coalesce(
            "_earlier",
            F.col("transaction_key") + _get_max_key(self._fact, "transaction_key"),
        )
        facts = (
            join_null_safe(facts, existing_keys, _ID, "left")
            .withColumn("transaction_key", key)
            .drop("_earlier")
        )
        return without_keys_of(self._fact, self._changes, _ID).unionByName(facts)
