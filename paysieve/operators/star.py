"""Star schema with six dimensions, a transaction fact table and a denormalized view that joins them."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paysieve.operators.keyed import greatest_per_key
from paysieve.operators.lookups import lookup, lookup_all
from paysieve.operators.ordered import dense_keys
from paysieve.operators.prefilter import filter_max_candidates
from paysieve.runtime import fits_broadcast, materialize

UNKNOWN_KEY = -1
UNKNOWN_TEXT = "Unknown"
VIEW_COLUMNS = (
    "transaction_id",
    "transaction_amount",
    "fraud_label",
    "transaction_datetime",
    "transaction_date",
    "transaction_year",
    "transaction_month",
    "customer_id",
    "account_age_days",
    "previous_fraud_flag",
    "customer_region",
    "is_international",
    "merchant_category",
    "device_id",
    "channel",
    "payment_method",
)
# When a member's transactions have conflicting attributes, use the one that sorts last by these columns.
RECENCY_ORDER = ("transaction_datetime", "transaction_id")


@dataclass(frozen=True)
class Dimension:
    """A dimension whose members are identified by `business_key`. Only the `optional` key columns may be null."""

    name: str
    business_key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    def lacks_key(self) -> Column:
        return _any_null(
            [name for name in self.business_key if name not in self.optional]
        )


CUSTOMER = Dimension(
    "customer",
    ("customer_id",),
    ("customer_age", "account_age_days", "previous_fraud_flag"),
)
GEO = Dimension(
    "geo", ("customer_region", "is_international"), optional=("is_international",)
)
MERCHANT = Dimension("merchant", ("merchant_id",), ("merchant_category",))
DEVICE = Dimension("device", ("device_id",), ("device_type", "ip_address"))
CHANNEL = Dimension("channel", ("channel", "payment_method"))
TIME = Dimension("time", ("transaction_datetime",))
DIMENSIONS = (CUSTOMER, GEO, MERCHANT, DEVICE, CHANNEL, TIME)

FACT_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
FACT_MEASURES = ("transaction_amount", "fraud_label", "record_hash")
_CALENDAR_PARTS = {
    "transaction_date": F.to_date,
    "transaction_hour": F.hour,
    "transaction_month": F.month,
    "transaction_year": F.year,
}


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(operator.or_, map(F.isnull, columns))


def _with_calendar_parts(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: extract("transaction_datetime")
            for name, extract in _CALENDAR_PARTS.items()
        }
    )


def members(transactions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per business key, with the attributes of its latest transaction."""
    valid_df = transactions.filter(~dimension.lacks_key())
    if dimension.attributes:
        versions = valid_df.select(
            *dimension.business_key, *dimension.attributes, *RECENCY_ORDER
        )
        return greatest_per_key(versions, dimension.business_key, RECENCY_ORDER).drop(
            *RECENCY_ORDER
        )
    distinct_keys = valid_df.select(*dimension.business_key).distinct()
    return _with_calendar_parts(distinct_keys) if dimension is TIME else distinct_keys


def prefilter_dimension_source(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Prefilter a large stored table to roughly the latest transaction per member, without changing `members`.

    Selecting a member's attributes sorts its rows before and after a shuffle. With high key cardinality, partial
    aggregation removes few rows, so nearly every row would otherwise be shuffled in full.
    """
    if not dimension.attributes or fits_broadcast(stored):
        return stored
    return filter_max_candidates(stored, dimension.business_key, RECENCY_ORDER[0])


def build_dimension_table(transactions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension's members with surrogate keys 1..n."""
    members_df = members(transactions, dimension)
    return dense_keys(members_df, dimension.key).select(
        dimension.key, *members_df.columns
    )


def _join_dimensions(
    facts: DataFrame, tables: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Join keyed facts to dimensions. The hash dominates row size, so it is shuffled as binary at half the size."""
    packed = facts.withColumn("record_hash", F.unhex("record_hash"))
    return lookup_all(packed, tables, "transaction_key").withColumn(
        "record_hash", F.hex("record_hash")
    )


def fact_table(
    transactions: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    carried: Sequence[str] = (),
) -> DataFrame:
    """Replace business keys with surrogate keys, which are null if any part of the business key is null.

    `transactions` must already have `transaction_key` and `record_hash`.
    """
    key_lookups = {
        dim.business_key: table.select(dim.key, *dim.business_key)
        for dim, table in dimensions.items()
    }
    fact = _join_dimensions(transactions, key_lookups)
    return fact.select(
        "transaction_key", "transaction_id", *FACT_KEYS, *FACT_MEASURES, *carried
    )


def build_view_query(fact: str, dimensions: Mapping[Dimension, str]) -> str:
    """Build the denormalized view's SQL from table names. Dimensions with the most string data are joined last."""
    join_order = (TIME, CUSTOMER, DEVICE, MERCHANT, GEO, CHANNEL)
    joins = " ".join(
        f"LEFT JOIN {dimensions[dimension]} USING ({dimension.key})"
        for dimension in join_order
    )
    return f"SELECT {', '.join(VIEW_COLUMNS)} FROM {fact} {joins}"


@dataclass(frozen=True)
class Star:
    """A fact table and the dimension tables its foreign keys reference."""

    fact: DataFrame
    dimensions: Mapping[Dimension, DataFrame]

    def select(self, columns: Sequence[str] = VIEW_COLUMNS) -> DataFrame:
        """Return the requested columns for each fact row, joining only the dimensions that are needed.

        Broadcast joins run last, so that facts are shuffled with surrogate keys instead of string attributes.
        For the same reason, only the timestamp is read from the time dimension; calendar parts are derived afterwards.
        """
        needs_calendar_parts = any(name in _CALENDAR_PARTS for name in columns)
        source_columns = {
            "transaction_datetime" if name in _CALENDAR_PARTS else name
            for name in columns
        }
        broadcast_dims, large_dims = {}, {}
        for dimension, table in self.dimensions.items():
            dim_columns = [
                name
                for name in table.columns
                if name in source_columns and name not in self.fact.columns
            ]
            if dim_columns:
                dim_df = table.select(dimension.key, *dim_columns)
                (broadcast_dims if fits_broadcast(dim_df) else large_dims)[
                    dimension.key,
                ] = dim_df
        joined_df = lookup_all(_join_dimensions(self.fact, large_dims), broadcast_dims)
        return (
            _with_calendar_parts(joined_df) if needs_calendar_parts else joined_df
        ).select(*columns)

    def with_business_keys(self) -> DataFrame:
        """Return the fact table with business keys resolved from its surrogate keys, for auditing a load."""
        business_keys = [
            name for dimension in self.dimensions for name in dimension.business_key
        ]
        return self.select(
            [
                "transaction_id",
                "transaction_key",
                *FACT_KEYS,
                *business_keys,
                *FACT_MEASURES,
            ]
        )

    def with_unknown_members(self) -> "Star":
        """Add an Unknown member to each dimension and map null foreign keys to it."""
        dimensions = {
            dimension: table.unionByName(
                _build_unknown_member(dimension, table), allowMissingColumns=True
            )
            for dimension, table in self.dimensions.items()
        }
        return Star(self.fact.fillna(UNKNOWN_KEY, list(FACT_KEYS)), dimensions)

    def broken_keys(self) -> DataFrame:
        """Return the foreign key values, including null, that do not match exactly one dimension row.

        Keys are compared as bitmaps in 64-bit words. Only keys in words that fail the check are counted individually.
        """
        fact_keys = self.fact.unpivot(
            [], list(FACT_KEYS), "key_name", "key"
        ).withColumn("is_member", F.lit(False))
        dim_keys = [
            table.select(F.lit(dimension.key), dimension.key, F.lit(True))
            for dimension, table in self.dimensions.items()
        ]
        all_keys = reduce(DataFrame.union, dim_keys, fact_keys).withColumn(
            "word", F.shiftright("key", 6)
        )
        invalid_words = materialize(
            all_keys.withColumn("bit", F.expr("shiftleft(1L, int(key & 63))"))
            .groupBy("key_name", "word")
            .agg(
                F.expr("bit_or(IF(is_member, 0L, bit)) AS used"),
                F.expr("bit_or(IF(is_member, bit, 0L)) AS offered"),
                F.expr("count_if(is_member) AS members"),
            )
            .filter(
                "word IS NULL OR (used & ~offered) <> 0 OR members <> bit_count(offered)"
            )
            .select("key_name", "word")
        )
        return (
            lookup(
                all_keys,
                invalid_words,
                invalid_words.columns,
                "left_semi",
                null_safe=True,
            )
            .groupBy("key_name", "key")
            .agg(
                F.expr("count_if(NOT is_member) AS facts"),
                F.expr("count_if(is_member) AS members"),
            )
            .filter("facts > 0 AND members <> 1")
        )


def _build_unknown_member(dimension: Dimension, table: DataFrame) -> DataFrame:
    columns = [*dimension.business_key, *dimension.attributes]
    defaults = [
        F.lit(UNKNOWN_TEXT).alias(name)
        for name in columns
        if table.schema[name].dataType == StringType()
    ]
    return table.sparkSession.range(1, numPartitions=1).select(
        F.lit(UNKNOWN_KEY).alias(dimension.key), *defaults
    )


def facts_with_unknown_members(fact: DataFrame) -> DataFrame:
    """Return the fact rows that reference an Unknown member, each with a list of the affected dimensions."""
    names = [
        F.when(F.col(dimension.key) == UNKNOWN_KEY, dimension.name)
        for dimension in DIMENSIONS
    ]
    dims = F.concat_ws(",", *names).alias("unknown_dimensions")
    return fact.select(
        "transaction_id", dims, "transaction_amount", "fraud_label"
    ).filter("unknown_dimensions <> ''")


def count_null_keys(fact: DataFrame) -> DataFrame:
    """Return a single row with `fact_rows` and the number of null foreign keys per dimension."""
    null_counts = [F.count_if(F.isnull(key)).alias(f"null_{key}") for key in FACT_KEYS]
    return fact.agg(F.count("*").alias("fact_rows"), *null_counts)


def conform_to_dimensions(
    transactions: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return stored transactions with the values the denormalized view would show for these dimensions.

    This lets queries on one or two dimensions skip surrogate key generation.
    """
    df = transactions
    for dimension in dimensions:
        if dimension.attributes:
            members_df = materialize(members(transactions, dimension))
            df = lookup(
                df.drop(*dimension.attributes),
                members_df,
                dimension.business_key,
                stored=transactions,
            )
        else:
            has_complete_key = ~_any_null(dimension.business_key)
            df = df.withColumns(
                {
                    name: F.when(has_complete_key, F.col(name))
                    for name in dimension.business_key
                }
            )
    return df


def key_violations(transactions: DataFrame) -> DataFrame:
    """Ids that come with conflicting attributes, and per dimension the rows that lack a required key.

    Each transaction is unfolded into one entry per dimension, so a single scan checks them all.
    """
    checks = []
    for dimension in (CUSTOMER, MERCHANT, DEVICE, GEO, CHANNEL):
        is_key_missing = dimension.lacks_key()
        can_conflict = ~is_key_missing if dimension.attributes else F.lit(False)
        checks.append(
            F.struct(
                F.lit(dimension.name).alias("dimension"),
                F.when(is_key_missing, "missing")
                .when(can_conflict, "conflict")
                .alias("problem"),
                F.when(can_conflict, F.col(dimension.business_key[0])).alias(
                    "business_key"
                ),
                F.when(can_conflict, F.to_json(F.struct(*dimension.attributes))).alias(
                    "version"
                ),
            )
        )
    return (
        transactions.select(F.inline(F.array(*checks)))
        .filter("problem IS NOT NULL")
        .groupBy("dimension", "problem", "business_key")
        .agg(
            F.nullifzero(F.count_distinct("version")).alias("versions"),
            F.count("*").alias("row_count"),
        )
        .filter("problem = 'missing' OR versions > 1")
    )
