"""Stratified and out-of-time train/test splits of labelled transactions.

Both splits compute an exact cutoff first and then assign rows by comparing against it, so the wide rows are never
shuffled and the assignment is deterministic across task retries. The input should be a materialised table.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from paysieve.errors import require
from paysieve.functions.measures import is_fraud, is_labelled
from paysieve.functions.times import epoch_seconds
from paysieve.operators.features import category_fraud_rates, with_category_rate
from paysieve.operators.ordered import running_totals

SEED = 42
TEST_FRACTION = Fraction(3, 10)
# In units of sqrt(n). A uniform hash's rank deviates further from its expected rank with probability below 1e-21.
_BAND_WIDTH = 5


class ClassSizes(NamedTuple):
    """Row counts, indexed by label."""

    genuine: int
    fraud: int

    @classmethod
    def of(cls, rows: DataFrame) -> "ClassSizes":
        return cls(
            *rows.selectExpr(
                "count_if(fraud_label = 0)", "count_if(fraud_label = 1)"
            ).first()
        )

    def without(self, other: "ClassSizes") -> "ClassSizes":
        return ClassSizes(self.genuine - other.genuine, self.fraud - other.fraud)

    def held_out(self, test_fraction: Fraction = TEST_FRACTION) -> "ClassSizes":
        """Return the class sizes of a stratified test set with `test_fraction` of the rows, rounded up."""
        test_count = math.ceil(test_fraction * sum(self))
        fraud_count = math.floor(
            Fraction(test_count * self.fraud, max(sum(self), 1)) + Fraction(1, 2)
        )
        return ClassSizes(test_count - fraud_count, fraud_count)

    def balanced_weight(self) -> Column:
        """Return the per-row class weight that gives both classes the same total weight."""
        genuine_weight, fraud_weight = (sum(self) / (2 * max(size, 1)) for size in self)
        return F.when(is_fraud(), fraud_weight).otherwise(genuine_weight)


@dataclass(frozen=True)
class Split:
    """A train/test split.

    `rows` has a `split` column (train, test, or none if unlabelled) and, for training rows, a `class_weight`.
    """

    rows: DataFrame
    train_sizes: ClassSizes
    test_sizes: ClassSizes

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")

    @property
    def labelled(self) -> DataFrame:
        return self.rows.filter(is_labelled())


def _build_split(
    rows: DataFrame, is_test: Column, train_sizes: ClassSizes, test_sizes: ClassSizes
) -> Split:
    split_name = F.when(
        is_labelled(), F.when(is_test, "test").otherwise("train")
    ).otherwise("none")
    weight = F.when(F.col("split") == "train", train_sizes.balanced_weight())
    return Split(
        rows.withColumn("split", split_name).withColumn("class_weight", weight),
        train_sizes,
        test_sizes,
    )


def train_only_split(rows: DataFrame) -> Split:
    return _build_split(rows, F.lit(False), ClassSizes.of(rows), ClassSizes(0, 0))


def _find_class_cutoffs(
    hashed_rows: DataFrame, sizes: ClassSizes, test_sizes: ClassSizes
) -> list[Row]:
    """Return each class's cutoff: the row whose rank by hash (the `lot` column) equals the class's test size.

    Hashes are uniformly distributed, so the cutoff lies very close to its expected value. Only a band of about
    sqrt(n) rows around that value is ranked; the rows below the band are just counted.
    """
    offset = F.lit(None)
    for label, (size, test_size) in enumerate(zip(sizes, test_sizes, strict=True)):
        if test_size:
            expected_rank = (F.col("lot") / 2.0**64 + 0.5) * size
            offset = F.when(
                F.col("fraud_label") == label,
                (expected_rank - test_size) / math.sqrt(size),
            ).otherwise(offset)
    candidate = F.when(offset >= -_BAND_WIDTH, F.struct("lot", "transaction_id")).alias(
        "candidate"
    )
    test_size = F.when(is_fraud(), test_sizes.fraud).otherwise(test_sizes.genuine)
    cutoffs = (
        hashed_rows.filter(offset <= _BAND_WIDTH)
        .groupBy("fraud_label", candidate)
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "place",
            F.sum("rows").over(Window.partitionBy("fraud_label").orderBy("candidate")),
        )
        .filter((F.col("place") == test_size) & F.isnotnull("candidate"))
        .select("fraud_label", "candidate.*")
        .collect()
    )
    require(
        len(cutoffs) == sum(map(bool, test_sizes)),
        "cannot split exactly; are the transaction ids unique?",
    )
    return cutoffs


def stratified_split(
    rows: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> Split:
    """Hold out exactly `test_fraction` of the labelled rows, rounded up, preserving class proportions.

    Within each class, the rows with the lowest seeded hash of `transaction_id` form the test set.
    """
    sizes = ClassSizes.of(rows)
    test_sizes = sizes.held_out(test_fraction)

    id_hash = F.xxhash64(F.lit(seed), "transaction_id")
    is_test = F.lit(False)
    for cutoff in _find_class_cutoffs(
        rows.withColumn("lot", id_hash), sizes, test_sizes
    ):
        cutoff_key = F.struct(
            F.lit(cutoff.lot).cast("bigint"),
            F.lit(cutoff.transaction_id).cast("string"),
        )
        is_test |= (F.col("fraud_label") == cutoff.fraud_label) & (
            F.struct(id_hash, "transaction_id") <= cutoff_key
        )
    return _build_split(rows, is_test, sizes.without(test_sizes), test_sizes)


@dataclass(frozen=True)
class TimeCut:
    """A time cutoff: the last epoch second of the training period, with the train and test class sizes."""

    second: int
    train_sizes: ClassSizes
    test_sizes: ClassSizes

    @classmethod
    def of(
        cls, transactions: DataFrame, test_fraction: Fraction = TEST_FRACTION
    ) -> "TimeCut":
        """Find the earliest cutoff that leaves at most `test_fraction` of the labelled rows after it."""
        labelled = transactions.filter(is_labelled()).withColumn(
            "second", epoch_seconds("transaction_datetime")
        )
        sizes = ClassSizes.of(labelled)
        running_counts = running_totals(
            labelled,
            [],
            ["second"],
            genuine=F.count_if(~is_fraud()),
            fraud=F.count_if(is_fraud()),
        )
        candidates = running_counts.filter(
            f"running_genuine + running_fraud >= {math.ceil((1 - test_fraction) * sum(sizes))}"
        )
        earliest = candidates.agg(
            F.min(F.struct("second", "running_genuine", "running_fraud"))
        ).first()[0]
        cutoff_second, *train_counts = earliest or (0, 0, 0)
        return cls(
            cutoff_second,
            ClassSizes(*train_counts),
            sizes.without(ClassSizes(*train_counts)),
        )

    def apply(self, transactions: DataFrame) -> Split:
        is_test = epoch_seconds("transaction_datetime") > self.second
        return _build_split(transactions, is_test, self.train_sizes, self.test_sizes)

    def training_rates(self, transactions: DataFrame) -> DataFrame:
        """Compute category fraud rates from the training period only, to avoid leaking test labels."""
        return category_fraud_rates(self.apply(transactions).train)


def out_of_time_split(
    transactions: DataFrame, test_fraction: Fraction = TEST_FRACTION
) -> Split:
    """Split labelled rows chronologically, computing `merchant_fraud_rate` from the training period only."""
    cutoff = TimeCut.of(transactions, test_fraction)
    return cutoff.apply(
        with_category_rate(transactions, cutoff.training_rates(transactions))
    )
