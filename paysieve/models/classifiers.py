"""Common wrapper and scoring utilities for fitted models."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.errors import require
from paysieve.models import votes
from paysieve.models.predictors import LABEL
from paysieve.models.splits import ClassSizes

FEATURES_COL = "_predictors"
TARGET_PARAMS = {"labelCol": LABEL, "weightCol": "class_weight"}

# The predictors that trees tend to split on first, ordered by ascending cardinality.
_LOCALITY_COLUMNS = (
    "previous_fraud_flag",
    "is_international",
    "new_device_flag",
    "geo_switch_flag",
    "count_last_10min",
    "txn_count_1h",
    "txn_count_24h",
    "merchant_fraud_rate",
    "transaction_amount",
)


def locality_sort_keys(predictors: Sequence[str]) -> list[str]:
    """Return sort keys that make adjacent rows follow similar paths through a random forest.

    A forest is far larger than the CPU cache, so scoring rows in random order is dominated by cache misses.
    """
    return [name for name in _LOCALITY_COLUMNS if name in predictors] or list(
        predictors
    )


def with_feature_vector(df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Add the predictors as a dense vector. Unlike `VectorAssembler`, this does not box every value."""
    vector = array_to_vector(F.array(*predictors))
    return df.select(
        "*",
        vector.alias(
            FEATURES_COL, metadata={"ml_attr": {"num_attrs": len(predictors)}}
        ),
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline and its predictor columns. `pipeline` is None if there was no usable training data.

    The last stage is either a Spark ML classifier or a SQL expression that computes `fraud_probability` directly.
    """

    pipeline: PipelineModel | None
    predictors: tuple[str, ...]

    @classmethod
    def of_formula(
        cls, probability_sql: str, predictors: Sequence[str]
    ) -> "Classifier":
        statement = f"SELECT *, {probability_sql} AS fraud_probability FROM __THIS__"
        return cls(
            PipelineModel([SQLTransformer(statement=statement)]), tuple(predictors)
        )

    def or_constant(self, train_sizes: ClassSizes) -> "Classifier":
        """Return this model if fitted, otherwise a constant model that predicts the smoothed training fraud rate."""
        fraud_rate = (train_sizes.fraud + 0.5) / (sum(train_sizes) + 1)
        return (
            self
            if self.pipeline
            else self.of_formula(f"{fraud_rate!r}D", self.predictors)
        )

    @cached_property
    def _forest_arrays(self) -> votes.ForestArrays:
        return votes.forest_arrays(SparkSession.active(), self.pipeline.stages[-1])

    def score(self, df: DataFrame) -> DataFrame:
        """Add `fraud_probability` to a batch or streaming DataFrame; null if the model could not be fitted."""
        dtypes = dict(df.dtypes)
        invalid_predictors = [
            name for name in self.predictors if dtypes.get(name) != "double"
        ]
        require(
            not invalid_predictors,
            f"the model's predictors {invalid_predictors} are missing or not doubles",
        )
        if self.pipeline is None:
            return df.withColumn("fraud_probability", F.lit(None).cast("double"))
        if (
            isinstance(self.pipeline.stages[-1], RandomForestClassificationModel)
            and not df.isStreaming
        ):
            if (
                len(self.pipeline.stages) == 1
                and self.pipeline.stages[0].getMaxDepth() <= votes.MAX_DEPTH
            ):
                probability = self._forest_arrays.score(
                    df.sparkSession, self.predictors
                )
                return df.withColumn("fraud_probability", probability)
            df = df.sortWithinPartitions(*locality_sort_keys(self.predictors))
        scored = self.pipeline.transform(with_feature_vector(df, self.predictors))
        if "probability" in scored.columns:
            scored = scored.withColumn(
                "fraud_probability", vector_to_array(F.col("probability"))[1]
            )
        return scored.select(*dtypes, "fraud_probability")
