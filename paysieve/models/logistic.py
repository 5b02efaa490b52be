"""The logistic regression baseline.

The model minimises the class-weighted sum of log losses plus an L2 penalty of half the sum of squared coefficients.
Predictors are scaled by their training standard deviation. The intercept is not penalised.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, OneHotEncoder, VectorAssembler
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.errors import require
from paysieve.models.classifiers import (
    TARGET_PARAMS,
    FEATURES_COL,
    Classifier,
    with_feature_vector,
)
from paysieve.models.predictors import LABEL, PREDICTORS
from paysieve.models.splits import SEED, Split
from paysieve.operators.lookups import lookup_all
from paysieve.operators.ordered import dense_keys
from paysieve.runtime import run_concurrently, materialize, scratch_scope

MAX_ITERATIONS = 5_000
TOLERANCE = 1e-6
# The solver checks convergence on the mean loss, which a category seen only once barely affects. With one-hot
# encoded features, the tolerance therefore applies to the summed loss.
SUMMED_LOSS_TOLERANCE = 1e-4
# Newton's method needs a few passes where Spark's solver needs hundreds, but the Hessian's size is quadratic in this.
MAX_NEWTON_COEFFICIENTS = 1_000
# Spark's solver caches its input for dozens of passes. Above this row count, use a few uncached Newton passes instead.
CACHED_ROWS_SETTING = "spark.paysieve.cachedTrainingRows"
DEFAULT_CACHED_ROWS = 500_000


def _training_moments(
    split: Split, predictors: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the training mean and population standard deviation of each non-constant predictor."""
    num_rows = sum(split.train_sizes)
    if num_rows == 0:
        return {}
    summary = Summarizer.metrics("mean", "variance", "min", "max").summary(
        F.col(FEATURES_COL)
    )
    statistics = with_feature_vector(split.train, predictors).select(summary).first()[0]
    means, sample_variance, min_values, max_values = (
        vector.toArray() for vector in statistics
    )
    moments = zip(
        means.tolist(),
        np.sqrt(sample_variance * (num_rows - 1) / num_rows).tolist(),
        strict=True,
    )
    return dict(
        compress(zip(predictors, moments, strict=True), min_values < max_values)
    )


def _stddevs_from_moments(
    moments: Mapping[str, tuple[float, float]], predictors: Sequence[str]
) -> dict[str, float]:
    return dict.fromkeys(predictors, 1.0) | {
        name: stddev for name, (_, stddev) in moments.items()
    }


def training_stddevs(
    split: Split, predictors: Sequence[str] = PREDICTORS
) -> dict[str, float]:
    """Return each predictor's population standard deviation on the training set, or 1 if it is constant there."""
    return _stddevs_from_moments(_training_moments(split, predictors), predictors)


def standardize(rows: DataFrame, stddevs: Mapping[str, float]) -> DataFrame:
    """Divide each predictor by its standard deviation, without centring."""
    return rows.withColumns(
        {name: F.col(name) / stddev for name, stddev in stddevs.items()}
    )


def _build_estimator(
    split: Split, features_col: str, tolerance: float
) -> LogisticRegression:
    # Spark divides the loss by the total weight, which equals the row count with balanced class weights.
    return LogisticRegression(
        featuresCol=features_col,
        regParam=1 / sum(split.train_sizes),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
        **TARGET_PARAMS,
    )


def _newton_step(
    train: DataFrame,
    predictors: Sequence[str],
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Refine near-optimal `weights` (intercept last). Each task computes a partial Hessian and gradient."""
    num_weights = len(weights)

    def sum_partition_derivatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_weights, num_weights + 1))
        for batch in batches:
            label, class_weight, *columns = (
                column.to_numpy() for column in batch.columns
            )
            features = np.vstack([*columns, np.ones(len(label))])
            probability = (1 + np.tanh(weights @ features / 2)) / 2
            curvature_and_error = np.vstack(
                [features * probability * (1 - probability), probability - label]
            )
            sums += (features * class_weight) @ curvature_and_error.T
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    partial_sums = train.select(LABEL, "class_weight", *predictors).mapInArrow(
        sum_partition_derivatives, "cell bigint, part double"
    )
    sums = np.array(
        [
            total
            for _, total in sorted(partial_sums.groupBy("cell").sum("part").collect())
        ]
    ).reshape(num_weights, -1)
    return weights - np.linalg.solve(
        sums[:, :-1] + np.diag(penalties), sums[:, -1] + penalties * weights
    )


def _fit_weights_cached(split: Split, stddevs: Mapping[str, float]) -> np.ndarray:
    """Fit with Spark's solver and return the weights of the unscaled predictors, intercept last."""
    train = with_feature_vector(standardize(split.train, stddevs), list(stddevs))
    model = _build_estimator(split, FEATURES_COL, TOLERANCE).fit(train)
    return np.append(
        model.coefficients.toArray() / list(stddevs.values()), model.intercept
    )


@scratch_scope()
def _fit_weights_out_of_core(
    split: Split,
    predictors: Sequence[str],
    moments: Mapping[str, tuple[float, float]],
    start_rows: int,
) -> np.ndarray:
    """Fit the same weights as `_fit_weights_cached` with Newton's method, holding one batch in memory per task.

    Warm-starts from a fit on a class-balanced sample of about `start_rows` rows, then iterates over the full training
    set until the mean loss converges to the same tolerance as Spark's solver. Constant predictors get a weight of 0.
    """
    scaled_cols = [
        ((F.col(name) - mean) / stddev).alias(name)
        for name, (mean, stddev) in moments.items()
    ]
    train = split.train.select(
        LABEL, "class_weight", F.lit(1.0).alias("_intercept"), *scaled_cols
    )
    fractions = [min(1.0, start_rows / 2 / size) for size in split.train_sizes]
    sample = train.sampleBy(LABEL, dict(enumerate(fractions)), SEED)
    sample = materialize(
        sample.withColumn(
            "class_weight", F.col("class_weight") / F.lit(fractions)[F.col(LABEL)]
        )
    )
    trainable = np.ones(1 + len(moments), bool)
    initial_weights = _solve_newton(sample, (), trainable)
    intercept, *scaled_weights = _solve_newton(
        train, (), trainable, initial_weights, TOLERANCE * sum(split.train_sizes)
    )
    weights = dict.fromkeys(predictors, 0.0)
    for weight, (name, (mean, stddev)) in zip(
        scaled_weights, moments.items(), strict=True
    ):
        weights[name] = weight / stddev
        intercept -= weights[name] * mean
    return np.array([*weights.values(), intercept])


def fit_logistic(
    split: Split, predictors: Sequence[str] = PREDICTORS, exact: bool = False
) -> Classifier:
    """Fit the model on numeric predictors. The classifier is a SQL expression, so scoring uses Spark's codegen.

    Spark's solver gives probabilities accurate to four or five digits. With `exact`, Newton steps refine them
    to full precision, doubling the correct digits on each pass. Large training sets are fitted entirely with
    Newton's method, so they need not fit in memory and do not evict other models' cached data.
    """
    if not all(split.train_sizes):
        return Classifier(None, tuple(predictors))
    moments = _training_moments(split, predictors)
    stddevs = _stddevs_from_moments(moments, predictors)
    max_cached_rows = int(
        split.rows.sparkSession.conf.get(CACHED_ROWS_SETTING, str(DEFAULT_CACHED_ROWS))
    )
    if sum(split.train_sizes) <= max_cached_rows:
        weights = _fit_weights_cached(split, stddevs)
    else:
        weights = _fit_weights_out_of_core(split, predictors, moments, max_cached_rows)
    scales = np.array(list(stddevs.values()))
    for _ in range(2 if exact else 0):
        weights = _newton_step(
            split.train, predictors, weights, penalties=np.append(scales**2, 0)
        )

    terms = [
        f"{weight!r}D * {name}"
        for weight, name in zip(weights.tolist(), [*predictors, "1"], strict=True)
    ]
    return Classifier.of_formula(f"1 / (1 + exp(-({' + '.join(terms)})))", predictors)


@dataclass(frozen=True)
class _CategoryIndex:
    """A lookup table mapping the `size` training values of a `source` category to zero-based indexes in `column`."""

    category: str
    column: str
    values: DataFrame
    size: int

    @classmethod
    def of(cls, train: DataFrame, category: str) -> "_CategoryIndex":
        index_col = f"_{category}_index"
        values = dense_keys(
            train.select(F.col("source")[category].alias(f"_{category}"))
            .dropna()
            .distinct(),
            index_col,
        )
        return cls(
            category,
            index_col,
            values.withColumn(index_col, F.col(index_col) - 1),
            values.count(),
        )


def _with_category_indexes(
    rows: DataFrame, indexes: Sequence[_CategoryIndex]
) -> DataFrame:
    """Add an index column per category. Null and unseen values get an extra last index, which the encoder drops."""
    join_keys = {
        f"_{index.category}": F.col("source")[index.category] for index in indexes
    }
    joined = lookup_all(
        rows.withColumns(join_keys),
        {(f"_{index.category}",): index.values for index in indexes},
    )
    index_cols = [
        F.coalesce(index.column, F.lit(index.size)).alias(
            index.column,
            metadata={"ml_attr": {"type": "nominal", "num_vals": index.size + 1}},
        )
        for index in indexes
    ]
    return joined.select(*rows.columns, *index_cols)


@dataclass(frozen=True)
class CategoricalClassifier:
    """A classifier with its category index lookup tables. Only the coefficients are held in memory."""

    classifier: Classifier
    indexes: Sequence[_CategoryIndex] = ()

    def score(self, inputs: DataFrame) -> DataFrame:
        return self.classifier.score(
            _with_category_indexes(inputs, self.indexes)
        ).select(*inputs.columns, "fraud_probability")


def _loss_and_derivatives(
    train: DataFrame, starts: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the summed log loss, gradient and Hessian in one pass, from per-partition partial sums.

    `train` holds the label, class weight, numeric features and category indexes, in that order. The numeric features
    come first in `weights`, and `starts` gives the offset of each category's weights.
    """
    num_weights = len(weights)

    def sum_partition_derivatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros(num_weights)
        lower_hessian = np.zeros((num_weights, num_weights))
        for batch in batches:
            label, class_weight, *columns = (
                column.to_numpy() for column in batch.columns
            )
            num_dense = len(columns) - len(starts)
            dense_features = np.vstack(columns[:num_dense])
            one_hot_indexes = [
                start + index.astype(np.intp)
                for start, index in zip(starts, columns[num_dense:], strict=True)
            ]
            margin = weights[:num_dense] @ dense_features + sum(
                weights[idx] for idx in one_hot_indexes
            )
            probability = (1 + np.tanh(margin / 2)) / 2
            error = class_weight * (probability - label)
            curvature = class_weight * probability * (1 - probability)
            weighted_features = dense_features * curvature
            loss += class_weight @ np.logaddexp(0, margin * (1 - 2 * label))
            gradient[:num_dense] += dense_features @ error
            lower_hessian[:num_dense, :num_dense] += (
                weighted_features @ dense_features.T
            )
            for count, row_idx in enumerate(one_hot_indexes, 1):
                gradient += np.bincount(row_idx, error, num_weights)
                lower_hessian[:, :num_dense] += np.column_stack(
                    [
                        np.bincount(row_idx, values, num_weights)
                        for values in weighted_features
                    ]
                )
                for col_idx in one_hot_indexes[:count]:
                    np.add.at(
                        lower_hessian.ravel(),
                        row_idx * num_weights + col_idx,
                        curvature,
                    )
        sums = np.concatenate([[loss], gradient, np.tril(lower_hessian).ravel()])
        yield pa.record_batch({"cell": np.flatnonzero(sums), "part": sums[sums != 0]})

    partial_sums = train.mapInArrow(
        sum_partition_derivatives, "cell bigint, part double"
    )
    flat_indexes, totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("cell").sum("part").toArrow().columns
    )
    sums = np.bincount(flat_indexes, totals, 1 + num_weights + num_weights**2)
    lower_hessian = sums[1 + num_weights :].reshape(num_weights, num_weights)
    return (
        sums[0],
        sums[1 : 1 + num_weights],
        lower_hessian + np.tril(lower_hessian, -1).T,
    )


def _solve_newton(
    train: DataFrame,
    starts: Sequence[int],
    trainable: np.ndarray,
    initial_weights: np.ndarray | None = None,
    tolerance: float = SUMMED_LOSS_TOLERANCE,
) -> np.ndarray:
    """Fit the weights (intercept first) by Newton's method with step halving. Non-`trainable` weights stay 0."""
    penalties = np.append(0.0, np.ones(len(trainable) - 1))
    weights = np.zeros(len(trainable)) if initial_weights is None else initial_weights
    step = np.zeros(len(trainable))
    best_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        candidate = weights - step
        loss, gradient, hessian = _loss_and_derivatives(train, starts, candidate)
        loss = loss + penalties @ candidate**2 / 2
        gradient = gradient + penalties * candidate
        require(np.isfinite(loss), "a predictor is missing or not finite")
        if loss > best_loss + tolerance:
            step /= 2
            continue
        weights, best_loss = candidate, loss
        step[trainable] = np.linalg.solve(
            (hessian + np.diag(penalties))[np.ix_(trainable, trainable)],
            gradient[trainable],
        )
        if gradient @ step <= tolerance:
            break
    return weights - step


def _fit_by_newton(
    split: Split, predictors: Sequence[str], indexes: Sequence[_CategoryIndex]
) -> Classifier:
    """Fit the model on standardised predictors and indexed categories with Newton's method.

    Centring only shifts the unpenalised intercept, and stops a large, near-constant predictor being collinear with it.
    """
    stddevs = training_stddevs(split, predictors)
    means = split.train.select(
        *(F.avg(name).alias(name) for name in predictors)
    ).first()
    numeric_exprs = [
        "1D",
        *(f"({name} - {means[name]!r}D) / {stddevs[name]!r}D" for name in predictors),
    ]
    *starts, num_weights = accumulate(
        (index.size + 1 for index in indexes), initial=len(numeric_exprs)
    )
    trainable = np.ones(num_weights, bool)
    trainable[
        [start + index.size for start, index in zip(starts, indexes, strict=True)]
    ] = False

    columns = [
        *(f"{expr} AS _{i}" for i, expr in enumerate(numeric_exprs)),
        *(index.column for index in indexes),
    ]
    train = _with_category_indexes(split.train, indexes).selectExpr(
        LABEL, "class_weight", *columns
    )
    weight_literals = [
        f"{weight!r}D" for weight in _solve_newton(train, starts, trainable).tolist()
    ]
    terms = [f"{weight_literals[i]} * {expr}" for i, expr in enumerate(numeric_exprs)]
    for start, index in zip(starts, indexes, strict=True):
        terms.append(
            f"array({', '.join(weight_literals[start : start + index.size + 1])})[int({index.column})]"
        )
    return Classifier.of_formula(f"1 / (1 + exp(-({' + '.join(terms)})))", predictors)


def fit_logistic_with_categories(
    split: Split, predictors: Sequence[str], categories: Sequence[str]
) -> CategoricalClassifier:
    """Fit the model with unscaled one-hot encodings of the `categories` in the `source` struct.

    Null and unseen values encode as all zeros. Falls back to Spark's solver if there are too many coefficients
    for Newton's method.
    """
    if not all(split.train_sizes):
        return CategoricalClassifier(Classifier(None, tuple(predictors)))
    index_jobs = {
        name: partial(_CategoryIndex.of, split.train, name) for name in categories
    }
    indexes = [
        index
        for index in run_concurrently(split.rows.sparkSession, index_jobs).values()
        if index.size
    ]
    if (
        len(predictors) + sum(index.size for index in indexes)
        <= MAX_NEWTON_COEFFICIENTS
    ):
        return CategoricalClassifier(
            _fit_by_newton(split, predictors, indexes), indexes
        )
    one_hot_cols = {index.column: f"_{index.category}_indicators" for index in indexes}
    scale_factors = [
        1 / stddev for stddev in training_stddevs(split, predictors).values()
    ]
    stages = [
        ElementwiseProduct(
            scalingVec=scale_factors, inputCol=FEATURES_COL, outputCol="_scaled"
        ),
        *(
            OneHotEncoder(inputCol=index_col, outputCol=vector_col)
            for index_col, vector_col in one_hot_cols.items()
        ),
        VectorAssembler(
            inputCols=["_scaled", *one_hot_cols.values()], outputCol="_features"
        ),
        _build_estimator(
            split,
            "_features",
            min(TOLERANCE, SUMMED_LOSS_TOLERANCE / sum(split.train_sizes)),
        ),
    ]
    model = Pipeline(stages=stages).fit(
        with_feature_vector(_with_category_indexes(split.train, indexes), predictors)
    )
    return CategoricalClassifier(Classifier(model, tuple(predictors)), indexes)
