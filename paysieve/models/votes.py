"""Vectorised batch scoring for random forests.

Spark ML traverses every tree once per row, which is bound by memory latency. This module evaluates each of the
forest's few distinct splits once per batch, then traverses each tree level by level using bitmasks with one bit per
row. Votes are summed in the same order as in Spark, so the scores match exactly.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paysieve.runtime import new_scratch_path, scratch_scope

# Memory and compute double with each level, so Spark ML is the better choice for deeper trees.
MAX_DEPTH = 10


@dataclass(frozen=True)
class ForestArrays:
    """A forest as arrays, with all trees padded to equal depth. Bit `n` of a path is set if it goes right at level `n`.

    `cuts` holds a (feature index, threshold) pair per distinct split. `levels[n][tree, path]` is a node's one-based
    index into `cuts`, or 0 at and below a leaf, where all rows go left. `votes[tree, path]` holds a leaf's class
    probabilities.
    """

    cuts: np.ndarray
    levels: list[np.ndarray]
    votes: np.ndarray

    def probabilities(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return the fraud probability of each row in a batch, given one array per predictor."""
        num_rows = len(columns[0])
        split_masks = np.zeros((len(self.cuts) + 1, -(-num_rows // 8)), np.uint8)
        for split_id, (feature_index, threshold) in enumerate(self.cuts.tolist(), 1):
            split_masks[split_id] = ~np.packbits(
                columns[int(feature_index)] <= threshold
            )
        path_masks = np.empty((self.votes.shape[1], split_masks.shape[1]), np.uint8)
        vote_totals = np.zeros((num_rows, 2))
        for tree, votes in enumerate(self.votes):
            path_masks[0], paths = 0xFF, np.zeros(num_rows, np.uint16)
            for level in self.levels:
                width = level.shape[1]
                left = path_masks[:width]
                right = path_masks[width : 2 * width]
                split_masks.take(level[tree], axis=0, out=right, mode="wrap")
                right &= left
                left ^= right
                paths += np.unpackbits(
                    np.bitwise_or.reduce(right), count=num_rows
                ) * np.uint16(width)
            vote_totals += votes.take(paths, axis=0, mode="wrap")
        return vote_totals[:, 1] / vote_totals.sum(axis=1)

    def score(self, spark: SparkSession, predictors: tuple[str, ...]) -> Column:
        """Return the fraud probability as a column. Only the predictor columns are sent to the Python workers."""
        broadcast_arrays = spark.sparkContext.broadcast(
            (self.cuts, self.levels, self.votes)
        )

        @F.arrow_udf("double")
        def forest_probability(*columns: pa.Array) -> pa.Array:
            forest = ForestArrays(*broadcast_arrays.value)
            return pa.array(
                forest.probabilities(
                    [column.fill_null(0.0).to_numpy() for column in columns]
                )
            )

        return forest_probability(*predictors)


@scratch_scope()
def forest_arrays(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> ForestArrays:
    """Convert a forest trained on numeric predictors to arrays. Spark exposes tree nodes only in a saved model."""
    path = new_scratch_path(spark)
    forest.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = nodes.selectExpr(
        "treeID",
        "id",
        "leftChild",
        "rightChild",
        "split.featureIndex",
        "zeroifnull(get(split.leftCategoriesOrThreshold, 0)) AS cut",
        "zeroifnull(try_divide(impurityStats[0], impurityStats[0] + impurityStats[1])) AS genuine",
        "zeroifnull(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1])) AS fraud",
    )
    table = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, node_ids, left, right, feature_index, threshold, genuine, fraud = (
        column.to_numpy() for column in table.columns
    )

    is_internal = left >= 0
    split_ids = np.zeros(len(node_ids), np.intp)
    unique_splits, inverse = np.unique(
        np.column_stack([feature_index, threshold])[is_internal],
        axis=0,
        return_inverse=True,
    )
    split_ids[is_internal] = inverse.ravel() + 1
    roots = np.flatnonzero(node_ids == 0)[:, None]
    frontier, levels = roots, []
    while is_internal[frontier].any():
        levels.append(split_ids[frontier])
        frontier = np.hstack(
            [
                np.where(is_internal[frontier], roots + child[frontier], frontier)
                for child in (left, right)
            ]
        )
    return ForestArrays(
        unique_splits, levels, np.column_stack([genuine, fraud])[frontier]
    )


# Pickle this module by value so that the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
