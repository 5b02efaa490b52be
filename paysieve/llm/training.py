"""Training utilities shared by the two classifiers: bounded sampling of labelled documents, and optimizers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the `text` and `label` of up to `max_rows` distinct texts by `lot`, the hash of each text's lowest id.

    `labels` has `doc_id` and `label`. Null ids and labels other than 0 and 1 are dropped, and conflicting labels for
    an id resolve to 1. An id with multiple texts uses the one with the highest hash. Texts are deduplicated before
    sampling and take the majority label, or 1 in a tie. Deduplication uses hashes, and at most `max_rows` labels are
    broadcast, so only the sampled texts are shuffled.
    """
    versions = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    ).select("doc_id", "label")
    sampled_labels = (
        valid_labels.join(versions.drop("text"), "doc_id")
        .groupBy("doc_id")
        .agg(
            F.max("label").cast("int").alias("label"), F.max("version").alias("version")
        )
        .groupBy("version")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.avg("label") >= 0.5).cast("int").alias("label"),
        )
        .withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot", "doc_id")
        .limit(max_rows)
    )
    sampled_docs = versions.join(F.broadcast(sampled_labels), ["doc_id", "version"])
    return sampled_docs.groupBy("lot", "label").agg(F.max("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) for a single parameter array."""

    def __init__(self):
        self._mean = self._square = 0.0
        self._steps = 0

    def step(
        self, gradient: np.ndarray, learning_rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the update to subtract from the parameters and each parameter's effective learning rate."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        step_sizes = learning_rate / (
            np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-6
        )
        return step_sizes * self._mean / (1 - 0.9**self._steps), step_sizes


class RowwiseRMSProp:
    """RMSProp for sparse updates, with one learning rate per parameter row.

    Momentum is omitted because it would be stale for rows that are rarely updated.
    """

    def __init__(self, rows: int):
        self._square, self._weight = np.zeros((2, rows), np.float32)

    def step(
        self, rows: np.ndarray, squared_grads: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Return the effective learning rate for each of the distinct `rows`, given their mean squared gradients."""
        self._weight[rows] = total_weight = 0.99 * self._weight[rows] + 1
        self._square[rows] = sum_squares = 0.99 * self._square[rows] + squared_grads
        return learning_rate / (np.sqrt(sum_squares / total_weight) + 1e-6)
