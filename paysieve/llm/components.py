"""Connected components of a graph with integer node ids, computed by iterative task-local contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.llm import arrays, frames
from paysieve.operators.lookups import lookup

EDGES_PER_TASK = 500_000


def _local_roots(edges: pa.Table, seed: int) -> frames.Columns:
    """Map each node to the root of its component within `edges`. Roots are chosen pseudo-randomly by seeded hash."""
    nodes = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    _, first_idx, inverse = np.unique(
        arrays.mix64((nodes + seed).view(np.uint64)),
        return_index=True,
        return_inverse=True,
    )
    pairs = inverse.reshape(2, -1)
    roots = np.arange(len(first_idx))
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return nodes[first_idx], nodes[first_idx][roots]


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of a materialized edge list (`a`, `b`) with a `component`, the id of a representative node.

    Each task contracts bounded chunks of edges into star graphs. When a node gets different roots in different tasks,
    edges between those roots form the smaller input of the next iteration. A node has at most one root per chunk,
    regardless of its degree.
    """
    iterations: list[DataFrame] = []
    num_edges = edges_df.count()
    while num_edges or not iterations:

        def contract(
            batches: Iterator[pa.RecordBatch], seed: int = len(iterations)
        ) -> Iterator[frames.Columns]:
            for chunk in arrays.batch_by_weight(batches, len, links_per_task):
                yield _local_roots(pa.Table.from_batches(chunk), seed)

        coalesced_df = edges_df.coalesce(max(1, math.ceil(num_edges / links_per_task)))
        stars_df = frames.map_partitions(coalesced_df, contract, "node long, root long")
        roots_df = stars_df.groupBy("node").agg(
            F.min("root").alias("component"), F.collect_set("root").alias("roots")
        )
        iterations.append(frames.store(roots_df))
        edges_df = (
            iterations[-1]
            .select(F.col("component").alias("a"), F.explode("roots").alias("b"))
            .filter("a <> b")
        )
        if num_edges := edges_df.count():
            edges_df = frames.store(edges_df.distinct())

    components_df = iterations.pop().drop("roots")
    for roots_df in reversed(iterations):
        joined_df = lookup(
            roots_df.drop("roots"),
            components_df.toDF("component", "merged"),
            ["component"],
        )
        components_df = frames.store(
            joined_df.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    return components_df
