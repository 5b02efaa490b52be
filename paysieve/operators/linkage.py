"""Groups of customers who are linked, directly or transitively, by shared devices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.measures import is_fraud
from paysieve.operators.lookups import lookup
from paysieve.runtime import materialize


def _node_priority(node_col: str) -> Column:
    """Return a (hash, node) struct that sorts nodes in a deterministic pseudo-random order."""
    return F.struct(F.xxhash64(node_col).alias("lot"), F.col(node_col).alias("node"))


def _map_to_leaders(
    materialized_df: DataFrame, leaders: DataFrame, *columns: str
) -> DataFrame:
    """Replace each node in `columns` with its leader, leaving nodes without one unchanged."""
    mapped_df = materialized_df
    for column in columns:
        mapped_df = lookup(
            mapped_df,
            leaders.selectExpr(f"node AS {column}", "leader AS _next"),
            [column],
            stored=materialized_df,
        )
        mapped_df = mapped_df.withColumn(column, F.coalesce("_next", column)).drop(
            "_next"
        )
    return mapped_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a `leader` that identifies its connected component.

    Each iteration maps a node to the lowest-hash node among itself and its neighbours, follows that mapping
    one more hop, and rewrites the edges between the merged nodes. Hashes are independent of id order, so even
    a long chain shrinks to less than half per iteration, and a hub collapses in one or two. Neighbours are
    only aggregated, never collected into lists. Based on the randomised contraction of Bögeholz, Brand
    and Todor, "In-database connected component analysis" (2020).
    """
    edges = materialize(edges)
    min_priority = F.least(_node_priority("a"), _node_priority("b"))
    leader_mappings: list[DataFrame] = []
    while not (leader_mappings and edges.isEmpty()):
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_priority.alias("lowest")
        )
        parents = materialize(
            endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("leader"))
        )
        leaders = materialize(_map_to_leaders(parents, parents, "leader"))
        leader_mappings.append(leaders)
        contracted_edges = _map_to_leaders(edges, leaders, "a", "b").filter("a <> b")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )

    # Resolve the mappings in reverse so that each join is no larger than its own iteration.
    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        components = _map_to_leaders(leaders, components, "leader")
    return components


def shared_device_groups(transactions: DataFrame) -> DataFrame:
    """Return one row per customer in a group of two or more, with the group's size, transaction and fraud counts.

    A device's users are linked to one representative rather than pairwise, so the number of edges never
    exceeds the number of customer-device pairs.
    """
    device_usage = materialize(
        transactions.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", "device_id")
        .agg(F.count("*").alias("txns"), F.count_if(is_fraud()).alias("fraud_txns"))
    )
    shared_devices = materialize(
        device_usage.filter("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            F.min(_node_priority("customer_id"))["node"].alias("b"),
            F.count("*").alias("users"),
        )
        .filter("users > 1")
    )
    edges = (
        lookup(device_usage, shared_devices, ["device_id"], "inner")
        .selectExpr("customer_id AS a", "b")
        .filter("a <> b")
    )
    customer_totals = device_usage.groupBy("customer_id").agg(
        F.sum("txns").alias("txns"), F.sum("fraud_txns").alias("fraud_txns")
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    members = materialize(components.join(customer_totals, "customer_id"))
    group_stats = materialize(
        members.groupBy("leader").agg(
            F.min("customer_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.sum("txns").alias("group_txns"),
            F.sum("fraud_txns").alias("group_fraud_txns"),
        )
    )
    return lookup(
        members.select("customer_id", "leader"), group_stats, ["leader"]
    ).drop("leader")
