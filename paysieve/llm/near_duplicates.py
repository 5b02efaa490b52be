"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. One-permutation hashing assigns each shingle to a bin and keeps the minimum hash per bin. An empty bin copies
   the first non-empty bin in its own random probe sequence (Shrivastava, "Optimal densification", 2017).
2. Documents with identical shingle sets collapse into one node. Nodes that match on a band of bins share a bucket.
3. Each bucket member is compared only with the bucket's hub, by exact Jaccard similarity, and the verified edges
   are merged into connected components.
4. Two members may be similar although neither is similar to the hub, so buckets that still span several components
   are resolved exactly. Their nodes are re-bucketed by their rarest shingles (the prefix and positional filters of
   Xiao et al., 2008) and compared with successive hubs until no bucket spans several components.

No similar pair within a bucket is missed. With the default bands, the probability that two documents share no bucket
is about 2 in a million at a similarity of 0.75, and 5 in a billion at 0.8.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.llm import arrays, frames
from paysieve.llm.components import connected_components
from paysieve.llm.frames import KEY, store
from paysieve.llm.text import TextBatch
from paysieve.operators.lookups import lookup

# Up to this rank, Spark applies the window group limit before the shuffle, so no task receives a whole bucket.
_MAX_HUBS = 1000
_FIRST_HUBS, _HUB_GROWTH = 4, 128


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Documents match if the Jaccard similarity of their shingles is at least `threshold_percent`."""

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 48
    bins_per_band: int = 5

    def shingle_sets(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and their offsets."""
        words = texts.words(lower=True)
        starts, lengths, offsets = words.shingles(self.shingle_words)
        hashes = words.sequence_hashes(starts, lengths)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_mask = arrays.run_starts(hashes, arrays.parent_indices(offsets))
        return hashes[distinct_mask], arrays.lengths_to_offsets(
            arrays.segment_sums(distinct_mask, offsets)
        )

    def signatures(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per sorted set. The fraction of matching bins estimates the Jaccard similarity."""
        num_bins = self.bands * self.bins_per_band
        sizes = np.diff(offsets)
        cells = arrays.parent_indices(offsets) * num_bins + (
            (hashes >> 32) * num_bins >> 32
        ).view(np.int64)
        is_min = arrays.run_starts(cells)
        values = np.zeros(len(sizes) * num_bins, np.uint64)
        filled = np.zeros(len(sizes) * num_bins, bool)
        values[cells[is_min]], filled[cells[is_min]] = hashes[is_min], True

        empty_bins = np.flatnonzero(~filled & np.repeat(sizes > 0, num_bins))
        for steps in _probe_steps(num_bins):
            if not len(empty_bins):
                break
            source_bins = empty_bins + steps[empty_bins % num_bins]
            found = filled[source_bins]
            values[empty_bins[found]] = values[source_bins[found]]
            empty_bins = empty_bins[~found]
        return values.reshape(len(sizes), num_bins)

    def describe(self, texts: TextBatch) -> frames.Columns:
        """Return each text's shingle count, shingle set digest and LSH bucket per band."""
        hashes, offsets = self.shingle_sets(texts)
        bins = self.signatures(hashes, offsets).reshape(-1, self.bins_per_band)
        buckets = arrays.hash_rows([np.arange(len(bins)) % self.bands, *bins.T]).view(
            np.int64
        )
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        return (
            np.diff(offsets),
            digests,
            arrays.to_list_array(buckets, np.arange(len(texts) + 1) * self.bands),
        )


def _probe_steps(num_bins: int) -> np.ndarray:
    """Return the relative offset of the bin to probe, for each densification attempt and bin."""
    random_keys = arrays.mix64(np.arange(num_bins * num_bins, dtype=np.uint64)).reshape(
        num_bins, num_bins
    )
    return np.argsort(random_keys, axis=1).T - np.arange(num_bins)


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold_pct: int
) -> Column:
    """Check whether an intersection of size `overlap` is at least `threshold_pct` percent of the union."""
    return (100 + threshold_pct) * overlap >= threshold_pct * (size + other_size)


def _assign_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Pair each shared bucket's members with its `hub`: the smallest set, as it has the fewest unshared shingles."""
    members = nodes.selectExpr("explode(buckets) AS bucket", "node", "size")
    rank = F.shiftleft("size", 32) + F.hash("node")
    hubs = members.groupBy("bucket").agg(
        F.min_by("node", rank).alias("hub"),
        F.min("size").alias("hub_size"),
        F.count("*").alias("members"),
    )
    return store(
        lookup(members, store(hubs.filter("members > 1")), ["bucket"], "inner").filter(
            "node <> hub"
        )
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, hub_pairs: DataFrame, settings: MinHash
) -> DataFrame:
    def compute_shingles(texts: TextBatch) -> frames.Columns:
        hashes, offsets = settings.shingle_sets(texts)
        return [arrays.to_list_array(hashes.view(np.int64), offsets)]

    candidates = nodes.select(*KEY, "node").join(
        hub_pairs.selectExpr("explode(array(node, hub)) AS node").distinct(), "node"
    )
    texts = frames.join_results(
        docs.select("doc_id", "text"), candidates, "inner", once=True
    )
    return store(
        frames.annotate(texts, compute_shingles, "shingles array<long>").select(
            "node", "shingles"
        )
    )


def _verify_edges(
    edges: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep the edges from hub `a` to member `b` whose exact Jaccard similarity meets the threshold."""
    edges = store(edges.distinct())
    if edges.isEmpty():
        return edges
    pairs = lookup(
        edges.join(shingle_sets.toDF("b", "of_b"), "b"),
        shingle_sets.toDF("a", "of_a"),
        ["a"],
        "inner",
        stored=edges,
    )
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (F.array_intersect("of_a", "of_b"), "of_a", "of_b")
    )
    return store(
        pairs.filter(_meets_jaccard_threshold(*sizes, threshold_pct)).select("a", "b")
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.drop("component").join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _filter_mixed_buckets(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Keep the members of buckets that span several components, adding the given per-bucket aggregates."""
    buckets = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("mixed"), *agg_exprs
    )
    return lookup(
        members, store(buckets.filter("mixed").drop("mixed")), ["bucket"], "inner"
    )


def _prefix_filter_buckets(candidates: DataFrame, threshold_pct: int) -> DataFrame:
    """Bucket each node by every shingle that could be the rarest one it shares with a similar node.

    `reach` is the upper bound on their overlap in that case. For documents that share little more than a frequent
    passage the bound is too low, so they are never compared.
    """
    postings = candidates.selectExpr(
        "explode(shingles) AS bucket",
        "node",
        "component",
        "bigint(size(shingles)) AS size",
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "bucket")
    shared = _filter_mixed_buckets(postings, F.count("*").alias("holders"))
    ranked = shared.withColumn(
        "reach", F.row_number().over(frequency_window).cast("long")
    ).drop("holders")
    return store(ranked.filter(100 * F.col("reach") >= threshold_pct * F.col("size")))


def _unresolved_candidates(members: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the members of mixed buckets, pruning those that cannot match even their bucket's smallest set."""
    mixed = _filter_mixed_buckets(members, F.min("size").alias("smallest"))
    return store(
        mixed.filter(
            _meets_jaccard_threshold(
                F.col("reach"), F.col("size"), F.col("smallest"), threshold_pct
            )
        ).drop("smallest")
    )


def _select_hubs(members: DataFrame, hubs_per_ranking: int) -> DataFrame:
    """Select the hubs that the rest of each bucket is compared with, using two rankings.

    The first favours members with the fewest unshared shingles, which yield the most matches. The second favours
    members of the smallest components, because a bucket is resolved once a single component is left in it.
    """

    def top_n_per_bucket(rows: DataFrame, order_col: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("bucket").orderBy(order_col, "node")
        )
        return (
            rows.withColumn("place", rank)
            .filter(F.col("place") <= hubs_per_ranking)
            .select(*members.columns)
        )

    with_counts = lookup(members, members.groupBy("component").count(), ["component"])
    return store(
        top_n_per_bucket(members, F.col("size") - F.col("reach"))
        .union(top_n_per_bucket(with_counts, F.col("count")))
        .distinct()
    )


def _resolve_candidates(
    candidates: DataFrame, components: DataFrame, threshold_pct: int
) -> DataFrame:
    """Merge every match among `candidates` (nodes with their component and shingles) into `components`."""
    members = _unresolved_candidates(
        _prefix_filter_buckets(candidates, threshold_pct), threshold_pct
    )
    hubs_per_ranking = _FIRST_HUBS
    while not members.isEmpty():
        hubs = _select_hubs(members, hubs_per_ranking)
        edges = (
            lookup(
                members,
                hubs.select("bucket", F.struct("*").alias("hub")),
                ["bucket"],
                "inner",
            )
            .filter(F.col("component") != F.col("hub.component"))
            .filter(
                _meets_jaccard_threshold(
                    F.least("reach", "hub.reach"),
                    F.col("size"),
                    F.col("hub.size"),
                    threshold_pct,
                )
            )
        )
        verified_edges = _verify_edges(
            edges.selectExpr("hub.node AS a", "node AS b"),
            candidates.select("node", "shingles"),
            threshold_pct,
        )
        if not verified_edges.isEmpty():
            components = connected_components(verified_edges.union(components))
        remaining = _with_components(
            members.join(hubs, ["bucket", "node"], "anti"), components
        )
        members = _unresolved_candidates(store(remaining), threshold_pct)
        hubs_per_ranking = min(hubs_per_ranking * _HUB_GROWTH, _MAX_HUBS)
    return components


def _find_components(docs: DataFrame, nodes: DataFrame, settings: MinHash) -> DataFrame:
    """Return the `component` of every `node` with at least one edge."""
    threshold_pct = settings.threshold_percent
    hub_pairs = _assign_bucket_hubs(nodes)
    shingle_sets = _build_shingle_sets(docs, nodes, hub_pairs, settings)
    edges = hub_pairs.filter(
        100 * F.col("hub_size") >= threshold_pct * F.col("size")
    ).selectExpr("hub AS a", "node AS b")
    components = connected_components(_verify_edges(edges, shingle_sets, threshold_pct))

    unresolved = _filter_mixed_buckets(
        _with_components(hub_pairs.filter("members > 2"), components)
    )
    candidates = store(
        shingle_sets.join(unresolved.select("node", "component").distinct(), "node")
    )
    return (
        components
        if candidates.isEmpty()
        else _resolve_candidates(candidates, components, threshold_pct)
    )


def _find_duplicate_groups(docs: DataFrame, settings: MinHash) -> DataFrame:
    schema = "size long, digest binary, buckets array<long>"
    hashed_docs = store(
        frames.annotate(
            docs.select(*frames.key_columns(), "text"), settings.describe, schema
        ).drop("text")
    )
    nodes = store(
        hashed_docs.filter("size > 0")
        .groupBy("digest")
        .agg(F.min(F.struct(*KEY, "size", "buckets")).alias("first"))
        .select("digest", "first.*", F.monotonically_increasing_id().alias("node"))
    )
    labelled = store(
        _with_components(
            nodes.select("digest", "id", "node"),
            _find_components(docs, nodes, settings),
        )
    )
    with_min_id = lookup(
        labelled,
        labelled.groupBy("component").agg(F.min("id").alias("smallest")),
        ["component"],
    )
    documents = lookup(
        hashed_docs.drop("buckets"),
        with_min_id.select("digest", "smallest"),
        ["digest"],
    )
    component_id = frames.as_doc_id(F.coalesce("smallest", "id"))
    return documents.select(
        *KEY, F.col("size").alias("n_shingles"), component_id.alias("component_id")
    ).distinct()


def find_groups(docs: DataFrame, settings: MinHash | None = None) -> DataFrame:
    """Add `n_shingles`, `component_id` (the component's minimum `doc_id`) and `kept` (whether the row has that id).

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased; a shorter text is a single shingle. Null
    texts and texts without words match nothing. Duplicate rows get the same result, and rows that share only their
    id are separate documents. Null ids sort last, so `component_id` is null only if the group has no other id.
    """
    groups = frames.store_and_cleanup(
        docs.sparkSession, lambda: _find_duplicate_groups(docs, settings or MinHash())
    )
    return frames.join_results(docs, groups).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def deduplicate(docs: DataFrame, settings: MinHash | None = None) -> DataFrame:
    """Return the documents `find_groups` marks as kept, with their original columns and one row per id and text."""
    groups = frames.store_and_cleanup(
        docs.sparkSession, lambda: _find_duplicate_groups(docs, settings or MinHash())
    )
    canonical_keys = groups.filter(
        frames.as_doc_id("id").eqNullSafe(F.col("component_id"))
    ).select(*KEY)
    return frames.join_results(docs, canonical_keys, "inner", once=True)
