"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

1. Sketch each text as left and right half keys, and collapse identical shingle sets into one node.
2. Combine each left half key with each right one to form the key of one LSH table. Half keys unique
   to a node are dropped first, so a document with no similar documents enters no table.
3. Compare the nodes in each bucket with only its most central node, using their full shingle sets.
4. Where that leaves a bucket disconnected, find the other candidates with an exact prefix filter.
   The filter also handles all nodes with hot half keys on both sides. These would collide with the
   same nodes in most tables, so only a few of their tables with two hot halves are built.
5. Take the connected components of the verified edges as the duplicate classes.

Buckets are never capped or expanded into all pairs, and hot buckets are salted in every join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.prefix_filter import find_candidate_pairs
from tillhouse.llm.shingles import (
    HALF_KEYS,
    filter_pairs_by_jaccard,
    build_shingle_sets,
    sketch_documents,
)
from tillhouse.llm.tasks import settled
from tillhouse.operators.graph import connected_components
from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize

# A half key is hot if more than this many nodes share it.
HOT_BUCKET_THRESHOLD = 32


@settled
def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``;
    the LSH tables are sized for 80 or more. The component id is the smallest id in the connected
    component, and the document with that id is kept.

    A text with fewer than ``shingle_words`` words is one shingle, and long texts are not truncated.
    Texts that are null or have no words are never linked. Rows with a null id are never linked,
    have no component and are kept. Duplicate rows get the same result. Different texts with the
    same id count as one document, linked through any of them. Other columns are ignored, and empty
    input gives empty output.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingles need a word, and percent must be from 1 to 100")
    docs = docs.select("doc_id", "text")
    sketches = materialize(sketch_documents(docs, shingle_words))
    nodes = materialize(
        sketches.filter("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("half_keys").alias("half_keys"),
        )
    )
    duplicated_nodes = materialize(nodes.filter("copies > 1").select("digest", "node"))
    exact_edges = join_dimensions(
        sketches, "inner", digest=duplicated_nodes
    ).selectExpr("doc_id a", "node b")
    edges = exact_edges.unionByName(
        _find_similarity_edges(nodes, docs, shingle_words, percent)
    )
    component_id = F.coalesce("smallest", "doc_id")
    return sketches.join(_find_connected_components(edges), "doc_id", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_classes``, with all columns unchanged."""
    duplicates = near_duplicate_classes(docs, shingle_words, percent).filter("NOT kept")
    duplicates = materialize(duplicates.select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _find_similarity_edges(
    nodes: DataFrame, docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return verified edges (``a``, ``b``) connecting all similar nodes that share a bucket."""
    candidate_nodes = materialize(_shared_half_keys(nodes))
    members = materialize(_with_pivots(candidate_nodes))
    pairs = materialize(members.drop("bucket").distinct())
    candidate_ids = materialize(candidate_nodes.selectExpr("node AS doc_id"))
    shingle_sets = materialize(
        build_shingle_sets(
            docs.join(candidate_ids, "doc_id", "left_semi"), shingle_words
        )
    )

    size_filter = (
        f"100 * least(size, pivot_size) >= {percent} * greatest(size, pivot_size)"
    )
    candidate_pairs = pairs.filter(size_filter).selectExpr("node AS a", "pivot AS b")
    pivot_edges = materialize(
        filter_pairs_by_jaccard(candidate_pairs, shingle_sets, percent)
    )

    clusters = materialize(_assign_clusters(candidate_nodes, pairs, pivot_edges))
    unresolved_nodes = clusters.join(
        _find_unresolved_nodes(candidate_nodes, members, clusters), "node", "left_semi"
    )
    unresolved_sets = materialize(shingle_sets.join(unresolved_nodes, "node"))
    if unresolved_sets.isEmpty():
        return pivot_edges
    prefix_pairs = materialize(find_candidate_pairs(unresolved_sets, percent))
    return pivot_edges.unionByName(
        filter_pairs_by_jaccard(prefix_pairs, shingle_sets, percent)
    )


def _shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return nodes that share half keys on both sides, with those keys as ``lefts`` and ``rights``.

    ``centrality`` sums the keys' frequencies. Within a cluster it is highest near the original.
    """
    half_keys = nodes.select(
        "node", "size", F.posexplode("half_keys").alias("number", "half")
    )
    shared_keys = materialize(half_keys.groupBy("half").count().filter("count > 1"))
    is_left = F.col("number") < HALF_KEYS
    half_key = F.struct(
        "half", "number", (F.col("count") > HOT_BUCKET_THRESHOLD).alias("is_crowded")
    )
    return (
        join_dimensions(half_keys, "inner", half=shared_keys)
        .groupBy("node", "size")
        .agg(
            F.sum("count").alias("centrality"),
            F.collect_set(F.when(is_left, half_key)).alias("lefts"),
            F.collect_set(F.when(~is_left, half_key)).alias("rights"),
        )
        .filter("size(lefts) > 0 AND size(rights) > 0")
    )


def _with_pivots(nodes: DataFrame) -> DataFrame:
    """Pair the most central node of each LSH ``bucket``, its ``pivot``, with its other nodes."""
    right_keys = F.expr(
        f"""filter(rights, other ->
            NOT (own.is_crowded AND other.is_crowded) OR other.number = own.number + {HALF_KEYS})"""
    )
    members = (
        nodes.withColumn("own", F.explode("lefts"))
        .withColumn("other", F.explode(right_keys))
        .select(
            F.xxhash64("own.half", "other.half").alias("bucket"),
            "node",
            "size",
            "centrality",
        )
    )
    pivots = materialize(
        members.groupBy("bucket")
        .agg(
            F.max(F.struct("centrality", "node", "size")).alias("top"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .selectExpr(
            "bucket",
            "top.node pivot",
            "top.size pivot_size",
            "top.centrality pivot_rank",
        )
    )
    return join_dimensions(members, "inner", bucket=pivots).filter("node <> pivot")


def _assign_clusters(nodes: DataFrame, pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each node a cluster (``family``): its most central linked pivot, or else itself."""
    verified_pairs = pairs.join(
        edges.selectExpr("a AS node", "b AS pivot"), ["node", "pivot"], "left_semi"
    )
    return (
        nodes.selectExpr("node", "centrality AS rank", "node AS head")
        .union(verified_pairs.select("node", "pivot_rank", "pivot"))
        .groupBy("node")
        .agg(F.max(F.struct("rank", "head")).alias("family"))
    )


def _find_unresolved_nodes(
    nodes: DataFrame, members: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return nodes that share a bucket with another cluster, or might in a skipped LSH table."""
    is_mixed = F.min("family.head") != F.max("family.head")
    buckets = (
        members.join(clusters, "node").groupBy("bucket").agg(is_mixed.alias("is_mixed"))
    )
    mixed_members = join_dimensions(
        members, "left_semi", bucket=materialize(buckets.filter("is_mixed"))
    )
    hot_nodes = nodes.filter(
        "array_max(lefts.is_crowded) AND array_max(rights.is_crowded)"
    )
    return mixed_members.select("node").union(hot_nodes.select("node"))


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in ``edges`` to the ``smallest`` id in its connected component."""
    components = materialize(connected_components(edges))
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return join_dimensions(components, component=min_ids).selectExpr(
        "node doc_id", "smallest"
    )
