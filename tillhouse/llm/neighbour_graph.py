"""Build an inner-product k-nearest-neighbour graph with NN-descent.

NN-descent assumes that a neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and
Li, 2011). Starting from random groups, each round joins every node's neighbourhood (its forward and
reverse neighbours) to their vectors. Members of a neighbourhood are compared pairwise, and each
node keeps its top candidates. A pair is considered only if at least one member is new, and a
candidate is shuffled only if it outscores the node's worst neighbour, so rounds get cheaper as the
graph converges.

Nodes are hash-partitioned into shards and edges never cross shards. This lets a search hold a shard
in memory, bounds each node's neighbourhood count by the shard size, and keeps recall from dropping
as the data grows.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.buffers import value_change_mask, flatten_bytes
from tillhouse.llm.tasks import Batches, prepare_workers, settled
from tillhouse.runtime.scratch import materialize

# Target number of nodes whose neighbourhoods or candidates go into one applyInArrow group.
_NODES_PER_CELL = 512
# Candidates per neighbourhood member, and maximum local join size. Larger neighbourhoods are split.
_INTRODUCTIONS, _LARGEST_MEETING = 4, 256
# Stop iterating once a round updates less than this fraction of the edges.
_CONVERGENCE_THRESHOLD = 0.02


class NeighbourGraph(NamedTuple):
    """An index for finding up to ``results`` neighbours among vectors of length ``dimension``.

    ``nodes`` has one row per distinct ``vector``: its smallest id as ``node``, its ``shard`` out of
    ``shards``, its ``neighbours``, and the ``ids`` that a search can return for it.
    """

    nodes: DataFrame
    shards: int
    dimension: int
    results: int


def build_graph(
    vectors: DataFrame,
    results: int = 20,
    degree: int = 20,
    max_rounds: int = 5,
    shard_rows: int = 20_000,
) -> NeighbourGraph:
    """Build a graph index over ``vec_id`` and ``embedding``, with ``degree`` edges per node.

    Rows are dropped if their id is null, or if their vector is null, is all zeros, contains a null
    or non-finite value, or does not have the most common dimension. Identical vectors are
    deduplicated into one node, so copies add no cost. Duplicate rows count once, other columns are
    ignored, and empty input produces an empty index.
    """
    prepare_workers(vectors.sparkSession)
    deduplicated = materialize(
        _deduplicate_vectors(select_valid_vectors(vectors), results)
    )
    dimension_counts = deduplicated.groupBy(F.size("vector").alias("dimension")).count()
    dimension, count = dimension_counts.orderBy(
        F.desc("count"), "dimension"
    ).first() or (0, 0)
    shards = max(ceil(count / shard_rows), 1)
    valid_vectors = deduplicated.filter(F.size("vector") == dimension)
    nodes = valid_vectors.withColumn("shard", _hash_partition_id("node", shards))
    edges = _run_nn_descent(nodes, count, shards, degree, max_rounds)
    return NeighbourGraph(nodes.join(edges, "node", "left"), shards, dimension, results)


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and double-precision ``vector`` for finite, non-zero vectors with an id."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length vectors to a matrix, one vector per row."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _deduplicate_vectors(vectors: DataFrame, results: int) -> DataFrame:
    """Group identical vectors into one node, keeping the ``results + 1`` smallest ids.

    Ties go to smaller ids and a query excludes only its own id, so no others can be returned.
    Spark also applies this rank limit before the shuffle.
    """
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors.withColumn("rank", rank)
        .filter(F.col("rank") <= results + 1)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.collect_set("vec_id").alias("ids"))
    )


@settled
def _run_nn_descent(
    nodes: DataFrame, count: int, shards: int, degree: int, max_rounds: int
) -> DataFrame:
    """Run NN-descent and return each ``node`` with its ``neighbours``."""
    vectors = nodes.select("node", "vector")
    quantized = materialize(
        vectors.mapInArrow(_to_half_precision, "node long, scale double, code binary")
    )
    num_buckets = max(ceil(count / _NODES_PER_CELL), 1)

    def run_round(
        neighbourhoods: DataFrame, node_state: DataFrame, max_candidates: int
    ) -> DataFrame:
        return materialize(
            neighbourhoods.join(node_state, "node")
            .groupBy(_hash_partition_id("centre", num_buckets))
            .applyInArrow(
                lambda members: _propose_neighbours(members, max_candidates, degree),
                "node long, other long, score double, is_known boolean",
            )
            .groupBy(_hash_partition_id("node", num_buckets))
            .applyInArrow(
                lambda candidates: _select_top_neighbours(candidates, degree),
                "node long, neighbours array<long>, are_new array<boolean>, to_beat double",
            )
        )

    # Seed each node in two random groups. With only one, the groups would stay disconnected.
    num_groups = max(count // (shards * 2 * degree), 1)
    group_ids = (
        F.xxhash64("shard", seed, _hash_partition_id(F.hash("node", seed), num_groups))
        for seed in map(F.lit, (1, 2))
    )
    random_groups = nodes.select(F.explode(F.array(*group_ids)).alias("centre"), "node")
    graph = run_round(
        random_groups.withColumn("is_new", F.lit(True)),
        quantized.withColumn("to_beat", F.lit(-np.inf)),
        ceil(degree / 2),
    )
    avg_new_edges = F.avg(F.size(F.array_remove("are_new", False)))
    for _ in range(max_rounds):
        node_state = quantized.join(graph.select("node", "to_beat"), "node")
        graph = run_round(_build_neighbourhoods(graph), node_state, _INTRODUCTIONS)
        if (graph.agg(avg_new_edges).first()[0] or 0) < _CONVERGENCE_THRESHOLD * degree:
            break
    return graph.select("node", "neighbours")


def _build_neighbourhoods(graph: DataFrame) -> DataFrame:
    """Pair each ``centre`` with itself and each forward or reverse neighbour as ``node``."""
    edges = graph.selectExpr(
        "node", "inline(arrays_zip(neighbours, are_new)) AS (other, is_new)"
    )
    bidirectional_expr = (
        "stack(2, node, other, is_new, other, node, is_new) AS (centre, node, is_new)"
    )
    centres = graph.selectExpr("node AS centre", "node", "false AS is_new")
    return edges.selectExpr(bidirectional_expr).unionByName(centres)


def _hash_partition_id(key: Column | str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))


def _to_half_precision(batches: Batches) -> Batches:
    """Quantize vectors to float16, which is enough for edge selection and reduces shuffle size."""
    for batch in filter(len, batches):
        vectors = to_matrix(batch["vector"])
        scales = np.abs(vectors).max(axis=1)
        codes = [
            row.tobytes() for row in (vectors / scales[:, None]).astype(np.float16)
        ]
        yield pa.record_batch({"node": batch["node"], "scale": scales, "code": codes})


def _propose_neighbours(
    members: pa.Table, max_candidates: int, degree: int
) -> pa.Table:
    """Return each member's top new candidates and the centre's top neighbours, per neighbourhood.

    Scores omit the source node's scale factor, which does not affect its candidate ranking.
    """
    members = members.sort_by([("centre", "ascending"), ("node", "ascending")])
    centres, nodes, scales = (
        members[name].to_numpy() for name in ("centre", "node", "scale")
    )
    is_new, thresholds = (members[name].to_numpy() for name in ("is_new", "to_beat"))
    codes, _ = flatten_bytes(members["code"].combine_chunks())
    vectors = codes.view(np.float16).reshape(len(nodes), -1).astype(np.float32)
    rows = np.flatnonzero(value_change_mask(centres) | value_change_mask(nodes))
    scored_pairs = [(rows[:0], rows[:0], scales[:0])]
    for neighbourhood in np.split(
        rows, np.flatnonzero(value_change_mask(centres[rows]))[1:]
    ):
        is_centre = nodes[neighbourhood] == centres[neighbourhood]
        neighbours = neighbourhood[~is_centre]
        for centre in neighbourhood[is_centre]:
            scores = vectors[neighbours] @ vectors[centre] * scales[neighbours]
            top_k = np.argsort(-scores)[:degree]
            scored_pairs.append(
                (np.full(len(top_k), centre), neighbours[top_k], scores[top_k])
            )
        num_chunks = ceil(len(neighbours) / _LARGEST_MEETING)
        for chunk_idx in range(num_chunks if len(neighbours) > 1 else 0):
            chunk = neighbours[chunk_idx::num_chunks]
            scores = vectors[chunk] @ vectors[chunk].T * scales[chunk]
            scores[~(is_new[chunk] | is_new[chunk, None])] = -np.inf
            np.fill_diagonal(scores, -np.inf)
            k = min(max_candidates, len(chunk) - 1)
            top_k = np.argpartition(scores, -k)[:, -k:].ravel()
            sources = np.repeat(np.arange(len(chunk)), k)
            scored_pairs.append((chunk[sources], chunk[top_k], scores[sources, top_k]))
    sources, targets, scores = map(np.concatenate, zip(*scored_pairs))
    is_known = nodes[sources] == centres[sources]
    candidates = {
        "node": nodes[sources],
        "other": nodes[targets],
        "score": scores,
        "is_known": is_known,
    }
    return pa.table(candidates).filter(is_known | (scores > thresholds[sources]))


def _select_top_neighbours(candidates: pa.Table, degree: int) -> pa.Table:
    """Select each node's top ``degree`` candidates and flag those new to its neighbourhood.

    Once a node has ``degree`` neighbours, the lowest score becomes its ``to_beat`` threshold.
    """
    ranked = (
        candidates.group_by(["node", "other"], use_threads=False)
        .aggregate([("score", "max"), ("is_known", "any")])
        .sort_by(
            [("node", "ascending"), ("score_max", "descending"), ("other", "ascending")]
        )
    )
    nodes = ranked["node"].to_numpy()
    top_k = ranked.filter(
        np.arange(len(nodes)) - np.searchsorted(nodes, nodes) < degree
    )
    nodes = top_k["node"].to_numpy()
    group_starts = np.flatnonzero(value_change_mask(nodes))
    offsets = np.append(group_starts, len(nodes)).astype(np.int32)
    min_scores = top_k["score_max"].to_numpy()[offsets[1:] - 1]
    return pa.table(
        {
            "node": nodes[group_starts],
            "neighbours": pa.ListArray.from_arrays(offsets, top_k["other"].to_numpy()),
            "are_new": pa.ListArray.from_arrays(
                offsets, ~top_k["is_known_any"].to_numpy()
            ),
            "to_beat": np.where(np.diff(offsets) == degree, min_scores, -np.inf),
        }
    )
