"""Approximate nearest-neighbour search using beam search over a neighbour graph."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.buffers import value_change_mask
from tillhouse.llm.neighbour_graph import (
    NeighbourGraph,
    to_matrix,
    select_valid_vectors,
)
from tillhouse.llm.tasks import prepare_workers
from tillhouse.runtime.scratch import materialize

_QUERIES_PER_BLOCK = 20_000
# Number of top unexpanded nodes to expand per step, so that NumPy calls are fewer and larger.
_STEP_WIDTH = 16
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, beam: int = 400
) -> DataFrame:
    """Return the approximate nearest neighbours of each query by inner product.

    ``queries`` has ``vec_id`` and ``embedding`` columns, and a query never matches its own id. The
    result has ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision ``score`` computed
    from the original vectors. Ties go to the smaller id. A wider ``beam`` trades speed for recall.

    Queries that would be invalid for indexing return no rows, and duplicate rows count once. If a
    query id has several vectors, the first in sort order is used. Other columns are ignored.

    Each (query block, shard) pair is searched in one task, then the per-shard results are merged.
    """
    spark, k = queries.sparkSession, graph.results
    prepare_workers(spark)
    valid_queries = materialize(
        select_valid_vectors(queries)
        .filter(F.size("vector") == graph.dimension)
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.min("vector").alias("query"))
    )
    min_blocks = ceil(spark.sparkContext.defaultParallelism / graph.shards)
    num_blocks = max(ceil(valid_queries.count() / _QUERIES_PER_BLOCK), min_blocks)
    valid_queries = valid_queries.withColumn(
        "block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
    )
    candidates = (
        graph.nodes.withColumn("block", _explode_range(num_blocks))
        .groupBy("shard", "block")
        .cogroup(
            valid_queries.withColumn("shard", _explode_range(graph.shards)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            lambda nodes, query_block: _search_shard(
                nodes, query_block, k, max(beam, k + 1)
            ),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _search_shard(
    nodes: pa.Table, query_block: pa.Table, k: int, beam: int
) -> pa.Table:
    if not len(nodes) or not len(query_block):
        return _RESULT_SCHEMA.empty_table()
    shard = _Shard(nodes)
    matches = []
    queries = to_matrix(query_block["query"].combine_chunks())
    for query_id, query in zip(query_block["query_id"].to_numpy(), queries):
        ids, scores = shard.nearest(query, k + 1, beam)
        order = np.lexsort((ids, -scores))
        top_k = order[ids[order] != query_id][:k]
        matches.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)], schema=_RESULT_SCHEMA
    )


class _Shard:
    """An in-memory shard with vectors sorted by node id and undirected adjacency lists."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("node")
        count = len(nodes)
        neighbours = nodes["neighbours"].combine_chunks()
        sources = pc.list_parent_indices(neighbours).to_numpy()
        targets = np.searchsorted(
            nodes["node"].to_numpy(), neighbours.flatten().to_numpy()
        )
        edges = np.sort(
            np.concatenate([sources * count + targets, targets * count + sources])
        )
        sources, targets = np.divmod(edges[value_change_mask(edges)], count)
        self._adjacent = np.split(
            targets, np.searchsorted(sources, np.arange(1, count))
        )
        self._vectors = to_matrix(nodes["vector"].combine_chunks())
        self._ids = nodes["ids"].to_numpy()
        self._entries = np.random.default_rng(0).permutation(count)

    def nearest(
        self, query: np.ndarray, k: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector ids and scores of the top ``k`` nodes found by beam search.

        The search expands its highest-scoring nodes until the top ``beam`` have all been expanded.
        """
        visited, expanded = np.zeros((2, len(self._vectors)), bool)
        candidates = np.empty(0, np.int64)
        scores = np.empty(0)
        frontier = self._entries[:beam]
        while True:
            visited[frontier] = True
            candidates = np.concatenate([candidates, frontier])
            scores = np.concatenate(
                [scores, np.einsum("ij,j->i", self._vectors[frontier], query)]
            )
            order = np.lexsort((candidates, -scores))[:beam]
            candidates = candidates[order]
            scores = scores[order]
            to_expand = candidates[~expanded[candidates]][:_STEP_WIDTH]
            if not len(to_expand):
                ids = self._ids[candidates[:k]]
                return np.concatenate(ids), np.repeat(scores[:k], [*map(len, ids)])
            expanded[to_expand] = True
            frontier = np.sort(
                np.concatenate([self._adjacent[node] for node in to_expand.tolist()])
            )
            frontier = frontier[value_change_mask(frontier) & ~visited[frontier]]
