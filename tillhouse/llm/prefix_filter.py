"""Exact prefix filtering for set-similarity joins on documents in oversized MinHash buckets.

Documents that share boilerplate or derive from the same source collide in many buckets without
meeting the similarity threshold. With shingles sorted by ascending frequency, two similar sets must
share a shingle in their prefixes (Xiao, Wang, Lin and Yu, 2008), while boilerplate sorts last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.buckets import join_in_tiles
from tillhouse.llm.shingles import explode_shingles
from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize


def find_candidate_pairs(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return candidates (``a``, ``b``) covering all cross-family pairs that meet ``threshold_pct``.

    ``shingle_sets`` has ``node``, ``shingles`` and ``family`` columns. Nodes in the same family are
    already known to be connected. The largest family in each bucket should sort last.
    """
    prefixes = materialize(_build_prefixes(shingle_sets, threshold_pct))
    bucket_stats = prefixes.groupBy("bucket").agg(
        F.max("family").alias("main_family"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        (F.min("family") != F.max("family")).alias("is_mixed"),
    )
    candidates = materialize(
        join_dimensions(
            prefixes, "inner", bucket=materialize(bucket_stats.filter("is_mixed"))
        )
        .filter("reach >= least_size AND size <= most_reach")
        .select(*prefixes.columns, F.expr("family <> main_family").alias("is_outsider"))
    )
    join_condition = F.expr(
        "one.size <= other.reach AND other.size <= one.reach AND one.family <> other.family"
        " AND (one.node < other.node OR NOT other.is_outsider)"
    )
    pairs = join_in_tiles(
        candidates.filter("is_outsider"), candidates, "node", join_condition
    )
    return pairs.selectExpr("one.node AS a", "other.node AS b").distinct()


def _build_prefixes(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each node's prefix (its least frequent shared shingles), one ``bucket`` per row.

    ``reach`` is the maximum size of another set that can meet the similarity threshold, assuming
    this is the first shingle the two share and all later shingles match as well.
    """
    node_shingles = explode_shingles(shingle_sets)
    shared_counts = materialize(
        node_shingles.groupBy("shingle").count().filter("count > 1")
    )
    ranked = (
        join_dimensions(node_shingles, "inner", shingle=shared_counts)
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
        .join(
            shingle_sets.selectExpr("node", "family", "length(shingles) div 8 AS size"),
            "node",
        )
        .selectExpr(
            "node", "family", "size", "bigint(size(ranked)) AS shared", "ranked.shingle"
        )
    )
    prefix_expr = f"slice(shingle, 1, greatest(shared - ({threshold_pct} * size + 99) div 100 + 1, 0))"
    return ranked.selectExpr(
        "*", f"posexplode({prefix_expr}) AS (skipped, bucket)"
    ).selectExpr(
        "bucket",
        "node",
        "family",
        "size",
        f"{100 + threshold_pct} * (shared - skipped) div {threshold_pct} - size AS reach",
    )
