"""Connected components and neighbour counts for graphs of members linked by shared sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize

# Sets up to this size are expanded into member pairs; larger sets are counted in aggregate.
SMALL_SET_THRESHOLD = 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` ID to each ``node`` in the edges (``a``, ``b``), ignoring self-loops.

    Uses randomised contraction (after Bögeholz, Brand and Todor, 2020). Each iteration merges
    nearby nodes into a representative, which inherits their edges. A star collapses in one
    iteration and a path shrinks by a constant factor, so it needs O(log n) iterations.
    """
    edges = materialize(_normalize_edges(edges))
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        representatives = _choose_representatives(edges, seed=len(mappings))
        mappings.append(representatives)
        edges = materialize(
            _normalize_edges(_relabel_nodes(edges, representatives, "a", "b"))
        )
    components = mappings.pop()
    for representatives in reversed(mappings):
        components = _relabel_nodes(representatives, components, "leader")
    return components.withColumnRenamed("leader", "component")


def count_neighbours(
    memberships: DataFrame, small_set_threshold: int = SMALL_SET_THRESHOLD
) -> DataFrame:
    """Return the exact number of ``neighbours`` that share at least one set with each ``member``.

    ``memberships`` must have distinct rows of ``set_id``, ``member`` and ``set_size``. Of a
    member's large sets, the largest contributes its size without being expanded. The others are
    expanded once for all members with the same large sets. Only small sets are expanded per member.
    """
    large_sets = memberships.filter(F.col("set_size") > small_set_threshold)
    small_sets = memberships.filter(F.col("set_size") <= small_set_threshold)
    small_set_pairs = (
        small_sets.join(_alias_member_as_other(small_sets), "set_id")
        .select("member", "other")
        .distinct()
    )
    if large_sets.isEmpty():
        return small_set_pairs.groupBy("member").agg(
            (F.count("*") - 1).alias("neighbours")
        )

    profiles = materialize(_build_membership_profiles(large_sets))
    outside_neighbours = materialize(
        _find_neighbours_outside_largest_set(large_sets, profiles)
    )
    outside_counts = materialize(outside_neighbours.groupBy("profile").count())
    large_set_counts = join_dimensions(profiles, profile=outside_counts).selectExpr(
        "member", "largest_size + nvl(count, 0) AS reached"
    )
    small_set_only_counts = (
        _exclude_largest_set_members(
            join_dimensions(small_set_pairs, member=profiles), large_sets
        )
        .join(outside_neighbours, ["profile", "other"], "left_anti")
        .selectExpr("member", "1 AS reached")
    )
    partial_counts = large_set_counts.unionByName(small_set_only_counts)
    return partial_counts.groupBy("member").agg(
        (F.sum("reached") - 1).alias("neighbours")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's representative (``leader``) by following its lowest-hash neighbour.

    These walks quickly settle into a two-node cycle. Taking the smaller of the nodes at the second
    and third hops gives all walks that end in that cycle the same representative.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    rank = F.struct(F.xxhash64(F.lit(seed), "neighbour"), "neighbour")
    next_hop = materialize(
        directed_edges.groupBy("node").agg(F.min_by("neighbour", rank).alias("leader"))
    )
    hops = _relabel_nodes(
        next_hop.withColumnRenamed("leader", "second"), next_hop, "second"
    )
    hops = _relabel_nodes(hops.withColumn("third", F.col("second")), next_hop, "third")
    return materialize(hops.select("node", F.least("second", "third").alias("leader")))


def _relabel_nodes(
    df: DataFrame, representatives: DataFrame, *columns: str
) -> DataFrame:
    """Replace the nodes in ``columns`` with their representatives, keeping unmapped nodes as is."""
    lookups = {
        name: representatives.selectExpr(f"node AS {name}", f"leader AS _{name}")
        for name in columns
    }
    replacements = {name: F.coalesce(f"_{name}", name) for name in columns}
    return join_dimensions(df, **lookups).withColumns(replacements).select(df.columns)


def _alias_member_as_other(memberships: DataFrame) -> DataFrame:
    return memberships.selectExpr("set_id", "member AS other")


def _build_membership_profiles(large_sets: DataFrame) -> DataFrame:
    """Return each member's largest set and ``profile``, a 128-bit fingerprint of its large sets."""
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "set_id")) for seed in (1, 2))
    )
    return large_sets.groupBy("member").agg(
        fingerprint.alias("profile"),
        F.max_by("set_id", F.struct("set_size", "set_id")).alias("largest"),
        F.max("set_size").alias("largest_size"),
    )


def _find_neighbours_outside_largest_set(
    large_sets: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each ``other`` member that is in a profile's large sets but not in its largest set."""
    remaining_sets = (
        join_dimensions(large_sets, member=profiles)
        .filter("set_id <> largest")
        .select("profile", "largest", "set_id")
        .distinct()
    )
    candidates = join_dimensions(
        _alias_member_as_other(large_sets), "inner", set_id=materialize(remaining_sets)
    )
    return (
        _exclude_largest_set_members(candidates, large_sets)
        .select("profile", "other")
        .distinct()
    )


def _exclude_largest_set_members(df: DataFrame, large_sets: DataFrame) -> DataFrame:
    largest_set_members = _alias_member_as_other(large_sets).withColumnRenamed(
        "set_id", "largest"
    )
    return df.join(largest_set_members, ["largest", "other"], "left_anti")
