"""Tests comparing the generic operators with brute-force Python implementations on skewed data."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_rows_equal,
    collect_records,
    collect_sorted_rows,
    collect_column_values,
)
from tests.samples import create_df_from_tuples
from tillhouse.operators import pairs
from tillhouse.operators.graph import connected_components, count_neighbours
from tillhouse.operators.keyed import anti_join, aggregate_by_key
from tillhouse.operators.ordered import SLICE_COLUMN, Ordering, compute_order_statistics
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.ranges import build_key_range_filter
from tillhouse.operators.skew import join_dimensions, filter_multi_member_groups
from tillhouse.runtime.scratch import materialize


def group_items(items) -> dict:
    groups = defaultdict(list)
    for key, value in items:
        groups[key].append(value)
    return groups


@pytest.fixture
def skewed() -> list[tuple]:
    """Return (key, unique position, value) rows; the 'hot' and null keys each cover about a third."""
    rng = Random(1)
    return [
        (
            rng.choice(("hot", None, f"k{position % 60}")),
            position,
            rng.choice((None, -2, 1, 5)),
        )
        for position in rng.sample(range(900), 900)
    ]


@pytest.fixture
def skewed_frame(spark, skewed):
    return create_df_from_tuples(
        spark, "key string, place int, value int", skewed
    ).repartition(5)


@pytest.fixture
def real_partitions(spark):
    """Disable AQE coalescing of small partitions so that groups stay split across partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark, real_partitions):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_aggregate_by_key_takes_first_and_last_values_including_nulls(
    skewed, skewed_frame
):
    df = skewed_frame.selectExpr("*", "value AS last_value")
    groups = group_items((key, (position, value)) for key, position, value in skewed)
    assert_rows_equal(
        aggregate_by_key(df, ["key"], ["place"], first=["value"], last=["last_value"]),
        [(key, min(members)[1], max(members)[1]) for key, members in groups.items()],
    )


@pytest.mark.parametrize(
    ("null_is_key", "absent"), [(False, [None, "A"]), (True, ["A"])]
)
def test_anti_join_returns_unmatched_keys(spark, null_is_key, absent):
    batch_df = create_df_from_tuples(spark, "key string", [("a",), ("A",), (None,)])
    existing_df = create_df_from_tuples(
        spark, "key string", [("a",), ("a",), ("b",), (None,)]
    )
    assert (
        collect_column_values(
            anti_join(batch_df, existing_df, ["key"], null_is_key=null_is_key), "key"
        )
        == absent
    )


@pytest.mark.parametrize(
    ("in_batch", "most_others"),
    [
        ("id > 190000 OR id % 9000 = 0", 0),
        ("id % 500 = 0 AND id < 150000", 150_000),
        ("false", 0),
    ],
)
def test_key_range_filter_keeps_all_matches_with_bounded_false_positives(
    spark, in_batch, most_others
):
    df = spark.range(200_000).selectExpr(
        "id", "'T' || lpad(nullif(id, 0), 9, '0') AS key"
    )
    batch_df = df.filter(in_batch)
    batch_ids = collect_column_values(batch_df, "id")
    filtered_ids = collect_column_values(
        df.filter(build_key_range_filter(batch_df, "key")), "id"
    )
    assert (
        set(batch_ids) <= set(filtered_ids)
        and len(filtered_ids) <= len(batch_ids) + most_others
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_large_dimension_join_spreads_hot_key_across_partitions(
    spark, no_broadcasts, how
):
    facts_df = spark.range(30_000, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 2, nullif(id % 1000, 1)) AS key"
    )
    dimension_df = materialize(
        spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS label")
    )
    joined_df = join_dimensions(facts_df, how, key=dimension_df)
    actual = collect_sorted_rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in actual] == collect_sorted_rows(
        facts_df.join(dimension_df, "key", how)
    )
    hot_rows_per_task = Counter(task for key, *_, task in actual if key == 2)
    assert max(hot_rows_per_task.values()) < hot_rows_per_task.total() / 2


def test_multi_member_filter_adds_group_stats_and_spreads_hot_key(
    no_broadcasts, skewed, skewed_frame
):
    result_df = filter_multi_member_groups(
        skewed_frame.dropna(subset="key"), ["key"], "place"
    )
    actual = collect_records(result_df.withColumn("task", F.spark_partition_id()))
    groups = group_items((key, position) for key, position, _ in skewed if key)
    assert sorted(
        map(itemgetter("place", "group_size", "first_member"), actual)
    ) == sorted(
        (position, len(positions), min(positions))
        for positions in groups.values()
        for position in positions
        if len(positions) > 1
    )
    hot_rows_per_task = Counter(row["task"] for row in actual if row["key"] == "hot")
    assert max(hot_rows_per_task.values()) < len(groups["hot"]) / 2


@pytest.mark.parametrize("cut", [Ordering.slice_all, Ordering.slice_large])
def test_scan_matches_window_semantics_and_splits_skewed_groups(
    real_partitions, skewed, skewed_frame, cut
):
    ordering = Ordering(("key",), ("place",))
    sliced_df = cut(ordering, skewed_frame)
    assert (
        max(
            collect_column_values(
                sliced_df.groupBy("key", SLICE_COLUMN).count(), "count"
            )
        )
        < len(skewed) / 6
    )

    value_col = F.col("value")
    value_or_zero = F.expr("nvl(value, 0)")
    scanned_df = ordering.scan(
        sliced_df,
        running={"so_far": value_or_zero},
        totals={"overall": value_or_zero},
        previous={"before": value_col},
        following={"after": value_col},
    )
    expected = []
    for members in group_items(
        (key, (position, value)) for key, position, value in skewed
    ).values():
        positions, values = zip(*sorted(members))
        sums = list(accumulate(value or 0 for value in values))
        expected += zip(
            positions, sums, sums[-1:] * len(sums), (None, *values), (*values[1:], None)
        )
    assert_rows_equal(
        scanned_df.select("place", "so_far", "overall", "before", "after"), expected
    )


def test_order_statistics_are_exact(real_partitions, skewed, skewed_frame):
    df = skewed_frame.selectExpr("key", "place % 97 AS number")
    rank_fns = {"third": lambda size: size / 3, "top": lambda size: size}
    groups = group_items((key, position % 97) for key, position, _ in skewed)
    assert_rows_equal(
        compute_order_statistics(df, ["key"], "number", rank_fns),
        [
            (key, sorted(values)[ceil(len(values) / 3) - 1], max(values))
            for key, values in groups.items()
        ],
    )


def test_finds_connected_components_of_long_path_star_and_cycle(spark):
    path = Random(2).sample(range(300), 300)
    star = range(1000, 1100)
    cycle = (2000, 2001, 2002)
    edges = [
        *zip(path, path[1:]),
        *((1000, node) for node in star),
        *combinations(cycle, 2),
    ]
    duplicates_and_self_loop = [*edges[:9], (7000, 7000)]
    result_df = connected_components(
        create_df_from_tuples(spark, "a int, b int", edges + duplicates_and_self_loop)
    )
    components = group_items(
        collect_sorted_rows(result_df, "component", "node")
    ).values()
    assert sorted(map(sorted, components)) == [sorted(path), list(star), list(cycle)]


@pytest.mark.parametrize("small_set", [3, 100])
def test_neighbour_counts_are_exact_with_large_overlapping_sets(spark, small_set):
    rng = Random(3)
    sets = [rng.sample(range(80), size) for size in (40, 25, 25, 9, 4, *[2, 3] * 12)]
    rows = [
        (set_id, member, len(members))
        for set_id, members in enumerate(sets)
        for member in members
    ]
    neighbours = group_items(
        (member, other) for members in sets for member in members for other in members
    )
    assert_rows_equal(
        count_neighbours(
            create_df_from_tuples(spark, "set_id int, member int, set_size long", rows),
            small_set,
        ),
        [(member, len(set(others)) - 1) for member, others in neighbours.items()],
    )


@pytest.mark.parametrize(("min_owners", "huge_owners"), [(1, 1), (3, 1), (3, 5)])
def test_frequent_pairs_are_exact_with_skewed_basket_sizes(
    spark, min_owners, huge_owners
):
    rng = Random(4)
    baskets = {
        (owner, day): rng.sample(
            range(30), rng.randint(1, 20 if owner < huge_owners else 4)
        )
        for owner in range(25)
        for day in range(4)
    }
    rows = [(*basket, item) for basket, items in baskets.items() for item in items]
    item_support = Counter(
        item for _, item in {(owner, item) for owner, _, item in rows}
    )
    owner_pairs = {
        (owner, pair)
        for (owner, _), items in baskets.items()
        for pair in combinations(sorted(items), 2)
    }
    purchases_df = create_df_from_tuples(
        spark, "owner int, occasion int, item int", rows + rows[:50]
    )
    assert_rows_equal(
        find_frequent_pairs(purchases_df, min_owners, tile_items=4),
        [
            (a, b, support, item_support[a], item_support[b])
            for (a, b), support in Counter(pair for _, pair in owner_pairs).items()
            if support >= min_owners
        ],
    )


def test_prunes_pairs_that_cannot_reach_min_support_before_materializing(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        pairs, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    large_basket_rows = [
        (-1 - index, item % 2, item) for index in range(2) for item in range(200)
    ]
    small_basket_rows = [
        (owner, 0, 2 * owner + offset) for owner in range(100) for offset in range(2)
    ]
    purchases_df = create_df_from_tuples(
        spark,
        "owner int, occasion int, item int",
        [*large_basket_rows, *small_basket_rows, (0, 0, 2)],
    )
    assert collect_sorted_rows(
        find_frequent_pairs(purchases_df, 3), "item_a", "item_b", "owners"
    ) == [(0, 2, 3)]
    assert materialized_dfs[-1].count() == 1
