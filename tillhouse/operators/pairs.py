"""Mine frequent item pairs without enumerating the pairs of the owners with the largest baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize

# Target number of items per tile. Larger baskets are split into tiles for pair generation.
TILE_ITEMS = 32

_BASKET_KEY = ["owner", "occasion"]


def find_frequent_pairs(
    df: DataFrame, min_owners: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the exact set of item pairs that share a basket for at least ``min_owners`` owners.

    ``df`` has ``owner``, ``occasion`` and ``item``, where ``occasion`` has low cardinality (e.g.
    days). The result has ``item_a`` < ``item_b``, the pair's distinct owner count ``owners``, and
    the per-item counts ``owners_a`` and ``owners_b``.

    The ``min_owners - 1`` heavy owners (those with the largest baskets) cannot make a pair
    frequent on their own, so they are only checked against candidate pairs from other owners.
    Each item carries one occasion bitmask per heavy owner, which allows candidates that cannot
    reach ``min_owners`` to be pruned before they are materialized.
    """
    items = materialize(df.select(*_BASKET_KEY, "item").distinct())
    large_baskets = materialize(
        items.groupBy(_BASKET_KEY).count().filter(F.col("count") > tile_items)
    )
    heavy_owners = _find_heavy_owners(large_baskets, min_owners - 1)
    is_regular_owner = ~F.col("owner").isin(heavy_owners)
    frequent_items = materialize(_find_frequent_items(items, min_owners, heavy_owners))

    regular_items = join_dimensions(
        items.filter(is_regular_owner), "inner", item=frequent_items
    )
    heavy_indices = range(len(heavy_owners))
    with_bitmasks = regular_items.select(
        *_BASKET_KEY,
        F.struct("item", *map(_occasion_bitmask, heavy_indices)).alias("item"),
    )
    with_sizes = with_bitmasks.join(large_baskets, _BASKET_KEY, "left")
    pairs = _generate_small_basket_pairs(with_sizes.filter("count IS NULL"))
    if not large_baskets.filter(is_regular_owner).isEmpty():
        pairs = pairs.union(
            _generate_large_basket_pairs(
                with_sizes.filter("count IS NOT NULL"), tile_items
            )
        )

    bitmask_overlaps = (
        F.expr(f"IF(item_a.bits{i} & item_b.bits{i} <> 0, 1, 0)") for i in heavy_indices
    )
    candidates = materialize(
        pairs.groupBy(
            F.col("item_a.item").alias("item_a"), F.col("item_b.item").alias("item_b")
        )
        .agg(
            F.count_distinct("owner").alias("listed"),
            F.max(sum(bitmask_overlaps, F.lit(0))).alias("most_unlisted"),
        )
        .filter(F.col("listed") + F.col("most_unlisted") >= min_owners)
    )
    item_lookups = {
        f"item_{side}": frequent_items.toDF(
            *(f"{name}_{side}" for name in frequent_items.columns)
        )
        for side in "ab"
    }
    owner_count = sum(map(_heavy_owner_cooccurrence, heavy_indices), F.col("listed"))
    pair_counts = join_dimensions(candidates, "inner", **item_lookups).select(
        "item_a", "item_b", owner_count.alias("owners"), "owners_a", "owners_b"
    )
    return pair_counts.filter(F.col("owners") >= min_owners)


def _find_heavy_owners(baskets: DataFrame, limit: int) -> list:
    """Return up to ``limit`` owners whose baskets would generate the most pairs."""
    owner_loads = baskets.groupBy("owner").agg(F.sum(F.pow("count", 2)).alias("load"))
    return [
        row.owner for row in owner_loads.orderBy(F.desc("load"), "owner").take(limit)
    ]


def _find_frequent_items(
    items: DataFrame, min_owners: int, heavy_owners: list
) -> DataFrame:
    """Return items with at least ``min_owners`` owners, with each heavy owner's ``occasions``."""
    owner = F.col("owner")
    occasion_lists = (
        F.collect_list(F.when(owner == heavy_owner, F.col("occasion")))
        for heavy_owner in heavy_owners
    )
    heavy_owner_items = items.filter(owner.isin(heavy_owners)).groupBy("item")
    return (
        items.groupBy("item")
        .agg(F.count_distinct(owner).alias("owners"))
        .filter(F.col("owners") >= min_owners)
        .join(
            heavy_owner_items.agg(F.array(*occasion_lists).alias("occasions")),
            "item",
            "left",
        )
    )


def _occasion_bitmask(owner_no: int) -> Column:
    """Hash a heavy owner's occasions into a 64-bit mask. Equal occasions set the same bit."""
    set_bit_sql = "(bits, occasion) -> bits | shiftleft(1L, hash(occasion))"
    return F.expr(
        f"aggregate(occasions[{owner_no}], 0L, {set_bit_sql}) AS bits{owner_no}"
    )


def _heavy_owner_cooccurrence(owner_no: int) -> Column:
    has_overlap = F.arrays_overlap(
        F.col("occasions_a")[owner_no], F.col("occasions_b")[owner_no]
    )
    return F.when(has_overlap, 1).otherwise(0)


def _generate_small_basket_pairs(items: DataFrame) -> DataFrame:
    """Generate the item pairs of small baskets.

    Each owner has few small baskets, so partitioning by owner lets one task deduplicate the pairs.
    """
    baskets = _build_tiles(items.repartition("owner"), _BASKET_KEY)
    return _explode_tile_pairs(baskets.withColumn("partners", F.col("items")))


def _generate_large_basket_pairs(items: DataFrame, tile_items: int) -> DataFrame:
    """Split large baskets into tiles and self-join them to spread pair generation across tasks."""
    tiled_items = items.withColumn(
        "tiles", F.ceil(F.col("count") / tile_items)
    ).withColumn("tile", F.pmod(F.xxhash64("item"), "tiles"))
    left_tiles = _build_tiles(tiled_items, [*_BASKET_KEY, "tiles", "tile"]).selectExpr(
        *_BASKET_KEY, "tile", "explode(sequence(0, tiles - 1)) AS partner_tile", "items"
    )
    right_tiles = left_tiles.toDF(*_BASKET_KEY, "partner_tile", "tile", "partners")
    return _explode_tile_pairs(
        left_tiles.join(right_tiles, [*_BASKET_KEY, "tile", "partner_tile"])
    )


def _build_tiles(items: DataFrame, key: list[str]) -> DataFrame:
    return items.groupBy(key).agg(F.collect_list("item").alias("items"))


def _explode_tile_pairs(tiles: DataFrame) -> DataFrame:
    return (
        tiles.select("owner", F.explode("items").alias("item_a"), "partners")
        .select("owner", "item_a", F.explode("partners").alias("item_b"))
        .filter("item_a.item < item_b.item")
    )
