"""Recommend the products most popular among customers with similar preferences.

Implicit ALS learns low-dimensional customer factors from all purchases, at a cost linear in the
number of purchases, and k-means clusters those factors. Products are ranked once per cluster,
which avoids scoring each customer against the full catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.ordered import Ordering
from tillhouse.operators.skew import join_dimensions
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import get_shuffle_partitions

NUM_PREFERENCE_CLUSTERS = 12
FACTORS, ITERATIONS = 8, 6
# Smoothing prior: this fraction of the global purchase counts is added to each cluster's counts.
PRIOR_SHARE = 0.1

_PURCHASES_PER_BLOCK = 2_000_000
_RANKS_PER_BLOCK = 1_024


def recommend_products(facts: DataFrame, before: date, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products that each customer had not bought before the given date.

    A product's ``score`` is its share of first-time purchases in the customer's preference cluster.
    """
    purchases = materialize(
        facts.filter(f"purchase_date < TIMESTAMP_LTZ '{before} 00:00:00Z'")
        .select("customer_id", "product_id")
        .distinct()
    )
    customers = _index_keys(purchases, "customer_id", "customer", "own_products")
    products = _index_keys(purchases, "product_id", "product", "buyers")
    indexed_purchases = join_dimensions(
        purchases, "inner", customer_id=customers, product_id=products
    )
    interactions = materialize(indexed_purchases.select("customer", "product"))
    customers = materialize(
        customers.join(_cluster_by_preference(interactions), "customer")
    )
    clustered_purchases = join_dimensions(interactions, "inner", customer=customers)
    rankings = materialize(_rank_products(clustered_purchases, products))

    rank_window = Window.partitionBy("customer_id").orderBy("slot.rank")
    return (
        join_dimensions(
            _generate_candidate_slots(customers, top_n), "inner", slot=rankings
        )
        .join(interactions, ["customer", "product"], "left_anti")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("customer_id", "place", "product_id", "score")
    )


def _index_keys(
    purchases: DataFrame, key: str, index_column: str, count_column: str
) -> DataFrame:
    """Return each ``key`` with a dense integer index, as required by ALS, and its row count."""
    ordering = Ordering((), (key,))
    key_counts = ordering.slice_all(
        purchases.groupBy(key).agg(F.count("*").alias(count_column))
    )
    indexed = ordering.scan(key_counts, running={index_column: F.lit(1)})
    return materialize(
        indexed.select(key, F.col(index_column).cast("int"), count_column)
    )


def _cluster_by_preference(interactions: DataFrame) -> DataFrame:
    """Assign each customer a ``taste`` cluster, normalizing factors to ignore purchase volume."""
    if not (num_interactions := interactions.count()):
        return interactions.selectExpr("customer", "0 AS taste")
    num_blocks = 4 + num_interactions // _PURCHASES_PER_BLOCK
    als_model = ALS(
        rank=FACTORS,
        maxIter=ITERATIONS,
        implicitPrefs=True,
        alpha=10.0,
        userCol="customer",
        itemCol="product",
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(interactions.withColumn("rating", F.lit(1.0)))
    factors = als_model.userFactors.select(
        "id", array_to_vector("features").alias("factors")
    )
    normalized = Normalizer(inputCol="factors", outputCol="features").transform(factors)
    normalized = materialize(normalized.selectExpr("id AS customer", "features"))
    kmeans_model = KMeans(
        k=NUM_PREFERENCE_CLUSTERS, maxIter=10, predictionCol="taste", seed=0
    ).fit(normalized)
    return kmeans_model.transform(normalized).drop("features")


def _rank_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Score and rank every product in each cluster. ``slot`` is the (cluster, rank) join key."""
    cluster_ids = F.explode(F.sequence(F.lit(0), F.lit(NUM_PREFERENCE_CLUSTERS - 1)))
    weighted = (
        products.withColumn("taste", cluster_ids)
        .join(
            purchases.groupBy("taste", "product").count(), ["taste", "product"], "left"
        )
        .withColumn(
            "minus_weight", -F.nvl("count", F.lit(0)) - PRIOR_SHARE * F.col("buyers")
        )
    )
    ordering = Ordering(("taste",), ("minus_weight", "product"))
    ranked = ordering.scan(
        ordering.slice_all(weighted),
        running={"rank": F.lit(1)},
        totals={"all": F.col("minus_weight")},
    )
    return ranked.selectExpr(
        "struct(taste, rank) AS slot",
        "product",
        "product_id",
        "minus_weight / `all` AS score",
    )


def _generate_candidate_slots(customers: DataFrame, top_n: int) -> DataFrame:
    """Generate each customer's candidate ranks, from 1 to ``own_products + top_n``.

    Later ranks cannot reach the top N, even after purchased products are excluded. Ranks are
    generated in blocks to spread a heavy buyer's candidates across tasks and avoid skew.
    """
    max_rank = F.col("own_products") + top_n
    start = F.col("start")
    block_starts = F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_BLOCK))
    block_ranks = F.sequence(start, F.least(start + _RANKS_PER_BLOCK - 1, max_rank))
    return (
        customers.withColumn("start", F.explode(block_starts))
        .repartition(
            get_shuffle_partitions(customers.sparkSession), "customer", "start"
        )
        .withColumn("rank", F.explode(block_ranks))
        .selectExpr("customer_id", "customer", "struct(taste, rank) AS slot")
    )
