"""Sales cube with metrics for every combination of the dashboard's four filter dimensions.

A cube with a distinct count would shuffle every customer 16 times. Instead, each customer's first
row per group is flagged for every grouping set, which turns the distinct count into a sum. Only
the small table pre-aggregated by all dimensions is cubed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_month
from tillhouse.functions.measures import as_double, total
from tillhouse.operators.skew import join_dimensions

DIMENSIONS = ("sale_month", "product_category", "customer_segment", "payment_method")

# A customer has one segment, so only these dimensions vary across a customer's rows.
_SALE_DIMENSIONS = ("sale_month", "product_category", "payment_method")

# Each task buffers its rows in three sorts at once, so scale the partition count with the input.
_FACTS_PER_TASK = 200_000


def build_sales_cube(
    facts: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    payment_methods: DataFrame,
) -> DataFrame:
    """Compute revenue, transactions and exact distinct customers for all 16 grouping sets.

    ``rolled_up`` is the grouping ID: bit values 8, 4, 2 and 1 mark the rolled-up ``DIMENSIONS``.
    """
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(facts.count() // _FACTS_PER_TASK, parallelism)
    customer_sales = (
        join_dimensions(facts, product_id=products, payment_method_id=payment_methods)
        .withColumn("sale_month", utc_month())
        .repartition(num_partitions, "customer_id", *_SALE_DIMENSIONS)
        .groupBy("customer_id", *_SALE_DIMENSIONS)
        .agg(total().alias("revenue"), F.count("*").alias("transactions"))
    )
    flags = _first_occurrence_flags()
    count_cols = {gid: f"customers_{gid}" for gid in flags}
    preaggregated = (
        customer_sales.repartition(num_partitions, "customer_id")
        .withColumns({count_cols[gid]: flag.cast("int") for gid, flag in flags.items()})
        .join(customers.hint("merge"), "customer_id", "left")
        .groupBy(*DIMENSIONS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("revenue", "transactions", *count_cols.values())
            )
        )
    )
    grouping_id = F.grouping_id().cast("int")
    gid_without_segment = grouping_id.bitwiseOR(_grouping_id(_SALE_DIMENSIONS))
    counts = (
        F.when(gid_without_segment == gid, F.sum(name))
        for gid, name in count_cols.items()
    )
    return (
        preaggregated.cube(*DIMENSIONS)
        .agg(
            grouping_id.alias("rolled_up"),
            as_double(F.sum("revenue")).alias("revenue"),
            F.sum("transactions").alias("transactions"),
            F.coalesce(*counts).alias("unique_customers"),
        )
        .select("rolled_up", *DIMENSIONS, "revenue", "transactions", "unique_customers")
    )


def _first_occurrence_flags() -> dict[int, Column]:
    """Return flags for each customer's first row in a group, keyed by grouping ID.

    Every subset of the three ``_SALE_DIMENSIONS`` is a prefix of one of their rotations, so three
    sorts are enough. Skew is bounded: even the walk-in account has only one row per combination
    of dimension values.
    """
    flags: dict[int, Column] = {}
    for offset in range(len(_SALE_DIMENSIONS)):
        sort_cols = _SALE_DIMENSIONS[offset:] + _SALE_DIMENSIONS[:offset]
        window = Window.partitionBy("customer_id").orderBy(*sort_cols)
        is_first = F.row_number().over(window) == 1
        flags.setdefault(_grouping_id(()), is_first)
        for prefix_length, dim in enumerate(sort_cols, 1):
            is_first = is_first | ~F.lag(dim).over(window).eqNullSafe(F.col(dim))
            flags.setdefault(_grouping_id(sort_cols[:prefix_length]), is_first)
    return flags


def _grouping_id(subset: Sequence[str]) -> int:
    return sum(
        2**bit for bit, dim in enumerate(reversed(DIMENSIONS)) if dim not in subset
    )
