"""Derive the latest customer attributes, attribute history and linked IDs from the deliveries.

The customer dimension keeps only first-seen attributes, and the raw table attributes a sale to its
first customer ID. These jobs recover the information that both discard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.graph import connected_components, count_neighbours
from tillhouse.operators.keyed import aggregate_by_key
from tillhouse.operators.ordered import Ordering
from tillhouse.operators.skew import filter_multi_member_groups
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import CUSTOMER_ATTRIBUTES, DELIVERY_ORDER


def get_latest_attributes(deliveries: DataFrame) -> DataFrame:
    """Return each customer's latest attributes and the number of delivered ``versions``."""
    return aggregate_by_key(
        deliveries.filter("customer_id IS NOT NULL"),
        ["customer_id"],
        DELIVERY_ORDER,
        last=("delivery_id", *CUSTOMER_ATTRIBUTES),
        versions=F.count_distinct("delivery_id"),
    )


def build_attribute_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer attributes.

    A customer's consecutive deliveries with identical attributes form one version. It is valid
    from when its first delivery landed until the next version's first delivery landed.
    """
    arrival_order = Ordering(("customer_id",), DELIVERY_ORDER)
    customer_deliveries = deliveries.filter("customer_id IS NOT NULL").select(
        "customer_id",
        *DELIVERY_ORDER,
        "landed_at",
        F.struct(*CUSTOMER_ATTRIBUTES).alias("labels"),
    )
    sequenced = arrival_order.scan(
        arrival_order.slice_large(materialize(customer_deliveries.distinct())),
        running={"position": F.lit(1)},
        totals={"last_position": F.lit(1)},
        previous={"earlier_labels": F.col("labels")},
    )
    versions = arrival_order.scan(
        sequenced.filter("NOT earlier_labels <=> labels"),
        running={"version_no": F.lit(1)},
        following={"next_position": F.col("position"), "valid_to": F.col("landed_at")},
    )
    return versions.selectExpr(
        "customer_id",
        "version_no",
        "labels.*",
        "coalesce(next_position, last_position + 1) - position AS deliveries",
        "landed_at AS valid_from",
        "valid_to",
    )


def find_linked_customers(deliveries: DataFrame) -> DataFrame:
    """Find groups of customer IDs connected by transactions delivered under multiple IDs.

    Each linked ID gets its group's smallest ID, the group size and its number of direct links.
    Linking every ID of a transaction to the smallest one gives the same connected components as
    linking all pairs, with only one edge per ID.
    """
    memberships = deliveries.selectExpr(
        "transaction_id AS set_id", "customer_id AS member"
    )
    shared_transactions = materialize(
        filter_multi_member_groups(
            memberships.dropna().distinct(), ["set_id"], "member"
        )
    )
    components = connected_components(
        shared_transactions.selectExpr("member AS a", "first_member AS b")
    )
    groups = filter_multi_member_groups(
        materialize(components), ["component"], "node"
    ).selectExpr("node AS customer_id", "first_member AS group_id", "group_size")
    link_counts = count_neighbours(
        shared_transactions.withColumnRenamed("group_size", "set_size")
    )
    return groups.join(link_counts.toDF("customer_id", "direct_links"), "customer_id")
