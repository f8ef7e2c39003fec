"""The end-to-end pipeline: sources, raw layer, star schema and marts."""

from __future__ import annotations

from tillhouse.plans.marts import refresh_marts
from tillhouse.plans.raw import load_raw_layer
from tillhouse.plans.star import load_star
from tillhouse.sources.inbox import Inbox
from tillhouse.storage.warehouse import Warehouse


def build_warehouse(warehouse: Warehouse, inbox: Inbox) -> None:
    """Create any missing tables and load all pending input through to the marts.

    The build is idempotent: a rerun produces the same tables, even after a failure at any point.
    """
    warehouse.create()
    load_raw_layer(warehouse, inbox)
    load_star(warehouse)
    refresh_marts(warehouse)
