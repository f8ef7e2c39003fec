"""A PySpark retail sales warehouse that loads CSV and JSON into a star schema and data marts."""

from tillhouse.plans.build import build_warehouse
from tillhouse.runtime.session import build_session
from tillhouse.sources.inbox import Inbox
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.cycles import load_incrementally

__all__ = [
    "Inbox",
    "Warehouse",
    "build_session",
    "build_warehouse",
    "load_incrementally",
]
