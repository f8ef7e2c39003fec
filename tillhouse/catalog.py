"""Registry of report, audit and model queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import queries as models
from tillhouse.quality import queries as audits
from tillhouse.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


REPORTS = discover_queries(reports, audits, models)
