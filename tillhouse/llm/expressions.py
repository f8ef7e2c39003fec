"""Helpers for building compute-heavy column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise inline the expression at each use, including inside higher-order
    functions, where it would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array column."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)
