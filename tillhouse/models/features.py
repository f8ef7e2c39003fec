"""Feature preparation shared by the customer models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble_feature_vector(features: Sequence[Column | str]) -> Column:
    """Assemble numeric columns or SQL expressions into an MLlib vector, filling nulls with 0."""
    columns = (
        F.expr(feature) if isinstance(feature, str) else feature for feature in features
    )
    filled_cols = (F.nvl(column.cast("double"), F.lit(0.0)) for column in columns)
    return array_to_vector(F.array(*filled_cols))


def standardize_features(df: DataFrame, feature_names: Sequence[str]) -> list[Column]:
    """Return the columns scaled to zero mean and unit variance over ``df``, omitting constant ones."""
    stats = df.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in feature_names
        )
    ).first()
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, is_non_constant) in zip(feature_names, stats)
        if is_non_constant and stddev
    ]
