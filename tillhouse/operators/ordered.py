"""Running sums, lag/lead values and exact order statistics for groups of any size.

A standard window processes each group in a single task. These operators range-partition large
groups into consecutive slices and apply the window within each slice. A small carry-over table
propagates sums and lag/lead values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.keyed import left_join_null_safe, build_join_condition
from tillhouse.operators.skew import compute_group_sizes, find_hot_keys
from tillhouse.runtime.scratch import materialize

SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"

Inputs = Mapping[str, Column]


class _WindowInputs(NamedTuple):
    running: Inputs
    totals: Inputs
    previous: Inputs
    following: Inputs


@dataclass(frozen=True)
class Ordering:
    """A window specification grouped by ``group`` and sorted by ``order``, ascending, nulls first.

    ``order`` must be unique within each group. An empty ``group`` orders the whole table.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]

    def slice_all(self, df: DataFrame) -> DataFrame:
        """Range-partition all rows into slices of similar size. Use when there are few groups.

        Range boundaries are sampled, so the result is materialized to keep them stable on reuse.
        """
        partitioned = df.repartitionByRange(*self.group, *self.order)
        return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))

    def slice_large(self, df: DataFrame) -> DataFrame:
        """Range-partition only the large groups. Use when there are many small groups."""
        hot_keys = find_hot_keys(compute_group_sizes(df, self.group), self.group).alias(
            "large"
        )
        condition = build_join_condition("all", "large", self.group, null_is_key=True)
        unsliced_df = df.alias("all").join(hot_keys, condition, "left_anti")
        sliced_df = self.slice_all(
            df.alias("all").join(hot_keys, condition, "left_semi")
        )
        return sliced_df.unionByName(unsliced_df, allowMissingColumns=True)

    def scan(
        self,
        sliced_df: DataFrame,
        *,
        running: Inputs | None = None,
        totals: Inputs | None = None,
        previous: Inputs | None = None,
        following: Inputs | None = None,
    ) -> DataFrame:
        """Add window columns to the output of ``slice_all`` or ``slice_large``.

        Each keyword argument maps output column names to expressions. ``running`` sums a non-null
        expression up to and including the current row, and ``totals`` sums it over the group.
        ``previous`` and ``following`` give the lag and lead values, or null if there is no such row.
        """
        inputs = _WindowInputs(
            running or {}, totals or {}, previous or {}, following or {}
        )
        carry_df = self._across_slices(sliced_df, inputs)
        joined = left_join_null_safe(sliced_df, carry_df, [*self.group, SLICE_COLUMN])
        return joined.withColumns(
            self._inside_slices(inputs, F.col(_CARRY_COLUMN))
        ).drop(_CARRY_COLUMN)

    def _across_slices(self, sliced_df: DataFrame, inputs: _WindowInputs) -> DataFrame:
        """Compute the carry-over sums and lag/lead values for each slice of a multi-slice group."""
        slice_keys = [*self.group, SLICE_COLUMN]
        sort_key = F.struct(*self.order)
        sum_inputs = {**inputs.running, **inputs.totals}
        slice_summaries = (
            sliced_df.filter(F.col(SLICE_COLUMN).isNotNull())
            .groupBy(*slice_keys)
            .agg(
                *(F.sum(value).alias(name) for name, value in sum_inputs.items()),
                *(
                    F.max_by(value, sort_key).alias(name)
                    for name, value in inputs.previous.items()
                ),
                *(
                    F.min_by(value, sort_key).alias(name)
                    for name, value in inputs.following.items()
                ),
            )
        )
        group_window = Window.partitionBy(*self.group).orderBy(SLICE_COLUMN)
        carry_df = slice_summaries.select(
            *slice_keys,
            F.struct(
                *(
                    F.sum(name).over(_cumulative_window(group_window, -1)).alias(name)
                    for name in inputs.running
                ),
                *(
                    F.sum(name).over(_cumulative_window(group_window)).alias(name)
                    for name in inputs.totals
                ),
                *(
                    F.lag(name).over(group_window).alias(name)
                    for name in inputs.previous
                ),
                *(
                    F.lead(name).over(group_window).alias(name)
                    for name in inputs.following
                ),
            ).alias(_CARRY_COLUMN),
            F.count("*").over(_cumulative_window(group_window)).alias("_pieces"),
        )
        # Each boundary splits at most one group, so at most two rows per slice are broadcast.
        return F.broadcast(carry_df.filter("_pieces > 1").drop("_pieces"))

    def _inside_slices(self, inputs: _WindowInputs, carry: Column) -> dict[str, Column]:
        """Build per-slice window expressions that include ``carry`` values from other slices."""
        slice_window = Window.partitionBy(*self.group, SLICE_COLUMN).orderBy(
            *self.order
        )
        columns = {}
        for name, value in inputs.running.items():
            columns[name] = F.sum(value).over(
                _cumulative_window(slice_window, 0)
            ) + F.nvl(carry[name], F.lit(0))
        for name, value in inputs.totals.items():
            columns[name] = F.nvl(
                carry[name], F.sum(value).over(_cumulative_window(slice_window))
            )
        for offset_fn, values in ((F.lag, inputs.previous), (F.lead, inputs.following)):
            for name, value in values.items():
                adjacent_row = offset_fn(F.struct(value.alias("value"))).over(
                    slice_window
                )
                columns[name] = F.nvl2(adjacent_row, adjacent_row["value"], carry[name])
        return columns


def compute_order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's exact non-null value at each of ``positions``, in ascending order.

    Each position is a function from the group size to a 1-based rank, which is rounded up. This
    avoids Spark's exact ``percentile``, which collects all of a group's values in one task.
    """
    ordering = Ordering(tuple(group_by), (value_column,))
    value_counts = ordering.slice_all(df.groupBy(*group_by, value_column).count())
    ranked = ordering.scan(
        value_counts,
        running={"_position": F.col("count")},
        totals={"_size": F.col("count")},
    )
    return ranked.groupBy(*group_by).agg(
        *(
            F.min(
                F.when(
                    F.col("_position") >= position_fn(F.col("_size")),
                    F.col(value_column),
                )
            ).alias(name)
            for name, position_fn in positions.items()
        )
    )


def _cumulative_window(
    window: WindowSpec, end: int = Window.unboundedFollowing
) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
