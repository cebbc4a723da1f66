"""Skew-tolerant window calculations over groups of any size.

A Spark window sorts each group in a single task, which fails when one tenant, participant or telephone holds a
third of all rows. This module range-partitions such skewed groups into consecutive slices. The window runs
within each slice, and one summary row per slice carries the result across slice boundaries. All other groups
use a regular window, and both paths give the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linkledger.operators.joins import join_on
from linkledger.operators.skew import find_skewed_keys
from linkledger.session import checkpoint


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], backwards: bool = False
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered ascending with nulls first. The sort key must be unique within each group."""

    group: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Checkpoint ``df``, detect its skewed groups and range-partition them into slices."""
        df = checkpoint(df)
        skewed_keys = find_skewed_keys(df, group_cols)
        if skewed_keys is None:
            return cls(tuple(group_cols), tuple(order_cols), df, None)
        whole = join_on(df, skewed_keys, group_cols, "left_anti")
        range_partitioned = join_on(
            df, skewed_keys, group_cols, "left_semi"
        ).repartitionByRange(*group_cols, *order_cols)
        # Range boundaries are sampled. Checkpoint to keep them stable across downstream reads and task retries.
        sliced = checkpoint(
            range_partitioned.withColumn("_slice", F.spark_partition_id())
        )
        return cls(tuple(group_cols), tuple(order_cols), whole, sliced)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop("_slice"))
        )

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows by ``condition``. Subsequent calculations see only the matching rows."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` among the preceding rows."""
        return self._with_nearest(name, value, backwards=False)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the first non-null ``value`` among the following rows."""
        return self._with_nearest(name, value, backwards=True)

    def with_sum_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum of ``value`` over the preceding rows, which is 0 for the first row."""
        return self._with_running(
            name,
            value,
            running=lambda column, window: F.coalesce(
                F.sum(column).over(window), F.lit(0)
            ),
            per_slice=F.sum(value),
            combine=lambda within_slice, carry_over: within_slice + carry_over,
        )

    def run_starts(self, *columns: str) -> OrderedGroups:
        """Keep the first of each run of consecutive rows with equal ``columns``, using null-safe equality."""
        state = F.struct(*columns)
        starts = self.with_previous("_state", state).where(
            ~F.col("_state").eqNullSafe(state)
        )
        sliced = None if starts.sliced is None else starts.sliced.drop("_state")
        return replace(starts, whole=starts.whole.drop("_state"), sliced=sliced)

    def _with_nearest(self, name: str, value: Column, backwards: bool) -> OrderedGroups:
        boundary_agg = F.min_by if backwards else F.max_by
        return self._with_running(
            name,
            value,
            running=lambda column, window: F.last(column, ignorenulls=True).over(
                window
            ),
            per_slice=boundary_agg(
                value, F.when(value.isNotNull(), F.struct(*self.order))
            ),
            combine=F.coalesce,
            backwards=backwards,
        )

    def _with_running(
        self,
        name: str,
        value: Column,
        running: Callable[[Column, WindowSpec], Column],
        per_slice: Column,
        combine: Callable[[Column, Column], Column],
        backwards: bool = False,
    ) -> OrderedGroups:
        """Add the ``running`` aggregate of ``value``. In sliced groups, ``combine`` it with that of preceding slices."""
        whole = self.whole.withColumn(
            name,
            running(value, _preceding_rows_window(self.group, self.order, backwards)),
        )
        if self.sliced is None:
            return replace(self, whole=whole)
        slice_key = (*self.group, "_slice")
        summaries = self.sliced.groupBy(*slice_key).agg(per_slice.alias("_summary"))
        carry_over = running(
            F.col("_summary"), _preceding_rows_window(self.group, ["_slice"], backwards)
        )
        # Safe to broadcast: one row per sliced group and per boundary, at most MAX_LARGE_GROUPS plus the partition count.
        carry_over_df = F.broadcast(
            summaries.select(*slice_key, carry_over.alias("_carried"))
        )
        within_slice = running(
            value, _preceding_rows_window(slice_key, self.order, backwards)
        )
        sliced = join_on(self.sliced, carry_over_df, slice_key).withColumn(
            name, combine(within_slice, F.col("_carried"))
        )
        return replace(self, whole=whole, sliced=sliced.drop("_carried"))


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group in the given order."""
    numbered = OrderedGroups.of(df, group_cols, order_cols).with_sum_before(
        "position", F.lit(1)
    )
    return numbered.rows.withColumn("position", F.col("position") + 1)
