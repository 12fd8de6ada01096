"""Skew-aware window functions and per-group joins that split hot groups across tasks.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in a single task. Here a hot group is
range-partitioned into slices by its sort order. The window runs within each slice, then one summary row
per slice is propagated across the group and merged with the partial results. Without hot groups, the
plan reduces to a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from deskmetrics.functions.columns import ColumnOrName, column, differs, evaluate_once
from deskmetrics.operators.skew import HotGroups, find_hot_groups

_SLICE_COLUMN = "_slice"
_IS_HOT_COLUMN = "_is_hot"


class SlicedWindowFunction:
    """Base class for window functions that can be computed per slice and then merged."""

    def __init__(self, value: ColumnOrName):
        self.value = column(value)

    def within(self, window: WindowSpec) -> Column:
        """Compute the partial result within a row's own slice."""
        raise NotImplementedError

    def summarize(self, sort_key: Column) -> Column:
        """Aggregate a slice into the summary needed by other slices."""
        raise NotImplementedError

    def carry(self, summary: Column, summary_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the other slices' summaries."""
        return F.last(summary, ignorenulls=True).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial: Column, carried: Column) -> Column:
        """Merge the partial result and the carried value into the result over the whole group."""
        return F.coalesce(partial, carried)


class Lag(SlicedWindowFunction):
    """The previous row's value, or null on a group's first row. Wrap nullable values in a struct."""

    def within(self, window):
        return F.lag(self.value).over(window)

    def summarize(self, sort_key):
        return F.max_by(self.value, sort_key)


class NextNonNull(SlicedWindowFunction):
    """The first non-null value after the current row."""

    def within(self, window):
        return _next_non_null(self.value).over(window)

    def summarize(self, sort_key):
        return F.min_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carry(self, summary, summary_window):
        return _next_non_null(summary).over(summary_window)


class LastNonNull(SlicedWindowFunction):
    """The last non-null value at or before the current row (forward fill)."""

    def within(self, window):
        return F.last(self.value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summarize(self, sort_key):
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))


class RunningSum(SlicedWindowFunction):
    """The cumulative sum of a non-null value, including the current row."""

    def within(self, window):
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def summarize(self, sort_key):
        return F.sum(self.value)

    def carry(self, summary, summary_window):
        return F.sum(summary).over(
            summary_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, partial, carried):
        return partial + F.coalesce(carried, F.lit(0))


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a bigint."""

    def __init__(self):
        super().__init__(F.lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` within each group. Created by :func:`build_ordered_groups`."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotGroups

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without the internal slicing columns."""
        return self.sliced.drop(_SLICE_COLUMN, _IS_HOT_COLUMN)

    def where(self, condition: Column | str) -> OrderedGroups:
        """Filter rows by ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def join(self, lookup: DataFrame, how: str = "inner") -> OrderedGroups:
        """Perform an inner, left, semi or anti join with a table that has few rows per key.

        Rows of ``lookup`` with a hot key are replicated to each slice, so the slices join independently.
        """
        if self.hot:
            lookup = lookup.withColumn(
                _SLICE_COLUMN, F.explode(self.hot.slices_of(self.keys))
            )
        return replace(self, sliced=self.sliced.join(lookup, self._partition, how))

    def group_within_slices(self, *columns: ColumnOrName) -> GroupedData:
        """Group by the keys and ``columns``, reusing a join's shuffle. A hot group yields one row per slice."""
        return self.sliced.groupBy(*self._partition, *columns)

    def distinct(self) -> OrderedGroups:
        """Deduplicate rows on the key and order columns.

        Duplicates are adjacent in the sort that joins and scans already require, so no extra shuffle is
        needed. Map-side deduplication runs first only if there are enough duplicates to overload a task.
        """
        groups = (
            replace(self, sliced=self.sliced.distinct())
            if self.hot.has_large_ties
            else self
        )
        sort_key = F.struct(*self.order)
        flagged = groups._shuffled().withColumn(
            "_is_first", differs(sort_key, F.lag(sort_key).over(self._in_slice))
        )
        return replace(self, sliced=flagged.where("_is_first").drop("_is_first"))

    def scan(self, **window_fns: SlicedWindowFunction) -> OrderedGroups:
        """Add one column per window function, each computed over the whole group."""
        df = self._shuffled()
        scanned = df.withColumns(
            {name: fn.within(self._in_slice) for name, fn in window_fns.items()}
        )
        if self.hot:
            combined = {
                name: fn.combine(F.col(name), F.col("_carried")[name])
                for name, fn in window_fns.items()
            }
            scanned = scanned.join(
                self._carried(df, window_fns), self._partition, "left"
            ).withColumns(combined)
        return replace(self, sliced=scanned.drop("_carried"))

    def _shuffled(self) -> DataFrame:
        """Partition the rows by slice. Hot rows are flagged after the shuffle so that summaries can reuse it."""
        if not self.hot or _IS_HOT_COLUMN in self.sliced.columns:
            return self.sliced
        return self.sliced.repartition(*self._partition).withColumn(
            _IS_HOT_COLUMN, evaluate_once(F.col(_SLICE_COLUMN) > 0)
        )

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(
            *self._partition, *([_IS_HOT_COLUMN] if self.hot else [])
        ).orderBy(*self.order)

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, _SLICE_COLUMN] if self.hot else [*self.keys]

    def _carried(
        self, df: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        sort_key = F.struct(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carried = F.struct(
            *(
                fn.carry(F.col(name), summary_window).alias(name)
                for name, fn in window_fns.items()
            )
        )
        return (
            df.where(_IS_HOT_COLUMN)
            .groupBy(*self._partition)
            .agg(
                *(fn.summarize(sort_key).alias(name) for name, fn in window_fns.items())
            )
            .select(*self._partition, carried.alias("_carried"))
        )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    hot: HotGroups | None = None,
) -> OrderedGroups:
    """Prepare ``df`` for skew-aware scans and joins by ``keys``.

    Rows with a null key are dropped. For scans, ``order`` should be unique within each group.
    ``hot`` may be precomputed on a cheaper table with the same keys and leading order columns; if omitted,
    hot groups are detected from ``df``.
    """
    if hot is None:
        hot = find_hot_groups(df, keys, order)
    for key in keys:
        df = df.where(F.isnotnull(key))
    if hot:
        df = hot.with_slice(df, keys, order, _SLICE_COLUMN)
    return OrderedGroups(df, tuple(keys), tuple(order), hot)


def _next_non_null(value: Column) -> Column:
    """Build ``lead(value) IGNORE NULLS``, avoiding the quadratic cost of an unbounded following frame."""
    return F.call_function("lead", value, F.lit(1), F.lit(None), F.lit(True))
