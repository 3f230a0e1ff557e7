"""Exact window aggregates over ordered groups of any size.

A regular window processes each group in a single task. This module samples the data to split skewed
groups into slices, runs the window within each slice, and merges in the totals of the other slices.
Slice boundaries are literals in the query plan, so slice assignment is deterministic across task
retries. If no group is skewed, the plan is a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from txrisk.functions.arrays import count_below
from txrisk.operators.keyed import null_safe_join
from txrisk.operators.skew import (
    key_hash_in,
    key_hash,
    min_slice_rows,
    compute_rows_per_slice,
    sample_for_slicing,
)
from txrisk.runtime import MIN_TASKS, checkpoint_and_count

GROUP = "_group"
SLICE_COLUMN = "_slice"
UNSPLIT_COUNT_SLICES = 5


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame from the start of the group to ``last_row``.

    ``per`` is a prefix of the ordering columns; the aggregate resets when their values change.
    ``merge`` combines the value within a slice with the carry-over from other slices.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column | str
    last_row: int
    merge: Callable[[Column, Column], Column]
    per: tuple[str, ...] = ()

    def over(self, window: WindowSpec, value: Column | str) -> Column:
        """Aggregate ``value`` over ``window`` using this aggregate's row frame."""
        window_frame = window.rowsBetween(Window.unboundedPreceding, self.last_row)
        return self.aggregate(value).over(window_frame)


def _add_carried(local: Column, carry_over: Column) -> Column:
    return F.coalesce(local + carry_over, local, carry_over, F.lit(0))


def _prefer_carried(local: Column, carry_over: Column) -> Column:
    return F.coalesce(carry_over, local, F.lit(0))


def sum_before(value: Column | str, per: Sequence[str] = ()) -> WindowAggregate:
    """Sum ``value`` over the preceding rows, defaulting to 0 if there are none."""
    return WindowAggregate(F.sum, value, -1, _add_carried, tuple(per))


def count_before(per: Sequence[str] = ()) -> WindowAggregate:
    """Count the preceding rows."""
    return sum_before(F.lit(1), per)


def max_before(value: Column | str) -> WindowAggregate:
    """Take the maximum ``value`` over the preceding rows, or null if there are none."""
    return WindowAggregate(F.max, value, -1, F.greatest)


def sum_all(value: Column | str, per: Sequence[str] = ()) -> WindowAggregate:
    """Sum ``value`` over the whole group."""
    return WindowAggregate(
        F.sum, value, Window.unboundedFollowing, _prefer_carried, tuple(per)
    )


def count_all(per: Sequence[str] = ()) -> WindowAggregate:
    """Count the rows in the whole group."""
    return sum_all(F.lit(1), per)


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted boundaries that split skewed groups, limited to roughly ``skew.MAX_SLICES``."""

    positions: Column
    is_cut: Column
    slice_no: Column

    @classmethod
    def every(
        cls,
        rows_per_slice: int,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> SliceBoundaries | None:
        """Return boundaries about ``rows_per_slice`` apart, or ``None`` if no group is that big."""
        group_expr = f"{key_hash(keys)} AS {GROUP}"
        sample_df, samples_per_slice = sample_for_slicing(
            df.selectExpr(group_expr, *order_by), rows_per_slice
        )
        row_number = F.row_number().over(Window.partitionBy(GROUP).orderBy(*order_by))
        boundary_rows = (
            sample_df.select(
                GROUP, F.to_json(F.struct("*")).alias("cut"), row_number.alias("place")
            )
            .filter(f"place % {samples_per_slice} = 0")
            .collect()
        )
        if not boundary_rows:
            return None
        boundaries_json = F.lit(f"[{','.join(row.cut for row in boundary_rows)}]")
        positions = F.sort_array(
            F.from_json(boundaries_json, ArrayType(sample_df.schema))
        )
        is_split = key_hash_in(keys, sorted({row[GROUP] for row in boundary_rows}))
        slice_index = count_below(
            positions, len(boundary_rows), F.struct(F.expr(group_expr), *order_by)
        )
        return cls(positions, is_split, F.when(is_split, slice_index).otherwise(0))


@dataclass(frozen=True)
class OrderedGroups:
    """``rows`` grouped by ``keys`` and sorted ascending by ``order``, which is unique per group.

    Use :meth:`of` unless the groups are known to be of bounded size.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: SliceBoundaries | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        total_rows: int | None = None,
    ) -> OrderedGroups:
        """Sample ``df``, which should be stored or staged, and split its skewed groups."""
        return cls(df, keys, order_by).cut(
            df.count() if total_rows is None else total_rows
        )

    @classmethod
    def computed(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Like :meth:`of`, but checkpoint ``df`` first. Use when it is expensive to recompute."""
        checkpointed_df, total_rows = checkpoint_and_count(df)
        return cls.of(checkpointed_df, keys, order_by, total_rows)

    def accumulate(
        self, target_df: DataFrame | None = None, **aggregates: WindowAggregate
    ) -> DataFrame:
        """Add a column for each of ``aggregates``, shuffling the rows once.

        If given, ``target_df`` receives the columns instead. It must hold complete groups of the
        same rows, with extra columns. Slice totals need another scan, which still reads the
        cheaper original.
        """
        return self._measure(
            self.rows if target_df is None else target_df, aggregates
        ).drop(SLICE_COLUMN)

    def extended(self, **aggregates: WindowAggregate) -> OrderedGroups:
        """Add ``aggregates`` that later ones can reference without a second full shuffle."""
        return replace(self, rows=self._measure(self.rows, aggregates))

    def cut(self, total_rows: int) -> OrderedGroups:
        """Return a copy with slice boundaries for the groups that are too large for one task."""
        rows_per_slice = compute_rows_per_slice(self.rows.sparkSession, total_rows)
        boundaries = (
            SliceBoundaries.every(rows_per_slice, self.rows, self.keys, self.order)
            if total_rows > rows_per_slice
            else None
        )
        return replace(self, cuts=boundaries)

    def cut_counts(self, total_rows: int) -> OrderedGroups:
        """Like :meth:`cut`, with a higher row threshold for value counts, whose rows are narrow."""
        is_small = total_rows <= UNSPLIT_COUNT_SLICES * min_slice_rows(
            self.rows.sparkSession
        )
        return self if is_small else self.cut(total_rows)

    def is_cut(self) -> Column:
        """Return a non-null flag for rows in split groups (at most one such group per boundary)."""
        return self.cuts.is_cut if self.cuts else F.lit(False)

    def uncut(self) -> OrderedGroups:
        """Return a copy without slice boundaries, for data that excludes the split groups."""
        return replace(self, cuts=None)

    def _measure(
        self, df: DataFrame, aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        slice_cols = [SLICE_COLUMN] if self.cuts else []
        result_df = self._sliced(df) if self.cuts else df
        for per in sorted({agg.per for agg in aggregates.values()}):
            if list(per) != list(self.order[: len(per)]):
                raise ValueError(
                    f"{per} is not the beginning of the order {self.order}"
                )
            window_aggs = {
                name: agg for name, agg in aggregates.items() if agg.per == per
            }
            window = Window.partitionBy(*self.keys, *slice_cols, *per).orderBy(
                *self.order[len(per) :]
            )
            carry_over = dict.fromkeys(window_aggs, F.lit(None))
            if self.cuts:
                totals_df = F.broadcast(self._carried(per, window_aggs))
                result_df = null_safe_join(
                    result_df, totals_df, [*self.keys, *per, SLICE_COLUMN]
                )
                carry_over = {name: F.col(name) for name in window_aggs}
            result_df = result_df.withColumns(
                {
                    name: agg.merge(agg.over(window, agg.value), carry_over[name])
                    for name, agg in window_aggs.items()
                }
            )
        return result_df

    def _sliced(self, df: DataFrame) -> DataFrame:
        return (
            df
            if SLICE_COLUMN in df.columns
            else df.withColumn(SLICE_COLUMN, self.cuts.slice_no)
        )

    def _carried(
        self, per: Sequence[str], aggregates: Mapping[str, WindowAggregate]
    ) -> DataFrame:
        """Compute each slice's carry-over from the other slices in its group.

        Only runs of equal ``per`` values that span a boundary have a carry-over, so the result
        has at most two rows per boundary.
        """
        split_df = self._sliced(self.rows.filter(self.is_cut()))
        if per:
            single_row_df = self.rows.sparkSession.range(1, numPartitions=1)
            boundaries_df = single_row_df.select(F.inline(self.cuts.positions))
            hashed_df = split_df.withColumn(GROUP, F.expr(key_hash(self.keys)))
            split_df = null_safe_join(
                hashed_df, F.broadcast(boundaries_df), [GROUP, *per], "left_semi"
            )
        totals_df = split_df.groupBy(*self.keys, *per, SLICE_COLUMN).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        cross_slice_window = Window.partitionBy(*self.keys, *per).orderBy(SLICE_COLUMN)
        return totals_df.withColumns(
            {
                name: agg.over(cross_slice_window, name)
                for name, agg in aggregates.items()
            }
        )


def with_sequential_id(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    first: int = 1,
    total_rows: int | None = None,
) -> DataFrame:
    """Add consecutive IDs starting at ``first``, ordered by ``order_by``.

    ``df`` should be stored or staged. It forms a single group, so it is split regardless of size.
    """
    total_rows = df.count() if total_rows is None else total_rows
    rows_per_slice = min(
        compute_rows_per_slice(df.sparkSession, total_rows), total_rows // MIN_TASKS + 1
    )
    global_group = OrderedGroups(
        df, [], order_by, SliceBoundaries.every(rows_per_slice, df, [], order_by)
    )
    return global_group.accumulate(**{id_col: count_before()}).withColumn(
        id_col, F.col(id_col) + first
    )
