"""Skew-aware window functions over ordered groups that may be too large for one task.

A regular window sorts each group in a single task, which adaptive query execution cannot split. Here a
large group is range-partitioned into consecutive slices, and windows run per slice. A slice needs
little data from its neighbours: a few overlap rows for `lag`, `lead` and row frames, and one
value per slice for running totals. If no group is large, the plan is that of a regular window.
Otherwise the source is read twice after sampling: once for the unsplit groups and once for the split
groups, which are materialized with their slice ID for reuse in later steps.
"""

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloft.functions.names import alias_columns
from ledgerloft.operators.binning import with_bin
from ledgerloft.operators.skew import (
    SAMPLES_PER_SHARE,
    build_key_filter,
    sample_for_skew,
)
from ledgerloft.sources.folders import materialize

SLICE_COLUMN = "_slice"

_OVERLAP_COLUMN = "_borrowed"


@dataclass(frozen=True)
class _SliceBoundaries:
    """The sorted key and order values at which new slices start, plus the unsplit and split groups' rows."""

    starts: Column
    applies: Column
    whole_groups: DataFrame
    cut_groups: DataFrame


@dataclass(frozen=True)
class Slices:
    """Rows with a `SLICE_COLUMN` ID that increases with each group's sort order. See `slice_groups`."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    reach: int
    cuts: _SliceBoundaries | None = None

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec, partitioned by group keys and slice ID."""
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    @property
    def is_last(self) -> Column:
        """Whether a row is in the last slice of its group."""
        if self.cuts is None:
            return F.lit(True)
        next_start = F.get(self.cuts.starts, SLICE_COLUMN)
        next_group = F.struct(*[next_start[key].alias(key) for key in self.keys])
        return ~(
            self.cuts.applies
            & next_start.isNotNull()
            & (next_group == F.struct(*self.keys))
        )

    def with_columns(
        self, columns: Mapping[str, Column], before: int = 0, after: int = 0
    ) -> DataFrame:
        """Add expressions over `window` that read at most `before` preceding and `after` following rows."""
        return self.transform(
            lambda rows: rows.withColumns(dict(columns)), before, after
        )

    def transform(
        self, func: Callable[[DataFrame], DataFrame], before: int = 0, after: int = 0
    ) -> DataFrame:
        """Like `with_columns`, but apply a function so that new columns can depend on each other."""
        if max(before, after) > self.reach:
            raise ValueError(f"these slices can lend at most {self.reach} rows")
        if self.cuts is None:
            return func(self.rows)
        rows = self.rows.withColumn(_OVERLAP_COLUMN, F.lit(False))
        if before:
            rows = rows.unionByName(self._lent(before, F.desc, 1))
        if after:
            rows = rows.unionByName(self._lent(after, F.asc, -1))
        return func(rows).filter(~F.col(_OVERLAP_COLUMN)).drop(_OVERLAP_COLUMN)

    def with_running(
        self,
        rows: DataFrame,
        sums: Mapping[str, Column] | None = None,
        highest: Mapping[str, Column] | None = None,
        lowest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add per-group running sums, maxima and minima to `rows` (`self.rows` plus any extra columns)."""
        agg_types = (
            (sums, F.sum, _add_offset),
            (highest, F.max, F.greatest),
            (lowest, F.min, F.least),
        )
        agg_specs = {
            name: (aggregate, combine, value)
            for values, aggregate, combine in agg_types
            for name, value in (values or {}).items()
        }
        agg_exprs = {
            name: aggregate(value) for name, (aggregate, _, value) in agg_specs.items()
        }
        running_window = self.window.rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        if self.cuts is None:
            return rows
        group_key = F.struct(*self.keys)
        preceding_window = (
            Window.partitionBy("_group")
            .orderBy("_of")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset_exprs = {
            name: aggregate(name).over(preceding_window)
            for name, (aggregate, _, _) in agg_specs.items()
        }
        # One row per slice of a split group: at most twice the number of boundaries.
        offsets_df = (
            self.cuts.cut_groups.groupBy(
                group_key.alias("_group"), F.col(SLICE_COLUMN).alias("_of")
            )
            .agg(*alias_columns(agg_exprs))
            .select(
                "_group",
                "_of",
                F.struct(*alias_columns(offset_exprs)).alias("_earlier"),
            )
        )
        same_slice = (group_key == F.col("_group")) & (
            F.col(SLICE_COLUMN) == F.col("_of")
        )
        combined_exprs = {
            name: combine(F.col(name), F.col("_earlier")[name])
            for name, (_, combine, _) in agg_specs.items()
        }
        joined_df = rows.join(F.broadcast(offsets_df), same_slice, "left")
        return joined_df.withColumns(combined_exprs).drop(*offsets_df.columns)

    def parts(self) -> list["Slices"]:
        """Return the unsplit groups and any split groups as separate `Slices`.

        Aggregates over unsplit groups reuse the window's shuffle, so only split groups need another.
        """
        if self.cuts is None:
            return [self]
        return [
            dataclasses.replace(self, rows=self.cuts.whole_groups, cuts=None),
            dataclasses.replace(self, rows=self.cuts.cut_groups),
        ]

    def _lent(
        self, count: int, sort_direction: Callable, slice_offset: int
    ) -> DataFrame:
        """Return overlap rows: `count` rows from one end of each slice, copied to the adjacent slice."""
        edge_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(sort_direction, self.order)
        )
        return (
            self.cuts.cut_groups.withColumn(
                _OVERLAP_COLUMN, F.row_number().over(edge_window)
            )
            .filter(F.col(_OVERLAP_COLUMN) <= count)
            .withColumns(
                {
                    SLICE_COLUMN: F.col(SLICE_COLUMN) + slice_offset,
                    _OVERLAP_COLUMN: F.lit(True),
                }
            )
        )


def slice_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reach: int = 0,
    total: int | None = None,
) -> Slices:
    """Split large groups into slices by `order_by` (ascending, nulls first), which must end in a unique ID.

    Every slice of a split group has at least `reach` rows, because that many sampled rows lie between
    two boundaries, so overlap never extends past the adjacent slice. There are at most about four
    boundaries per shuffle partition, materialized here so that slicing is deterministic on task retry.
    Prune `rows` to the required columns first. For `total`, see `row_count` in `sample_for_skew`.
    """
    reach = max(reach, SAMPLES_PER_SHARE)
    unsplit = Slices(rows.withColumn(SLICE_COLUMN, F.lit(0)), keys, order_by, reach)
    sample_df = sample_for_skew(rows.select(*keys, *order_by), reach, total)
    if sample_df is None:
        return unsplit
    boundaries_df = materialize(
        _compute_slice_boundaries(sample_df, keys, order_by, reach)
    )
    (boundary_count,) = boundaries_df.select(F.size("starts")).first()
    if not boundary_count:
        return unsplit
    is_split = build_key_filter(boundaries_df.select(F.inline("starts")), keys)
    unsplit_df = unsplit.rows.filter(~is_split)
    split_df = materialize(
        with_bin(
            rows.filter(is_split),
            SLICE_COLUMN,
            F.struct(*keys, *order_by),
            boundaries_df.scalar(),
            boundary_count,
        )
    )
    return Slices(
        unsplit_df.unionByName(split_df),
        keys,
        order_by,
        reach,
        _SliceBoundaries(boundaries_df.scalar(), is_split, unsplit_df, split_df),
    )


def _compute_slice_boundaries(
    sample_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], stride: int
) -> DataFrame:
    """Collect every `stride`-th sampled row per group into one sorted array, while `stride` rows remain."""
    group_window = Window.partitionBy(*keys)
    row_index = F.col("_passed")
    group_size = F.col("_size")
    return (
        sample_df.repartition(*keys)
        .distinct()
        .withColumn("_passed", F.row_number().over(group_window.orderBy(*order_by)) - 1)
        .withColumn("_size", F.count("*").over(group_window))
        .filter(
            (row_index > 0)
            & (row_index % stride == 0)
            & (group_size - row_index >= stride)
        )
        .agg(F.sort_array(F.collect_list(F.struct(*sample_df.columns))).alias("starts"))
    )


def _add_offset(own: Column, earlier: Column) -> Column:
    return own + F.coalesce(earlier, F.lit(0))
