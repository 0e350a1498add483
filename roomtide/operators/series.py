"""Skew-resistant window functions over series of any length.

``Window.partitionBy(sensor)`` sorts all of a sensor's rows in one task, and one sensor may hold a third of the
table. Here the window is evaluated within each slice of a series, and state such as the running total is carried
over from the other slices. The results are identical to those of a window over the whole series.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomtide.functions.columns import ColumnLike, pushdown_barrier
from roomtide.functions.times import to_micros
from roomtide.operators.selection import drop_null_sensor_ids
from roomtide.operators.slicing import SLICE_COLUMN, CarryFunction, SliceBoundaries
from roomtide.schemas import READING_ORDER, SERIES_KEY

# Far enough below the maximum double to avoid overflow.
_MAX_WEIGHT = 1e280


@dataclass(frozen=True)
class WindowScan:
    """A window function decomposed into three steps so that it can be evaluated per slice.

    ``summary`` aggregates a slice, ``carry`` derives each slice's carried state from the summaries, and ``result``
    combines that state with a window over the slice's own rows.
    """

    summary: Column
    carry: CarryFunction
    result: Callable[[Column, WindowSpec], Column]


def running_sum(column: ColumnLike) -> WindowScan:
    """Return a scan that sums a non-null ``column`` up to and including the current row."""
    return WindowScan(
        F.sum(column),
        _sum_preceding_slices,
        lambda carried, window: F.sum(column).over(_cumulative_frame(window, 0))
        + F.zeroifnull(carried),
    )


def row_number() -> WindowScan:
    return running_sum(F.lit(1))


def series_aggregate(
    agg_func: Callable[[ColumnLike], Column], column: ColumnLike
) -> WindowScan:
    """Return a scan that applies ``F.sum``, ``F.min`` or ``F.max`` to ``column`` over the whole series."""

    def aggregate_partition(expr: ColumnLike, window: WindowSpec) -> Column:
        return agg_func(expr).over(_cumulative_frame(window, Window.unboundedFollowing))

    return WindowScan(
        agg_func(column),
        aggregate_partition,
        lambda carried, window: F.coalesce(
            carried, aggregate_partition(column, window)
        ),
    )


class SlicedSeries:
    """Rows partitioned by non-null ``keys`` and sorted by ``order_cols``, which must be unique within each key.

    ``df`` is sampled eagerly to choose the slice boundaries, and must return the same rows when it is re-evaluated.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]):
        self.rows = df
        self.keys = list(keys)
        self.window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_cols)
        self._position = F.struct(*order_cols)
        self._cuts = SliceBoundaries(df, keys, order_cols)

    @property
    def is_cut(self) -> bool:
        return bool(self._cuts)

    def sliced(self) -> DataFrame:
        """Return the rows with their slice index. Indexes are zero-based and contiguous within a series."""
        return self._located().select(*self.rows.columns, SLICE_COLUMN)

    def with_previous(self, **columns: ColumnLike) -> DataFrame:
        """Add the values of ``columns`` from the previous row, like ``lag``."""
        return self._with_neighbour(-1, columns)

    def with_following(self, **columns: ColumnLike) -> DataFrame:
        """Add the values of ``columns`` from the next row, like ``lead``."""
        return self._with_neighbour(1, columns)

    def with_last_known(self, name: str, column: Column) -> DataFrame:
        """Forward-fill ``column`` into ``name``, using the last non-null value up to and including the current row."""
        scan = WindowScan(
            F.max_by(column, self._position),
            lambda last_value, slices: F.last(last_value, ignorenulls=True).over(
                _cumulative_frame(slices, -1)
            ),
            lambda carried, window: F.coalesce(
                F.last(column, ignorenulls=True).over(_cumulative_frame(window, 0)),
                carried,
            ),
        )
        return self._scanned(
            {name: scan}, self._located("inner").filter(column.isNotNull())
        )

    def annotate(self, **scans: WindowScan) -> DataFrame:
        """Add one column per scan, using a single shuffle of the rows."""
        return self._scanned(scans, self._located("inner"))

    def with_smoothed(self, name: str, column: Column, alpha: float) -> DataFrame:
        """Add the exponential moving average of ``column`` with smoothing factor ``alpha``, seeded with the first value.

        The recurrence unrolls into a running sum with growing weights, which is computed in blocks to avoid overflow.
        Each block, and then each slice, is computed from a zero initial state, and the decayed prior state is added.
        """
        decay, row_num = 1 - alpha, F.col("_row")
        block_size = math.floor(math.log(_MAX_WEIGHT, 1 / decay))
        step = (row_num - 1) % block_size + 1
        block_window = Window.partitionBy(
            *self.keys, SLICE_COLUMN, F.floor((row_num - 1) / block_size)
        ).orderBy(row_num)
        block_level = (
            F.sum(alpha * column / decay**step).over(_cumulative_frame(block_window, 0))
            * decay**step
        )
        previous_block_level = F.last(
            F.when(step == block_size, F.col("_level")), True
        ).over(_cumulative_frame(self.window, -1))

        def smooth_within_slices(located_df: DataFrame) -> DataFrame:
            numbered = located_df.select(*self.rows.columns, SLICE_COLUMN).withColumn(
                "_row", F.row_number().over(self.window)
            )
            return numbered.withColumn("_level", block_level).withColumn(
                "_level",
                F.col("_level") + F.zeroifnull(previous_block_level) * decay**step,
            )

        def compute_initial_state(summary: Column, slices: WindowSpec) -> Column:
            preceding = F.collect_list(summary).over(_cumulative_frame(slices, -1))
            first_value = F.first(summary).over(slices)["first"]
            return F.aggregate(
                preceding,
                first_value,
                lambda acc, x: x["level"] + acc * decay ** x["rows"],
            )

        summary_fields = (
            F.max(row_num).alias("rows"),
            F.max_by("_level", row_num).alias("level"),
            F.min_by(column, row_num).alias("first"),
        )
        summaries = {name: (F.struct(*summary_fields), compute_initial_state)}
        df, carried = self._cuts.inherit(
            smooth_within_slices(self._located()),
            smooth_within_slices(self._located("inner")),
            summaries,
        )
        initial_state = F.coalesce(
            carried[name], F.first(column).over(_cumulative_frame(self.window, 0))
        )
        return df.select(
            *self.rows.columns,
            (F.col("_level") + initial_state * decay**row_num).alias(name)
        )

    def with_lookback(
        self,
        lookback: int,
        block_size: int,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
        **scans: WindowScan
    ) -> DataFrame:
        """Apply ``transform`` to add columns that depend on at most ``lookback`` preceding rows.

        It receives the rows with any ``scans`` and their 1-based ``position`` in the series, and a window over blocks
        of ``block_size`` rows. Each block is prefixed with copies of the last ``lookback`` rows of the previous block.
        """
        if lookback > block_size:
            raise ValueError("A block must be at least as long as the lookback")
        own_block, overlap_block = (
            F.floor((F.col("position") - 1 + shift) / block_size)
            for shift in (0, lookback)
        )
        numbered = self.annotate(position=row_number(), **scans)
        blocks = numbered.withColumn(
            "_block", F.explode(F.sequence(own_block, overlap_block))
        )
        window = Window.partitionBy(*self.keys, "_block").orderBy("position")
        return (
            transform(blocks, window)
            .filter(F.col("_block") == own_block)
            .drop("_block", "position")
        )

    def _located(self, how: str = "left") -> DataFrame:
        return self._cuts.locate(self.rows, {SLICE_COLUMN: self._position}, how)

    def _with_neighbour(
        self, offset: int, columns: Mapping[str, ColumnLike]
    ) -> DataFrame:
        """Add lag or lead columns. Boundary rows are copied to both slices and kept in the one with their neighbour."""
        neighbours = {
            name: F.lead(column, offset).over(self.window)
            for name, column in columns.items()
        }
        sides = F.when(self._cuts.is_at_cut(self._position), F.lit([-1, 1])).otherwise(
            F.lit([0])
        )
        return (
            self._located()
            .withColumn("_side", F.explode(sides))
            .withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN) + F.least("_side", F.lit(0)))
            .withColumns(neighbours)
            .filter(F.col("_side") != -offset)
            .select(*self.rows.columns, *neighbours)
        )

    def _scanned(
        self, scans: Mapping[str, WindowScan], summary_input: DataFrame
    ) -> DataFrame:
        summaries = {name: (scan.summary, scan.carry) for name, scan in scans.items()}
        df, carried = self._cuts.inherit(self.sliced(), summary_input, summaries)
        results = [
            scan.result(carried[name], self.window).alias(name)
            for name, scan in scans.items()
        ]
        return df.select(*self.rows.columns, *results)


def build_sensor_series(readings: DataFrame) -> SlicedSeries:
    """Build a series of values per non-null sensor id and type, ordered by timestamp and then id."""
    return SlicedSeries(
        drop_null_sensor_ids(readings).select(*SERIES_KEY, *READING_ORDER, "value"),
        SERIES_KEY,
        READING_ORDER,
    )


def with_trailing_sums(
    df: DataFrame, keys: Sequence[str], duration: timedelta, **amounts: Column
) -> DataFrame:
    """Add per-key sums of ``amounts`` over each row's trailing window ``[timestamp - duration, timestamp)``.

    A row's amount enters the sum just after its timestamp and leaves ``duration`` later, so each sum is the difference
    of two running totals and takes constant time regardless of the window size. Each row is replicated to the slices
    of its own, entry and exit positions, and the boundaries balance all three. ``id`` breaks timestamp ties.
    """

    def make_position(offset: timedelta, just_after: bool) -> Column:
        time = (F.col("_micros") + to_micros(offset)).alias("time")
        return F.struct(time, F.lit(just_after).alias("just_after"), "id")

    def sum_amounts(slice_col: str) -> dict[str, Column]:
        in_current_slice = F.col(slice_col) == F.col(SLICE_COLUMN)
        return {
            name: F.sum(F.when(in_current_slice, amount).otherwise(0))
            for name, amount in amounts.items()
        }

    positions = {
        "_stands": make_position(timedelta(0), just_after=False),
        "_enters": make_position(timedelta(0), just_after=True),
        "_leaves": make_position(duration, just_after=True),
    }
    micros_df = df.withColumn("_micros", F.unix_micros("timestamp"))
    boundaries = SliceBoundaries(
        micros_df.select(*keys, F.inline(F.array(*positions.values()))),
        keys,
        ["time", "just_after", "id"],
    )
    replicated, summary_input = (
        boundaries.locate(micros_df, positions, how).withColumn(
            SLICE_COLUMN, F.explode(F.array_distinct(F.array(*positions)))
        )
        for how in ("left", "inner")
    )
    entry_sums = sum_amounts("_enters")
    exit_sums = sum_amounts("_leaves")
    net_changes = {
        name: (entry_sums[name] - exit_sums[name], _sum_preceding_slices)
        for name in amounts
    }
    replicated, carried = boundaries.inherit(replicated, summary_input, net_changes)

    time_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("_micros")
    entry_window, exit_window = (
        time_window.rangeBetween(Window.unboundedPreceding, -1 - age)
        for age in (0, to_micros(duration))
    )
    sums = {
        name: F.zeroifnull(carried[name])
        + F.zeroifnull(entry_sums[name].over(entry_window))
        - F.zeroifnull(exit_sums[name].over(exit_window))
        for name in amounts
    }
    deduplicated = replicated.withColumns(sums).filter(
        F.col("_stands") == F.col(SLICE_COLUMN)
    )
    return deduplicated.select(
        *df.columns, pushdown_barrier({name: F.col(name) for name in sums})
    )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _sum_preceding_slices(total: Column, slices: WindowSpec) -> Column:
    return F.sum(total).over(_cumulative_frame(slices, -1))
