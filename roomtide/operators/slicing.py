"""Range-partition long series into slices of similar size to avoid skewed tasks.

Slice boundaries are sampled rows. They use the full sort key, so a burst within one second, or many rows with the
same timestamp, is split as well. Short series are not split. The choice of boundaries affects only load balancing,
never the results.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roomtide.functions.columns import is_true
from roomtide.session import MIN_SLICE_ROWS, get_shuffle_partitions

SAMPLES_PER_SLICE = 8
SLICES_PER_SHUFFLE_PARTITION = 4
# Caps the size of the broadcast tables (boundaries and slice summaries) regardless of data volume.
MAX_SLICE_BOUNDARIES = 50_000

SLICE_COLUMN = "_slice"
_BOUNDARIES_COLUMN = "_cuts"

# Computes each slice's carried state from a column of slice summaries and a window over the series' slices.
CarryFunction = Callable[[Column, WindowSpec], Column]


class SliceBoundaries:
    """The ``order_cols`` values at which each long series starts a new slice. Falsy if no series is split."""

    def __init__(self, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]):
        positions = F.sort_array(F.collect_set(F.struct(*order_cols)))
        split_points = F.filter(
            positions, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
        )
        boundaries = (
            _bounded_sample(df, keys, order_cols)
            .groupBy(*keys)
            .agg(split_points.alias(_BOUNDARIES_COLUMN))
            .filter(F.size(_BOUNDARIES_COLUMN) > 0)
        )
        arrow_table = boundaries.toArrow()
        self._keys = list(keys)
        self._most = max(map(len, arrow_table[_BOUNDARIES_COLUMN]), default=0)
        self._table = (
            df.sparkSession.createDataFrame(arrow_table, boundaries.schema)
            if self
            else None
        )

    def __bool__(self) -> bool:
        return self._most > 0

    def locate(
        self, df: DataFrame, positions: Mapping[str, Column], how: str = "left"
    ) -> DataFrame:
        """Add the zero-based slice index of each position. ``how="inner"`` keeps only the series that are split."""
        df = df.withColumns(dict.fromkeys(positions, F.lit(0)))
        if not self:
            return df
        df = df.join(F.broadcast(self._table), self._keys, how)
        # Binary search for the number of boundaries at or before the position, unrolled so that it can use codegen.
        for step in (2**bit for bit in reversed(range(self._most.bit_length()))):
            df = df.withColumns(
                {
                    name: F.col(name)
                    + F.when(
                        F.get(_BOUNDARIES_COLUMN, F.col(name) + (step - 1)) <= position,
                        step,
                    ).otherwise(0)
                    for name, position in positions.items()
                }
            )
        return df

    def is_at_cut(self, position: Column) -> Column:
        """Return whether a row from :meth:`locate` lies exactly on the lower boundary of its slice."""
        return (
            is_true(F.get(_BOUNDARIES_COLUMN, F.col(SLICE_COLUMN) - 1) == position)
            if self
            else F.lit(False)
        )

    def inherit(
        self,
        df: DataFrame,
        summary_input: DataFrame,
        summaries: Mapping[str, tuple[Column, CarryFunction]],
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Join each slice's carried state onto ``df``, and return the result with one state column per summary.

        Both DataFrames must have slice indexes from :meth:`locate`. Each entry in ``summaries`` pairs a per-slice
        aggregate of ``summary_input`` with the function that carries it across slices.
        """
        if not self:
            return df, dict.fromkeys(summaries, F.lit(None))
        slice_keys = [*self._keys, SLICE_COLUMN]
        slice_summaries = summary_input.groupBy(*slice_keys).agg(
            *[summary.alias(name) for name, (summary, _) in summaries.items()]
        )
        all_slices = self._table.select(
            *self._keys,
            F.explode(F.sequence(F.lit(0), F.size(_BOUNDARIES_COLUMN))).alias(
                SLICE_COLUMN
            ),
        )
        slice_window = Window.partitionBy(*self._keys).orderBy(SLICE_COLUMN)
        carried_df = all_slices.join(
            F.broadcast(slice_summaries), slice_keys, "left"
        ).select(
            *slice_keys,
            *[
                carry(F.col(name), slice_window).alias(f"_carried_{name}")
                for name, (_, carry) in summaries.items()
            ],
        )
        carried_cols = {name: F.col(f"_carried_{name}") for name in summaries}
        return df.join(F.broadcast(carried_df), slice_keys, "left"), carried_cols


def _bounded_sample(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Sample a few rows per slice, with the slice count limited by data volume and shuffle parallelism."""
    spark = df.sparkSession
    max_slices = min(
        SLICES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark),
        MAX_SLICE_BOUNDARIES,
    )
    # Unlike DataFrame.sample, a filter on a hash is pushed down through upstream joins and aggregations.
    normalized_hash = F.abs(F.xxhash64(*order_cols, F.lit(1)).cast("double")) / 2.0**63
    candidates = df.select(*keys, *order_cols).filter(
        normalized_hash <= SAMPLES_PER_SLICE / MIN_SLICE_ROWS.of(spark)
    )
    # Cap the sample size by hashing the candidates into max_slices buckets and keeping a few rows from each.
    row_hash = F.hash(*keys, *order_cols)
    bucket_rank = F.row_number().over(
        Window.partitionBy(F.pmod(row_hash, F.lit(max_slices))).orderBy(row_hash)
    )
    return candidates.withColumn("_draw", bucket_rank).filter(
        F.col("_draw") <= SAMPLES_PER_SLICE
    )
