"""Shared vector search helpers: validation, sampling, and grouping vectors into tiles of bounded size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from roomtide.functions.columns import is_true, is_finite
from roomtide.llm.frames import aggregate_for_skew_join


def is_valid_vector(embedding: Column | str) -> Column:
    """Return false for a vector that is null, empty or all zeros, or has a null or non-finite component."""
    return is_true(
        F.forall(embedding, is_finite)
        & F.exists(embedding, lambda component: component != 0)
    )


def as_matrix(arrays: pa.Array | pa.ChunkedArray, dim: int | None = None) -> np.ndarray:
    """Convert arrays to rows of a float64 matrix, zero-padded to ``dim`` or, by default, to the longest array."""
    arrays = arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    lengths = arrays.value_lengths().to_numpy()
    matrix = np.zeros((len(arrays), dim or lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = arrays.flatten().to_numpy()
    return matrix


def sample_embeddings(vectors: DataFrame, sample_size: int, dim: int) -> np.ndarray:
    """Collect at most ``sample_size`` embeddings, sampled and ordered by a hash of ``vec_id``."""
    ids = vectors.select("vec_id").orderBy(F.xxhash64("vec_id")).limit(sample_size)
    sampled = vectors.join(F.broadcast(ids), "vec_id").select(
        F.xxhash64("vec_id").alias("draw"), "embedding"
    )
    return as_matrix(sampled.toArrow().sort_by("draw")["embedding"], dim)


def group_into_tiles(
    build_df: DataFrame, probe_df: DataFrame, keys: Sequence[str], tile_size: int
) -> GroupedData:
    """Group rows into tiles so that each build/probe pair with the same ``keys`` appears in exactly one tile.

    A tile holds up to roughly ``tile_size`` rows from each side, with ``resident`` true for build rows. Larger keys
    are split into a grid of tiles: build rows are hash-partitioned by ``vec_id`` across grid columns and probe rows
    across grid rows, and each is replicated along the other axis.
    """
    rows = build_df.withColumn("resident", F.lit(True))
    rows = rows.unionByName(
        probe_df.withColumn("resident", F.lit(False)), allowMissingColumns=True
    )
    is_build = F.col("resident")
    grid_width, grid_height = (
        F.ceil(F.count_if(condition) / tile_size) for condition in (is_build, ~is_build)
    )
    grid_sizes = aggregate_for_skew_join(
        rows, keys, grid_width.alias("across"), grid_height.alias("down")
    ).filter("across > 0 AND down > 0")

    def explode_tile_indices(is_partitioned: Column, count_col: str) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("vec_id"), F.col(count_col)))
        return F.explode(
            F.when(is_partitioned, hashed_index).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    tiled = rows.join(grid_sizes, list(keys)).withColumn(
        "tile_column", explode_tile_indices(is_build, "across")
    )
    return tiled.withColumn(
        "tile_row", explode_tile_indices(~is_build, "down")
    ).groupBy(*keys, "tile_column", "tile_row")


def split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its build rows (``resident`` is true) and its probe rows."""
    is_build = tile["resident"].to_numpy()
    return tile.filter(is_build), tile.filter(~is_build)
