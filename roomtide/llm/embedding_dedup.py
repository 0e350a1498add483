"""Near-duplicate detection for embeddings using an inverted multi-index."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtide.llm.components import with_component_id, connected_components
from roomtide.llm.frames import Workspace
from roomtide.llm.multi_index import MultiIndex, unit
from roomtide.llm.vectors import (
    as_matrix,
    is_valid_vector,
    sample_embeddings,
    split_tile,
    group_into_tiles,
)
from roomtide.session import materialize

# Target vectors per cell for the largest label, and sampled vectors required per codeword.
CELL_ROWS, CODEWORD_ROWS = 8, 16
# Number of pairs used to calibrate how many cells to probe.
TRIAL_PAIRS = 4096


def group_duplicate_embeddings(
    vectors: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.995,
    sample_size: int = 32_768,
    tile_rows: int = 2048,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each ``vec_id`` with its match count (``n_links``), the smallest id in its component (``component_id``),
    and whether it is that component's representative (``kept``).

    Two rows match if they have the same ``label`` and their ``embedding`` similarity is at least ``cosine``. Every
    vector is indexed and probes enough of its nearest cells to reach the target ``recall`` for pairs exactly at the
    threshold; recall is higher for closer pairs. Each pair is verified in double precision. The codebooks and probe
    count are fitted on at most ``sample_size`` vectors. Identical vectors are searched once, oversized cells are
    split into tiles of ``tile_rows``, and each tile emits counts and groups instead of pairs.

    A row has no matches if its label is null or its vector is null, empty, zero, or contains a null or non-finite
    value. Vectors of different dimensions never match. Rows are deduplicated by id, rows with a null id are dropped,
    other columns are ignored, and empty input gives empty output.
    """
    if not (0 < cosine <= 1 and 0 < recall <= 1):
        raise ValueError("The cosine and the recall must be above 0 and at most 1")
    with Workspace(vectors.sparkSession) as workspace:
        hashed_df = vectors.select(
            F.col("vec_id").cast("long"),
            "label",
            "embedding",
            _vector_digest().alias("digest"),
        )
        hashed_df = workspace.save(
            hashed_df.dropna(subset="vec_id").dropDuplicates(["vec_id"])
        )
        first_values = [F.first(name).alias(name) for name in ("label", "embedding")]
        by_digest = hashed_df.dropna(subset="digest").groupBy("digest")
        distinct_df = workspace.save(
            by_digest.agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("copies"),
                *first_values,
            )
        )
        matches_df = workspace.save(
            _find_similar_vectors(
                distinct_df.drop("digest"),
                cosine,
                recall,
                sample_size,
                tile_rows,
                workspace,
            )
        )

        linked_df = distinct_df.join(
            matches_df.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        linked_df = with_component_id(
            linked_df,
            "vec_id",
            connected_components(matches_df.select("vec_id", "root"), workspace),
            "component",
        )
        n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
        result_df = hashed_df.join(
            linked_df.select("digest", n_links.alias("n_links"), "component"),
            "digest",
            "left",
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        return materialize(
            result_df.withColumn("kept", F.col("vec_id") == F.col("component_id"))
        )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the label is null or the vector is invalid."""
    hashes = [
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    ]
    return F.when(
        F.col("label").isNotNull() & is_valid_vector("embedding"), F.struct(*hashes)
    )


def _find_similar_vectors(
    vectors: DataFrame,
    cosine: float,
    recall: float,
    sample_size: int,
    tile_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per matched vector and tile, with its match count (``links``) and tile-local ``root`` id."""
    label_stats_df = vectors.groupBy("label").agg(
        F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")
    )
    max_label_rows, dim = (
        value or 1
        for value in label_stats_df.agg(F.max("rows"), F.max("width")).first()
    )
    sample = unit(sample_embeddings(vectors, sample_size, dim))
    if not len(sample):
        return vectors.select(
            "vec_id", F.col("copies").alias("links"), F.col("vec_id").alias("root")
        )
    index = MultiIndex.fit(
        sample,
        min(math.isqrt(max_label_rows // CELL_ROWS), len(sample) // CODEWORD_ROWS) + 1,
    )
    num_probes = index.visits_for(
        np.resize(sample[::-1], (TRIAL_PAIRS, dim)), cosine, recall
    )

    @F.arrow_udf("array<int>")
    def nearest_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            list(index.nearest_cells(unit(as_matrix(embeddings, dim)), num_probes)),
            pa.list_(pa.int32()),
        )

    def get_shard_id(cell: Column) -> Column:
        """Map a cell to its shard, a contiguous range of cells that fills about half a tile.

        A vector is shuffled once per shard, regardless of how many cells it probes there.
        """
        return F.floor(cell / max(index.side**2 * tile_rows // (2 * max_label_rows), 1))

    cells_df = workspace.save(
        vectors.withColumns(
            {"width": F.size("embedding"), "cells": nearest_cells("embedding")}
        )
    )
    indexed_df = cells_df.withColumn("shard", get_shard_id(F.col("cells")[0]))
    queries_df = cells_df.withColumn(
        "shard", F.explode(F.array_distinct(F.transform("cells", get_shard_id)))
    )
    tiles = group_into_tiles(
        indexed_df, queries_df, ["label", "width", "shard"], tile_rows
    )
    return tiles.applyInArrow(
        lambda tile: _link_tile(tile, cosine), "vec_id long, links long, root long"
    )


def _link_tile(tile: pa.Table, cosine: float) -> pa.Table:
    """Compare the vectors indexed in each cell with the query vectors that probe it."""
    indexed, queries = split_tile(tile)
    tile = pa.concat_tables([indexed, queries])
    num_indexed = len(indexed)
    ids = tile["vec_id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    vectors = unit(as_matrix(tile["embedding"]))
    cells = as_matrix(tile["cells"]).astype(np.int32)
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    probes_by_cell = _indices_by_value(cells[num_indexed:].ravel())
    for cell, indexed_rows in _indices_by_value(cells[:num_indexed, 0]).items():
        query_rows = (
            num_indexed + probes_by_cell.get(cell, indexed_rows[:0]) // cells.shape[1]
        )
        is_match = (vectors[indexed_rows] @ vectors[query_rows].T >= cosine) & (
            ids[indexed_rows, None] != ids[query_rows]
        )
        if is_match.any():
            # Vectors that probe each other's cells are compared twice; count the pair only in the smaller id's cell.
            is_match &= (ids[indexed_rows, None] < ids[query_rows]) | ~_contains(
                cells[indexed_rows], cells[query_rows, 0]
            )
            link_counts[indexed_rows] += is_match @ copy_counts[query_rows]
            link_counts[query_rows] += copy_counts[indexed_rows] @ is_match
            indexed_pos, query_pos = np.nonzero(is_match)
            roots = _union_roots(
                roots, indexed_rows[indexed_pos], query_rows[query_pos]
            )
    return pa.table({"vec_id": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(values)
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts)[1:], strict=True))


def _contains(lists: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a boolean matrix whose entry ``[i, j]`` is true if ``lists[i]`` contains ``values[j]``."""
    distinct, inverse = np.unique(values, return_inverse=True)
    mask = np.zeros((len(lists), len(distinct)), bool)
    rows, columns = np.nonzero(np.isin(lists, distinct))
    mask[rows, np.searchsorted(distinct, lists[rows, columns])] = True
    return mask[:, inverse]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's union-find root after merging the sets of ``left`` and ``right`` pairwise."""
    while len(left):
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
