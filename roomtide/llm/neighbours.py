"""Approximate nearest neighbours through a few stable projections (Sun et al., 2014).

Under Gaussian projections, the ratio of a projected squared distance to the true one is chi-square distributed. A
query takes its neighbours in the projected space from a kd-tree, nearest first, and measures their true distances.
It stops when a vector nearer than its k-th best would, with the given confidence, have come up already.

The top of the tree is fitted on a sample and deals all vectors out to regions; tasks build the subtrees. A query
searches its own region first, and then travels to the regions that the stopping test does not rule out.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtide.llm.frames import Workspace
from roomtide.llm.kdtree import KdTree
from roomtide.llm.vectors import (
    as_matrix,
    is_valid_vector,
    sample_embeddings,
    split_tile,
    group_into_tiles,
)
from roomtide.session import materialize

# The vectors in a leaf, which is also how many are verified between two stopping tests.
LEAF_ROWS = 256

_RESULT_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The inverse of the chi-square distribution function, by bisection of its power series."""

    def distribution(value: float) -> float:
        powers = (degrees / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 100.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if distribution(middle) < probability else (low, middle)
        )
    return high


@dataclass(frozen=True)
class ProjectionSearch:
    """Finds each of a query's ``k`` nearest vectors with a probability of at least ``confidence``.

    The regions are fitted on at most ``sample_size`` vectors. One that holds more than ``tile_rows`` is split.
    """

    k: int = 10
    projections: int = 12
    confidence: float = 0.97
    sample_size: int = 32_768
    tile_rows: int = 8192
    seed: int = 0

    def __post_init__(self):
        if self.k < 1 or self.projections < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "k and the number of projections must be positive, and the confidence between 0 and 1"
            )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Equal vectors get equal projections to the last bit, which a blocked matrix product does not promise."""
        directions = np.random.default_rng(self.seed).normal(
            size=(vectors.shape[1], self.projections)
        )
        return np.einsum("ij,jk->ik", vectors, directions)

    def search_tile(self, tile: pa.Table, reach: float) -> pa.Table:
        """Each visitor's nearest residents within its ``radius``, the k-th distance that it has found elsewhere."""
        residents, visitors = split_tile(tile)
        width = tile["width"][0].as_py()
        ids = residents["vec_id"].to_numpy()
        vectors = as_matrix(residents["embedding"], width)
        tree = KdTree(self.project(vectors), LEAF_ROWS)
        queries = as_matrix(visitors["embedding"], width)
        query_ids = visitors["vec_id"].to_numpy()
        radii = visitors["radius"].to_numpy()
        answers = [(ids[:0], ids[:0], np.zeros(0))]
        for query_id, query, point, radius in zip(
            query_ids, queries, self.project(queries), radii, strict=True
        ):
            best, scores = ids[:0], np.zeros(0)
            for projected, rows in tree.nearest_first(point, LEAF_ROWS):
                if projected > reach * radius**2:
                    break
                if len(rows):
                    distances = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
                    near = (distances <= radius) & (ids[rows] != query_id)
                    best = np.append(best, ids[rows[near]])
                    scores = np.append(scores, distances[near])
                    order = np.lexsort((best, scores))[: self.k]
                    best, scores = best[order], scores[order]
                    radius = scores[-1] if len(best) == self.k else radius
            answers.append((np.full(len(best), query_id), best, scores))
        columns = [np.concatenate(column) for column in zip(*answers, strict=True)]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, search: ProjectionSearch
) -> DataFrame:
    """The ``vec_id`` at each ``rank`` for each ``query_id``, with the exact Euclidean distance as ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A query is compared with the vectors
    of its length, except the one with its id, and gets all of them if there are fewer than ``k``. Ties go to the
    smaller id. Rows without an id, or whose vector is null, empty or zero or holds a null or non-finite
    component, take no part. Repeated rows count once, and an empty table gives no rows.
    """
    with Workspace(vectors.sparkSession) as work:
        queries, vectors = _filter_valid_vectors(queries), work.save(
            _filter_valid_vectors(vectors)
        )
        count, width = (
            figure or 1 for figure in vectors.agg(F.count("*"), F.max("width")).first()
        )
        sample = search.project(sample_embeddings(vectors, search.sample_size, width))
        top = KdTree(sample, max(int(0.9 * search.tile_rows * len(sample) / count), 1))
        leaves = np.array(list(top.leaves), np.int32)
        reach = chi_square_quantile(search.confidence, search.projections)

        @F.arrow_udf("int")
        def home(embeddings: pa.Array) -> pa.Array:
            return pa.array(top.leaf_of(search.project(as_matrix(embeddings, width))))

        @F.arrow_udf("array<int>")
        def in_reach(embeddings: pa.Array, radii: pa.Array) -> pa.Array:
            points = zip(
                search.project(as_matrix(embeddings, width)),
                radii.to_numpy(),
                strict=True,
            )
            return pa.array(
                [
                    leaves[top.gaps(point)[leaves] <= reach * radius**2]
                    for point, radius in points
                ]
            )

        def visit(visitors: DataFrame) -> DataFrame:
            grid = group_into_tiles(
                residents, visitors, ["width", "region"], search.tile_rows
            )
            return grid.applyInArrow(
                lambda tile: search.search_tile(tile, reach), _RESULT_SCHEMA
            )

        residents = work.save(vectors.withColumn("region", home("embedding")))
        queries = work.save(
            queries.filter(F.col("width") <= width).withColumn(
                "region", home("embedding")
            )
        )
        at_home = visit(queries.withColumn("radius", F.lit(math.inf)))
        at_home = work.save(_rank_top_k(at_home, search.k))

        radii = (
            at_home.filter(F.col("rank") == search.k)
            .select("query_id", "score")
            .toDF("vec_id", "radius")
        )
        bounded = queries.join(radii, "vec_id", "left").fillna(math.inf, "radius")
        elsewhere = F.explode(
            F.array_except(in_reach("embedding", "radius"), F.array("region"))
        )
        abroad = visit(bounded.withColumn("region", elsewhere))
        return materialize(
            _rank_top_k(at_home.drop("rank").unionByName(abroad), search.k)
        )


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.filter(F.col("vec_id").isNotNull() & is_valid_vector("embedding"))
    rows = rows.select(
        F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("width")
    )
    return rows.dropDuplicates(["vec_id"])
