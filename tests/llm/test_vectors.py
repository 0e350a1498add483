"""Test embedding deduplication and nearest-neighbour search against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from roomtide.llm.embedding_dedup import group_duplicate_embeddings
from roomtide.llm.kdtree import KdTree
from roomtide.llm.multi_index import MultiIndex, unit
from roomtide.llm.neighbours import (
    ProjectionSearch,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.builders import values
from tests.llm.corpus import make_embeddings, with_conflicting_columns

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]


def random_unit_vectors(count: int, seed: int, dim: int = 32) -> np.ndarray:
    return unit(np.random.default_rng(seed).normal(size=(count, dim)))


def test_nearest_cells_are_sorted_by_distance():
    index = MultiIndex.fit(random_unit_vectors(500, 0), 6)
    vectors = random_unit_vectors(50, 1)
    centroids = np.array(
        [[*row, *column] for row in index.codebooks[0] for column in index.codebooks[1]]
    )
    expected = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    assert index.nearest_cells(vectors, 99).tolist() == expected.tolist()
    assert index.nearest_cells(vectors, 4).tolist() == expected[:, :4].tolist()


def test_dedup_links_borderline_pairs_and_dense_clusters_without_false_positives():
    base = random_unit_vectors(1500, 2)
    parts = [
        base,
        base[:700] + 0.39 * random_unit_vectors(700, 3),
        base[1499] + 0.1 * random_unit_vectors(700, 4),
        base[[5] * 100],
    ]
    vectors = np.concatenate(parts).astype(np.float32)
    is_similar = unit(vectors.astype(float)) @ unit(vectors.astype(float)).T >= 0.93
    result_df = group_duplicate_embeddings(
        make_embeddings((vec_id, list(row), 1) for vec_id, row in enumerate(vectors)),
        tile_rows=200,
    )
    link_counts, components = np.array(
        values(result_df, "n_links", "component_id", by="vec_id")
    ).T
    expected = is_similar.sum(axis=1) - 1
    assert (link_counts <= expected).all() and (link_counts[2200:2900] == 700).all()
    assert (link_counts == expected)[expected == 1].mean() > 0.97 and (
        expected == 1
    ).sum() > 500
    assert (components == is_similar.argmax(axis=1))[link_counts == expected].all()


def test_invalid_or_incomparable_vectors_have_no_links():
    rotated_vectors = [[math.cos(angle), math.sin(angle)] for angle in (0, 0.3, 0.6, 0)]
    rows = [(vector, 1) for vector in rotated_vectors] + [
        ([1, 0], 2),
        ([1, 0, 0], 1),
        *[([1, 0], None)] * 2,
    ]
    rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(
            rows + [(vector, 1) for vector in INVALID_VECTORS * 2]
        )
    ]
    result_df = group_duplicate_embeddings(
        with_conflicting_columns(
            make_embeddings([*rows, rows[0], (None, [1, 0], 1)]),
            "digest",
            "kept",
            "cells",
        )
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(4, len(rows))]
    assert values(result_df) == [
        (0, 2, 0, True),
        (1, 3, 0, False),
        (2, 1, 0, False),
        (3, 2, 0, False),
        *singletons,
    ]


def test_kdtree_yields_all_points_nearest_first():
    points = random_unit_vectors(1000, 5, 3)
    tree = KdTree(points, 16)
    distances = ((points - points[0]) ** 2).sum(axis=1)
    batches = list(tree.nearest_first(points[0], 8))
    assert (
        np.concatenate([rows for _, rows in batches]).tolist()
        == distances.argsort().tolist()
    )
    assert all(
        bound <= distances[rows].min(initial=np.inf) + 1e-12 for bound, rows in batches
    )
    assert all(
        row in tree.leaves[leaf] for row, leaf in enumerate(tree.leaf_of(points))
    )


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(0.95, dof) for dof in (1, 6, 12)]
    assert actual == pytest.approx([3.841, 12.592, 21.026], abs=1e-3)


@pytest.mark.parametrize("width", [3, 64])
def test_nearest_neighbours_have_high_recall_and_exact_distances(width):
    points = random_unit_vectors(3000, 6, width).astype(np.float32).astype(float)
    points[2000:] = points[0]
    vectors_df = make_embeddings(
        (vec_id, list(row), None) for vec_id, row in enumerate(points)
    )
    actual = values(
        nearest_neighbours(
            vectors_df.filter("vec_id % 30 = 0"),
            vectors_df,
            ProjectionSearch(tile_rows=300),
        )
    )
    expected = set()
    for query in range(0, 3000, 30):
        order = np.linalg.norm(points - points[query], axis=1).argsort(kind="stable")
        expected |= {(query, neighbour) for neighbour in order[order != query][:10]}
    assert len(actual) == len(expected) and len(
        expected & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.95 * len(expected)
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(points[q], points[v]) for q, _, v, _ in actual], 1e-12
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_lowest_id():
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in enumerate(
            [[1, 0], [1, 5], [1, 2], [1, -2], [1, 0, 0], *INVALID_VECTORS]
        )
    ]
    vectors_df = with_conflicting_columns(
        make_embeddings([*rows, rows[2], (None, [1, 0], 1)]), "rank", "region", "width"
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (1, 2, 3)"), vectors_df, ProjectionSearch()
    )
    assert values(result_df) == [(0, 1, 2, 2), (0, 2, 3, 2), (0, 3, 1, 5)]


def test_empty_input_returns_no_rows():
    assert group_duplicate_embeddings(make_embeddings([])).isEmpty()
    assert nearest_neighbours(
        make_embeddings([(0, [1], 1)]), make_embeddings([]), ProjectionSearch()
    ).isEmpty()
