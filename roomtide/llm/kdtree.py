"""A kd-tree with incremental nearest-neighbor search (Hjaltason and Samet, 1999)."""

import heapq
from collections.abc import Iterator

import numpy as np


class KdTree:
    """A kd-tree that splits ``points`` at the median of the highest-variance axis, down to ``leaf_size`` per leaf.

    Nodes are numbered from 0, the root. The leaf bounding boxes cover the whole space, so every point maps to a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points
        self.leaves: dict[int, np.ndarray] = {}
        self.splits: dict[int, tuple[int, float, int]] = {}
        infinite_bound = np.full(points.shape[1], np.inf)
        boxes = [np.stack([-infinite_bound, infinite_bound])]
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) <= leaf_size:
                self.leaves[node] = indices
                continue
            axis = int(points[indices].var(axis=0).argmax())
            left, right = np.array_split(indices[np.argsort(points[indices, axis])], 2)
            split_value = (points[left[-1], axis] + points[right[0], axis]) / 2
            child = len(boxes)
            boxes += [boxes[node].copy(), boxes[node].copy()]
            boxes[child][1, axis] = boxes[child + 1][0, axis] = split_value
            self.splits[node] = axis, split_value, child
            stack += [(child, left), (child + 1, right)]
        self.lower, self.upper = np.stack(boxes, axis=1)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if node in self.splits and len(indices):
                axis, split_value, child = self.splits[node]
                is_left = points[indices, axis] < split_value
                stack += [(child, indices[is_left]), (child + 1, indices[~is_left])]
        return leaves

    def gaps(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from ``point`` to each node's bounding box."""
        return ((point - point.clip(self.lower, self.upper)) ** 2).sum(axis=1)

    def nearest_first(
        self, point: np.ndarray, batch_size: int
    ) -> Iterator[tuple[float, np.ndarray]]:
        """Yield ``(lower_bound, indices)`` batches in order of increasing distance from ``point``.

        The lower bound applies to the squared distance of every point in this and later batches. Leaves are scanned
        lazily, so a batch may be empty.
        """
        box_distances, heap = self.gaps(point), [(0.0, 0)]
        indices, distances = np.zeros(0, int), np.zeros(0)
        while heap:
            _, node = heapq.heappop(heap)
            if node in self.splits:
                child = self.splits[node][2]
                heapq.heappush(heap, (box_distances[child], child))
                heapq.heappush(heap, (box_distances[child + 1], child + 1))
                continue
            offsets = self.points[self.leaves[node]] - point
            indices = np.concatenate([indices, self.leaves[node]])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", offsets, offsets)]
            )
            lower_bound = heap[0][0] if heap else np.inf
            is_ready = distances <= lower_bound
            ready = np.flatnonzero(is_ready)
            ready = ready[np.argsort(distances[ready])]
            for start in range(0, len(ready), batch_size):
                yield distances[ready[start]], indices[
                    ready[start : start + batch_size]
                ]
            indices = indices[~is_ready]
            distances = distances[~is_ready]
            yield lower_bound, indices[:0]
