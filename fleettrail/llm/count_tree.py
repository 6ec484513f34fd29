"""Set similarity join using an R-tree of count vectors.

Each set maps to a count vector by hashing its elements into buckets and counting per bucket. The
intersection size of two sets is at most the sum of their vectors' element-wise minima, and the
upper corners of two bounding boxes bound that sum for all vectors inside them (Zhang, Wu, Wang and
Xing, 2020).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_LEAF_SIZE = 32
_MAX_GROUPS = 4096


class _Box(NamedTuple):
    """An R-tree node. The only lower bound it needs is the minimum set size, `smallest`."""

    members: np.ndarray
    upper: np.ndarray
    smallest: int
    largest: int
    children: tuple["_Box", ...]


class CountTree:
    """Finds pairs of sets (sorted hash arrays) with a Jaccard similarity of at least `percent`%.

    `classes` holds each set's current connected component label. Pairs within a component are
    pruned at the node level, so n duplicates need about n verifications. With `every_link`,
    components are never merged, which disables this pruning.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], percent: int, every_link: bool = False
    ):
        self._sets = sets
        self._percent = percent
        self._every_link = every_link
        self._sizes = np.array([len(hashes) for hashes in sets])
        # Use about one bucket per element: with far fewer, differences would cancel within buckets.
        num_buckets = min(1 << int(self._sizes.mean() * 0.75).bit_length(), _MAX_GROUPS)
        self._points = np.empty(
            (len(sets), num_buckets), np.min_scalar_type(self._sizes.max())
        )
        for point, hashes in zip(self._points, sets):
            point[:] = np.bincount(
                hashes.view(np.int64) & (num_buckets - 1), minlength=num_buckets
            )
        self.classes = np.arange(len(sets))
        self.verified = 0

    def join(
        self, left: np.ndarray, right: np.ndarray | None = None
    ) -> Iterator[tuple[int, int, float]]:
        """Yield similar pairs from different components; self-join `left` if `right` is None."""
        root = self._build(left)
        stack = [(root, root if right is None else self._build(right))]
        while stack:
            left_node, right_node = stack.pop()
            if not self._may_link(left_node, right_node):
                continue
            if left_node is right_node and left_node.children:
                low, high = left_node.children
                stack += [(low, high), (high, high), (low, low)]
            elif left_node.children or right_node.children:
                left_nodes, right_nodes = left_node.children or (
                    left_node,
                ), right_node.children or (right_node,)
                stack += [(a, b) for a in left_nodes for b in right_nodes]
            else:
                yield from self._join_leaves(left_node, right_node)

    def _build(self, members: np.ndarray) -> _Box:
        """Bulk-load top-down, splitting in half by set size or the highest-variance coordinate."""
        points = self._points[members]
        sizes = self._sizes[members]
        children = ()
        if len(members) > _LEAF_SIZE:
            split_coords = points[:, points.var(axis=0, dtype=np.float32).argmax()]
            split_by_size = 100 * sizes.min() < self._percent * sizes.max()
            sorted_members = members[
                np.argsort(sizes if split_by_size else split_coords, kind="stable")
            ]
            children = tuple(map(self._build, np.array_split(sorted_members, 2)))
        return _Box(
            members, points.max(axis=0), int(sizes.min()), int(sizes.max()), children
        )

    def _may_link(self, left: _Box, right: _Box) -> bool:
        max_overlap = min(
            int(np.minimum(left.upper, right.upper).sum()), left.largest, right.largest
        )
        if not self._suffices(max_overlap, left.smallest + right.smallest):
            return False
        labels = self.classes[np.concatenate([left.members, right.members])]
        return bool((labels != labels[0]).any())

    def _join_leaves(self, left: _Box, right: _Box) -> Iterator[tuple[int, int, float]]:
        left_ids, right_ids = left.members, right.members
        minima = np.minimum(self._points[left_ids, None], self._points[None, right_ids])
        upper_bounds = minima.sum(axis=2, dtype=minima.dtype).astype(np.int64)
        is_candidate = self._suffices(
            upper_bounds, self._sizes[left_ids, None] + self._sizes[right_ids]
        )
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left is right else is_candidate
        )
        for a, b in zip(left_ids[rows].tolist(), right_ids[columns].tolist()):
            if self.classes[a] == self.classes[b]:
                continue
            self.verified += 1
            merged = np.sort(
                np.concatenate([self._sets[a], self._sets[b]]), kind="stable"
            )
            overlap = np.count_nonzero(merged[1:] == merged[:-1])
            if self._suffices(overlap, len(merged)):
                if not self._every_link:
                    self.classes[self.classes == self.classes[b]] = self.classes[a]
                yield a, b, overlap / (len(merged) - overlap)

    def _suffices(self, overlap, total_size):
        return 100 * overlap >= self._percent * (total_size - overlap)
