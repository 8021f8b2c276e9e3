"""A balanced k-d tree with bounding boxes and vectorised search over a block of queries."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from offcentre.functions.kernels import Block

# Limits memory use during a search, regardless of how many nodes survive pruning.
_PAIRS_PER_BATCH = 8192
_SPLIT_AXIS_SAMPLE_SIZE = 32


@dataclass(frozen=True, eq=False)
class BoxTree:
    """Array-backed k-d tree. Node 1 is the root and node n has children 2n and 2n+1. Leaves are indexed from 0.

    Bounding box arrays are ``width x nodes``. ``members`` holds the input indices of each leaf's points.
    """

    members: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray
    lows: Block | None = None
    highs: Block | None = None

    @classmethod
    def of(cls, points: Block, max_leaves: int | None = None) -> Self:
        """Build a tree by median splits on the highest-variance feature, by default down to one point per leaf.

        The input is padded with repeated points so that all leaves are the same size.
        """
        n_points = points.shape[1]
        depth = (min(n_points, max_leaves or n_points) - 1).bit_length()
        members = np.resize(
            np.arange(n_points), (1, -(-n_points // 2**depth) * 2**depth)
        )
        axes = [np.zeros(1, dtype=np.intp)]
        split_values = [np.zeros(1)]
        for _ in range(depth):
            half = members.shape[1] // 2
            sample_idx = members[:, :: max(1, half // _SPLIT_AXIS_SAMPLE_SIZE)]
            axes.append(points.take(sample_idx.T, axis=1).var(axis=1).argmax(axis=0))
            order = points[axes[-1][:, None], members].argpartition(half, axis=1)
            members = np.take_along_axis(members, order, axis=1)
            split_values.append(points[axes[-1], members[:, half]])
            members = members.reshape(-1, half)
        leaf_points = points.take(members.T, axis=1)
        return cls(
            members, np.concatenate(axes), np.concatenate(split_values)
        ).with_boxes(leaf_points.min(1), leaf_points.max(1))

    @property
    def n_leaves(self) -> int:
        return len(self.members)

    def with_boxes(self, lows: Block, highs: Block) -> Self:
        """Return a copy with the given leaf bounding boxes, where each internal node's box encloses its children."""
        return replace(
            self,
            lows=_aggregate_bottom_up(lows, np.minimum),
            highs=_aggregate_bottom_up(highs, np.maximum),
        )

    def leaf_of(self, queries: Block) -> np.ndarray:
        """Return the index of the leaf each query reaches by following the splits from the root."""
        query_idx = np.arange(queries.shape[1])
        nodes = np.ones_like(query_idx)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                queries[self.axes[nodes], query_idx] >= self.cuts[nodes]
            )
        return nodes - self.n_leaves

    def sq_dists_to_leaves(self, queries: Block, leaves: np.ndarray) -> np.ndarray:
        """Return the squared distance from each query to the bounding box of the corresponding leaf."""
        return self._sq_dists_to_boxes(queries, leaves + self.n_leaves)

    def leaves_within(
        self, queries: Block, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(query, leaf)`` indices where the leaf's box is within the query's radius, ordered by query."""
        query_idx = np.arange(queries.shape[1])
        nodes = np.ones_like(query_idx)
        for _ in range(self._depth):
            query_idx, nodes = self._children_within(
                queries, sq_radii, query_idx, nodes
            )
        return query_idx, nodes - self.n_leaves

    def nearest(
        self,
        queries: Block,
        sq_radii: np.ndarray | float = np.inf,
        barred: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and squared distance of each query's nearest neighbour, breaking ties by lowest index.

        The search is exact and requires one point per leaf. ``barred`` gives one point index to exclude per
        query. The returned index is -1 if no point is within the query's radius.
        """
        n_queries = queries.shape[1]
        leaf_to_point = self.members[:, 0]
        nearest_idx = np.full(n_queries, self.n_leaves)
        min_sq_dists = np.full(n_queries, sq_radii)
        stack = [(self._depth, np.arange(n_queries), np.ones(n_queries, dtype=np.intp))]
        while stack:
            height, query_idx, nodes = stack.pop()
            if len(query_idx) > _PAIRS_PER_BATCH:
                stack += zip(
                    [height] * 2,
                    np.array_split(query_idx, 2),
                    np.array_split(nodes, 2),
                    strict=True,
                )
                continue
            # Evaluate one candidate per unpruned node so the search radius shrinks as fast as the bounding boxes.
            leaves = ((2 * nodes + 1) << height) >> 1
            sq_dists = _sum_of_squares(
                queries.take(query_idx, axis=1) - self.lows.take(leaves, axis=1)
            )
            candidate_idx = leaf_to_point.take(leaves - self.n_leaves)
            is_eligible = sq_dists <= min_sq_dists.take(query_idx)
            if barred is not None:
                is_eligible &= candidate_idx != barred.take(query_idx)
            _update_nearest(
                nearest_idx,
                min_sq_dists,
                query_idx[is_eligible],
                candidate_idx[is_eligible],
                sq_dists[is_eligible],
            )
            if height:
                stack.append(
                    (
                        height - 1,
                        *self._children_within(queries, min_sq_dists, query_idx, nodes),
                    )
                )
        return np.where(nearest_idx < self.n_leaves, nearest_idx, -1), min_sq_dists

    @property
    def _depth(self) -> int:
        return self.n_leaves.bit_length() - 1

    def _children_within(
        self,
        queries: Block,
        sq_radii: np.ndarray,
        query_idx: np.ndarray,
        nodes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        query_idx = query_idx.repeat(2)
        nodes = 2 * nodes.repeat(2)
        nodes[1::2] += 1
        in_radius_idx = np.flatnonzero(
            self._sq_dists_to_boxes(queries.take(query_idx, axis=1), nodes)
            <= sq_radii.take(query_idx)
        )
        return query_idx.take(in_radius_idx), nodes.take(in_radius_idx)

    def _sq_dists_to_boxes(self, points: Block, nodes: np.ndarray) -> np.ndarray:
        closest = np.minimum(
            np.maximum(points, self.lows.take(nodes, axis=1)),
            self.highs.take(nodes, axis=1),
        )
        return _sum_of_squares(points - closest)


def _update_nearest(
    nearest_idx: np.ndarray,
    min_sq_dists: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    sq_dists: np.ndarray,
) -> None:
    """Update each query's nearest neighbour in place. Candidates must be no further away than the current one."""
    is_nearer = sq_dists < min_sq_dists[query_idx]
    np.minimum.at(min_sq_dists, query_idx, sq_dists)
    is_min = sq_dists == min_sq_dists[query_idx]
    nearest_idx[query_idx[is_min & is_nearer]] = candidate_idx[is_min & is_nearer]
    np.minimum.at(nearest_idx, query_idx[is_min], candidate_idx[is_min])


def _sum_of_squares(diffs: Block) -> np.ndarray:
    """Sum the squares in feature order, so rounding never puts a bounding box further away than a point inside it."""
    return sum(diff * diff for diff in diffs)


def _aggregate_bottom_up(leaf_values: Block, combine: np.ufunc) -> Block:
    levels = [leaf_values]
    while levels[0].shape[1] > 1:
        levels.insert(0, combine(levels[0][:, ::2], levels[0][:, 1::2]))
    return np.hstack([levels[0], *levels])
