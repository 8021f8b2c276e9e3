"""Bisecting k-means (Steinbach, Karypis and Kumar, 2000): grow a tree by splitting clusters in two."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import partial

import numpy as np

from offcentre.functions.kernels import Block, Moments
from offcentre.model import ROOT, SplitTree
from offcentre.operators.kmeans import (
    MAX_ITERATIONS,
    SEED,
    Fit,
    init_random_centres,
    run_lloyd,
)
from offcentre.operators.points import DEFAULT_GROUP, Piece, PointBlocks
from offcentre.operators.quality import compute_cluster_moments
from offcentre.operators.seeding import describe_groups

# Later splits cannot correct a poor one, so each uses the best of this many initialisations from its candidates.
SPLIT_ATTEMPTS = 10


def grow_trees(
    points: PointBlocks, k_values: Sequence[int], seed: int = SEED
) -> list[SplitTree]:
    """Return a tree with k leaves for each of ``k_values``, or fewer if there are too few distinct points.

    Clusters are split level by level, larger ones first. A smaller tree is therefore a prefix of a
    larger one, and only the largest is trained. All splits in a level share each pass over the data,
    and only stop early on exact convergence.
    """
    frontier = {ROOT: describe_groups(points, [DEFAULT_GROUP])[DEFAULT_GROUP]}
    centres = {ROOT: frontier[ROOT].means[0]}
    while nodes := _rank_divisible_nodes(frontier)[
        : max(k_values) - (len(centres) + 1) // 2
    ]:
        with _cache_leaf_points(points, SplitTree.of(centres), nodes) as leaf_points:
            initial_fits = init_random_centres(
                leaf_points,
                dict(enumerate(frontier[node] for node in nodes)),
                [2],
                seed,
                SPLIT_ATTEMPTS,
            )
            splits = run_lloyd(leaf_points, initial_fits, tolerance=0.0)
            child_moments = compute_cluster_moments(leaf_points, splits)
        frontier = {}
        for node, split, moments in zip(nodes, splits, child_moments, strict=True):
            if np.count_nonzero(moments.sizes) == 2:
                centres |= {2 * node + side: split.centres[side] for side in (0, 1)}
                frontier |= {2 * node + side: moments.only([side]) for side in (0, 1)}
    centres_in_split_order = list(centres.items())
    return [SplitTree.of(dict(centres_in_split_order[: 2 * k - 1])) for k in k_values]


def grow_deterministic_tree(
    points: PointBlocks, k: int
) -> tuple[SplitTree, dict[int, Moments]]:
    """Grow a tree with deterministic initialisation, and return it with the moments of every node.

    The leaf with the highest cost is split next. Its children are initialised one standard deviation to
    either side of its mean along its highest-variance feature. The tree stores the centres used for the
    final assignment.
    """
    moments_by_node = {ROOT: describe_groups(points, [DEFAULT_GROUP])[DEFAULT_GROUP]}
    centres = {ROOT: moments_by_node[ROOT].means[0]}
    divisible = set(_rank_divisible_nodes(moments_by_node))
    while divisible and len(moments_by_node) < 2 * k - 1:
        leaves = sorted(divisible)
        node = leaves[
            _argmax_with_tolerance(
                np.array([moments_by_node[leaf].costs()[0] for leaf in leaves])
            )
        ]
        divisible.remove(node)
        with _cache_leaf_points(points, SplitTree.of(centres), [node]) as leaf_points:
            initial_fit = Fit(_initial_child_centres(moments_by_node[node]))
            (split,) = run_lloyd(
                leaf_points,
                [initial_fit],
                max_iterations=MAX_ITERATIONS - 1,
                tolerance=0.0,
            )
            (child_moments,) = compute_cluster_moments(leaf_points, [split])
        if child_moments.sizes.all():
            children = {2 * node + side: child_moments.only([side]) for side in (0, 1)}
            centres |= dict(zip(children, split.centres, strict=True))
            moments_by_node |= children
            divisible.update(_rank_divisible_nodes(children))
    return SplitTree.of(centres), moments_by_node


def node_moments(tree: SplitTree, leaves: Moments) -> dict[int, Moments]:
    """Roll up the leaf moments, given in cluster order, to every node of the tree."""
    moments_by_node = {
        leaf: leaves.only([cluster_no]) for cluster_no, leaf in enumerate(tree.leaves)
    }
    for node in sorted(tree.centres.keys() - moments_by_node.keys(), reverse=True):
        moments_by_node[node] = (
            moments_by_node[2 * node] + moments_by_node[2 * node + 1]
        )
    return moments_by_node


def _rank_divisible_nodes(moments_by_node: Mapping[int, Moments]) -> list[int]:
    divisible = [
        node for node, moments in moments_by_node.items() if moments.costs()[0] > 0
    ]
    return sorted(divisible, key=lambda node: (-moments_by_node[node].sizes[0], node))


def _cache_leaf_points(
    points: PointBlocks, tree: SplitTree, leaves: list[int]
) -> AbstractContextManager[PointBlocks]:
    """Cache the points of ``leaves`` as groups 0, 1, ..., to avoid traversing the tree on every iteration."""
    if leaves == [ROOT]:
        return nullcontext(points)
    return points.regrouped(partial(_split_block_by_leaf, tree, leaves))


def _split_block_by_leaf(
    tree: SplitTree, leaves: Collection[int], block: Block
) -> Iterator[Piece]:
    labels = tree.label(block)
    for group, leaf in enumerate(leaves):
        point_indices = np.flatnonzero(labels == tree.leaves.index(leaf))
        if len(point_indices):
            yield group, block.take(point_indices, axis=1)


def _initial_child_centres(moments: Moments) -> np.ndarray:
    stddevs = np.sqrt(moments.squares[0] / moments.sizes[0])
    offset = stddevs * (np.arange(len(stddevs)) == _argmax_with_tolerance(stddevs))
    return np.stack([moments.means[0] - offset, moments.means[0] + offset])


def _argmax_with_tolerance(values: np.ndarray) -> int:
    """Like ``argmax``, but treat floating-point differences caused by summation order as ties."""
    return int(np.argmax(values >= values.max() * (1 - 1e-12)))
