"""Trained models: cluster centres, their features and, for bisecting k-means, the split tree."""

import enum
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from offcentre.functions import kernels
from offcentre.functions.features import Features

ROOT = 1


class Algorithm(enum.StrEnum):
    """The supported clustering algorithms."""

    KMEANS = "KMeans"
    BISECTING = "BisectingKMeans"

    @classmethod
    def named(cls, name: str) -> Self:
        """Look up an algorithm by name, case-insensitively."""
        for algorithm in cls:
            if algorithm.lower() == str(name).lower():
                return algorithm
        raise ValueError(f"Unknown algorithm {name!r}; choose {' or '.join(cls)}.")


class TreeNode(NamedTuple):
    """A serialised split tree node. Only leaves have a cluster number."""

    node_no: int
    centre: list[float]
    cluster_no: int | None


@dataclass(frozen=True, eq=False)
class SplitTree:
    """A binary tree of centres. Node 1 is the root, and node n has children 2n and 2n+1 or none.

    A row is assigned by descending from the root to the nearer child until a leaf is reached, with ties
    going to the lower-numbered child. That leaf does not necessarily have the nearest of all leaf
    centres. ``leaves`` lists the leaves in cluster order.
    """

    centres: Mapping[int, np.ndarray]
    leaves: tuple[int, ...]

    @classmethod
    def of(cls, centres: Mapping[int, np.ndarray]) -> Self:
        """Build a tree whose leaves are numbered from left to right."""
        leaves = sorted((node for node in centres if 2 * node not in centres), key=bin)
        return cls(dict(sorted(centres.items())), tuple(leaves))

    @classmethod
    def of_nodes(cls, nodes: Sequence[TreeNode]) -> Self:
        """Build a tree from its serialised nodes."""
        leaves = sorted(
            (node.cluster_no, node.node_no)
            for node in nodes
            if node.cluster_no is not None
        )
        centres = {node.node_no: np.array(node.centre, dtype=float) for node in nodes}
        return cls(centres, tuple(node_no for _, node_no in leaves))

    def nodes(self) -> list[TreeNode]:
        """Serialise the tree as a list of nodes."""
        cluster_by_leaf = {
            leaf: cluster_no for cluster_no, leaf in enumerate(self.leaves)
        }
        return [
            TreeNode(node, centre.tolist(), cluster_by_leaf.get(node))
            for node, centre in self.centres.items()
        ]

    def label(self, block: kernels.Block) -> np.ndarray:
        """Traverse the tree and return the cluster number of each point's leaf."""
        labels = np.empty(block.shape[1], dtype=np.intp)
        stack = [(ROOT, np.arange(block.shape[1]))]
        while stack:
            node, point_indices = stack.pop()
            if node in self.leaves:
                labels[point_indices] = self.leaves.index(node)
                continue
            child_centres = np.stack(
                [self.centres[2 * node], self.centres[2 * node + 1]]
            )
            nearest_child = kernels.nearest_centre(
                block.take(point_indices, axis=1), child_centres
            )
            stack += [
                (2 * node + side, point_indices[nearest_child == side])
                for side in (0, 1)
            ]
        return labels


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Cluster centres over a set of features. A centre's index is its cluster number."""

    features: Features
    centres: np.ndarray
    tree: SplitTree | None = None

    def __post_init__(self) -> None:
        centres = np.array(self.centres, dtype=float)
        if (
            centres.ndim != 2
            or not len(centres)
            or centres.shape[1] != self.features.width
        ):
            raise ValueError(
                f"A model needs at least one centre of {self.features.width} coordinates."
            )
        if not np.isfinite(centres).all():
            raise ValueError("Centres must be finite.")
        object.__setattr__(self, "centres", centres)

    @classmethod
    def of_tree(cls, features: Features, tree: SplitTree) -> Self:
        """Build a bisecting k-means model from the leaf centres of ``tree``."""
        return cls(
            features, np.stack([tree.centres[leaf] for leaf in tree.leaves]), tree
        )

    @property
    def algorithm(self) -> Algorithm:
        return Algorithm.BISECTING if self.tree else Algorithm.KMEANS

    @property
    def k(self) -> int:
        return len(self.centres)

    def flattened(self) -> "ClusterModel":
        """Return a copy without the tree, so that rows are assigned to the nearest centre."""
        return ClusterModel(self.features, self.centres)

    def label(self, block: kernels.Block) -> np.ndarray:
        """Return each point's cluster number, using the tree if present and the nearest centre otherwise."""
        return (
            self.tree.label(block)
            if self.tree
            else kernels.nearest_centre(block, self.centres)
        )


def require_model(model: object) -> ClusterModel:
    """Return ``model``, or raise if it is None or not a ``ClusterModel``."""
    if model is None:
        raise ValueError("No model was given; train or load one first.")
    if not isinstance(model, ClusterModel):
        raise TypeError(
            f"Expected a ClusterModel, not {type(model).__name__}. Convert MLlib models with from_mllib()."
        )
    return model
