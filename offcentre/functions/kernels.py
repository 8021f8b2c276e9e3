"""NumPy arithmetic on one block of points inside a task.

A block is a ``width x n`` array, one row per feature, so that every step runs along contiguous memory.
Centres are ``k x width``.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

type Block = np.ndarray

# Most pairs of a point and a centre that are ranked at once, however many centres there are.
_MATMUL_BATCH_PAIRS = 1 << 18


def as_block(vectors: pa.Array | pa.ChunkedArray, width: int) -> Block:
    """Turn an Arrow column of non-null lists, each ``width`` long, into a block."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.ascontiguousarray(
        vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).T
    )


def squared_distances(block: Block, centres: np.ndarray) -> np.ndarray:
    """Return the ``k x n`` squared distances, added up in feature order exactly as the SQL form does."""
    total = np.zeros((len(centres), block.shape[1]))
    gap = np.empty_like(total)
    for values, coordinates in zip(block, centres.T, strict=True):
        np.subtract(values, coordinates[:, None], out=gap)
        gap *= gap
        total += gap
    return total


def nearest_centre(block: Block, centres: np.ndarray) -> np.ndarray:
    """Return the position of each point's nearest centre, the lowest on a tie."""
    labels = np.empty(block.shape[1], np.intp)
    step = max(1, _MATMUL_BATCH_PAIRS // len(centres))
    for first in range(0, len(labels), step):
        labels[first : first + step] = _nearest_by_matmul(
            block[:, first : first + step], centres
        )
    return labels


def _nearest_by_matmul(block: Block, centres: np.ndarray) -> np.ndarray:
    """Rank the centres by one matrix product.

    Points whose winner is within that product's numerical error of a rival are settled by
    ``squared_distances``, so both always agree.
    """
    norms = np.einsum("ij,ij->i", centres, centres)
    scores = (-2 * centres) @ block
    scores += norms[:, None]
    error = (
        16
        * (len(block) + 2)
        * np.finfo(float).eps
        * (np.einsum("ij,ij->j", block, block) + norms.max())
    )
    contenders = (scores <= scores.min(axis=0) + error).view(np.uint8)
    positions = _cluster_indices(len(centres))
    labels = (contenders * positions).sum(axis=0, dtype=positions.dtype).astype(np.intp)
    unsure = np.flatnonzero(contenders.sum(axis=0, dtype=positions.dtype) != 1)
    if len(unsure):
        labels[unsure] = squared_distances(block[:, unsure], centres).argmin(axis=0)
    return labels


def sq_distance_to_assigned(
    block: Block, centres: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return each point's squared distance to the centre that ``labels`` names for it."""
    total = np.zeros(block.shape[1])
    for values, coordinates in zip(block, centres.T, strict=True):
        total += np.square(values - coordinates.take(labels))
    return total


def cluster_sums(
    block: Block, labels: np.ndarray, k: int, weights: np.ndarray | None = None
) -> np.ndarray:
    """Return ``k x (1 + width)`` totals: each cluster's weight, then its weighted coordinate sums."""
    positions = _cluster_indices(k)
    members = (labels.astype(positions.dtype) == positions).astype(float)
    if weights is not None:
        members *= weights
    return np.column_stack([members.sum(axis=1), members @ block.T])


def update_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Move each centre to the mean that ``cluster_sums`` found for it; a centre without points stays."""
    return np.divide(
        sums[:, 1:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
    )


def silhouettes(
    to_clusters: np.ndarray, labels: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each point's silhouette from its ``k x n`` mean distances to all members of each cluster.

    The mean for its own cluster includes the point itself, and is corrected here. A point that is alone
    in its cluster scores 0.
    """
    is_own = labels == np.arange(len(sizes))[:, None]
    n_own = sizes.take(labels)
    inside = (
        to_clusters[labels, np.arange(len(labels))] * n_own / np.maximum(n_own - 1, 1)
    )
    outside = np.where(is_own, np.inf, to_clusters).min(axis=0)
    scored = (n_own > 1) & (inside != outside)
    return np.divide(
        outside - inside,
        np.maximum(inside, outside),
        out=np.zeros(len(labels)),
        where=scored,
    )


@dataclass(frozen=True, eq=False)
class Moments:
    """Size, mean and per-feature squared deviations of ``k`` clusters. Partial results merge with ``+``."""

    sizes: np.ndarray
    means: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, block: Block, labels: np.ndarray | None = None, k: int = 1) -> Self:
        """Summarise a block by label, or as a whole without labels.

        Deviations are taken from a member of each cluster. That avoids cancellation far from the
        origin, and gives identical points a cost of exactly 0.
        """
        labels = np.zeros(block.shape[1], dtype=np.intp) if labels is None else labels
        sizes = np.bincount(labels, minlength=k)
        means, squares = np.zeros((2, k, len(block)))
        for feature, values in enumerate(block):
            pivots = np.zeros(k)
            pivots[labels] = values
            gaps = values - pivots.take(labels)
            shifts = np.bincount(labels, gaps, k) / np.maximum(sizes, 1)
            means[:, feature] = pivots + shifts
            squares[:, feature] = np.bincount(
                labels, np.square(gaps - shifts.take(labels)), k
            )
        return cls(sizes, means, squares)

    def __add__(self, other: Self) -> "Moments":
        sizes = self.sizes + other.sizes
        share = (other.sizes / np.maximum(sizes, 1))[:, None]
        gaps = other.means - self.means
        between = self.sizes[:, None] * share * gaps * gaps
        return Moments(
            sizes, self.means + share * gaps, self.squares + other.squares + between
        )

    def only(self, clusters: list[int] | np.ndarray) -> "Moments":
        """Keep the clusters at the given positions, or those of a mask."""
        return Moments(
            self.sizes[clusters], self.means[clusters], self.squares[clusters]
        )

    def costs(self, centres: np.ndarray | None = None) -> np.ndarray:
        """Return each cluster's summed squared distance to its centre, by default its mean."""
        about_means = self.squares.sum(axis=1)
        if centres is None:
            return about_means
        return about_means + self.sizes * np.square(self.means - centres).sum(axis=1)

    def variances(self) -> np.ndarray:
        """Return each cluster's mean squared distance to its mean."""
        return self.costs() / np.maximum(self.sizes, 1)


def _cluster_indices(k: int) -> np.ndarray:
    """The numbers below ``k`` as a column of the narrowest type, on which NumPy is fastest."""
    return np.arange(k, dtype=np.min_scalar_type(k))[:, None]
