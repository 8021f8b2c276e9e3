"""Cluster sizes, costs and silhouette scores for multiple clusterings, computed in shared passes.

The silhouette uses squared distances. A point's mean squared distance to a cluster is its squared
distance to the cluster's mean plus the cluster's variance, so no pairwise distances are needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np

from offcentre.functions import kernels
from offcentre.functions.kernels import Block, Moments
from offcentre.model import ClusterModel
from offcentre.operators.kmeans import Fit
from offcentre.operators.points import DEFAULT_GROUP, Points

type Clustering = Fit | ClusterModel


@dataclass(frozen=True, eq=False)
class ClusteringMetrics:
    """Evaluation metrics for a clustering. The silhouette is None with fewer than two non-empty clusters."""

    n_rows: int
    cost: float
    silhouette: float | None


def compute_cluster_moments(
    points: Points, clusterings: Sequence[Clustering]
) -> list[Moments]:
    """Return the per-cluster moments (size, mean and dispersion) of each clustering, in one pass."""
    totals = points.totals(
        [
            (_get_group(clustering), partial(_compute_block_moments, clustering))
            for clustering in clusterings
        ]
    )
    return [
        (
            _compute_block_moments(
                clustering, np.empty((clustering.centres.shape[1], 0))
            )
            if moments is None
            else moments
        )
        for clustering, moments in zip(clusterings, totals, strict=True)
    ]


def evaluate_clusterings(
    points: Points, clusterings: Sequence[Clustering]
) -> list[ClusteringMetrics]:
    """Return the cost and mean silhouette of each clustering, in two passes."""
    return _compute_metrics(
        points, clusterings, compute_cluster_moments(points, clusterings)
    )


def evaluate_detectors(
    points: Points, models: Sequence[ClusterModel], radius: float
) -> list[tuple[ClusteringMetrics, int]]:
    """Evaluate models by nearest-centre assignment, counting points beyond ``radius`` in the same two passes."""
    totals = points.totals(
        [(DEFAULT_GROUP, partial(_Tally.of, model.centres, radius)) for model in models]
    )
    if None in totals:
        return [(ClusteringMetrics(0, 0.0, None), 0) for _ in models]
    model_metrics = _compute_metrics(
        points,
        [model.flattened() for model in models],
        [stats.moments for stats in totals],
    )
    return [
        (metrics, stats.n_beyond)
        for metrics, stats in zip(model_metrics, totals, strict=True)
    ]


def count_by_radius(
    points: Points, clusterings: Sequence[Clustering], radius: float
) -> list[np.ndarray]:
    """Return ``k x 2`` counts per clustering: points within and beyond ``radius``, grouped by nearest centre."""
    totals = points.totals(
        [
            (
                _get_group(clustering),
                partial(_count_block_by_radius, clustering.centres, radius),
            )
            for clustering in clusterings
        ]
    )
    return [
        np.zeros((clustering.k, 2), dtype=int) if counts is None else counts
        for clustering, counts in zip(clusterings, totals, strict=True)
    ]


def _compute_metrics(
    points: Points,
    clusterings: Sequence[Clustering],
    cluster_moments: Sequence[Moments],
) -> list[ClusteringMetrics]:
    moments = dict(zip(clusterings, cluster_moments, strict=True))
    scorable = [
        clustering
        for clustering in moments
        if np.count_nonzero(moments[clustering].sizes) > 1
    ]
    sums = points.totals(
        [
            (
                _get_group(clustering),
                partial(_sum_silhouettes, clustering, moments[clustering]),
            )
            for clustering in scorable
        ]
    )
    scores = {
        clustering: float(total / moments[clustering].sizes.sum())
        for clustering, total in zip(scorable, sums, strict=True)
    }
    return [
        ClusteringMetrics(
            int(moments[clustering].sizes.sum()),
            float(moments[clustering].costs(clustering.centres).sum()),
            scores.get(clustering),
        )
        for clustering in clusterings
    ]


@dataclass(frozen=True, eq=False)
class _Tally:
    """A partial aggregate: moments by nearest centre, and the total number of points beyond a radius."""

    moments: Moments
    n_beyond: int

    @classmethod
    def of(cls, centres: np.ndarray, radius: float, block: Block) -> Self:
        labels = kernels.nearest_centre(block, centres)
        is_anomaly = (
            kernels.sq_distance_to_assigned(block, centres, labels) > radius * radius
        )
        return cls(Moments.of(block, labels, len(centres)), int(is_anomaly.sum()))

    def __add__(self, other: Self) -> "_Tally":
        return _Tally(self.moments + other.moments, self.n_beyond + other.n_beyond)


def _get_group(clustering: Clustering) -> int:
    return clustering.group if isinstance(clustering, Fit) else DEFAULT_GROUP


def _compute_block_moments(clustering: Clustering, block: Block) -> Moments:
    return Moments.of(block, clustering.label(block), clustering.k)


def _count_block_by_radius(
    centres: np.ndarray, radius: float, block: Block
) -> np.ndarray:
    labels = kernels.nearest_centre(block, centres)
    is_anomaly = (
        kernels.sq_distance_to_assigned(block, centres, labels) > radius * radius
    )
    return np.bincount(2 * labels + is_anomaly, minlength=2 * len(centres)).reshape(
        -1, 2
    )


def _sum_silhouettes(clustering: Clustering, clusters: Moments, block: Block) -> float:
    mean_sq_dists = kernels.squared_distances(block, clusters.means)
    mean_sq_dists += np.where(clusters.sizes > 0, clusters.variances(), np.inf)[:, None]
    return kernels.silhouettes(
        mean_sq_dists, clustering.label(block), clusters.sizes
    ).sum()
