"""Estimate the silhouette on unsquared distances (Rousseeuw, 1987) in linear time, with guaranteed error bounds.

Mean unsquared distances cannot be derived from a cluster's mean. Instead, each cluster is partitioned into small
cells, rows are aggregated per cell, and each row is compared with the cells rather than with every other row.

A row's mean distance to a cell is between ``d`` and ``sqrt(d**2 + variance)``, where ``d`` is its distance to the
cell's mean. This bounds every silhouette score, and cells are added until the bounds are within the tolerance.
"""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from offcentre import limits
from offcentre.functions import kernels
from offcentre.functions.kernels import Block, Moments
from offcentre.model import ClusterModel
from offcentre.operators.kmeans import SEED
from offcentre.operators.points import PointBlocks
from offcentre.operators.seeding import (
    CandidateCentres,
    summarise_cells,
    sample_candidates,
)
from offcentre.sources.local import create_local_dataframe

TOLERANCE = 0.02

_INITIAL_SAMPLE_SIZE = 48
_DISTANCES_PER_BATCH = 1 << 16


def estimate_plain_silhouette(
    df: DataFrame, model: ClusterModel, tolerance: float = TOLERANCE, seed: int = SEED
) -> DataFrame:
    """Return ``cluster_no``, exact ``n_rows`` and the mean ``silhouette`` of each non-empty cluster.

    The true mean lies between ``at_least`` and ``at_most``, and both are within ``tolerance`` of the estimate.
    Raises ``ValueError`` if meeting the tolerance would require more than ``limits.SUMMARY_CELLS`` cells.
    """
    with PointBlocks.by_label(df, model.features, model.label) as points:
        all_moments = points.totals(
            [(cluster_no, Moments.of) for cluster_no in range(model.k)]
        )
        clusters = {
            cluster_no: moments
            for cluster_no, moments in enumerate(all_moments)
            if moments is not None
        }
        null_scores = [[None] * 3] * len(clusters)
        scores = (
            _compute_score_bounds(points, clusters, tolerance, seed)
            if len(clusters) > 1
            else null_scores
        )
    records = [
        (cluster_no, moments.sizes[0], *score)
        for (cluster_no, moments), score in zip(clusters.items(), scores, strict=True)
    ]
    schema = "cluster_no int, n_rows bigint, at_least double, silhouette double, at_most double"
    return create_local_dataframe(df.sparkSession, records, schema)


def _compute_score_bounds(
    points: PointBlocks, clusters: Mapping[int, Moments], tolerance: float, seed: int
) -> np.ndarray:
    """Return each cluster's lower bound, estimate and upper bound, doubling the cell count until they converge."""
    sizes = np.array([moments.sizes[0] for moments in clusters.values()])
    initial_centres = [
        CandidateCentres(cluster_no, moments.means, seed)
        for cluster_no, moments in clusters.items()
    ]
    candidates = sample_candidates(points, initial_centres, _INITIAL_SAMPLE_SIZE)
    while (
        n_cells := max(len(centres.places) for centres in candidates)
    ) <= limits.SUMMARY_CELLS // 2:
        candidates = sample_candidates(
            points, candidates, max(n_cells, _INITIAL_SAMPLE_SIZE)
        )
        cell_moments = [
            summary.moments for summary in summarise_cells(points, candidates)
        ]
        sums = points.totals(
            [
                (cluster_no, partial(_score_sums, index, cell_moments, sizes))
                for index, cluster_no in enumerate(clusters)
            ]
        )
        scores = np.array(sums) / sizes[:, None]
        if np.diff(scores).max() <= tolerance or not any(
            moments.costs().any() for moments in cell_moments
        ):
            return scores
    raise ValueError(
        f"A tolerance of {tolerance} cannot be proven with {limits.SUMMARY_CELLS} cells per cluster."
    )


def _score_sums(
    own: int, clusters: Sequence[Moments], sizes: np.ndarray, block: Block
) -> np.ndarray:
    totals = np.zeros(3)
    batch_size = max(
        1, _DISTANCES_PER_BATCH // max(len(cells.sizes) for cells in clusters)
    )
    for start in range(0, block.shape[1], batch_size):
        distances = np.stack(
            [
                _mean_distance_bounds(block[:, start : start + batch_size], cells)
                for cells in clusters
            ],
            axis=1,
        )
        # Swap the intra-cluster bounds: the silhouette is lowest when the intra-cluster distance is highest.
        distances[:, own] = distances[::-1, own]
        totals += [
            kernels.silhouettes(matrix, np.full(matrix.shape[1], own), sizes).sum()
            for matrix in distances
        ]
    return totals


def _mean_distance_bounds(block: Block, cells: Moments) -> np.ndarray:
    """Return a lower bound, an estimate and an upper bound of each point's mean distance to the rows in ``cells``.

    Only variance orthogonal to the point-to-cell direction adds to a mean distance. The estimate assumes isotropy.
    """
    sq_dists = kernels.squared_distances(block, cells.means)
    weights = cells.sizes / cells.sizes.sum()
    orthogonal_variances = (
        fraction * cells.variances()[:, None] for fraction in (0, 1 - 1 / len(block), 1)
    )
    return np.stack(
        [weights @ np.sqrt(sq_dists + variances) for variances in orthogonal_variances]
    )
