"""Refit a trained k-means model while keeping its cluster numbers stable."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from offcentre.functions.kernels import Moments
from offcentre.model import ClusterModel
from offcentre.operators.kmeans import MAX_ITERATIONS, SEED, Fit, run_lloyd
from offcentre.operators.points import DEFAULT_GROUP, PointBlocks
from offcentre.operators.quality import compute_cluster_moments, count_by_radius
from offcentre.operators.seeding import (
    CandidateCentres,
    summarise_cells,
    sample_candidates,
)


@dataclass(frozen=True, eq=False)
class RefitResult:
    """A refitted model and the number of iterations run over the full dataset."""

    model: ClusterModel
    iterations: int


def refit_warm_start(df: DataFrame, model: ClusterModel) -> tuple[RefitResult, Moments]:
    """Run k-means initialised with the model's centres. Also returns the moments of each final cluster."""
    with PointBlocks.of(df, model.features) as points:
        (fit,) = run_lloyd(points, [Fit(model.centres)])
        return _to_refit_result(model, fit), compute_cluster_moments(points, [fit])[0]


def refit_trimmed(
    df: DataFrame, model: ClusterModel, radius: float
) -> tuple[RefitResult, np.ndarray]:
    """Like ``refit_warm_start``, but exclude rows beyond ``radius`` in each iteration.

    Also returns the row counts within and beyond the radius for each final centre.
    """
    with PointBlocks.of(df, model.features) as points:
        (fit,) = run_lloyd(points, [Fit(model.centres)], trim_radius=radius)
        return _to_refit_result(model, fit), count_by_radius(points, [fit], radius)[0]


def refit_approximate(
    df: DataFrame,
    model: ClusterModel,
    cells_per_centre: int = 32,
    tolerance: float = 1e-4,
    seed: int = SEED,
) -> tuple[RefitResult, Moments]:
    """Approximate ``refit_warm_start`` in about four scans, without caching the table.

    Two scans aggregate all rows into small cells, on which the centres mostly converge. Further scans refine
    the centres until the next relative cost reduction would be at most ``tolerance``. The moments are exact.
    """
    points = PointBlocks.of(df, model.features)
    candidates = sample_candidates(
        points,
        [CandidateCentres(DEFAULT_GROUP, model.centres, seed)],
        cells_per_centre * model.k,
    )
    (cells,) = summarise_cells(points, candidates)
    fit = Fit(cells.settled(model.centres) if cells else model.centres)
    while True:
        (moments,) = compute_cluster_moments(points, [fit])
        cost = moments.costs(fit.centres).sum()
        if (
            cost - moments.costs().sum() <= tolerance * cost
            or fit.iterations == MAX_ITERATIONS
        ):
            return _to_refit_result(model, fit), moments
        centres = np.where(moments.sizes[:, None] > 0, moments.means, fit.centres)
        fit = Fit(centres, iterations=fit.iterations + 1)


def _to_refit_result(model: ClusterModel, fit: Fit) -> RefitResult:
    return RefitResult(ClusterModel(model.features, fit.centres), fit.iterations)
