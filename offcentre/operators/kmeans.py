"""Batched k-means training for multiple models.

Each iteration is a single aggregation over the points that updates all unconverged fits, such as the eight
values of k in a sweep, several seeds, the splits of one tree level, or one model per site.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from offcentre.functions import kernels
from offcentre.functions.kernels import Block, Moments
from offcentre.operators.points import DEFAULT_GROUP, Points
from offcentre.operators.seeding import N_ATTEMPTS, CandidateCentres, init_cells

# Training defaults: random seed, iteration limit and convergence tolerance on centre movement.
SEED = 1
MAX_ITERATIONS = 20
TOLERANCE = 1e-4


@dataclass(frozen=True, eq=False)
class Fit:
    """Centres for one group of points, and the number of iterations run so far."""

    centres: np.ndarray
    group: int = DEFAULT_GROUP
    iterations: int = 0

    @property
    def k(self) -> int:
        return len(self.centres)

    def label(self, block: Block) -> np.ndarray:
        return kernels.nearest_centre(block, self.centres)


def init_random_centres(
    points: Points,
    groups: Mapping[int, Moments],
    k_values: Sequence[int],
    seed: int = SEED,
    attempts: int = N_ATTEMPTS,
) -> list[Fit]:
    """Return an initial fit for every group and k, ordered by group then k. All fits share each pass over the data."""
    candidates = [
        CandidateCentres(group, moments.means, seed)
        for group, moments in groups.items()
    ]
    group_cells = zip(
        groups, init_cells(points, candidates, max(k_values)), strict=True
    )
    return [
        Fit(cells.starting_centres(k, seed, attempts), group)
        for group, cells in group_cells
        for k in k_values
    ]


def run_lloyd(
    points: Points,
    initial_fits: Sequence[Fit],
    *,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    trim_radius: float | None = None,
) -> list[Fit]:
    """Run Lloyd's algorithm from each initial fit. Centre order is preserved, so cluster numbers are stable.

    Each fit converges independently, after the first iteration in which no centre moves more than
    ``tolerance``. If ``trim_radius`` is set, points further than that from their centre are excluded
    from the update.
    """
    fits = list(initial_fits)
    active = list(range(len(fits)))
    for _ in range(max_iterations):
        aggregations = [
            (fits[idx].group, partial(_assign_and_sum, fits[idx].centres, trim_radius))
            for idx in active
        ]
        unconverged = []
        for idx, sums in zip(active, points.totals(aggregations), strict=True):
            previous = fits[idx]
            centres = (
                previous.centres
                if sums is None
                else kernels.update_centres(previous.centres, sums)
            )
            fits[idx] = Fit(centres, previous.group, previous.iterations + 1)
            if np.linalg.norm(centres - previous.centres, axis=1).max() > tolerance:
                unconverged.append(idx)
        if not (active := unconverged):
            break
    return fits


def _assign_and_sum(
    centres: np.ndarray, trim_radius: float | None, block: Block
) -> np.ndarray:
    """Assign each point to its nearest centre and return the resulting ``cluster_sums``."""
    labels = kernels.nearest_centre(block, centres)
    if trim_radius is None:
        return kernels.cluster_sums(block, labels, len(centres))
    inliers = (
        kernels.sq_distance_to_assigned(block, centres, labels)
        <= trim_radius * trim_radius
    )
    return kernels.cluster_sums(block, labels, len(centres), inliers)
