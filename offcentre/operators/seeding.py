"""Initialise k-means centres with k-means|| (Bahmani et al., 2012).

Each of a few full passes samples points, weighted by squared distance to the current candidates, so a cluster
with no nearby candidate is sampled regardless of its size or location. A final pass computes the exact count
and mean of the points nearest to each candidate. Only those summaries, about a dozen per centre, are
collected and reduced to k.
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from typing import Self

import numpy as np

from offcentre.functions import kernels
from offcentre.functions.kernels import Block, Moments
from offcentre.operators.points import Points

# The number of sampling passes, and the number of candidates sampled per centre in each pass.
SAMPLING_PASSES = 3
OVERSAMPLING_FACTOR = 4

# Restarts when reducing the candidates to k centres (the lowest-cost one is kept), and max iterations per restart.
N_ATTEMPTS = 3
CELL_ITERATIONS = 30


@dataclass(frozen=True, eq=False)
class CandidateCentres:
    """The candidate centres for one group of points, and the random seed used to sample more."""

    group: int
    places: np.ndarray
    seed: int


@dataclass(frozen=True, eq=False)
class CellSummaries:
    """The moments (size, mean and dispersion) of a group's points in each candidate's Voronoi cell."""

    moments: Moments

    def starting_centres(
        self, k: int, seed: int, attempts: int = N_ATTEMPTS
    ) -> np.ndarray:
        """Reduce the cells to ``k`` initial centres, or to one per cell if there are fewer than ``k`` cells."""
        rng = np.random.default_rng([abs(seed), k])
        return min(
            (self.settled(self._spread_out(k, rng)) for _ in range(attempts)),
            key=self._cost,
        )

    def settled(self, centres: np.ndarray) -> np.ndarray:
        """Refine the centres by running Lloyd's algorithm on the cell means, weighted by cell size."""
        block = self.moments.means.T
        for _ in range(CELL_ITERATIONS):
            sums = kernels.cluster_sums(
                block,
                kernels.nearest_centre(block, centres),
                len(centres),
                self.moments.sizes,
            )
            centres, previous = kernels.update_centres(centres, sums), centres
            if np.array_equal(centres, previous):
                break
        return centres

    def _spread_out(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Select up to ``k`` cell means with greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
        means = self.moments.means
        sizes = self.moments.sizes
        selected = list(_sample_weighted_indices(sizes, 1, rng))
        min_sq_dists = kernels.squared_distances(means.T, means[selected])[0]
        while len(selected) < k and min_sq_dists.any():
            trials = _sample_weighted_indices(
                sizes * min_sq_dists, 2 + int(math.log(k)), rng
            )
            trial_sq_dists = np.minimum(
                min_sq_dists, kernels.squared_distances(means.T, means[trials])
            )
            best = (trial_sq_dists @ sizes).argmin()
            selected.append(trials[best])
            min_sq_dists = trial_sq_dists[best]
        return means[selected]

    def _cost(self, centres: np.ndarray) -> float:
        return (
            kernels.squared_distances(self.moments.means.T, centres).min(axis=0)
            @ self.moments.sizes
        )


@dataclass(frozen=True, eq=False)
class DistinctPoints:
    """Up to ``limit`` distinct points, used to check whether a group has at least that many."""

    block: Block
    limit: int

    @classmethod
    def of(cls, block: Block, limit: int) -> Self:
        unseen = np.ones(block.shape[1], dtype=bool)
        indices = []
        while len(indices) < limit and unseen.any():
            indices.append(unseen.argmax())
            unseen &= (block != block[:, indices[-1:]]).any(axis=0)
        return cls(block[:, indices], limit)

    def __add__(self, other: Self) -> Self:
        return self.of(np.hstack([self.block, other.block]), self.limit)

    def __len__(self) -> int:
        return self.block.shape[1]


def describe_groups(points: Points, groups: Sequence[int]) -> dict[int, Moments]:
    """Return the moments of each group; raise if a group is empty or its cost is not finite."""
    group_moments = points.totals([(group, Moments.of) for group in groups])
    if any(moments is None for moments in group_moments):
        raise ValueError("There are no usable rows to train on.")
    if not all(np.isfinite(moments.costs()).all() for moments in group_moments):
        raise ValueError(
            "Features must be finite, and small enough for their squares to be added up."
        )
    return dict(zip(groups, group_moments, strict=True))


def collect_distinct_points(
    points: Points, groups: Sequence[int], limit: int
) -> dict[int, DistinctPoints]:
    """Return up to ``limit`` distinct points from each non-empty group."""
    distinct_points = points.totals(
        [(group, partial(DistinctPoints.of, limit=limit)) for group in groups]
    )
    return dict(zip(groups, distinct_points, strict=True))


def init_cells(
    points: Points, initial_candidates: Sequence[CandidateCentres], k: int
) -> list[CellSummaries]:
    """Run k-means|| per candidate set in shared passes. Gives at least ``k`` cells, given ``k`` distinct points."""
    candidates, active_indices = list(initial_candidates), list(
        range(len(initial_candidates))
    )
    for pass_no in count(1):
        updated_candidates = sample_candidates(
            points, [candidates[i] for i in active_indices], OVERSAMPLING_FACTOR * k
        )
        # Extra passes are needed when a pass samples only duplicates of a few points.
        pending_indices = [
            i
            for i, updated in zip(active_indices, updated_candidates, strict=True)
            if len(updated.places) > len(candidates[i].places)
            and (pass_no < SAMPLING_PASSES or len(updated.places) <= k)
        ]
        for i, updated in zip(active_indices, updated_candidates, strict=True):
            candidates[i] = updated
        if not (active_indices := pending_indices):
            return summarise_cells(points, candidates)


def sample_candidates(
    points: Points, candidate_sets: Sequence[CandidateCentres], n: int
) -> list[CandidateCentres]:
    """Sample up to ``n`` more points per set in one pass, weighted by squared distance to the nearest candidate."""
    samples = points.totals(
        [
            (candidates.group, partial(_Draw.of, candidates, n))
            for candidates in candidate_sets
        ]
    )
    return [
        (
            candidates
            if sample is None
            else replace(
                candidates,
                places=np.vstack([candidates.places, np.unique(sample.points, axis=0)]),
            )
        )
        for candidates, sample in zip(candidate_sets, samples, strict=True)
    ]


def summarise_cells(
    points: Points, candidate_sets: Sequence[CandidateCentres]
) -> list[CellSummaries | None]:
    """Aggregate all points by nearest candidate, in one pass. An empty group gives None."""
    cell_moments = points.totals(
        [
            (candidates.group, partial(_compute_cell_moments, candidates.places))
            for candidates in candidate_sets
        ]
    )
    return [
        moments and CellSummaries(moments.only(moments.sizes > 0))
        for moments in cell_moments
    ]


@dataclass(frozen=True, eq=False)
class _Draw:
    """A weighted reservoir sample: the ``n`` points with the smallest exponential keys (rate = squared distance).

    This samples without replacement and needs no total weight. Partial samples can be merged in any order.
    """

    points: np.ndarray
    log_times: np.ndarray
    n: int

    @classmethod
    def of(cls, candidates: CandidateCentres, n: int, block: Block) -> "_Draw":
        """Sample from one block. The seed includes the block's checksum, so task retries are deterministic."""
        sq_dists = kernels.sq_distance_to_assigned(
            block, candidates.places, kernels.nearest_centre(block, candidates.places)
        )
        rng = np.random.default_rng(
            [abs(candidates.seed), len(candidates.places), zlib.crc32(block.tobytes())]
        )
        nonzero_indices = np.flatnonzero(sq_dists)
        return cls(
            block.T[nonzero_indices], -rng.gumbel(np.log(sq_dists[nonzero_indices])), n
        )._first()

    def __add__(self, other: Self) -> "_Draw":
        points = np.vstack([self.points, other.points])
        log_times = np.hstack([self.log_times, other.log_times])
        return _Draw(points, log_times, self.n)._first()

    def _first(self) -> "_Draw":
        selected = np.argsort(self.log_times)[: self.n]
        return _Draw(self.points[selected], self.log_times[selected], self.n)


def _compute_cell_moments(places: np.ndarray, block: Block) -> Moments:
    return Moments.of(block, kernels.nearest_centre(block, places), len(places))


def _sample_weighted_indices(
    weights: np.ndarray, n: int, rng: np.random.Generator
) -> np.ndarray:
    cumulative_weights = np.cumsum(weights)
    return np.searchsorted(
        cumulative_weights, rng.random(n) * cumulative_weights[-1], side="right"
    )
