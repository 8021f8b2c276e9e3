"""Train clustering models with a fixed k or with k selected by silhouette score.

All input features must be finite; use ``screening`` to quarantine invalid rows first.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from offcentre.functions.features import (
    ColumnFeatures,
    Features,
    FeatureSpec,
    as_features,
)
from offcentre.functions.kernels import Moments
from offcentre.model import Algorithm, ClusterModel
from offcentre.operators.bisecting import grow_trees
from offcentre.operators.kmeans import SEED, Fit, init_random_centres, run_lloyd
from offcentre.operators.points import DEFAULT_GROUP, PointBlocks
from offcentre.operators.quality import (
    ClusteringMetrics,
    evaluate_clusterings,
    compute_cluster_moments,
)
from offcentre.operators.seeding import CandidateCentres, describe_groups, init_cells
from offcentre.sources.local import create_local_dataframe

log = logging.getLogger(__name__)

# Default values of k for a sweep: 3 to 10 inclusive.
K_RANGE = range(3, 11)

_SWEEP_SCHEMA = (
    "k int, centres array<array<double>>, "
    "tree_nodes array<struct<node_no: int, centre: array<double>, cluster_no: int>>, "
    "cost double, silhouette double, is_best boolean"
)


@dataclass(frozen=True, eq=False)
class SweepResult:
    """One model per requested k, each with its cost and silhouette score on the training data."""

    models: Mapping[int, ClusterModel]
    qualities: Mapping[int, ClusteringMetrics]

    @property
    def scores(self) -> dict[int, float | None]:
        return {k: metrics.silhouette for k, metrics in self.qualities.items()}

    @property
    def best_k(self) -> int:
        """The k with the highest silhouette score. Raises ``ValueError``, listing the scores, if none is positive."""
        if (k := select_best_key(self.scores)) is None:
            raise ValueError(
                f"No number of clusters has a positive silhouette: {self.scores}"
            )
        return k

    @property
    def winner(self) -> ClusterModel:
        return self.models[self.best_k]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per k with its model, ``cost``, ``silhouette`` and ``is_best``."""
        best_k = select_best_key(self.scores)
        records = [
            (
                k,
                model.centres,
                model.tree and model.tree.nodes(),
                metrics.cost,
                metrics.silhouette,
                k == best_k,
            )
            for (k, model), metrics in zip(
                self.models.items(), self.qualities.values(), strict=True
            )
        ]
        return create_local_dataframe(spark, records, _SWEEP_SCHEMA)


def select_best_key[Key](scores: Mapping[Key, float | None]) -> Key | None:
    """Return the key with the highest score, or None if no score is positive. Ties go to the smallest key."""
    positive_keys = [
        key for key, score in scores.items() if score is not None and score > 0
    ]
    return min(positive_keys, key=lambda key: (-scores[key], key), default=None)


def fit(
    rows: DataFrame, features: FeatureSpec, algorithm: str, k: int, seed: int = SEED
) -> tuple[ClusterModel, Moments]:
    """Train a model with ``k`` clusters and return it with its per-cluster moments."""
    features, algorithm = _validate_training_inputs(rows, features, algorithm, [k])
    with PointBlocks.of(rows, features) as points:
        (model,) = _fit_per_k(points, features, algorithm, [k], seed)
        return model, compute_cluster_moments(points, [model])[0]


def sweep_k(
    rows: DataFrame,
    features: FeatureSpec,
    algorithm: str,
    ks: Sequence[int] = K_RANGE,
    seed: int = SEED,
) -> SweepResult:
    """Train and evaluate a model for each k in ``ks``, using the same number of data passes as a single model."""
    features, algorithm = _validate_training_inputs(rows, features, algorithm, ks)
    with PointBlocks.of(rows, features) as points:
        return score_candidates(
            points,
            dict(
                zip(ks, _fit_per_k(points, features, algorithm, ks, seed), strict=True)
            ),
        )


def score_candidates(
    points: PointBlocks, models: Mapping[int, ClusterModel]
) -> SweepResult:
    """Evaluate trained models, keyed by their requested k."""
    sweep = SweepResult(
        models,
        dict(
            zip(
                models, evaluate_clusterings(points, list(models.values())), strict=True
            )
        ),
    )
    log.info(
        "Silhouette by k: %s. Best k: %s.", sweep.scores, select_best_key(sweep.scores)
    )
    return sweep


def fit_per_seed(
    rows: DataFrame, features: Features, k: int, seeds: Sequence[int]
) -> dict[int, tuple[ClusterModel, float]]:
    """Train k-means once per seed in shared data passes, and return each seed's model and cost.

    Each seed samples its own candidate centres and uses a single initialisation, so the runs are independent.
    """
    with PointBlocks.of(rows, features) as points:
        mean = describe_groups(points, [DEFAULT_GROUP])[DEFAULT_GROUP].means
        seed_cells = zip(
            seeds,
            init_cells(
                points,
                [CandidateCentres(DEFAULT_GROUP, mean, seed) for seed in seeds],
                k,
            ),
            strict=True,
        )
        fits = run_lloyd(
            points,
            [
                Fit(cells.starting_centres(k, seed, attempts=1))
                for seed, cells in seed_cells
            ],
        )
        return {
            seed: (
                ClusterModel(features, fitted.centres),
                float(sum(sorted(moments.costs(fitted.centres)))),
            )
            for seed, fitted, moments in zip(
                seeds, fits, compute_cluster_moments(points, fits), strict=True
            )
        }


def fit_feature_subsets(
    rows: DataFrame, subsets: Sequence[Sequence[str]], k: int, seed: int = SEED
) -> list[tuple[ClusterModel, ClusteringMetrics]]:
    """Train and evaluate k-means on each subset of feature columns, sharing a single scan of the input."""
    feature_cols = list(dict.fromkeys(name for subset in subsets for name in subset))
    subset_indices = [
        [feature_cols.index(name) for name in subset] for subset in subsets
    ]
    all_points = PointBlocks.of(rows, ColumnFeatures(feature_cols))
    with all_points.regrouped(
        lambda block: enumerate(block[indices] for indices in subset_indices)
    ) as points:
        fits = run_lloyd(
            points,
            init_random_centres(
                points, describe_groups(points, range(len(subsets))), [k], seed
            ),
        )
        return [
            (ClusterModel(ColumnFeatures(subset), fitted.centres), metrics)
            for subset, fitted, metrics in zip(
                subsets, fits, evaluate_clusterings(points, fits), strict=True
            )
        ]


def _validate_training_inputs(
    rows: DataFrame, features: FeatureSpec, algorithm: str, ks: Sequence[int]
) -> tuple[Features, Algorithm]:
    algorithm = Algorithm.named(algorithm)
    features = as_features(features)
    if not ks or min(ks) < 2:
        raise ValueError(f"The number of clusters must be at least 2, not {list(ks)}.")
    features.check(rows.schema)
    return features, algorithm


def _fit_per_k(
    points: PointBlocks,
    features: Features,
    algorithm: Algorithm,
    ks: Sequence[int],
    seed: int,
) -> list[ClusterModel]:
    if algorithm is Algorithm.BISECTING:
        return [
            ClusterModel.of_tree(features, tree)
            for tree in grow_trees(points, ks, seed)
        ]
    initial_fits = init_random_centres(
        points, describe_groups(points, [DEFAULT_GROUP]), ks, seed
    )
    return [
        ClusterModel(features, fitted.centres)
        for fitted in run_lloyd(points, initial_fits)
    ]
