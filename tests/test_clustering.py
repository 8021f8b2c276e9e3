"""Tests for training on edge-case inputs and for parity with Spark MLlib."""

import numpy as np
import pytest
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pytest import approx

from offcentre import Algorithm, ClusterModel, ColumnFeatures, Detector, limits
from offcentre.operators.mllib import from_mllib, sweep_k_with_mllib
from offcentre.operators.plain_silhouette import estimate_plain_silhouette
from offcentre.operators.scoring import with_cluster
from offcentre.operators.silhouette import mean_silhouette, with_silhouette
from offcentre.operators.training import select_best_key, fit, sweep_k
from offcentre.sources.local import create_local_dataframe
from offcentre.sources.tables import MEASUREMENT_FIELDS, MEASUREMENTS, read_finite_rows
from tests import brute_force as brute

XY_FEATURES = ColumnFeatures(["x", "y"])

parametrize_algorithms = pytest.mark.parametrize("algorithm", list(Algorithm))


def table(spark, points):
    return create_local_dataframe(
        spark, np.asarray(points, dtype=float), "x double, y double"
    )


@parametrize_algorithms
def test_centre_count_is_capped_by_distinct_points(spark, algorithm):
    model, clusters = fit(
        table(spark, [(0.1, 0.3)] * 7 + [(5, 5)] * 3), XY_FEATURES, algorithm, k=5
    )
    assert np.sort(model.centres, axis=0) == approx(np.array([[0.1, 0.3], [5, 5]]))
    assert sorted(clusters.sizes) == [3, 7]


@parametrize_algorithms
def test_rare_points_among_duplicates_get_own_centres(spark, algorithm):
    points = [(-1, 0)] * 30_000 + [(1, 0)] * 30_000 + [(-1, 1e-6), (1, 1e-6)]
    _, clusters = fit(table(spark, points), XY_FEATURES, algorithm, k=4)
    assert sorted(clusters.sizes) == [1, 1, 30_000, 30_000]


def test_finds_small_distant_cluster(spark, any_limits):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(50_000, 2)), rng.normal(1000, size=(3, 2))])
    _, clusters = fit(table(spark, points), XY_FEATURES, "kmeans", k=2)
    assert sorted(clusters.sizes) == [3, 50_000]


def test_finds_small_cluster_at_mean_for_any_seed(spark):
    centres = np.repeat([(-50, 0), (50, 0), (0, 0)], [150_000, 150_000, 20], axis=0)
    df = table(
        spark, centres + np.random.default_rng(0).normal(0, 0.1, size=centres.shape)
    )
    for seed in range(4):
        _, clusters = fit(df, XY_FEATURES, "kmeans", k=3, seed=seed)
        assert sorted(clusters.sizes) == [20, 150_000, 150_000]


@parametrize_algorithms
def test_finds_small_cluster_at_moderate_distance_from_mean(spark, algorithm):
    centres = np.repeat([(-50, 0), (50, 0), (20, 0)], [50_000, 50_000, 20], axis=0)
    df = table(
        spark, centres + np.random.default_rng(0).normal(0, 0.1, size=centres.shape)
    )
    assert sorted(fit(df, XY_FEATURES, algorithm, k=3)[1].sizes) == [20, 50_000, 50_000]


def test_cost_on_large_imbalanced_dataset_is_no_worse_than_mllib(spark):
    rng = np.random.default_rng(0)
    centres = np.repeat(
        rng.uniform(-100, 100, size=(12, 2)), [30 * 2**i for i in range(12)], axis=0
    )
    df = table(spark, centres + rng.normal(size=centres.shape))
    cost, mllib_cost = (
        solver(df, XY_FEATURES, "kmeans", [12]).qualities[12].cost
        for solver in (sweep_k, sweep_k_with_mllib)
    )
    assert cost <= 1.001 * mllib_cost


@parametrize_algorithms
def test_preserves_precision_for_clusters_far_from_origin(spark, algorithm):
    offsets = np.random.default_rng(0).normal(0, 0.1, size=(300, 2)) + np.tile(
        [(0, 0), (4, 0), (0, 9)], (100, 1)
    )
    sweep = sweep_k(table(spark, offsets + 1e9), XY_FEATURES, algorithm, ks=[2, 3])
    assert sweep.best_k == 3
    assert sweep.scores[3] == approx(
        brute.silhouettes(offsets, np.arange(300) % 3).mean(), abs=1e-6
    )


@parametrize_algorithms
def test_fit_is_deterministic_for_fixed_seed(spark, sample_dir, algorithm, any_limits):
    specimens = create_local_dataframe(
        spark, brute.read_points(sample_dir, "specimens"), MEASUREMENT_FIELDS
    )
    first, second = (fit(specimens, MEASUREMENTS, algorithm, k=6)[0] for _ in range(2))
    assert np.array_equal(first.centres, second.centres)


@pytest.mark.parametrize(
    ("scores", "best"),
    [
        ({3: 0.5, 5: 0.7, 4: 0.7}, 4),
        ({3: np.nan, 4: 0.1}, 4),
        ({3: 0.0, 4: -0.2, 5: None}, None),
    ],
)
def test_selects_highest_positive_score_and_breaks_ties_by_smaller_k(scores, best):
    assert select_best_key(scores) == best


@parametrize_algorithms
def test_best_sweep_score_is_no_worse_than_mllib(spark, tiny_dir, algorithm):
    specimens = read_finite_rows(spark, tiny_dir, "specimens")
    sweep, mllib_sweep = (
        solver(specimens, MEASUREMENTS, algorithm, [4, 5, 6])
        for solver in (sweep_k, sweep_k_with_mllib)
    )
    assert sweep.scores[sweep.best_k] >= mllib_sweep.scores[mllib_sweep.best_k] - 1e-9


@pytest.mark.parametrize("estimator", [KMeans, BisectingKMeans])
def test_mllib_conversion_preserves_labels_and_silhouette(spark, tmp_path, estimator):
    df = table(spark, np.random.default_rng(0).normal(size=(500, 2))).coalesce(1)
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        df
    )
    mllib_model = estimator(k=7, seed=1).fit(features_df)
    Detector(from_mllib(mllib_model, ["x", "y"])).save(spark, str(tmp_path))
    labelled_df = with_cluster(
        mllib_model.transform(features_df), Detector.load(spark, str(tmp_path)).model
    )
    assert labelled_df.filter("cluster_no = prediction").count() == 500
    assert mean_silhouette(
        labelled_df, XY_FEATURES, "cluster_no"
    ).first().silhouette == approx(ClusteringEvaluator().evaluate(labelled_df))


def test_row_silhouettes_match_pairwise_computation(spark, any_limits):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(200, 2)), [(0.1, 0.7)] * 5, [(9, 9)]])
    labels = [*rng.integers(0, 20, size=200), 50, 50, 50, 51, 51, 52]
    df = create_local_dataframe(
        spark,
        zip(range(206), labels, *points.T, strict=True),
        "id int, kind int, x double, y double",
    )
    scores = [
        row.silhouette
        for row in sorted(with_silhouette(df, XY_FEATURES, "kind").collect())
    ]
    assert scores == approx(brute.silhouettes(points, labels))
    assert scores[-6:] == [0] * 6


@pytest.mark.parametrize("shape", ["touching", "heavy tails", "line", "copies"])
def test_plain_silhouette_estimate_on_edge_case_distributions(spark, shape):
    rng = np.random.default_rng(0)
    normal = rng.normal(size=(6000, 2))
    points = {
        "touching": normal,
        "heavy tails": rng.standard_cauchy(size=(6000, 2)),
        "line": normal * (1, 0),
        "copies": np.vstack([normal[:3000], [(0.3, 0.3)] * 3000]),
    }[shape]
    points = np.vstack([points, [(0, 1e5), (3, 1e5), (0, -1e5)]])
    model = ClusterModel(XY_FEATURES, [(-1, 0), (1, 0), (0, 1e5), (0, -1e5), (1e9, 0)])
    labels, _ = brute.nearest(points, model.centres)
    exact_scores = np.bincount(
        labels, brute.silhouettes(points, labels, squared=False)
    ) / np.bincount(labels)
    estimates = estimate_plain_silhouette(table(spark, points), model).collect()
    assert [row.silhouette for row in estimates] == approx(exact_scores, abs=0.01)
    assert all(
        row.at_least - 1e-9 <= score <= row.at_most + 1e-9
        for row, score in zip(estimates, exact_scores, strict=True)
    )


def test_plain_silhouette_adds_cells_until_bounds_meet_tolerance(spark, monkeypatch):
    df = table(spark, np.random.default_rng(0).normal(size=(4000, 2)))
    model = ClusterModel(XY_FEATURES, [(-1, 0), (1, 0)])
    for row in estimate_plain_silhouette(df, model, tolerance=0.001).collect():
        assert (
            row.silhouette - 0.001
            <= row.at_least
            < row.at_most
            <= row.silhouette + 0.001
        )
    monkeypatch.setattr(limits, "SUMMARY_CELLS", 100)
    with pytest.raises(ValueError, match="cannot be proven"):
        estimate_plain_silhouette(df, model, tolerance=0.001)
