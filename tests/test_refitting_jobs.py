"""Refits start from known centres, so they must match a reference implementation of Lloyd's algorithm."""

import numpy as np
import pytest
from pytest import approx

from offcentre import ClusterModel, ColumnFeatures
from offcentre.operators.refitting import refit_approximate
from offcentre.plans import refitting
from offcentre.sources.local import create_local_dataframe
from tests import brute_force as brute
from tests.comparing import assert_same_rows


def test_kmeans_warm_start(spark, data_dir):
    points = brute.read_points(data_dir, "specimens")
    centres, iterations = brute.lloyd(
        points, brute.read_saved_centres(data_dir, "kmeans_8")
    )
    labels, sq_dists = brute.nearest(points, centres)
    expected = [
        (i, *centre, int((labels == i).sum()), sq_dists[labels == i].sum(), iterations)
        for i, centre in enumerate(centres)
    ]
    assert_same_rows(refitting.kmeans_warm_start(spark, data_dir).collect(), expected)


def test_centres_are_unchanged_without_valid_rows(spark, unusable_dir):
    centres = brute.read_saved_centres(unusable_dir, "kmeans_8")
    expected = [(i, *centre, 0, 0.0, 1) for i, centre in enumerate(centres)]
    assert_same_rows(
        refitting.kmeans_warm_start(spark, unusable_dir).collect(), expected
    )
    assert {
        row.n_rows
        for row in refitting.approx_kmeans_refresh(spark, unusable_dir).collect()
    } == {0}
    assert {
        row.n_inliers
        for row in refitting.kmeans_trimmed_refit(spark, unusable_dir).collect()
    } == {0}
    assert refitting.site_kmeans_refit(spark, unusable_dir).isEmpty()


def test_kmeans_trimmed_refit(spark, data_dir):
    points = brute.read_points(data_dir, "readings")
    centres, iterations = brute.lloyd(
        points, brute.read_saved_centres(data_dir, "kmeans_5"), radius=2
    )
    labels, sq_dists = brute.nearest(points, centres)
    expected = [
        (
            i,
            *centre,
            int((sq_dists[labels == i] <= 4).sum()),
            int((sq_dists[labels == i] > 4).sum()),
            iterations,
        )
        for i, centre in enumerate(centres)
    ]
    assert_same_rows(
        refitting.kmeans_trimmed_refit(spark, data_dir).collect(), expected
    )


def test_site_kmeans_refit(spark, odd_dir, any_limits):
    expected = []
    for site_id, site_pdf in brute.measured(odd_dir, "specimens").groupby("site_id"):
        points = site_pdf[brute.FEATURES].to_numpy()
        centres, iterations = brute.lloyd(
            points, brute.read_saved_centres(odd_dir, "kmeans_5")
        )
        sizes = np.bincount(brute.nearest(points, centres)[0], minlength=5).tolist()
        expected += [
            (int(site_id), i, *centre, sizes[i], iterations)
            for i, centre in enumerate(centres)
        ]
    assert_same_rows(refitting.site_kmeans_refit(spark, odd_dir).collect(), expected)


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir", "large_dir", "odd_dir"])
def test_approx_kmeans_refresh(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points = brute.read_points(data_dir, "specimens")
    rows = refitting.approx_kmeans_refresh(spark, data_dir).collect()
    labels, sq_dists = brute.nearest(points, [row.centre for row in rows])
    exact_centres, _ = brute.lloyd(
        points, brute.read_saved_centres(data_dir, "kmeans_5")
    )
    assert [row.n_rows for row in rows] == np.bincount(labels).tolist()
    assert [row.cost for row in rows] == approx(np.bincount(labels, sq_dists))
    assert sq_dists.sum() <= 1.002 * brute.nearest(points, exact_centres)[1].sum()


def test_approximate_refit_uses_fewer_scans_when_full_refit_converges_slowly(spark):
    points = np.random.default_rng(0).uniform(size=(100_000, 2))
    initial_model = ClusterModel(
        ColumnFeatures(["x", "y"]), [[0.0, 0.0], [0.1, 0.0], [0.0, 0.1], [0.1, 0.1]]
    )
    exact_centres, exact_iterations = brute.lloyd(points, initial_model.centres)
    refit, cluster_stats = refit_approximate(
        create_local_dataframe(spark, points, "x double, y double"), initial_model
    )
    assert cluster_stats.sizes.sum() == len(points)
    assert (
        cluster_stats.costs(refit.model.centres).sum()
        <= 1.002 * brute.nearest(points, exact_centres)[1].sum()
    )
    assert refit.iterations <= exact_iterations / 3
