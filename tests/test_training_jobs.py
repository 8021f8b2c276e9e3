"""Trained centres are not fixed in advance, so these tests recompute every result derived from them."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from offcentre import Detector
from offcentre.operators.training import sweep_k
from offcentre.plans import training
from offcentre.sources.tables import read_finite_rows
from tests import brute_force as brute
from tests.brute_force import FEATURES
from tests.comparing import assert_same_rows
from tests.hand_tables import make_measurement_row, write_tables


def test_kmeans_fit(spark, data_dir):
    points = brute.read_points(data_dir, "specimens")
    rows = training.kmeans_fit(spark, data_dir).collect()
    centres = [row.centre for row in rows]
    labels, sq_dists = brute.nearest(points, centres)
    assert [row.cluster_no for row in rows] == list(range(5))
    assert len(set(map(tuple, centres))) == 5
    assert [row.n_rows for row in rows] == np.bincount(labels).tolist()
    assert [row.cost for row in rows] == approx(np.bincount(labels, sq_dists))
    assert brute.relative_cost_reduction(points, centres) < 1e-3


def test_bisecting_fit(spark, data_dir):
    points = brute.read_points(data_dir, "specimens")
    nodes = {
        row.node_no: row for row in training.bisecting_fit(spark, data_dir).collect()
    }
    predicted_leaves = brute.predict_leaf(
        points, {node_no: row.centre for node_no, row in nodes.items()}
    )
    leaves = sorted(
        (row for row in nodes.values() if 2 * row.node_no not in nodes),
        key=lambda row: row.cluster_no,
    )
    assert [row.cluster_no for row in leaves] == list(range(8))
    assert sum(row.cluster_no is None for row in nodes.values()) == 7
    assert nodes[1].centre == approx(points.mean(axis=0))
    for node_no, row in nodes.items():
        subtree_points = points[
            [bin(leaf).startswith(bin(node_no)) for leaf in predicted_leaves]
        ]
        assert (row.n_rows, row.cost) == approx(
            (len(subtree_points), ((subtree_points - row.centre) ** 2).sum())
        )
    labels = np.array([nodes[leaf].cluster_no for leaf in predicted_leaves])
    assert (
        brute.relative_cost_reduction(points, [row.centre for row in leaves], labels)
        < 1e-3
    )


def test_repeatable_bisecting_fit(spark, data_dir):
    def cost(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    nodes = {1: brute.read_points(data_dir, "specimens")}
    for _ in range(5):
        node_no = max(
            sorted(node for node in nodes if 2 * node not in nodes),
            key=lambda node: cost(nodes[node]),
        )
        points = nodes[node_no]
        offset = np.eye(4)[points.std(axis=0).argmax()] * points.std(axis=0)
        centres = [points.mean(axis=0) - offset, points.mean(axis=0) + offset]
        for _ in range(20):
            labels, _ = brute.nearest(points, centres)
            centres = brute.means(points, labels, centres)
        nodes |= {2 * node_no + label: points[labels == label] for label in (0, 1)}
    expected = [
        (no, 2 * no not in nodes, *rows.mean(axis=0), len(rows), cost(rows))
        for no, rows in nodes.items()
    ]
    assert_same_rows(
        training.repeatable_bisecting_fit(spark, data_dir).collect(), expected
    )


def test_kmeans_k_sweep(spark, data_dir):
    points = brute.read_points(data_dir, "specimens")
    rows = training.kmeans_k_sweep(spark, data_dir).collect()
    assert [(row.k, len(row.centres)) for row in rows] == [(k, k) for k in range(3, 11)]
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.silhouette)
    ]
    for row in rows:
        labels, sq_dists = brute.nearest(points, row.centres)
        assert (row.cost, row.silhouette) == approx(
            (sq_dists.sum(), brute.silhouettes(points, labels).mean())
        )
        assert brute.relative_cost_reduction(points, row.centres) < 1e-3


def test_bisecting_k_sweep(spark, data_dir):
    points = brute.read_points(data_dir, "specimens")
    rows = training.bisecting_k_sweep(spark, data_dir).collect()
    assert [(row.k, len(row.tree_nodes)) for row in rows] == [
        (k, 2 * k - 1) for k in range(3, 11)
    ]
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.silhouette)
    ]
    for row in rows:
        centres = dict(row.tree_nodes)
        leaves, labels = np.unique(
            brute.predict_leaf(points, centres), return_inverse=True
        )
        assert row.silhouette == approx(brute.silhouettes(points, labels).mean())
        assert (
            brute.relative_cost_reduction(
                points, [centres[leaf] for leaf in leaves], labels
            )
            < 1e-3
        )


@pytest.mark.parametrize(
    "job", [training.auto_cluster_kmeans, training.auto_cluster_bisecting]
)
def test_auto_cluster(spark, data_dir, tmp_path, job):
    specimens = brute.measured(data_dir, "specimens")
    result = job(spark, data_dir, output_dir=str(tmp_path)).toPandas()
    labelled = specimens.merge(result, on="specimen_id", validate="one_to_one")
    scores = result.scores[0]
    assert len(labelled) == len(specimens) == len(result)
    assert set(result.k) == {3 + np.argmax(scores)}
    assert max(scores) == approx(
        brute.silhouettes(labelled[FEATURES].to_numpy(), labelled.cluster_no).mean()
    )
    assert Detector.load(spark, f"{tmp_path}/model").model.k == result.k[0]
    n_rows = len(pd.read_parquet(f"{data_dir}/specimens.parquet"))
    assert len(pd.read_parquet(tmp_path / "set_aside")) == n_rows - len(specimens)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize(
    ("algorithm", "folder"),
    [
        ("kmeans", "sample_dir"),
        ("kmeans", "odd_dir"),
        ("bisectingkmeans", "sample_dir"),
    ],
)
def test_sweep_k_selects_five_clusters_across_seeds(
    spark, request, algorithm, folder, seed
):
    # Bisecting k-means is excluded for odd_dir: it splits the largest cluster first, which is one true cluster there.
    specimens = read_finite_rows(spark, request.getfixturevalue(folder), "specimens")
    assert sweep_k(specimens, FEATURES, algorithm, seed=seed).best_k == 5


def test_outline_auto_cluster(spark, data_dir):
    outlines = pd.read_parquet(f"{data_dir}/petal_outlines.parquet").dropna(
        subset="radii"
    )
    outlines = outlines[
        [len(radii) == 48 and np.isfinite(radii).all() for radii in outlines.radii]
    ]
    result = training.outline_auto_cluster(spark, data_dir).toPandas()
    labelled = outlines.merge(result, on="outline_id", validate="one_to_one")
    points = np.stack(labelled.radii)
    labels = labelled.cluster_no.to_numpy()
    scores = result.scores[0]
    assert len(labelled) == len(outlines) == len(result)
    assert set(result.k) == {3 + np.argmax(scores)}
    assert max(scores) == approx(brute.silhouettes(points, labels).mean())
    centres = brute.means(points, labels, range(result.k[0]))
    assert (
        brute.nearest(points, centres)[1].sum()
        > 0.999 * ((points - centres[labels]) ** 2).sum()
    )


def test_site_auto_cluster(spark, odd_dir, tmp_path, any_limits):
    sites = dict(list(brute.measured(odd_dir, "specimens").groupby("site_id")))
    rows = training.site_auto_cluster(
        spark, odd_dir, output_dir=str(tmp_path)
    ).collect()
    scores = pd.read_parquet(tmp_path / "scores")
    assert sorted(row.site_id for row in rows) == sorted(sites)
    for row in rows:
        points = sites[row.site_id][FEATURES].to_numpy()
        assert row.n_rows == len(points)
        if len(np.unique(points, axis=0)) < 20:
            assert (row.k, row.centres, row.silhouette) == (None, None, None)
            continue
        site_scores = scores[scores.site_id == row.site_id]
        assert sorted(site_scores.k) == list(range(3, 11))
        assert (row.k, row.silhouette) == (
            len(row.centres),
            site_scores.silhouette.max(),
        )
        assert row.silhouette == approx(
            brute.silhouettes(points, brute.nearest(points, row.centres)[0]).mean()
        )
        assert brute.relative_cost_reduction(points, row.centres) < 1e-3
    assert sum(row.k is not None for row in rows) > 1


@pytest.mark.parametrize("options", [{}, {"k": 8}], ids=["default", "eight"])
def test_seed_stability(spark, data_dir, options):
    points = brute.read_points(data_dir, "specimens")
    rows = sorted(training.seed_stability(spark, data_dir, **options).collect())
    best = min(rows, key=lambda row: row.cost)
    assert [row.seed for row in rows] == [1, 2, 3, 4, 5]
    assert [row for row in rows if row.is_best] == [best]
    for row in rows:
        labels, sq_dists = brute.nearest(points, row.centres)
        assert row.cost == approx(sq_dists.sum())
        assert row.adjusted_rand == approx(
            brute.adjusted_rand(labels, brute.nearest(points, best.centres)[0])
        )
        assert brute.relative_cost_reduction(points, row.centres) < 1e-3


def test_seed_stability_reports_low_adjusted_rand_with_two_optima(spark, tmp_path):
    corners = [
        make_measurement_row(float(i % 2), float(i // 2 % 2), specimen_id=i)
        for i in range(400)
    ]
    rows = training.seed_stability(
        spark, write_tables(spark, tmp_path, specimens=corners), k=2
    ).collect()
    assert [row.adjusted_rand for row in rows if row.is_best] == [1]
    assert min(row.adjusted_rand for row in rows) < 0.5


def test_feature_subset_search(spark, data_dir):
    specimens = brute.measured(data_dir, "specimens")
    rows = training.feature_subset_search(spark, data_dir).collect()
    assert [row.left_out for row in rows] == ["none", *FEATURES]
    for row in rows:
        points = specimens[
            [name for name in FEATURES if name != row.left_out]
        ].to_numpy()
        assert np.shape(row.centres) == (5, points.shape[1])
        assert row.silhouette == approx(
            brute.silhouettes(points, brute.nearest(points, row.centres)[0]).mean()
        )
        assert brute.relative_cost_reduction(points, row.centres) < 1e-3


@pytest.mark.parametrize(
    "job", [training.kmeans_fit, training.bisecting_fit, training.outline_auto_cluster]
)
def test_training_raises_without_valid_rows(spark, unusable_dir, job):
    with pytest.raises(ValueError, match="no usable rows"):
        job(spark, unusable_dir)


@pytest.mark.parametrize(
    "job", [training.kmeans_fit, training.bisecting_fit, training.auto_cluster_kmeans]
)
def test_strict_training_raises_on_missing_feature(spark, odd_dir, job):
    with pytest.raises(ValueError, match="missing_feature"):
        job(spark, odd_dir, strict=True)


def test_site_auto_cluster_returns_empty_without_valid_rows(spark, unusable_dir):
    assert training.site_auto_cluster(spark, unusable_dir).isEmpty()
