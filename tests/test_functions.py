"""Tests for the NumPy kernels, the k-d tree and number formatting."""

import functools
import operator

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col
from pytest import approx

from offcentre.functions import kernels
from offcentre.functions.boxes import BoxTree
from offcentre.functions.formatting import shortest_decimal
from offcentre.sources.local import create_local_dataframe
from tests import brute_force as brute

# Use few distinct values so that ties and duplicates are common.
VALUES = st.sampled_from([0.0, 0.1, 0.2, 0.3, -1.0, 2.5, 1e9, 1e9 + 1])
POINTS = arrays(float, st.tuples(st.integers(1, 70), st.just(3)), elements=VALUES)

deterministic_settings = settings(derandomize=True, database=None, deadline=None)


@deterministic_settings
@given(POINTS, POINTS)
def test_nearest_centre_tie_breaking_matches_brute_force(points, centres):
    assert np.array_equal(
        kernels.nearest_centre(points.T, centres), brute.nearest(points, centres)[0]
    )


@deterministic_settings
@given(POINTS, st.integers(1, 9))
def test_moments_are_independent_of_partitioning(points, n_partitions):
    partial_moments = (
        kernels.Moments.of(partition.T)
        for partition in np.array_split(points, n_partitions)
    )
    merged = functools.reduce(operator.add, partial_moments)
    assert merged.sizes[0] == len(points)
    assert merged.means[0] == approx(points.mean(axis=0), abs=1e-6)
    assert merged.squares[0] == approx(len(points) * points.var(axis=0), rel=1e-5)


@deterministic_settings
@given(POINTS, POINTS)
def test_tree_search_is_exact(points, queries):
    assert np.array_equal(
        BoxTree.of(points.T).nearest(queries.T), brute.nearest(queries, points)
    )


def test_tree_search_skips_excluded_points_when_no_node_can_be_pruned():
    points = np.random.default_rng(0).normal(size=(700, 40))
    sq_dists_to_others = brute.sq_distances(points, points) + np.diag(
        np.full(700, np.inf)
    )
    indices, _ = BoxTree.of(points.T).nearest(points.T, barred=np.arange(700))
    assert np.array_equal(indices, sq_dists_to_others.argmin(axis=1))


@pytest.mark.parametrize("n_points", [1, 2, 5])
def test_tree_search_respects_radius(n_points):
    tree = BoxTree.of(np.arange(float(n_points))[None, :])
    indices, _ = tree.nearest(np.array([[-2.0, -2.0]]), np.array([4.0, 3.9]))
    assert indices.tolist() == [0, -1]


def test_doubles_are_formatted_as_shortest_decimal(spark):
    expected = {
        5.0: "5.0",
        -0.001: "-0.001",
        0.0: "0.0",
        9999999.5: "9999999.5",
        1e7: "1.0E7",
        -1.5e-4: "-1.5E-4",
        2e23: "2.0E23",
        2.82879384806159e17: "2.82879384806159E17",
        1.7976931348623157e308: "1.7976931348623157E308",
        0.1 + 0.2: "0.30000000000000004",
        -np.inf: "-Infinity",
    }
    df = create_local_dataframe(spark, [(value,) for value in expected], "value double")
    assert (
        dict(df.select("value", shortest_decimal(col("value"))).collect()) == expected
    )
