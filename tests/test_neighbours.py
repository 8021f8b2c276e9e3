"""Check that the nearest-neighbour join stays exact while pruning most rows before its shuffles."""

import numpy as np
import pytest

from offcentre import ColumnFeatures
from offcentre.operators import neighbours
from offcentre.operators.joins import grouped_for_heavy_work
from offcentre.sources.local import create_local_dataframe

FEATURES = ColumnFeatures(["x", "y", "z"])
COORDINATE_SCHEMA = "x double, y double, z double"


def nearest(spark, queries, targets, barred=None):
    queries_df = create_local_dataframe(
        spark, queries, f"query long, barred long, {COORDINATE_SCHEMA}"
    )
    targets_df = create_local_dataframe(
        spark, targets, f"target long, {COORDINATE_SCHEMA}"
    )
    rows = neighbours.find_nearest_targets(
        queries_df, "query", targets_df, "target", FEATURES, barred
    ).collect()
    assert len(rows) == len({row.query for row in rows})
    return {row.query: (row.sq_dist, row.target) for row in rows}


def find_nearest_brute_force(queries, targets, barred=None):
    ids = np.array([row[0] for row in targets])
    points = np.array([row[1:] for row in targets])
    best_matches = {}
    for query_id, excluded_id, *point in queries:
        sq_dists = np.where(
            ids == (excluded_id if barred else None),
            np.inf,
            ((points - point) ** 2).sum(axis=1),
        )
        candidate = sq_dists.min(), ids[sq_dists == sq_dists.min()].min()
        best_matches[query_id] = min(candidate, best_matches.get(query_id, candidate))
    return best_matches


def test_distant_queries_and_dense_core_targets_are_not_shuffled(spark, monkeypatch):
    def count_and_group(df, keys):
        shuffle_counts.append(df.count())
        return grouped_for_heavy_work(df, keys)

    shuffle_counts, rng = [], np.random.default_rng(0)
    monkeypatch.setattr(neighbours, "grouped_for_heavy_work", count_and_group)
    points = (
        np.vstack([rng.normal(0, 100, (40_000, 3)), rng.normal(0, 1000, (400, 3))])
        .round()
        .tolist()
    )
    targets = [(i, *point) for i, point in enumerate(points)]
    queries = [
        (i, None, *point)
        for i, point in enumerate(rng.normal(0, 2000, (500, 3)).round().tolist())
    ]
    assert nearest(spark, queries, targets) == find_nearest_brute_force(
        queries, targets
    )
    n_shuffled_queries, n_shuffled_targets = shuffle_counts
    assert n_shuffled_queries < len(queries) / 2
    assert n_shuffled_targets < len(targets) / 2


@pytest.mark.parametrize("barred", [None, "barred"])
def test_handles_ties_duplicates_skew_and_null_or_repeated_ids(
    spark, any_limits, monkeypatch, barred
):
    monkeypatch.setattr(neighbours, "_MIN_HELD_PLACES", 64)
    rng = np.random.default_rng(0)
    points = (3 * rng.standard_t(2, (700, 3))).round().tolist()
    points += points[:100] + [[50.0, 50.0, 50.0]] * 200
    targets = [
        (target_id, *point)
        for target_id, point in zip(rng.permutation(1000).tolist(), points, strict=True)
    ]
    queries = [(query_id, *target) for query_id, target in enumerate(targets[::7])]
    queries += [
        (query_id, None, *(rng.integers(-30, 30, 3) / 2).tolist())
        for query_id in [*range(100, 300), None, None]
    ]
    assert nearest(
        spark, queries + queries[::5], targets, barred
    ) == find_nearest_brute_force(queries, targets, barred)


def test_matches_null_target_id_but_not_excluded_target(spark):
    queries = [(1, 7, 0.0, 0.0, 0.0), (2, None, 1e200, 0.0, 0.0)]
    assert nearest(spark, queries, [(7, 1.0, 0.0, 0.0)], "barred") == {2: (np.inf, 7)}
    targets = [(7, 1.0, 0.0, 0.0), (7, 1.0, 0.0, 0.0), (None, 1.0, 0.0, 0.0)]
    assert nearest(spark, queries, targets) == {1: (1.0, None), 2: (np.inf, None)}
