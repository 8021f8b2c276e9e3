"""Check that model rollover keeps cluster numbers stable and is idempotent."""

from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import offcentre
from offcentre import ClusterModel, ColumnFeatures
from offcentre.operators.rollover import ModelRollover, align_cluster_numbers
from offcentre.plans import refitting
from offcentre.sources.local import create_local_dataframe
from offcentre.sources.models import read_saved_model
from tests import brute_force as brute
from tests.comparing import assert_same_rows

X_FEATURES = ColumnFeatures(["x"])

grid_points = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 2)), min_size=1, max_size=6
)


@settings(deadline=None, max_examples=200)
@given(grid_points, grid_points)
def test_alignment_uses_min_cost_matching_with_lexicographic_tie_break(
    points_a, points_b
):
    old, new = (
        ClusterModel(ColumnFeatures(["x", "y"]), np.array(points) / 4)
        for points in sorted([points_a, points_b], key=len)
    )
    costs = brute.sq_distances(old.centres, new.centres)
    best_order = min(
        permutations(range(new.k)),
        key=lambda order: costs[range(old.k), order[: old.k]].sum(),
    )
    assert (
        align_cluster_numbers(old, new).centres.tolist()
        == new.centres[list(best_order)].tolist()
    )


def test_renumbered_tree_assigns_points_to_same_centres(spark, tiny_dir):
    old, new = (
        read_saved_model(spark, tiny_dir, name) for name in ("kmeans_4", "bisecting_7")
    )
    renumbered = align_cluster_numbers(old, new)
    block = brute.read_points(tiny_dir, "specimens").T
    assert np.array_equal(
        renumbered.centres[renumbered.label(block)], new.centres[new.label(block)]
    )
    with pytest.raises(ValueError, match="as many centres"):
        align_cluster_numbers(new, old)


def test_each_rollover_starts_from_active_model(spark, tmp_path):
    df = create_local_dataframe(
        spark,
        [(1, 0.0), (2, 10.0), (2, 10.0), (3, 20.0), (4, None)],
        "id bigint, x double",
    )
    rollover = ModelRollover(spark, str(tmp_path), "id")
    rollover.begin(df, ClusterModel(X_FEATURES, [[0], [10]]))
    rollover.roll_over(ClusterModel(X_FEATURES, [[20], [11], [1]]))
    assert rollover.changes().drop("features").collect() == [
        (3, 2, 0.0, False, 1, 100.0, True)
    ]
    rollover.roll_over(ClusterModel(X_FEATURES, [[10], [20], [3]]))
    assert rollover.changes().drop("features").collect() == [
        (1, 0, 9.0, True, 0, 1.0, False)
    ]
    rescored_df = offcentre.detect_with_saved_model(
        df.distinct(), rollover.model_folder(), f"{tmp_path}/later"
    ).verdicts
    assert_same_rows(
        *(
            table.select("id", "cluster_no", "sq_dist").collect()
            for table in (rescored_df, rollover.verdicts())
        )
    )


def test_rollover_job_is_idempotent(spark, tiny_dir, tmp_path):
    first_result = refitting.model_rollover(
        spark, tiny_dir, output_dir=str(tmp_path)
    ).collect()
    files_before = set(tmp_path.rglob("*"))
    assert_same_rows(
        refitting.model_rollover(spark, tiny_dir, output_dir=str(tmp_path)).collect(),
        first_result,
    )
    assert first_result and set(tmp_path.rglob("*")) == files_before
