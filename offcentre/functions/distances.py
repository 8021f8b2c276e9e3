"""Distances to a model's centres as native column expressions.

The centres are inlined as literals, so scoring is plain arithmetic inside whole-stage code generation,
with no join, shuffle or Python worker. Expressions are built as SQL strings because parsing once is
much faster than making hundreds of ``Column`` calls.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, when

from offcentre.functions.features import Features
from offcentre.functions.names import quote_identifier
from offcentre.model import ROOT, ClusterModel, SplitTree


def centre_array(model: ClusterModel) -> Column:
    """The centres as an ``array<array<double>>`` constant, in cluster order."""
    return expr(
        _array_sql(_array_sql(_double_literals(centre)) for centre in model.centres)
    )


def assigned_centre(model: ClusterModel) -> Column:
    """Look up the centre for each row's ``cluster_no``."""
    return get(centre_array(model), "cluster_no")


def sq_distances(model: ClusterModel) -> Column:
    """Return the squared distances to all centres, in cluster order."""
    return expr(
        _array_sql(
            _sq_dist_sql(model.features, _double_literals(centre))
            for centre in model.centres
        )
    )


def nearest(model: ClusterModel) -> Column:
    """Return a struct of the nearest centre's ``cluster_no`` and ``sq_dist``, breaking ties by lowest cluster number.

    Both fields are null if any feature is null or NaN.
    """
    return _argmin_struct(
        [
            _sq_dist_sql(model.features, _double_literals(centre))
            for centre in model.centres
        ]
    )


def nearest_ignoring_missing(model: ClusterModel) -> Column:
    """Like ``nearest``, but null or NaN features contribute 0 to every distance."""
    sq_diffs_by_centre = (
        _squared_diffs_sql(model.features, _double_literals(centre))
        for centre in model.centres
    )
    return _argmin_struct(
        [
            " + ".join(f"coalesce(nanvl({sq_diff}, NULL), 0D)" for sq_diff in sq_diffs)
            for sq_diffs in sq_diffs_by_centre
        ]
    )


def nearest_in_column(features: Features, centres_col: str, max_k: int) -> Column:
    """Like ``nearest``, but reads up to ``max_k`` centres per row from the flattened array column ``centres_col``."""
    indices = np.arange(max_k * features.width).reshape(max_k, features.width)
    centres = (
        [f"get({quote_identifier(centres_col)}, {i})" for i in centre_indices]
        for centre_indices in indices
    )
    return _argmin_struct([_sq_dist_sql(features, centre) for centre in centres])


def tree_branch_decisions(model: ClusterModel) -> Column:
    """Return a struct with one boolean per internal tree node, true if the row is closer to the right child."""

    def build_node_sq_dist_sql(node: int) -> str:
        return _sq_dist_sql(model.features, _double_literals(model.tree.centres[node]))

    internal_nodes = (
        node for node in model.tree.centres if node not in model.tree.leaves
    )
    decisions = (
        f"{build_node_sq_dist_sql(2 * node + 1)} < {build_node_sq_dist_sql(2 * node)} AS at_{node}"
        for node in internal_nodes
    )
    return expr(f"struct({', '.join(decisions)})")


def resolve_leaf_cluster(
    tree: SplitTree, decisions: Column, node: int = ROOT
) -> Column:
    """Return the cluster number of the leaf reached by following ``tree_branch_decisions``."""
    if node in tree.leaves:
        return lit(tree.leaves.index(node))
    left, right = (
        resolve_leaf_cluster(tree, decisions, 2 * node + side) for side in (0, 1)
    )
    return when(decisions[f"at_{node}"], right).otherwise(left)


def _argmin_struct(distance_exprs: list[str]) -> Column:
    min_sql = f"nanvl(least({', '.join(distance_exprs)}, NULL), NULL)"
    argmin_sql = f"int(array_position({_array_sql(distance_exprs)}, {min_sql}) - 1)"
    return expr(f"struct({argmin_sql} AS cluster_no, {min_sql} AS sq_dist)")


def _sq_dist_sql(features: Features, centre: list[str]) -> str:
    return " + ".join(_squared_diffs_sql(features, centre))


def _squared_diffs_sql(features: Features, centre: list[str]) -> list[str]:
    diffs = (
        f"({term} - {value})"
        for term, value in zip(features.terms(), centre, strict=True)
    )
    return [f"{diff} * {diff}" for diff in diffs]


def _double_literals(centre: np.ndarray) -> list[str]:
    return [f"{value!r}D" for value in centre.tolist()]


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
