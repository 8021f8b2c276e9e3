"""Score rows with trained models. All operations are shuffle-free and support streaming DataFrames.

Small models are inlined as native expressions. Above ``limits.INLINE_VALUES`` an Arrow UDF gives the same results.
"""

from collections.abc import Callable, Collection, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    sqrt,
    when,
)

from offcentre import limits
from offcentre.functions import distances, kernels
from offcentre.functions.features import INFINITY, ColumnFeatures, Features
from offcentre.functions.kernels import Block
from offcentre.model import ClusterModel, require_model
from offcentre.workspace import distribute_package

# The default anomaly radius, in the units of the features.
DEFAULT_RADIUS = 2.0


def with_nearest_centre(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Add ``cluster_no`` and ``sq_dist``: the nearest centre and the squared distance to it.

    The model's tree is ignored. Both columns are null if a feature is null or NaN; an infinite feature gives
    cluster 0 with a distance of Infinity.
    """
    features = _get_shared_features([model], df)
    if model.centres.size <= limits.INLINE_VALUES:
        return _with_nearest_fields(df, distances.nearest(model))

    def score_block(block: Block) -> pa.Array:
        return pa.StructArray.from_arrays(
            _find_nearest_centres(block, model), ["cluster_no", "sq_dist"]
        )

    return _with_nearest_fields(
        df,
        _apply_block_udf(df, features, score_block, "cluster_no int, sq_dist double"),
    )


def with_nearest_centre_from_column(
    df: DataFrame, features: Features, centres_col: str, max_k: int
) -> DataFrame:
    """Like ``with_nearest_centre``, but read up to ``max_k`` centres per row from a flattened array column."""
    return _with_nearest_fields(
        df, distances.nearest_in_column(features, centres_col, max_k)
    )


def with_imputed_features(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Like ``with_nearest_centre`` on the non-missing features, then impute null or NaN ones from that centre.

    ``n_filled`` counts the imputed values. Imputation preserves the nearest centre and distance. Rows with an
    infinite feature or all features missing are dropped. Features must be unscaled columns; they become doubles.
    """
    features = _get_shared_features([model], df)
    if not isinstance(features, ColumnFeatures) or features.means is not None:
        raise ValueError("Only unscaled feature columns can be filled.")
    values = [F.expr(f"nanvl({term}, NULL)") for term in features.terms()]
    valid_df = df.filter(greatest(*map(F.abs, values), lit(None)) < INFINITY)
    n_imputed = sum(value.isNull().cast("int") for value in values)
    centre = distances.assigned_centre(model)
    imputed_cols = {
        name: coalesce(values[i], centre[i]) for i, name in enumerate(features.columns)
    }
    return _with_nearest_fields(
        valid_df, distances.nearest_ignoring_missing(model)
    ).withColumns({"n_filled": n_imputed, **imputed_cols})


def with_distance(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Like ``with_nearest_centre``, but also add the Euclidean ``distance``."""
    return with_nearest_centre(df, model).withColumn("distance", sqrt("sq_dist"))


def with_cluster(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the predicted label as ``cluster_no``: the leaf reached if the model has a tree, else the nearest centre.

    The label is null unless all features are finite.
    """
    features = _get_shared_features([model], df)
    if (
        features.width * (len(model.tree.centres) if model.tree else model.k)
        > limits.INLINE_VALUES
    ):
        intermediate = predict_labels(df, [model])
        label = get("_once", 0)
    elif model.tree:
        intermediate = distances.tree_branch_decisions(model)
        label = distances.resolve_leaf_cluster(model.tree, col("_once"))
    else:
        intermediate = distances.nearest(model)
        label = col("_once.cluster_no")
    return (
        _with_optimizer_barrier(df, intermediate)
        .withColumn("cluster_no", when(features.finite(), label))
        .drop("_once")
    )


def predict_labels(df: DataFrame, models: Collection[ClusterModel]) -> Column:
    """Return an array column with one predicted label per model. The models must share the same features."""

    def predict_block(block: Block) -> pa.Array:
        return _to_list_array([model.label(block).astype(np.int32) for model in models])

    return _apply_block_udf(
        df, _get_shared_features(models, df), predict_block, "array<int>"
    )


def explode_by_centre(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Explode each row into one row per centre, with ``cluster_no`` and the ``sq_dist`` to that centre."""
    return df.select(
        "*", posexplode(distances.sq_distances(model)).alias("cluster_no", "sq_dist")
    )


def explode_by_model(df: DataFrame, models: Mapping[str, ClusterModel]) -> DataFrame:
    """Explode each row into one row per model, with ``model_name`` and the ``sq_dist`` to its nearest centre."""
    features = _get_shared_features(models.values(), df)

    def score_block(block: Block) -> pa.Array:
        return _to_list_array(
            [_find_nearest_centres(block, model)[1] for model in models.values()]
        )

    if sum(model.centres.size for model in models.values()) <= limits.INLINE_VALUES:
        sq_dists = array(
            *(distances.nearest(model)["sq_dist"] for model in models.values())
        )
    else:
        sq_dists = _apply_block_udf(df, features, score_block, "array<double>")
    model_names = posexplode(lit(list(models))).alias("_position", "model_name")
    exploded_df = df.withColumn("_sq_dists", sq_dists).select("*", model_names)
    return exploded_df.withColumn("sq_dist", get("_sq_dists", "_position")).drop(
        "_sq_dists", "_position"
    )


def exceeds_radius(
    radius: float | Column = DEFAULT_RADIUS, sq_dist_col: str = "sq_dist"
) -> Column:
    """True where the distance is strictly greater than ``radius``. Comparing squares keeps the boundary exact."""
    return col(sq_dist_col) > radius * radius


def _get_shared_features(models: Collection[ClusterModel], df: DataFrame) -> Features:
    features, *others = (require_model(model).features for model in models)
    if any(other != features for other in others):
        raise ValueError(
            "Models that are applied together must have the same features."
        )
    features.check(df.schema)
    return features


def _with_nearest_fields(df: DataFrame, nearest: Column) -> DataFrame:
    """Add the ``cluster_no`` and ``sq_dist`` fields of an expensive struct expression as columns."""
    fields = {name: col("_once")[name] for name in ("cluster_no", "sq_dist")}
    return _with_optimizer_barrier(df, nearest).withColumns(fields).drop("_once")


def _with_optimizer_barrier(df: DataFrame, expr: Column) -> DataFrame:
    """Add ``expr`` as ``_once``, passed through a generator that yields exactly one row.

    Catalyst would otherwise inline the whole expression into every downstream filter on it, where the generated
    code grows too large to JIT-compile and runs ten times slower. Filters on other columns are still pushed down.
    """
    return df.withColumn("_once", expr).withColumn("_once", explode(array("_once")))


def _apply_block_udf(
    df: DataFrame,
    features: Features,
    block_fn: Callable[[Block], pa.Array],
    return_type: str,
) -> Column:
    """Apply ``block_fn`` to each feature block in an Arrow UDF. The result is null where a feature is null or NaN."""

    @arrow_udf(return_type)
    def apply(vectors: pa.Array) -> pa.Array:
        with np.errstate(invalid="ignore", over="ignore"):
            results = block_fn(kernels.as_block(vectors.drop_null(), features.width))
        is_null = vectors.is_null().to_numpy(zero_copy_only=False)
        return results.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

    distribute_package(df.sparkSession)
    return apply(when(features.complete(), features.vector()))


def _find_nearest_centres(
    block: Block, model: ClusterModel
) -> tuple[np.ndarray, np.ndarray]:
    labels = kernels.nearest_centre(block, model.centres)
    return labels.astype(np.int32), kernels.sq_distance_to_assigned(
        block, model.centres, labels
    )


def _to_list_array(columns: list[np.ndarray]) -> pa.Array:
    values = np.column_stack(columns).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(columns), dtype=np.int32), values
    )
