"""Adapters for Spark MLlib's k-means and bisecting k-means, for teams that need MLlib's exact centres.

MLlib trains one k at a time, so a sweep takes several times as many passes as ``training.sweep_k``.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import (
    BisectingKMeans,
    BisectingKMeansModel,
    KMeans,
    KMeansModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from offcentre.functions.features import FeatureSpec, as_features
from offcentre.model import ROOT, Algorithm, ClusterModel, SplitTree
from offcentre.operators.kmeans import SEED
from offcentre.operators.points import PointBlocks
from offcentre.operators.training import K_RANGE, SweepResult, score_candidates
from offcentre.workspace import cached, new_temp_path

FittedModel = KMeansModel | BisectingKMeansModel


def from_mllib(model: FittedModel, features: FeatureSpec) -> ClusterModel:
    """Convert a fitted Euclidean MLlib model, preserving the cluster numbers that its ``transform`` assigns."""
    if not isinstance(model, FittedModel):
        raise TypeError(
            f"Expected a KMeansModel or BisectingKMeansModel, not {type(model).__name__}."
        )
    if model.getDistanceMeasure() != "euclidean":
        raise ValueError(
            f"Only Euclidean models are supported, not {model.getDistanceMeasure()} ones."
        )
    tree = _load_split_tree(model) if isinstance(model, BisectingKMeansModel) else None
    return ClusterModel(as_features(features), model.clusterCenters(), tree)


def fit_with_mllib(
    rows: DataFrame,
    features: FeatureSpec,
    model_specs: Sequence[tuple[str, int]],
    seed: int = SEED,
) -> list[FittedModel]:
    """Fit one MLlib model per ``(algorithm, k)`` pair, reusing the same cached feature vectors."""
    estimator_classes = {Algorithm.KMEANS: KMeans, Algorithm.BISECTING: BisectingKMeans}
    estimators = [
        estimator_classes[Algorithm.named(algorithm)](k=k, seed=seed)
        for algorithm, k in model_specs
    ]
    with cached(
        rows.select(array_to_vector(as_features(features).vector()).alias("features"))
    ) as vectors_df:
        return [estimator.fit(vectors_df) for estimator in estimators]


def sweep_k_with_mllib(
    rows: DataFrame,
    features: FeatureSpec,
    algorithm: str,
    ks: Sequence[int] = K_RANGE,
    seed: int = SEED,
) -> SweepResult:
    """Like ``training.sweep_k``, with every model fitted by MLlib."""
    features = as_features(features)
    mllib_models = fit_with_mllib(rows, features, [(algorithm, k) for k in ks], seed)
    models = {
        k: from_mllib(model, features)
        for k, model in zip(ks, mllib_models, strict=True)
    }
    return score_candidates(PointBlocks.of(rows, features), models)


def _load_split_tree(model: BisectingKMeansModel) -> SplitTree:
    """Save the model and read back its split tree, which MLlib exposes only in the saved data."""
    spark = SparkSession.active()
    model_path = new_temp_path(spark, "mllib-model")
    model.save(model_path)
    nodes_by_index = {
        node["index"]: node
        for node in spark.read.parquet(f"{model_path}/data/data").collect()
    }
    (root_index,) = nodes_by_index.keys() - {
        child for node in nodes_by_index.values() for child in node.children
    }
    centres = {}
    leaves = {}
    stack = [(ROOT, nodes_by_index[root_index])]
    while stack:
        node_no, node = stack.pop()
        centres[node_no] = node.center.toArray()
        match node.children:
            case []:
                leaves[node["index"]] = node_no
            case [only_child]:
                stack.append((node_no, nodes_by_index[only_child]))
            case [left, right]:
                stack += [
                    (2 * node_no, nodes_by_index[left]),
                    (2 * node_no + 1, nodes_by_index[right]),
                ]
    return SplitTree(
        centres, tuple(leaves[cluster_no] for cluster_no in sorted(leaves))
    )
