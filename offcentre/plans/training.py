"""Train new models on the specimens and the petal outlines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, transform, when

from offcentre import jobs
from offcentre.functions.features import Features
from offcentre.model import Algorithm
from offcentre.operators import training
from offcentre.operators.agreement import compute_agreement_metrics, contingency_table
from offcentre.operators.bisecting import grow_deterministic_tree, node_moments
from offcentre.operators.per_group import sweep_per_group
from offcentre.operators.points import PointBlocks
from offcentre.operators.scoring import with_cluster
from offcentre.operators.screening import RowValidator
from offcentre.sources.local import create_local_dataframe
from offcentre.sources.tables import (
    MEASUREMENT_FIELDS,
    MEASUREMENTS,
    OUTLINE,
    read_finite_rows,
    read_table,
)
from offcentre.workspace import new_temp_path, materialize_to_parquet


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Train k-means for a given k, and return each cluster's centre, row count and cost."""
    specimens = _load_valid_specimens(spark, data_dir, strict, output_dir)
    model, moments = training.fit(specimens, MEASUREMENTS, Algorithm.KMEANS, k)
    records = zip(
        range(model.k),
        model.centres,
        moments.sizes,
        moments.costs(model.centres),
        strict=True,
    )
    return create_local_dataframe(
        spark,
        records,
        "cluster_no int, centre array<double>, n_rows bigint, cost double",
    )


def bisecting_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 8,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Train bisecting k-means for a given k, and return each tree node with its row count and cost."""
    specimens = _load_valid_specimens(spark, data_dir, strict, output_dir)
    model, leaf_moments = training.fit(specimens, MEASUREMENTS, Algorithm.BISECTING, k)
    moments_by_node = node_moments(model.tree, leaf_moments)
    records = [
        (
            *node,
            moments_by_node[node.node_no].sizes[0],
            moments_by_node[node.node_no].costs(node.centre)[0],
        )
        for node in model.tree.nodes()
    ]
    return create_local_dataframe(
        spark,
        records,
        "node_no int, centre array<double>, cluster_no int, n_rows bigint, cost double",
    )


def repeatable_bisecting_fit(
    spark: SparkSession, data_dir: str, *, k: int = 6
) -> DataFrame:
    """Build a bisecting tree with deterministic initialisation, so the same input always yields the same tree."""
    with PointBlocks.of(
        read_finite_rows(spark, data_dir, "specimens"), MEASUREMENTS
    ) as points:
        tree, moments_by_node = grow_deterministic_tree(points, k)
    records = [
        (
            node_no,
            node_no in tree.leaves,
            *moments.means[0],
            moments.sizes[0],
            moments.costs()[0],
        )
        for node_no, moments in sorted(moments_by_node.items())
    ]
    schema = f"node_no int, is_leaf boolean, {MEASUREMENT_FIELDS}, n_rows bigint, cost double"
    return create_local_dataframe(spark, records, schema)


def kmeans_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for every k from 3 to 10, and flag the model with the best silhouette score."""
    sweep = training.sweep_k(
        read_finite_rows(spark, data_dir, "specimens"), MEASUREMENTS, Algorithm.KMEANS
    )
    return sweep.table(spark).drop("tree_nodes")


def bisecting_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit bisecting k-means for every k from 3 to 10, and flag the tree with the best silhouette score."""
    sweep = training.sweep_k(
        read_finite_rows(spark, data_dir, "specimens"),
        MEASUREMENTS,
        Algorithm.BISECTING,
    )
    nodes = transform("tree_nodes", lambda node: node.dropFields("cluster_no"))
    return sweep.table(spark).select(
        "k", nodes.alias("tree_nodes"), "silhouette", "is_best"
    )


def auto_cluster_kmeans(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the specimens with k-means, selecting k by silhouette score. The best model is saved in ``model``."""
    specimens = read_table(spark, data_dir, "specimens")
    return _auto_cluster(
        specimens, "specimen_id", MEASUREMENTS, Algorithm.KMEANS, strict, output_dir
    )


def auto_cluster_bisecting(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the specimens with bisecting k-means, selecting k by silhouette score, and save the best model."""
    specimens = read_table(spark, data_dir, "specimens")
    return _auto_cluster(
        specimens, "specimen_id", MEASUREMENTS, Algorithm.BISECTING, strict, output_dir
    )


def outline_auto_cluster(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster the petal outlines (48 radii each) with k-means, selecting k by silhouette score, and save the model."""
    outlines = read_table(spark, data_dir, "petal_outlines")
    return _auto_cluster(
        outlines, "outline_id", OUTLINE, Algorithm.KMEANS, strict, output_dir
    )


def site_auto_cluster(
    spark: SparkSession,
    data_dir: str,
    *,
    min_distinct: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Train one k-means model per site, selecting k independently for each.

    A site with fewer than ``min_distinct`` distinct specimens, or no positive silhouette score, gets no model.
    Results for every site and k are written to ``scores``, and the best model per site to ``models``.
    """
    output_dir = output_dir or new_temp_path(spark, "site-models")
    specimens = read_finite_rows(spark, data_dir, "specimens")
    sweeps = sweep_per_group(
        specimens, "site_id", MEASUREMENTS, min_distinct=min_distinct
    )
    best_model = F.max(when(col("is_best"), struct("k", "centres", "silhouette")))
    models = (
        materialize_to_parquet(sweeps, f"{output_dir}/scores")
        .groupBy("site_id", "n_rows")
        .agg(best_model.alias("winner"))
    )
    return materialize_to_parquet(
        models.select("site_id", "n_rows", "winner.*"), f"{output_dir}/models"
    )


def seed_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    seeds: Sequence[int] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """Train k-means with several seeds, and compare each run's cluster assignments with the lowest-cost run's."""
    specimens = read_finite_rows(spark, data_dir, "specimens")
    runs = training.fit_per_seed(specimens, MEASUREMENTS, k, seeds)
    models = {seed: model for seed, (model, _) in runs.items()}
    _, best_seed = min((cost, seed) for seed, (_, cost) in runs.items())
    agreement = compute_agreement_metrics(
        contingency_table(
            with_cluster(specimens, models[best_seed]), models, "cluster_no"
        )
    )
    # The adjusted Rand index is undefined only if both labellings are one cluster or all singletons, hence identical.
    adjusted_rand = coalesce("adjusted_rand", lit(1.0)).alias("adjusted_rand")
    records = [
        (seed, model.centres, cost, seed == best_seed)
        for seed, (model, cost) in runs.items()
    ]
    run_summary = create_local_dataframe(
        spark,
        records,
        "seed int, centres array<array<double>>, cost double, is_best boolean",
    )
    return run_summary.join(
        agreement.select(col("model_name").alias("seed"), adjusted_rand), "seed"
    )


def feature_subset_search(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Run a feature ablation: cluster on all four measurements, then with each one excluded in turn."""
    excluded_features = ["none", *MEASUREMENTS.columns]
    subsets = [
        [name for name in MEASUREMENTS.columns if name != excluded]
        for excluded in excluded_features
    ]
    fits = training.fit_feature_subsets(
        read_finite_rows(spark, data_dir, "specimens"), subsets, k
    )
    records = [
        (excluded, model.centres, metrics.silhouette)
        for excluded, (model, metrics) in zip(excluded_features, fits, strict=True)
    ]
    return create_local_dataframe(
        spark,
        records,
        "left_out string, centres array<array<double>>, silhouette double",
    )


def _load_valid_specimens(
    spark: SparkSession, data_dir: str, strict: bool, output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or new_temp_path(spark, "fit")
    specimens = read_table(spark, data_dir, "specimens").select(
        "specimen_id", *MEASUREMENTS.columns
    )
    return (
        RowValidator(MEASUREMENTS, strict=strict)
        .set_aside(specimens, f"{output_dir}/set_aside")
        .usable
    )


def _auto_cluster(
    rows: DataFrame,
    key: str,
    features: Features,
    algorithm: str,
    strict: bool,
    output_dir: str | None,
) -> DataFrame:
    output_dir = output_dir or new_temp_path(rows.sparkSession, "auto-cluster")
    result = jobs.train(
        rows.select(key, *features.columns),
        features,
        algorithm,
        output_dir,
        strict=strict,
    )
    scores = lit(list(result.sweep.scores.values()))
    return result.labelled.select(
        key, lit(result.sweep.best_k).alias("k"), scores.alias("scores"), "cluster_no"
    )
