"""Evaluate cluster assignments and saved models, and profile their clusters."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from offcentre.functions.periods import month_of
from offcentre.model import Algorithm, ClusterModel
from offcentre.operators import profiling
from offcentre.operators.agreement import compute_agreement_metrics, contingency_table
from offcentre.operators.plain_silhouette import estimate_plain_silhouette
from offcentre.operators.points import PointBlocks
from offcentre.operators.quality import evaluate_clusterings, evaluate_detectors
from offcentre.operators.scoring import (
    DEFAULT_RADIUS,
    exceeds_radius,
    with_cluster,
    with_nearest_centre,
)
from offcentre.operators.silhouette import (
    mean_silhouette,
    silhouette_by_label,
    with_silhouette,
)
from offcentre.operators.training import select_best_key
from offcentre.plans import BISECTING_MODEL, KMEANS_MODEL
from offcentre.plans.layout import union_table_summaries, fill_missing_models
from offcentre.sources.local import create_local_dataframe
from offcentre.sources.models import read_saved_model, saved_models
from offcentre.sources.tables import (
    EMBEDDING,
    MEASUREMENTS,
    read_finite_rows,
    read_table,
)
from offcentre.workspace import new_temp_path, materialize_to_parquet


def silhouette(
    spark: SparkSession, data_dir: str, *, label: str = "species"
) -> DataFrame:
    """Compute the mean silhouette of the specimens grouped by a label column, ignoring null labels."""
    return mean_silhouette(
        read_finite_rows(spark, data_dir, "specimens").dropna(subset=label),
        MEASUREMENTS,
        label,
    )


def row_silhouettes(
    spark: SparkSession, data_dir: str, *, model_name: str = KMEANS_MODEL
) -> DataFrame:
    """Compute each specimen's silhouette and neighbouring cluster, to find specimens near cluster boundaries."""
    model = read_saved_model(spark, data_dir, model_name)
    specimens = read_finite_rows(spark, data_dir, "specimens").select(
        "specimen_id", *MEASUREMENTS.columns
    )
    scored = with_silhouette(with_cluster(specimens, model), MEASUREMENTS, "cluster_no")
    return scored.select(
        "specimen_id",
        "cluster_no",
        col("neighbour").alias("neighbour_no"),
        "silhouette",
    )


def embedding_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette per embedding label. Returns no rows if there are fewer than two labels."""
    labelled = (
        read_table(spark, data_dir, "embeddings")
        .filter(EMBEDDING.finite())
        .dropna(subset="label")
    )
    return silhouette_by_label(labelled, EMBEDDING, "label").filter(
        col("mean_silhouette").isNotNull()
    )


def approx_plain_silhouette(
    spark: SparkSession, data_dir: str, *, model_name: str = KMEANS_MODEL
) -> DataFrame:
    """Estimate each cluster's standard silhouette (unsquared distances), with a proven error bound of 0.02."""
    model = read_saved_model(spark, data_dir, model_name)
    return estimate_plain_silhouette(
        read_finite_rows(spark, data_dir, "specimens"), model
    ).drop("at_least", "at_most")


def best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each algorithm, select the saved model with the highest positive silhouette on the specimens.

    Ties are broken by smallest k, then by model name.
    """
    models = saved_models(spark, data_dir)
    with PointBlocks.of(
        read_finite_rows(spark, data_dir, "specimens"), MEASUREMENTS
    ) as points:
        metrics = dict(
            zip(
                models, evaluate_clusterings(points, list(models.values())), strict=True
            )
        )
    records = []
    for algorithm in Algorithm:
        candidates = {
            name: model
            for name, model in models.items()
            if model.algorithm is algorithm
        }
        if best := select_best_key(
            {
                (model.k, name): metrics[name].silhouette
                for name, model in candidates.items()
            }
        ):
            k, name = best
            records.append((algorithm.lower(), name, k, metrics[name].silhouette))
    return create_local_dataframe(
        spark,
        records,
        "algorithm_name string, model_name string, k int, silhouette double",
    )


def model_scorecard(
    spark: SparkSession, data_dir: str, *, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Evaluate all saved models on both specimens and readings, to check whether a choice of k generalises.

    Rows are assigned to their nearest centre regardless of the algorithm. Each table is scanned twice.
    """
    models = saved_models(spark, data_dir)
    scorecards = union_table_summaries(
        spark,
        data_dir,
        ["specimens", "readings"],
        lambda rows: _build_scorecard(rows, models, radius),
    )
    return scorecards.select(
        "model_name",
        "source_table",
        "k",
        "n_rows",
        "mean_sq_dist",
        "n_anomalies",
        "silhouette",
    )


def cluster_species_agreement(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Measure agreement between each saved model's nearest-centre assignments and the known specimen species.

    The underlying contingency table (by model, cluster and species) is written to ``counts``.
    """
    output_dir = output_dir or new_temp_path(spark, "species-agreement")
    models = {
        name: model.flattened() for name, model in saved_models(spark, data_dir).items()
    }
    labelled = read_finite_rows(spark, data_dir, "specimens").dropna(subset="species")
    counts = materialize_to_parquet(
        contingency_table(labelled, models, "species"), f"{output_dir}/counts"
    )
    return fill_missing_models(compute_agreement_metrics(counts), models)


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    kmeans_name: str = KMEANS_MODEL,
    bisecting_name: str = BISECTING_MODEL,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Cross-tabulate two models' clusters and anomaly flags on the readings, before switching algorithms."""
    rows = read_finite_rows(spark, data_dir, "readings")
    kmeans, bisecting = saved_models(
        spark, data_dir, [kmeans_name, bisecting_name]
    ).values()
    rows = with_nearest_centre(rows, kmeans).withColumnsRenamed(
        {"cluster_no": "kmeans_no", "sq_dist": "kmeans_sq_dist"}
    )
    rows = with_cluster(
        with_nearest_centre(rows, bisecting), bisecting
    ).withColumnRenamed("cluster_no", "bisecting_no")
    is_kmeans_anomaly = exceeds_radius(radius, "kmeans_sq_dist")
    is_bisecting_anomaly = exceeds_radius(radius)
    return rows.groupBy("kmeans_no", "bisecting_no").agg(
        count("*").alias("n_rows"),
        count_if(is_kmeans_anomaly & is_bisecting_anomaly).alias("n_both"),
        count_if(is_kmeans_anomaly & ~is_bisecting_anomaly).alias("n_kmeans_only"),
        count_if(~is_kmeans_anomaly & is_bisecting_anomaly).alias("n_bisecting_only"),
    )


def cluster_profile(
    spark: SparkSession, data_dir: str, *, model_name: str = KMEANS_MODEL
) -> DataFrame:
    """Compute the count, min, median, max, mean and standard deviation of each measurement per specimen cluster."""
    model = read_saved_model(spark, data_dir, model_name)
    return profiling.profile_clusters(
        read_finite_rows(spark, data_dir, "specimens"), model
    )


def cluster_exemplars(
    spark: SparkSession, data_dir: str, *, model_name: str = KMEANS_MODEL, n: int = 5
) -> DataFrame:
    """For each cluster, return the ``n`` specimens nearest to its centre and the ``n`` farthest from it."""
    model = read_saved_model(spark, data_dir, model_name)
    return profiling.select_exemplars(
        read_finite_rows(spark, data_dir, "specimens"), model, "specimen_id", n
    )


def cluster_drift(
    spark: SparkSession, data_dir: str, *, model_name: str = KMEANS_MODEL
) -> DataFrame:
    """Compute monthly drift in cluster shares and means against the specimen baseline, to decide when to retrain."""
    readings = read_finite_rows(spark, data_dir, "readings").dropna(
        subset="measured_at"
    )
    return profiling.compute_drift_by_period(
        read_finite_rows(spark, data_dir, "specimens"),
        readings.withColumn("measured_month", month_of("measured_at")),
        read_saved_model(spark, data_dir, model_name),
        "measured_month",
    )


def _build_scorecard(
    rows: DataFrame, models: Mapping[str, ClusterModel], radius: float
) -> DataFrame:
    points = PointBlocks.of(rows.filter(MEASUREMENTS.finite()), MEASUREMENTS)
    results = evaluate_detectors(points, list(models.values()), radius)
    records = [
        (
            name,
            model.k,
            metrics.n_rows,
            metrics.cost / metrics.n_rows,
            n_anomalies,
            metrics.silhouette,
        )
        for (name, model), (metrics, n_anomalies) in zip(
            models.items(), results, strict=True
        )
        if metrics.n_rows
    ]
    schema = "model_name string, k int, n_rows bigint, mean_sq_dist double, n_anomalies bigint, silhouette double"
    return create_local_dataframe(rows.sparkSession, records, schema)
