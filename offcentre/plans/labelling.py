"""Label and score rows with saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, lit, min_by, struct

from offcentre.functions import distances
from offcentre.operators.points import PointBlocks
from offcentre.operators.quality import compute_cluster_moments
from offcentre.operators.scoring import (
    DEFAULT_RADIUS,
    exceeds_radius,
    with_cluster,
    with_distance,
    explode_by_centre,
    with_imputed_features,
    with_nearest_centre,
)
from offcentre.operators.screening import RowValidator
from offcentre.plans import BISECTING_MODEL, KMEANS_MODEL
from offcentre.sources.local import create_local_dataframe
from offcentre.sources.models import read_saved_model, saved_models
from offcentre.sources.tables import (
    MEASUREMENT_FIELDS,
    MEASUREMENTS,
    read_finite_rows,
    read_table,
)
from offcentre.workspace import new_temp_path


def kmeans_assign(
    spark: SparkSession, data_dir: str, *, model_name: str = KMEANS_MODEL
) -> DataFrame:
    """Assign each specimen to its nearest centre; the cluster is null if any measurement is invalid."""
    labelled = with_cluster(
        read_table(spark, data_dir, "specimens"),
        read_saved_model(spark, data_dir, model_name),
    )
    return labelled.select("specimen_id", "cluster_no")


def bisecting_assign(
    spark: SparkSession, data_dir: str, *, model_name: str = BISECTING_MODEL
) -> DataFrame:
    """Assign each specimen to a leaf by traversing the split tree; null if any measurement is invalid."""
    model = read_saved_model(spark, data_dir, model_name)
    node_no = get(lit(list(model.tree.leaves)), "cluster_no")
    labelled = with_cluster(read_table(spark, data_dir, "specimens"), model)
    return labelled.select("specimen_id", node_no.alias("node_no"), "cluster_no")


def preview(
    spark: SparkSession, data_dir: str, *, model_name: str = KMEANS_MODEL, n: int = 20
) -> DataFrame:
    """Return the first ``n`` valid specimens by id, with their cluster assignments."""
    first_specimens = (
        read_finite_rows(spark, data_dir, "specimens").orderBy("specimen_id").limit(n)
    )
    labelled = with_cluster(
        first_specimens, read_saved_model(spark, data_dir, model_name)
    )
    return labelled.select("specimen_id", *MEASUREMENTS.columns, "cluster_no")


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the centres of all saved models, with the number of specimens nearest to each."""
    models = saved_models(spark, data_dir)
    points = PointBlocks.of(
        read_finite_rows(spark, data_dir, "specimens"), MEASUREMENTS
    )
    model_moments = compute_cluster_moments(
        points, [model.flattened() for model in models.values()]
    )
    records = [
        (name, cluster_no, *centre, moments.sizes[cluster_no])
        for (name, model), moments in zip(models.items(), model_moments, strict=True)
        for cluster_no, centre in enumerate(model.centres)
    ]
    return create_local_dataframe(
        spark,
        records,
        f"model_name string, cluster_no int, {MEASUREMENT_FIELDS}, n_nearest bigint",
    )


def center_distances(
    spark: SparkSession, data_dir: str, *, model_name: str = KMEANS_MODEL
) -> DataFrame:
    """Compute each complete reading's squared distance to every centre; Infinity if a measurement is infinite."""
    readings = read_table(spark, data_dir, "readings").filter(MEASUREMENTS.complete())
    exploded = explode_by_centre(
        readings, read_saved_model(spark, data_dir, model_name)
    )
    return exploded.select("reading_id", "cluster_no", "sq_dist")


def nearest_center(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Score readings against their nearest centre. Rows with a null or NaN measurement are written to ``set_aside``."""
    output_dir = output_dir or new_temp_path(spark, "nearest-centre")
    model = read_saved_model(spark, data_dir, model_name)
    readings = read_table(spark, data_dir, "readings").select(
        "reading_id", *MEASUREMENTS.columns
    )
    validator = RowValidator(MEASUREMENTS, allow_infinite=True, strict=strict)
    scored = with_distance(
        validator.set_aside(readings, f"{output_dir}/set_aside").usable, model
    )
    return scored.select("reading_id", "cluster_no", "sq_dist", "distance")


def fill_missing_features(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Assign each reading a cluster and an anomaly flag, imputing missing measurements from the nearest centre.

    Distances use only the observed measurements. Readings are deduplicated, and those with an infinite
    measurement or no measurements at all are dropped.
    """
    readings = read_table(spark, data_dir, "readings").select(
        "reading_id", *MEASUREMENTS.columns
    )
    imputed = with_imputed_features(
        readings.distinct(), read_saved_model(spark, data_dir, model_name)
    )
    return imputed.select(
        *readings.columns,
        "n_filled",
        "cluster_no",
        "sq_dist",
        exceeds_radius(radius).alias("is_anomaly"),
    )


def tree_vs_nearest(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = BISECTING_MODEL,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Return the distinct readings whose split-tree assignment differs from their nearest centre.

    ``verdict_differs`` marks those that would be false positives if scored against the assigned leaf's centre.
    """
    model = read_saved_model(spark, data_dir, model_name)
    tree_assignments = with_cluster(
        read_finite_rows(spark, data_dir, "readings"), model
    )
    scored = with_nearest_centre(
        tree_assignments.withColumnRenamed("cluster_no", "tree_cluster_no"), model
    )
    return (
        scored.filter(col("tree_cluster_no") != col("cluster_no"))
        .select(
            "reading_id",
            "tree_cluster_no",
            col("cluster_no").alias("nearest_cluster_no"),
            distances.sq_distances(model)[col("tree_cluster_no")].alias("tree_sq_dist"),
            col("sq_dist").alias("nearest_sq_dist"),
        )
        .distinct()
        .withColumn(
            "verdict_differs",
            exceeds_radius(radius, "tree_sq_dist")
            & ~exceeds_radius(radius, "nearest_sq_dist"),
        )
    )


def species_from_cluster(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Suggest the cluster's most frequent species for distinct inlier readings whose species is null or different.

    ``support`` is the suggested species' share of the cluster's specimens with a known species.
    """
    model = read_saved_model(spark, data_dir, model_name)
    labelled_specimens = read_finite_rows(spark, data_dir, "specimens").dropna(
        subset="species"
    )
    # At most one row per centre, so this is small enough to broadcast.
    suggestions = (
        with_nearest_centre(labelled_specimens, model)
        .groupBy("cluster_no", "species")
        .count()
        .groupBy("cluster_no")
        .agg(
            min_by("species", struct(-col("count"), "species")).alias(
                "suggested_species"
            ),
            (F.max("count") / F.sum("count")).alias("support"),
        )
    )
    return (
        with_nearest_centre(read_finite_rows(spark, data_dir, "readings"), model)
        .filter(~exceeds_radius(radius))
        .join(broadcast(suggestions), "cluster_no")
        .filter(~col("species").eqNullSafe(col("suggested_species")))
        .select("reading_id", "cluster_no", "species", "suggested_species", "support")
        .distinct()
    )
