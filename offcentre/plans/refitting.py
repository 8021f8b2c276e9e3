"""Refit or replace saved k-means models while keeping cluster numbers stable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offcentre.operators import refitting
from offcentre.operators.per_group import refit_per_group
from offcentre.operators.rollover import ModelRollover
from offcentre.operators.scoring import DEFAULT_RADIUS
from offcentre.plans import KMEANS_MODEL
from offcentre.plans.layout import centre_columns
from offcentre.sources.local import create_local_dataframe
from offcentre.sources.models import read_saved_model, saved_models
from offcentre.sources.tables import MEASUREMENT_FIELDS, read_finite_rows, read_table
from offcentre.workspace import new_temp_path


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, *, model_name: str = "kmeans_8"
) -> DataFrame:
    """Run k-means on the specimens, initialised with a saved model's centres."""
    model = read_saved_model(spark, data_dir, model_name)
    result, moments = refitting.refit_warm_start(
        read_finite_rows(spark, data_dir, "specimens"), model
    )
    costs = moments.costs(result.model.centres)
    records = [
        (
            cluster_no,
            *centre,
            moments.sizes[cluster_no],
            costs[cluster_no],
            result.iterations,
        )
        for cluster_no, centre in enumerate(result.model.centres)
    ]
    schema = f"cluster_no int, {MEASUREMENT_FIELDS}, n_rows bigint, cost double, n_rounds int"
    return create_local_dataframe(spark, records, schema)


def kmeans_trimmed_refit(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Refit a saved model on the readings, excluding anomalies so they do not bias the centres."""
    model = read_saved_model(spark, data_dir, model_name)
    result, counts = refitting.refit_trimmed(
        read_finite_rows(spark, data_dir, "readings"), model, radius
    )
    records = [
        (cluster_no, *centre, *counts[cluster_no], result.iterations)
        for cluster_no, centre in enumerate(result.model.centres)
    ]
    schema = f"cluster_no int, {MEASUREMENT_FIELDS}, n_inliers bigint, n_anomalies bigint, n_rounds int"
    return create_local_dataframe(spark, records, schema)


def site_kmeans_refit(
    spark: SparkSession, data_dir: str, *, model_name: str = KMEANS_MODEL
) -> DataFrame:
    """Refit a saved model on each site's specimens. Each site converges independently."""
    model = read_saved_model(spark, data_dir, model_name)
    refits = refit_per_group(
        read_finite_rows(spark, data_dir, "specimens"), "site_id", model
    )
    return refits.select(
        "site_id",
        "cluster_no",
        *centre_columns(),
        "n_rows",
        col("iterations").alias("n_rounds"),
    )


def approx_kmeans_refresh(
    spark: SparkSession, data_dir: str, *, model_name: str = KMEANS_MODEL
) -> DataFrame:
    """Refresh a saved model's centres in a few scans, with a slightly higher k-means cost than a full refit."""
    model = read_saved_model(spark, data_dir, model_name)
    result, moments = refitting.refit_approximate(
        read_finite_rows(spark, data_dir, "specimens"), model
    )
    centres = result.model.centres
    records = zip(
        range(model.k), centres, moments.sizes, moments.costs(centres), strict=True
    )
    return create_local_dataframe(
        spark,
        records,
        "cluster_no int, centre array<double>, n_rows bigint, cost double",
    )


def model_rollover(
    spark: SparkSession,
    data_dir: str,
    *,
    old_name: str = KMEANS_MODEL,
    new_name: str = "kmeans_7",
    radius: float = DEFAULT_RADIUS,
    output_dir: str | None = None,
) -> DataFrame:
    """Replace one saved model with another, and return the distinct readings whose cluster or anomaly flag changes.

    The new centres closest to the old ones inherit their cluster numbers. The renumbered model is saved under
    ``models``, and ``verdicts`` is updated. The job is idempotent for a given ``output_dir``.
    """
    models = saved_models(spark, data_dir, [old_name, new_name])
    rollover = ModelRollover(
        spark, output_dir or new_temp_path(spark, "rollover"), "reading_id", radius
    )
    rollover.begin(read_table(spark, data_dir, "readings"), models[old_name])
    rollover.roll_over(models[new_name])
    changes = rollover.changes().withColumnsRenamed(
        {"cluster_no": "new_cluster_no", "sq_dist": "new_sq_dist"}
    )
    return changes.select(
        "reading_id",
        "old_cluster_no",
        "old_sq_dist",
        "was_anomaly",
        "new_cluster_no",
        "new_sq_dist",
        "is_anomaly",
    )
