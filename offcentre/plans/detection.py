"""Jobs that detect anomalies by distance to the nearest centre, using a fixed radius or a statistical threshold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, sqrt, when

from offcentre import jobs
from offcentre.functions.formatting import anomaly_message
from offcentre.functions.periods import day_of
from offcentre.model import ClusterModel
from offcentre.operators import thresholds
from offcentre.operators.profiling import compute_class_means
from offcentre.operators.scoring import (
    DEFAULT_RADIUS,
    exceeds_radius,
    with_distance,
    explode_by_model,
)
from offcentre.operators.screening import RowValidator
from offcentre.operators.thresholds import RadiusRule
from offcentre.operators.versions import score_as_of
from offcentre.plans import BISECTING_MODEL, BOTH_MODELS, KMEANS_MODEL, N_SIGMAS
from offcentre.plans.layout import fill_missing_models
from offcentre.sources.local import create_local_dataframe
from offcentre.sources.models import read_saved_model, saved_models
from offcentre.sources.tables import MEASUREMENTS, OUTLINE, read_finite_rows, read_table
from offcentre.workspace import new_temp_path, materialize_to_parquet


def kmeans_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    radius: float = DEFAULT_RADIUS,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the readings further than ``radius`` from every centre, including any with an infinite measurement.

    Anomalies are written to ``findings``, along with readings that have a null or NaN measurement.
    """
    output_dir = output_dir or new_temp_path(spark, "anomalies")
    model = read_saved_model(spark, data_dir, model_name)
    readings = read_table(spark, data_dir, "readings").select(
        "reading_id", *MEASUREMENTS.columns
    )
    return jobs.detect(
        readings, model, output_dir, rule=RadiusRule(radius), strict=strict
    ).anomalies


def bisecting_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = BISECTING_MODEL,
    radius: float = DEFAULT_RADIUS,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the readings further than ``radius`` from every leaf centre, not just the one the tree predicts."""
    return kmeans_anomalies(
        spark,
        data_dir,
        model_name=model_name,
        radius=radius,
        strict=strict,
        output_dir=output_dir,
    )


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model_names: Sequence[str] = BOTH_MODELS,
    radius: float = DEFAULT_RADIUS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one human-readable line per model and anomalous reading to ``report``, and return the lines."""
    output_dir = output_dir or new_temp_path(spark, "anomaly-report")
    models = saved_models(spark, data_dir, model_names)
    algorithm = coalesce(
        *(
            when(col("model_name") == name, model.algorithm.value)
            for name, model in models.items()
        )
    )
    readings = read_table(spark, data_dir, "readings").filter(MEASUREMENTS.complete())
    report_lines = (
        explode_by_model(readings, models)
        .filter(exceeds_radius(radius))
        .select(
            algorithm.alias("algorithm_name"),
            "reading_id",
            anomaly_message(MEASUREMENTS, algorithm),
        )
    )
    materialised = materialize_to_parquet(report_lines, f"{output_dir}/anomalies")
    materialised.select("message").write.text(f"{output_dir}/report")
    return materialised


def outline_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    n_classes: int = 6,
    radius: float = DEFAULT_RADIUS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the petal outlines further than ``radius`` from the means of all ``n_classes`` most frequent species.

    Arrays that are null, have the wrong length or contain non-finite values are quarantined in ``findings``.
    """
    output_dir = output_dir or new_temp_path(spark, "outline-anomalies")
    outlines = read_table(spark, data_dir, "petal_outlines")
    species_means = compute_class_means(
        outlines.filter(OUTLINE.finite()), OUTLINE, "species", n_classes
    )
    if not species_means:
        RowValidator(OUTLINE).set_aside(
            outlines, f"{output_dir}/findings/finding=set_aside"
        )
        return create_local_dataframe(
            spark, [], "outline_id bigint, nearest_species string, sq_dist double"
        )
    model = ClusterModel(OUTLINE, list(species_means.values()))
    anomalies = jobs.detect(
        outlines, model, output_dir, rule=RadiusRule(radius, allows_infinite=False)
    ).anomalies
    return anomalies.select(
        "outline_id",
        get(lit(list(species_means)), "cluster_no").alias("nearest_species"),
        "sq_dist",
    )


def site_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct reading with its site's model version and radius as of ``measured_at``."""
    readings = read_finite_rows(spark, data_dir, "readings")
    scored = score_as_of(
        readings,
        MEASUREMENTS,
        "site_id",
        "measured_at",
        read_table(spark, data_dir, "site_models"),
    )
    return scored.select(
        "reading_id", "version_id", "cluster_no", "sq_dist", "is_anomaly"
    ).distinct()


def distance_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    model_names: Sequence[str] = BOTH_MODELS,
    n_sigmas: float = N_SIGMAS,
) -> DataFrame:
    """Return the mean, standard deviation and sigma threshold of the readings' distances for each model."""
    scored = _distances_by_model(
        read_finite_rows(spark, data_dir, "readings"),
        saved_models(spark, data_dir, model_names),
    )
    statistics = thresholds.compute_distance_statistics(
        scored, ["model_name"], n_sigmas
    )
    return fill_missing_models(statistics.drop("max_distance"), model_names)


def sigma_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_names: Sequence[str] = BOTH_MODELS,
    n_sigmas: float = N_SIGMAS,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return, per model, the readings whose distance is more than ``n_sigmas`` standard deviations above the mean.

    Readings with invalid measurements are quarantined in ``set_aside``.
    """
    output_dir = output_dir or new_temp_path(spark, "sigma-anomalies")
    models = saved_models(spark, data_dir, model_names)
    readings = read_table(spark, data_dir, "readings").select(
        "reading_id", *MEASUREMENTS.columns
    )
    valid_readings = (
        RowValidator(MEASUREMENTS, strict=strict)
        .set_aside(readings, f"{output_dir}/set_aside")
        .usable
    )
    anomalies = thresholds.filter_above_sigma(
        _distances_by_model(valid_readings, models), ["model_name"], n_sigmas
    )
    return anomalies.select("model_name", "reading_id", "distance", "threshold")


def cluster_sigma_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    n_sigmas: float = N_SIGMAS,
) -> DataFrame:
    """Detect anomalous readings using per-cluster thresholds, to account for differences in cluster spread.

    Thresholds are computed from the specimens. Clusters without specimens fall back to the default radius.
    """
    model = read_saved_model(spark, data_dir, model_name)
    specimens = with_distance(read_finite_rows(spark, data_dir, "specimens"), model)
    readings = with_distance(read_finite_rows(spark, data_dir, "readings"), model)
    cluster_thresholds = thresholds.compute_distance_statistics(
        specimens, ["cluster_no"], n_sigmas
    )
    anomalies = thresholds.filter_above_thresholds(
        readings, cluster_thresholds, ["cluster_no"], default=DEFAULT_RADIUS
    )
    return anomalies.select("reading_id", "cluster_no", "distance", "threshold")


def site_robust_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    n_sigmas: float = 3.0,
) -> DataFrame:
    """Detect anomalous readings using a per-site median/MAD threshold, which is robust to extreme outliers."""
    readings = read_finite_rows(spark, data_dir, "readings").dropna(subset="site_id")
    scored = with_distance(readings, read_saved_model(spark, data_dir, model_name))
    site_thresholds = thresholds.compute_robust_thresholds(
        scored, ["site_id"], n_sigmas
    )
    anomalies = thresholds.filter_above_thresholds(scored, site_thresholds, ["site_id"])
    return anomalies.select("reading_id", "site_id", "distance", "threshold")


def trailing_sigma_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    n_sigmas: float = N_SIGMAS,
    n_days: int = 7,
    min_baseline: int = 10,
) -> DataFrame:
    """Detect anomalous readings using a per-site threshold computed over the preceding ``n_days`` days.

    Windows with fewer than ``min_baseline`` readings are skipped.
    """
    readings = read_finite_rows(spark, data_dir, "readings").dropna(
        subset=["site_id", "measured_at"]
    )
    with_date = readings.withColumn("measured_on", day_of("measured_at"))
    scored = with_distance(with_date, read_saved_model(spark, data_dir, model_name))
    daily_thresholds = thresholds.compute_trailing_thresholds(
        scored, ["site_id"], "measured_on", n_days, n_sigmas
    )
    valid_thresholds = daily_thresholds.filter(col("n_baseline") >= min_baseline)
    anomalies = thresholds.filter_above_thresholds(
        scored, valid_thresholds, ["site_id", "measured_on"]
    )
    return anomalies.select(
        "reading_id", "site_id", "measured_on", "n_baseline", "distance", "threshold"
    )


def approx_top_share_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    share: float = 0.01,
) -> DataFrame:
    """Flag roughly the top ``share`` of distinct readings by distance, for when only a target anomaly rate is known."""
    scored = with_distance(
        read_finite_rows(spark, data_dir, "readings"),
        read_saved_model(spark, data_dir, model_name),
    )
    return thresholds.flag_top_fraction(
        scored.select("reading_id", "distance").distinct(), share
    )


def _distances_by_model(rows: DataFrame, models: dict[str, ClusterModel]) -> DataFrame:
    return explode_by_model(rows, models).withColumn("distance", sqrt("sq_dist"))
