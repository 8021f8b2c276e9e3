"""Triage anomalies: where they occur, what causes them and whether they form clusters.

Duplicate readings are counted once, except in the rollup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    lit,
)

from offcentre.functions import distances
from offcentre.functions.periods import day_of
from offcentre.model import Algorithm, ClusterModel
from offcentre.operators import runs, training
from offcentre.operators.neighbours import find_nearest_targets
from offcentre.operators.profiling import with_main_feature
from offcentre.operators.ranking import top_n_per_group
from offcentre.operators.scoring import (
    DEFAULT_RADIUS,
    exceeds_radius,
    with_nearest_centre,
)
from offcentre.plans import KMEANS_MODEL
from offcentre.sources.local import create_local_dataframe
from offcentre.sources.models import read_saved_model
from offcentre.sources.tables import MEASUREMENTS, read_finite_rows, read_table
from offcentre.workspace import checkpoint_table


def top_anomalies_per_site(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    radius: float = DEFAULT_RADIUS,
    n: int = 10
) -> DataFrame:
    """Return the top ``n`` anomalies per site, ranked by descending distance to the nearest centre."""
    anomalies = _find_anomalies(
        spark, data_dir, read_saved_model(spark, data_dir, model_name), radius
    )
    candidates = (
        anomalies.dropna(subset="site_id")
        .select("site_id", "reading_id", "sq_dist")
        .distinct()
    )
    top_anomalies = top_n_per_group(
        candidates, ["site_id"], [desc("sq_dist"), asc("reading_id")], n
    )
    enriched = top_anomalies.join(
        read_table(spark, data_dir, "sites"), "site_id", "left"
    )
    return enriched.select("site_id", "site_name", "rank_no", "reading_id", "sq_dist")


def anomaly_explanations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Identify the feature that contributes most to each anomaly's distance from its nearest centre."""
    model = read_saved_model(spark, data_dir, model_name)
    explained = with_main_feature(
        _find_anomalies(spark, data_dir, model, radius), model
    )
    return explained.select(
        "reading_id", "cluster_no", "sq_dist", "main_feature", "deviation", "main_share"
    ).distinct()


def anomaly_nearest_specimen(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Find each anomaly's nearest specimen, to distinguish novel cases from ones the centres represent poorly."""
    anomalies = _find_anomalies(
        spark, data_dir, read_saved_model(spark, data_dir, model_name), radius
    )
    specimens = read_finite_rows(spark, data_dir, "specimens")
    matches = find_nearest_targets(
        anomalies, "reading_id", specimens, "specimen_id", MEASUREMENTS
    )
    return matches.withColumnRenamed("sq_dist", "specimen_sq_dist")


def anomaly_rate_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Report anomaly rates overall, by district, by site and by site and day.

    All rows are counted, including duplicates. Rows with a null or NaN measurement are unscored;
    rows with an infinite measurement are anomalies.
    """
    scored = with_nearest_centre(
        read_table(spark, data_dir, "readings"),
        read_saved_model(spark, data_dir, model_name),
    )
    daily_counts = scored.groupBy(
        "site_id", day_of("measured_at").alias("measured_on")
    ).agg(
        count("*").alias("n_rows"),
        count_if(col("sq_dist").isNull()).alias("n_unscored"),
        count_if(exceeds_radius(radius)).alias("n_anomalies"),
    )
    group_cols = ["district", "site_id", "measured_on"]
    count_cols = ["n_rows", "n_unscored", "n_anomalies"]
    grain = lit(["day", "site", "district", "all"])[bit_count(grouping_id())]
    return (
        daily_counts.join(read_table(spark, data_dir, "sites"), "site_id", "left")
        .rollup(*group_cols)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in count_cols))
        .select(
            "grain",
            *group_cols,
            *count_cols,
            expr("try_divide(n_anomalies, n_rows - n_unscored) AS anomaly_rate")
        )
    )


def anomaly_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    radius: float = DEFAULT_RADIUS,
    min_length: int = 3
) -> DataFrame:
    """Find runs of consecutive anomalies per gauge, which suggest a faulty instrument rather than unusual plants."""
    scored = with_nearest_centre(
        read_finite_rows(spark, data_dir, "readings"),
        read_saved_model(spark, data_dir, model_name),
    )
    all_runs = runs.find_anomaly_runs(
        scored, "gauge_id", "measured_at", "reading_id", radius
    )
    long_runs = all_runs.filter(col("n_rows") >= min_length)
    return long_runs.withColumnsRenamed(
        {"first_key": "first_reading_id", "n_rows": "n_readings"}
    )


def cluster_the_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    radius: float = DEFAULT_RADIUS,
    k: int = 10
) -> DataFrame:
    """Cluster the anomalies to separate new plant types from isolated measurement errors."""
    flagged = _find_anomalies(
        spark, data_dir, read_saved_model(spark, data_dir, model_name), radius
    )
    anomalies = checkpoint_table(
        flagged.select("reading_id", *MEASUREMENTS.columns).distinct()
    )
    if anomalies.isEmpty():
        return create_local_dataframe(
            spark,
            [],
            "reading_id bigint, group_no int, centre array<double>, group_sq_dist double",
        )
    anomaly_model, _ = training.fit(anomalies, MEASUREMENTS, Algorithm.KMEANS, k)
    return with_nearest_centre(anomalies, anomaly_model).select(
        "reading_id",
        col("cluster_no").alias("group_no"),
        distances.assigned_centre(anomaly_model).alias("centre"),
        col("sq_dist").alias("group_sq_dist"),
    )


def _find_anomalies(
    spark: SparkSession, data_dir: str, model: ClusterModel, radius: float
) -> DataFrame:
    return with_nearest_centre(
        read_finite_rows(spark, data_dir, "readings"), model
    ).filter(exceeds_radius(radius))
