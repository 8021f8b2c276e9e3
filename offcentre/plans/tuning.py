"""Select a model, radius or standard deviation multiplier using the readings and their manual review labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from offcentre.operators import tuning
from offcentre.operators.joins import bloom_prefilter
from offcentre.operators.scoring import (
    DEFAULT_RADIUS,
    with_distance,
    explode_by_model,
    with_nearest_centre,
)
from offcentre.plans import KMEANS_MODEL
from offcentre.sources.models import read_saved_model, saved_models
from offcentre.sources.tables import MEASUREMENTS, read_finite_rows, read_table

# 0.25 to 10 in steps of 0.25.
CANDIDATE_RADII = tuple(step / 4 for step in range(1, 41))


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    settings: Sequence[float] = (1.0, 1.5, 2.0, 2.5, 3.0, 4.0),
) -> DataFrame:
    """Count the readings that each setting would flag, both as a radius and as a standard deviation multiplier."""
    scored = with_distance(
        read_finite_rows(spark, data_dir, "readings"),
        read_saved_model(spark, data_dir, model_name),
    )
    return tuning.count_flagged(scored, settings)


def approx_distance_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    per_milles: Sequence[int] = (500, 900, 950, 990),
) -> DataFrame:
    """Estimate quantiles of the readings' distances in each cluster, as a guide to choosing a radius."""
    scored = with_distance(
        read_finite_rows(spark, data_dir, "readings"),
        read_saved_model(spark, data_dir, model_name),
    )
    return tuning.distance_quantiles(scored, ["cluster_no"], per_milles)


def learn_radius_from_reviews(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = KMEANS_MODEL,
    radii: Sequence[float] = CANDIDATE_RADII,
) -> DataFrame:
    """Learn each cluster's radius from the latest non-null review label for each distinct reading."""
    scored = with_nearest_centre(
        read_finite_rows(spark, data_dir, "readings"),
        read_saved_model(spark, data_dir, model_name),
    )
    labelled = _with_latest_verdict(
        scored.select("reading_id", "cluster_no", "sq_dist"), data_dir
    )
    return tuning.select_best_radii(labelled, ["cluster_no"], "is_odd", radii)


def verdict_scorecard(
    spark: SparkSession, data_dir: str, *, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Evaluate each saved model against review labels, since compact clusters do not guarantee good detection."""
    readings = read_finite_rows(spark, data_dir, "readings").select(
        "reading_id", *MEASUREMENTS.columns
    )
    scored = explode_by_model(
        _with_latest_verdict(readings, data_dir), saved_models(spark, data_dir)
    )
    return tuning.evaluate_radius(scored, ["model_name"], "is_odd", radius)


def _with_latest_verdict(readings: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate readings and inner join each to its latest non-null review label, ``is_odd``."""
    labelled_reviews = read_table(readings.sparkSession, data_dir, "reviews").dropna(
        subset="is_odd"
    )
    latest_label = max_by("is_odd", struct("reviewed_at", "review_id"))
    labels = labelled_reviews.groupBy("reading_id").agg(latest_label.alias("is_odd"))
    prefiltered = bloom_prefilter(readings, labelled_reviews, "reading_id")
    # Both sides are already deduplicated and partitioned by the join key, so hot keys cannot skew the join.
    return prefiltered.dropDuplicates(["reading_id"]).join(labels, "reading_id")
