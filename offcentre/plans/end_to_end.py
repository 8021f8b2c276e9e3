"""End-to-end jobs that train an anomaly detector and score new data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from offcentre import jobs
from offcentre.functions import distances
from offcentre.functions.features import ColumnFeatures, Features
from offcentre.model import Algorithm
from offcentre.operators import training
from offcentre.operators.encoding import NO_CODES, CategoryCodes, index_column_name
from offcentre.operators.mllib import FittedModel, fit_with_mllib
from offcentre.operators.profiling import standardize_features
from offcentre.operators.scoring import DEFAULT_RADIUS
from offcentre.operators.thresholds import RadiusRule, SigmaRule
from offcentre.plans import BISECTING_MODEL, N_SIGMAS
from offcentre.plans.layout import record_columns
from offcentre.sources.csv_lines import write_csv_folder
from offcentre.sources.local import create_local_dataframe
from offcentre.sources.models import read_saved_model
from offcentre.sources.tables import (
    CSV_MEASUREMENTS,
    EXPORT_SCHEMA,
    MEASUREMENTS,
    read_finite_rows,
    read_table,
)
from offcentre.workspace import new_temp_path


def train_and_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    algorithm: str = Algorithm.BISECTING,
    radius: float = DEFAULT_RADIUS,
    strict: bool = False,
    preview: Callable[[DataFrame], None] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a model with the best k on the training CSV files, then score new CSV records against a fixed radius.

    Records with a missing species or a null or NaN measurement are quarantined. See
    ``offcentre.jobs.train_and_detect`` for the outputs, and ``offcentre.jobs.train`` for ``preview``.
    """
    rule = RadiusRule(radius)
    predictions = _train_and_score_new_files(
        spark,
        data_dir,
        algorithm,
        output_dir,
        rule=rule,
        strict=strict,
        preview=preview,
    )
    return predictions.select(
        *record_columns(), "k", "silhouette", "centre", "sq_dist", "is_anomaly"
    )


def train_and_detect_kmeans(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: float = DEFAULT_RADIUS,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``train_and_detect`` with k-means instead of bisecting k-means."""
    return train_and_detect(
        spark,
        data_dir,
        algorithm=Algorithm.KMEANS,
        radius=radius,
        strict=strict,
        output_dir=output_dir,
    )


def train_and_detect_sigma(
    spark: SparkSession,
    data_dir: str,
    *,
    algorithm: str = Algorithm.BISECTING,
    n_sigmas: float = N_SIGMAS,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``train_and_detect`` with a threshold ``n_sigmas`` standard deviations above the new records' mean distance."""
    predictions = _train_and_score_new_files(
        spark, data_dir, algorithm, output_dir, rule=SigmaRule(n_sigmas), strict=strict
    )
    return predictions.select(
        *record_columns(), "k", "centre", "distance", "threshold", "is_anomaly"
    )


def detect_in_new_files(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = BISECTING_MODEL,
    radius: float = DEFAULT_RADIUS,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the new CSV records that are further than ``radius`` from every centre of a saved model."""
    output_dir = output_dir or new_temp_path(spark, "detect")
    model = read_saved_model(spark, data_dir, model_name, CSV_MEASUREMENTS)
    csv_dir = write_csv_folder(read_table(spark, data_dir, "score_lines"))
    detection = jobs.detect_in_csv(
        spark,
        csv_dir,
        model,
        output_dir,
        known_types=EXPORT_SCHEMA,
        rule=RadiusRule(radius),
        strict=strict,
    )
    return detection.anomalies.select(*record_columns(), "sq_dist")


def detect_with_fitted_model(
    spark: SparkSession,
    data_dir: str,
    *,
    radius: float = DEFAULT_RADIUS,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit MLlib k-means (k = 5) and bisecting k-means (k = 6) models and pass each directly to the detector.

    Returns each model's anomalous readings with all of its centres. Each model's ``findings`` and ``report``
    are written to a directory named after its class.
    """
    output_dir, feature_cols = (
        output_dir or new_temp_path(spark, "fitted-models"),
        MEASUREMENTS.columns,
    )
    options = {
        "features": feature_cols,
        "rule": RadiusRule(radius),
        "strict": strict,
        "report": True,
    }

    def detect_anomalies(model: FittedModel) -> DataFrame:
        detection = jobs.detect(
            _load_readings(spark, data_dir),
            model,
            f"{output_dir}/{type(model).__name__}",
            **options,
        )
        algorithm = lit(detection.model.algorithm.value)
        centres = distances.centre_array(detection.model)
        return detection.anomalies.select(algorithm, "reading_id", "sq_dist", centres)

    model_specs = [(Algorithm.KMEANS, 5), (Algorithm.BISECTING, 6)]
    kmeans, bisecting = fit_with_mllib(
        read_finite_rows(spark, data_dir, "specimens"), feature_cols, model_specs
    )
    return (
        detect_anomalies(kmeans)
        .union(detect_anomalies(bisecting))
        .toDF("algorithm_name", "reading_id", "sq_dist", "centres")
    )


def train_save_and_score(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    radius: float = DEFAULT_RADIUS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train k-means on the specimens, save the model, and score the readings using only the saved model.

    Returns each centre with its specimen, reading and anomaly counts. The model is written to ``model``
    and the anomalous readings to ``findings``.
    """
    specimens = read_finite_rows(spark, data_dir, "specimens")
    return _fit_save_and_score(
        specimens, _load_readings(spark, data_dir), MEASUREMENTS, k, radius, output_dir
    )


def scaled_train_and_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    radius: float = DEFAULT_RADIUS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``train_save_and_score`` on standardised features, so the radius is independent of feature scale.

    The specimens' means and standard deviations are saved with the model. Findings keep their original units.
    """
    specimens = read_finite_rows(spark, data_dir, "specimens")
    features = standardize_features(specimens, MEASUREMENTS)
    return _fit_save_and_score(
        specimens, _load_readings(spark, data_dir), features, k, radius, output_dir
    )


def category_feature_detect(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "species",
    k: int = 8,
    radius: float = DEFAULT_RADIUS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run ``train_save_and_score`` with an index-encoded categorical column as a fifth feature.

    The category codes are saved with the model, so training and scoring use the same encoding.
    """
    specimens = read_table(spark, data_dir, "specimens")
    codes = CategoryCodes.learn(specimens, [category])
    features = ColumnFeatures([*MEASUREMENTS.columns, index_column_name(category)])
    encoded = codes.encode(specimens.filter(MEASUREMENTS.finite()))
    return _fit_save_and_score(
        encoded,
        _load_readings(spark, data_dir, category),
        features,
        k,
        radius,
        output_dir,
        codes,
    )


def _train_and_score_new_files(
    spark: SparkSession,
    data_dir: str,
    algorithm: str,
    output_dir: str | None,
    **options: object,
) -> DataFrame:
    algorithm = Algorithm.named(algorithm)
    output_dir = output_dir or new_temp_path(spark, "train-and-detect")
    csv_dirs = [
        write_csv_folder(read_table(spark, data_dir, name))
        for name in ("train_lines", "score_lines")
    ]
    training_result, detection = jobs.train_and_detect(
        spark,
        *csv_dirs,
        CSV_MEASUREMENTS,
        algorithm,
        output_dir,
        known_types=EXPORT_SCHEMA,
        **options,
    )
    sweep = training_result.sweep
    return detection.verdicts.withColumns(
        {
            "k": lit(sweep.best_k),
            "silhouette": lit(sweep.scores[sweep.best_k]),
            "centre": distances.assigned_centre(sweep.winner),
        }
    )


def _load_readings(spark: SparkSession, data_dir: str, *more_columns: str) -> DataFrame:
    return read_table(spark, data_dir, "readings").select(
        "reading_id", *MEASUREMENTS.columns, *more_columns
    )


def _fit_save_and_score(
    specimens: DataFrame,
    readings: DataFrame,
    features: Features,
    k: int,
    radius: float,
    output_dir: str | None,
    codes: CategoryCodes = NO_CODES,
) -> DataFrame:
    spark = specimens.sparkSession
    output_dir = output_dir or new_temp_path(spark, "train-and-score")
    model, moments = training.fit(specimens, features, Algorithm.KMEANS, k)
    jobs.Detector(model, codes).save(spark, f"{output_dir}/model")
    rule = RadiusRule(radius, allows_infinite=False)
    predictions = jobs.detect_with_saved_model(
        readings, f"{output_dir}/model", output_dir, rule=rule
    ).verdicts
    cluster_counts = predictions.groupBy("cluster_no").agg(
        count("*").alias("n_scored"), count_if("is_anomaly").alias("n_anomalies")
    )
    records = zip(range(model.k), model.centres, moments.sizes, strict=True)
    centres = create_local_dataframe(
        spark, records, "cluster_no int, centre array<double>, n_train bigint"
    )
    return centres.join(cluster_counts, "cluster_no", "left").fillna(0)
