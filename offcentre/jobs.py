"""End-to-end jobs: train a detector, score new rows with it, or do both from CSV files.

Each job writes to an ``output_dir`` and fails rather than overwrite existing output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from offcentre.functions.features import Features, FeatureSpec, as_features
from offcentre.functions.formatting import anomaly_message
from offcentre.functions.names import column
from offcentre.model import Algorithm, ClusterModel, require_model
from offcentre.operators.encoding import (
    CODE_SCHEMA,
    NO_CODES,
    CategoryCodes,
    index_column_name,
    text_columns,
)
from offcentre.operators.kmeans import SEED
from offcentre.operators.mllib import FittedModel, from_mllib
from offcentre.operators.profiling import standardize_features
from offcentre.operators.ranking import take_first_rows
from offcentre.operators.scoring import with_cluster, with_nearest_centre
from offcentre.operators.screening import RowValidator, rejection_count_metrics
from offcentre.operators.thresholds import RadiusRule, Rule
from offcentre.operators.training import K_RANGE, SweepResult, sweep_k
from offcentre.sources import folders
from offcentre.sources.csv_files import read_csv
from offcentre.sources.models import load_model, save_model
from offcentre.workspace import cached, materialize_to_parquet

DEFAULT_RULE = RadiusRule()

_RESULT_COLUMNS = (
    "cluster_no",
    "sq_dist",
    "distance",
    "threshold",
    "is_anomaly",
    "problem",
    "finding",
)


@dataclass(frozen=True, eq=False)
class Detector:
    """The artifacts needed for scoring: a model and the category codes of any string columns encoded in training."""

    model: ClusterModel
    codes: CategoryCodes = NO_CODES

    def __post_init__(self) -> None:
        require_model(self.model)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the detector to a new directory. The model file is written last and acts as the commit marker."""
        if self.codes.by_column:
            self.codes.table.write.parquet(f"{folder}/codes")
        save_model(spark, self.model, folder, list(self.codes.by_column))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved detector; raise ``ValueError`` if it is missing or incomplete."""
        model, encoded_columns = load_model(spark, folder)
        if not encoded_columns:
            return cls(model)
        if not folders.exists(spark, f"{folder}/codes"):
            raise ValueError(
                f"The saved model in {folder} is incomplete: its category codes are missing."
            )
        codes_df = spark.read.schema(CODE_SCHEMA).parquet(f"{folder}/codes")
        return cls(model, CategoryCodes.of_table(codes_df, encoded_columns))


@dataclass(frozen=True, eq=False)
class Training:
    """The result of ``train``."""

    detector: Detector
    sweep: SweepResult
    labelled: DataFrame
    n_set_aside: dict[str, int]


@dataclass(frozen=True, eq=False)
class Detection:
    """The result of ``detect``. ``verdicts`` contains every valid row and is evaluated lazily."""

    model: ClusterModel
    verdicts: DataFrame
    anomalies: DataFrame
    set_aside: DataFrame
    n_anomalies: int
    n_set_aside: dict[str, int]


def train(
    rows: DataFrame,
    features: FeatureSpec,
    algorithm: str,
    output_dir: str,
    *,
    categories: Sequence[str] = (),
    ks: Sequence[int] = K_RANGE,
    seed: int = SEED,
    standardise: bool = False,
    strict: bool = False,
    solver: Callable[..., SweepResult] = sweep_k,
    preview: Callable[[DataFrame], None] | None = None,
) -> Training:
    """Train a clustering model, selecting k from ``ks`` by silhouette score.

    The string columns in ``categories`` are replaced by ``<column>_index`` codes, which can be used as features.
    Writes ``set_aside`` (rejected rows), ``scores`` (one row per k), ``clusters`` (valid rows with
    ``cluster_no``) and ``model``. Raises ``ValueError`` if no k has a positive silhouette score.

    The ``preview`` callback receives the first rows of the encoded DataFrame before training starts.
    """
    algorithm = Algorithm.named(algorithm)
    features = as_features(features)
    spark = rows.sparkSession
    _check_features(rows, features, categories)
    _check_column_conflicts(rows, ["cluster_no"])
    codes = CategoryCodes.learn(rows, categories)
    if preview:
        preview(take_first_rows(codes.encode(rows)))
    validator = RowValidator(features, categories, strict=strict)
    validation_result = validator.set_aside(
        codes.needed_by(features).append(rows), f"{output_dir}/set_aside"
    )
    if standardise:
        features = standardize_features(validation_result.usable, features)

    sweep = solver(validation_result.usable, features, algorithm, ks, seed)
    sweep.table(spark).coalesce(1).write.parquet(f"{output_dir}/scores")
    encoded_df = codes.encode(rows).filter(features.finite())
    labelled_df = materialize_to_parquet(
        with_cluster(encoded_df, sweep.winner), f"{output_dir}/clusters"
    )
    detector = Detector(sweep.winner, codes)
    detector.save(spark, f"{output_dir}/model")
    return Training(detector, sweep, labelled_df, validation_result.counts)


def detect(
    rows: DataFrame,
    detector: Detector | ClusterModel | FittedModel,
    output_dir: str,
    *,
    features: FeatureSpec | None = None,
    rule: Rule = DEFAULT_RULE,
    categories: Sequence[str] = (),
    strict: bool = False,
    store_scores: bool = False,
    report: bool = False,
) -> Detection:
    """Score rows by distance to the nearest of all centres, and write out the anomalies and rejected rows.

    A fitted MLlib model can be passed directly, along with the names of its ``features``.

    A single scan counts the anomalies and rejected rows and writes both to ``findings``, partitioned by
    ``finding``. A row with a null in any ``categories`` column is rejected, even if that column is not a feature.
    Findings keep the original string columns alongside the codes for readability. If ``report`` is set, a text
    ``report`` is written with one line per anomaly, giving the algorithm and the feature values.

    A statistical rule requires an extra scan, as does reading ``verdicts``. If the input is expensive to read,
    ``store_scores`` materialises all rows to ``scored`` in a single scan and derives the other outputs from that.
    """
    detector = _as_detector(detector, features)
    _check_column_conflicts(rows, _RESULT_COLUMNS)
    validator = RowValidator(
        detector.model.features, categories, rule.allows_infinite, strict
    )
    scored_df = with_nearest_centre(detector.codes.append(rows), detector.model)
    if store_scores:
        scored_df = materialize_to_parquet(scored_df, f"{output_dir}/scored")
    flagged_df = rule.flag(scored_df, baseline=validator.passes())

    findings_dir = f"{output_dir}/findings"
    observation = Observation()
    findings_df = _write_findings(flagged_df, validator, findings_dir, observation)
    rejection_counts = validator.checked_counts(observation, findings_dir)
    anomalies_df = findings_df.filter("finding = 'anomaly'").drop(
        "is_anomaly", "problem", "finding"
    )
    if report:
        message = anomaly_message(detector.model.features, detector.model.algorithm)
        anomalies_df.select(message).write.text(f"{output_dir}/report")
    return Detection(
        model=detector.model,
        verdicts=flagged_df.filter(validator.passes()).drop(
            *map(column, detector.codes.columns_in(rows))
        ),
        anomalies=anomalies_df,
        set_aside=findings_df.filter("finding = 'set_aside'").select(
            *map(column, rows.columns), "problem"
        ),
        n_anomalies=observation.get.get("n_anomalies", 0),
        n_set_aside=rejection_counts,
    )


def detect_with_saved_model(
    rows: DataFrame, model_dir: str, output_dir: str, **options: object
) -> Detection:
    """Load the detector saved in ``model_dir`` and run ``detect``. Needs no other state from the training run."""
    return detect(
        rows, Detector.load(rows.sparkSession, model_dir), output_dir, **options
    )


def train_on_csv(
    spark: SparkSession,
    path: str,
    features: FeatureSpec,
    algorithm: str,
    output_dir: str,
    *,
    schema: str | None = None,
    known_types: str | None = None,
    **options: object,
) -> Training:
    """Run ``train`` on CSV files, encoding every string column. See ``read_csv`` for ``schema`` and ``known_types``."""
    algorithm = Algorithm.named(algorithm)
    features = as_features(features)
    with cached(
        read_csv(
            spark, path, schema, known_types=known_types, features=features.columns
        )
    ) as df:
        return train(
            df, features, algorithm, output_dir, categories=text_columns(df), **options
        )


def detect_in_csv(
    spark: SparkSession,
    path: str,
    detector: Detector | ClusterModel | FittedModel,
    output_dir: str,
    *,
    features: FeatureSpec | None = None,
    schema: str | None = None,
    known_types: str | None = None,
    relearn_codes: bool = False,
    **options: object,
) -> Detection:
    """Run ``detect`` on CSV files, and write a text ``report`` with one line per anomaly.

    String columns are encoded with the category codes from training. ``relearn_codes`` refits the codes on the
    category frequencies in the new files instead, so a code may refer to a different category than in training.
    """
    detector = _as_detector(detector, features)
    df = read_csv(
        spark,
        path,
        schema,
        known_types=known_types,
        features=detector.model.features.columns,
    )
    categories = text_columns(df)
    if relearn_codes and categories:
        detector = Detector(detector.model, CategoryCodes.learn(df))
    return detect(
        df, detector, output_dir, categories=categories, report=True, **options
    )


def train_and_detect(
    spark: SparkSession,
    train_path: str,
    score_path: str,
    features: FeatureSpec,
    algorithm: str,
    output_dir: str,
    *,
    rule: Rule = DEFAULT_RULE,
    schema: str | None = None,
    known_types: str | None = None,
    strict: bool = False,
    relearn_codes: bool = False,
    **training_options: object,
) -> tuple[Training, Detection]:
    """Train on one set of CSV files and report the anomalies in another.

    Results are written to ``training`` and ``detection`` under ``output_dir``; see ``train`` and ``detect_in_csv``.
    After schema inference, each set of files is parsed only once.
    """
    common_options = {"schema": schema, "known_types": known_types, "strict": strict}
    training = train_on_csv(
        spark,
        train_path,
        features,
        algorithm,
        f"{output_dir}/training",
        **common_options,
        **training_options,
    )
    detection_options = {
        "rule": rule,
        "relearn_codes": relearn_codes,
        "store_scores": True,
        **common_options,
    }
    detection = detect_in_csv(
        spark,
        score_path,
        training.detector,
        f"{output_dir}/detection",
        **detection_options,
    )
    return training, detection


def _write_findings(
    flagged_df: DataFrame,
    validator: RowValidator,
    folder: str,
    observation: Observation,
) -> DataFrame:
    findings_df = (
        flagged_df.filter(~validator.passes() | col("is_anomaly"))
        .withColumn("problem", validator.problem())
        .withColumn("finding", expr("IF(problem IS NULL, 'anomaly', 'set_aside')"))
    )
    metrics = [
        count_if(col("problem").isNull()).alias("n_anomalies"),
        *rejection_count_metrics(),
    ]
    findings_df.observe(observation, *metrics).write.partitionBy("finding").parquet(
        folder
    )
    return flagged_df.sparkSession.read.schema(findings_df.schema).parquet(folder)


def _as_detector(
    detector: Detector | ClusterModel | FittedModel, features: FeatureSpec | None
) -> Detector:
    if isinstance(detector, FittedModel):
        return Detector(from_mllib(detector, as_features(features)))
    detector = detector if isinstance(detector, Detector) else Detector(detector)
    if features is not None and list(as_features(features).columns) != list(
        detector.model.features.columns
    ):
        raise ValueError(
            f"The model was trained on {list(detector.model.features.columns)}, not on {features}."
        )
    return detector


def _check_column_conflicts(rows: DataFrame, result_columns: Sequence[str]) -> None:
    if conflicts := [name for name in rows.columns if name.lower() in result_columns]:
        raise ValueError(
            f"Rename or drop the columns {conflicts}: results are delivered under those names."
        )


def _check_features(
    rows: DataFrame, features: Features, categories: Sequence[str]
) -> None:
    """Validate the features against the post-encoding schema, to fail fast before any data is processed."""
    features.check(
        rows.withColumns(
            {index_column_name(name): lit(0.0) for name in categories}
        ).schema
    )
