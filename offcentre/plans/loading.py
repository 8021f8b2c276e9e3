"""Load and validate CSV files before clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offcentre import jobs
from offcentre.operators.csv_checks import infer_types, write_validated, validate
from offcentre.operators.encoding import encode_text
from offcentre.operators.ranking import take_first_rows
from offcentre.operators.scoring import DEFAULT_RADIUS
from offcentre.operators.thresholds import RadiusRule
from offcentre.plans import BISECTING_MODEL
from offcentre.plans.layout import union_table_summaries, record_columns
from offcentre.sources.csv_files import read_csv
from offcentre.sources.csv_lines import write_csv_folder
from offcentre.sources.models import read_saved_model
from offcentre.sources.tables import (
    CSV_MEASUREMENTS,
    EXPORT_SCHEMA,
    SHEET_SCHEMA,
    read_table,
)
from offcentre.workspace import new_temp_path


def csv_scan(
    spark: SparkSession, data_dir: str, *, schema: str | None = None
) -> DataFrame:
    """Read the scoring CSV files into one DataFrame, inferring column types unless ``schema`` is provided."""
    csv_dir = write_csv_folder(read_table(spark, data_dir, "score_lines"))
    records = read_csv(spark, csv_dir, schema, known_types=EXPORT_SCHEMA)
    return records.select(*record_columns(), col("Species").alias("species"))


def load_and_encode_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training CSV files as an all-numeric table; records without a species are dropped."""
    csv_dir = write_csv_folder(read_table(spark, data_dir, "train_lines"))
    records = read_csv(spark, csv_dir, known_types=EXPORT_SCHEMA)
    return encode_text(records).select(
        *record_columns(), col("Species_index").alias("species_index")
    )


def preview_encoded(spark: SparkSession, data_dir: str, *, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows of the encoded training table, to inspect the encoding before training."""
    return take_first_rows(load_and_encode_csv(spark, data_dir), n)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all records, and report whether it is usable as a feature."""
    return union_table_summaries(
        spark, data_dir, ["train_lines", "score_lines", "sheet_lines"], infer_types
    )


def csv_validate(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return a validation status for each manually entered record, so none fails a job or is silently dropped.

    Valid records are written to ``records`` with typed columns, and invalid ones to ``quarantine`` as raw text.
    """
    output_dir = output_dir or new_temp_path(spark, "csv-validate")
    valid_records, quarantined = _validate_sheets(spark, data_dir, output_dir)
    return quarantined.select("line_id", "status", "bad_column").unionByName(
        valid_records.select("line_id", lit("ok").alias("status")),
        allowMissingColumns=True,
    )


def sheet_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = BISECTING_MODEL,
    radius: float = DEFAULT_RADIUS,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect manually entered records that are well formed but far from every centre, e.g. due to a mistyped digit.

    Loading the sheets directly would fail, since a single ``NA`` makes a measurement column a string. They are
    validated as in ``csv_validate`` instead, and only valid records are scored. Anomalies are written to ``findings``.
    """
    output_dir = output_dir or new_temp_path(spark, "sheet-anomalies")
    model = read_saved_model(spark, data_dir, model_name, CSV_MEASUREMENTS)
    valid_records, _ = _validate_sheets(spark, data_dir, output_dir)
    anomalies = jobs.detect(
        valid_records, model, output_dir, rule=RadiusRule(radius)
    ).anomalies
    return anomalies.select("line_id", *record_columns(), "cluster_no", "sq_dist")


def _validate_sheets(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "sheet_lines")
    return write_validated(
        validate(lines, SHEET_SCHEMA, CSV_MEASUREMENTS.columns, required=["Species"]),
        output_dir,
    )
