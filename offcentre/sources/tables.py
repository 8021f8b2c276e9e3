"""Readers for the flower-measurement Parquet tables. Explicit schemas avoid a schema inference job on each read."""

from pyspark.sql import DataFrame, SparkSession

from offcentre.functions.features import ColumnFeatures, ListFeatures
from offcentre.sources import folders

MEASUREMENTS = ColumnFeatures(
    ("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm")
)
OUTLINE = ListFeatures("radii", 48)
EMBEDDING = ListFeatures("embedding", 64)

# The same four measurements, as named in CSV headers.
CSV_MEASUREMENTS = ColumnFeatures(
    ("SepalLengthCm", "SepalWidthCm", "PetalLengthCm", "PetalWidthCm")
)

MEASUREMENT_FIELDS = ", ".join(f"{name} double" for name in MEASUREMENTS.columns)
EXPORT_SCHEMA = (
    "Id bigint, SepalLengthCm double, SepalWidthCm double, PetalLengthCm double, PetalWidthCm double, "
    "Species string"
)
SHEET_SCHEMA = (
    f"{EXPORT_SCHEMA}, `Stem.Count` int, Potted boolean, SeenOn date, LoggedAt timestamp_ntz, "
    "Barcode string, Remark string, Spare string"
)

_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"
SCHEMAS = {
    "specimens": (
        f"specimen_id bigint, site_id bigint, {MEASUREMENT_FIELDS}, species string, habitat string, "
        "lot_code string, bloom_count int, potted boolean"
    ),
    "readings": (
        "reading_id bigint, site_id bigint, gauge_id bigint, plant_id bigint, measured_at timestamp_ntz, "
        f"uploaded_at timestamp_ntz, {MEASUREMENT_FIELDS}, species string, habitat string, remark string"
    ),
    "train_lines": _LINES_SCHEMA,
    "score_lines": _LINES_SCHEMA,
    "sheet_lines": _LINES_SCHEMA,
    "saved_models": (
        "model_name string, algorithm_name string, centres array<array<double>>, "
        "tree_nodes array<struct<node_no: int, centre: array<double>, cluster_no: int>>"
    ),
    "site_models": (
        "version_id bigint, site_id bigint, valid_from timestamp_ntz, radius double, "
        "centres array<array<double>>"
    ),
    "sites": "site_id bigint, site_name string, district string",
    "reviews": "review_id bigint, reading_id bigint, reviewed_at timestamp_ntz, is_odd boolean",
    "petal_outlines": "outline_id bigint, species string, radii array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_finite_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, keeping only rows where all four measurements are finite."""
    return read_table(spark, data_dir, name).filter(MEASUREMENTS.finite())


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: object
) -> DataFrame:
    """Read a table as a streaming DataFrame. ``options`` are passed to Spark's file source."""
    path = f"{data_dir}/{name}.parquet"
    if folders.is_file(spark, path):
        # The streaming file source accepts only folders and globs, so use a glob that matches just this file.
        path = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)
