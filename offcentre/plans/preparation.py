"""Encode categorical columns, assemble feature vectors, and audit both before a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from offcentre.functions.features import ColumnFeatures
from offcentre.operators import encoding
from offcentre.operators.encoding import CategoryCodes, index_column_name
from offcentre.operators.profiling import audit_features, count_categories
from offcentre.operators.screening import RowValidator
from offcentre.plans.layout import union_table_summaries
from offcentre.sources.tables import MEASUREMENTS, read_table
from offcentre.workspace import new_temp_path

# Categorical columns shared by specimens and readings, in encoding order.
SHARED_CATEGORIES = ("species", "habitat")


def string_index(
    spark: SparkSession, data_dir: str, *, column: str = "lot_code"
) -> DataFrame:
    """Return each distinct value of a specimen string column with its row count and frequency-ordered index."""
    codes = encoding.build_code_table(
        read_table(spark, data_dir, "specimens"), [column]
    )
    return codes.select("category", "n_rows", "code").toDF(
        column, "n_rows", index_column_name(column)
    )


def skip_invalid_categories(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report whether encoding keeps each specimen and, if it is dropped, its first null string column.

    Valid rows are written unchanged to ``kept``.
    """
    output_dir = output_dir or new_temp_path(spark, "skip-invalid")
    specimens = read_table(spark, data_dir, "specimens")
    string_cols = encoding.text_columns(specimens)
    is_valid = encoding.all_not_null(string_cols)
    specimens.filter(is_valid).write.parquet(f"{output_dir}/kept")
    return specimens.select(
        "specimen_id",
        is_valid.alias("kept"),
        encoding.first_null_column(string_cols).alias("dropped_by"),
    )


def encode_string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each specimen string column with its frequency-ordered index."""
    return encoding.encode_text(read_table(spark, data_dir, "specimens"))


def encode_with_training_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the readings with category codes fitted on the specimens, flagging rows with unseen categories."""
    codes = CategoryCodes.learn(
        read_table(spark, data_dir, "specimens"), SHARED_CATEGORIES
    )
    readings = read_table(spark, data_dir, "readings").select(
        "reading_id", *SHARED_CATEGORIES
    )
    unseen_flags = (
        col(index_column_name(name)) == codes.unseen_code(name)
        for name in SHARED_CATEGORIES
    )
    return codes.encode(readings).withColumn("has_unseen", greatest(*unseen_flags))


def category_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which category codes would change if the encoding were refitted on the readings."""
    specimens, readings = (
        read_table(spark, data_dir, name) for name in ("specimens", "readings")
    )
    return encoding.compare_codes(specimens, readings, SHARED_CATEGORIES)


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, to detect columns holding names or free text."""
    return union_table_summaries(
        spark, data_dir, ["specimens", "readings"], count_categories
    )


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = (*MEASUREMENTS.columns, "potted", "bloom_count"),
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Assemble numeric and boolean columns into one feature vector per specimen.

    Infinite values are allowed. Rows with a null or NaN value are written to ``set_aside``.
    """
    output_dir = output_dir or new_temp_path(spark, "assemble-features")
    features = ColumnFeatures(columns)
    validator = RowValidator(features, allow_infinite=True, strict=strict)
    valid_specimens = validator.set_aside(
        read_table(spark, data_dir, "specimens"), f"{output_dir}/set_aside"
    ).usable
    return valid_specimens.select("specimen_id", features.vector().alias("features"))


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit specimen and reading measurements for invalid values and for ranges that suggest a unit mismatch."""
    return union_table_summaries(
        spark,
        data_dir,
        ["specimens", "readings"],
        lambda df: audit_features(df, MEASUREMENTS.columns),
    )
