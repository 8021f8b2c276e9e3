"""Batch and streaming readers for folders of CSV files with headers.

Blank lines are skipped. Empty, missing and malformed fields are read as null, and extra fields are ignored.
Inside double quotes, commas are literal and a backslash escapes a quote. Strings are never trimmed.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, replace, url_decode
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from offcentre.functions.names import column


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    known_types: str | None = None,
    features: Collection[str] = (),
) -> DataFrame:
    """Read a CSV file or folder, with column names from the header and types inferred from all records.

    Schema inference requires an extra scan. An explicit ``schema`` returns the same rows without that scan.

    Spark infers a string type for a column that is empty or has even one ``NA``, and a numeric type for codes
    such as ``007``. Pass ``known_types``, a DDL string, to override inference for specific columns. A column in
    ``features`` that is inferred as string is read as double unless most of its non-null values are non-numeric,
    in which case it remains a string for the caller to reject.
    """
    if schema is not None:
        return spark.read.csv(path, schema=schema, header=True)
    df = spark.read.csv(path, header=True, inferSchema=True)
    inferred = {field.name: field.dataType for field in df.schema}
    overrides = (
        {field.name: field.dataType for field in StructType.fromDDL(known_types)}
        if known_types
        else {}
    )
    string_cols = [
        name
        for name in features
        if name not in overrides and isinstance(inferred.get(name), StringType)
    ]
    overrides |= dict.fromkeys(
        _find_mostly_numeric_columns(df, string_cols), DoubleType()
    )
    resolved_schema = StructType(
        [
            StructField(name, _resolve_column_type(dtype, overrides.get(name, dtype)))
            for name, dtype in inferred.items()
        ]
    )
    return (
        df if resolved_schema == df.schema else read_csv(spark, path, resolved_schema)
    )


def read_csv_stream(
    spark: SparkSession, folder: str, schema: StructType | str, **options: object
) -> DataFrame:
    """Stream records from the CSV files arriving in ``folder``, adding the source ``file_name`` to each."""
    records = spark.readStream.options(**options).csv(
        folder, schema=schema, header=True
    )
    # Spark reports a URI-encoded name in which "+" is literal. Escape it so that it is not decoded as a space.
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return records.withColumn("file_name", url_decode(escaped_name))


def _resolve_column_type(inferred: DataType, override: DataType) -> DataType:
    """Keep an inferred integral type if the override is numeric; otherwise return the override."""
    return (
        inferred
        if isinstance(inferred, IntegralType) and isinstance(override, NumericType)
        else override
    )


def _find_mostly_numeric_columns(df: DataFrame, col_names: list[str]) -> list[str]:
    if not col_names:
        return []
    checks = (
        2 * count(column(name).try_cast("double")) >= count(column(name))
        for name in col_names
    )
    return [
        name
        for name, is_numeric in zip(col_names, df.agg(*checks).first(), strict=True)
        if is_numeric
    ]
