"""Output formatting helpers shared across jobs."""

import functools
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offcentre.sources.local import create_local_dataframe
from offcentre.sources.tables import CSV_MEASUREMENTS, MEASUREMENTS, read_table


def centre_columns(centre_col: str = "centre") -> list[Column]:
    """Expand a centre array into one named column per measurement."""
    return [
        col(centre_col)[index].alias(name)
        for index, name in enumerate(MEASUREMENTS.columns)
    ]


def record_columns() -> list[Column]:
    """Return the CSV id and measurement columns, cast and renamed to match the Parquet tables."""
    name_pairs = zip(CSV_MEASUREMENTS.columns, MEASUREMENTS.columns, strict=True)
    return [
        col("Id").cast("bigint").alias("id"),
        *(col(old).cast("double").alias(new) for old, new in name_pairs),
    ]


def union_table_summaries(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    summarise: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Summarise each table and union the results, adding a ``source_table`` column."""
    summaries = (
        summarise(read_table(spark, data_dir, name)).select(
            lit(name).alias("source_table"), "*"
        )
        for name in tables
    )
    return functools.reduce(DataFrame.union, summaries)


def fill_missing_models(results: DataFrame, model_names: Iterable[str]) -> DataFrame:
    """Add a row for each model missing from ``results``, with ``n_rows`` set to 0 and other metrics null."""
    all_models = create_local_dataframe(
        results.sparkSession, [(name,) for name in model_names], "model_name string"
    )
    return all_models.join(results, "model_name", "left").fillna(0, "n_rows")
