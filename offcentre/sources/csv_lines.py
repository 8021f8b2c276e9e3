"""Helpers for CSV files archived as a table of lines: ``file_name``, 1-based ``line_no`` and ``line_text``.

Line 1 of every file is its header. All files in a table share the same header, and there are no multiline records.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    url_decode,
    url_encode,
    when,
)

from offcentre import limits
from offcentre.workspace import new_temp_path

# monotonically_increasing_id() stores the row number within each partition in this many low-order bits.
_ROW_NUMBER_BITS = 33


def get_header(lines: DataFrame) -> str:
    """Return the header line."""
    header_row = lines.filter(col("line_no") == 1).select("line_text").first()
    if header_row is None:
        raise ValueError("The table of CSV lines has no header line.")
    return header_row.line_text


def get_column_names(lines: DataFrame) -> list[str]:
    """Return the column names from the header."""
    return next(csv.reader([get_header(lines)], escapechar="\\"))


def is_record() -> Column:
    """Return a predicate that matches lines that are neither headers nor blank."""
    return (col("line_no") > 1) & col("line_text").rlike(r"\S")


def write_csv_folder(lines: DataFrame, folder: str | None = None) -> str:
    """Write the records to a new folder of CSV files with headers, and return its path.

    Each task writes its partition as one file, which avoids a shuffle and any skew from very large source files.
    The original file boundaries are not preserved; use ``write_csv_by_source_file`` to keep them.
    """
    folder = folder or new_temp_path(lines.sparkSession, "csv")
    is_first_row = monotonically_increasing_id() % 2**_ROW_NUMBER_BITS == 0
    lines.select(_build_csv_text(lines, is_first_row)).write.option(
        "maxRecordsPerFile", 0
    ).text(folder)
    return folder


def write_csv_by_source_file(lines: DataFrame, folder: str) -> None:
    """Write one ``file_name=...`` partition per source file, splitting large files into parts with headers."""
    parts = lines.withColumns(
        {
            "file_name": url_encode("file_name"),
            "part_no": floor(col("line_no") / limits.TASK_ROWS),
        }
    )
    is_first_row = (
        row_number().over(Window.partitionBy("file_name", "part_no").orderBy("line_no"))
        == 1
    )
    (
        parts.select(
            "file_name", "part_no", "line_no", _build_csv_text(lines, is_first_row)
        )
        .sortWithinPartitions("file_name", "part_no", "line_no")
        .drop("line_no")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("file_name", "part_no")
        .text(folder)
    )


def stream_csv_by_source_file(
    spark: SparkSession, folder: str, schema: str, **options: object
) -> DataFrame:
    """Stream the records written by ``write_csv_by_source_file``, each with the name of its source file."""
    full_schema = f"{schema}, file_name string, part_no bigint"
    records = spark.readStream.options(**options).csv(
        folder, schema=full_schema, header=True
    )
    return records.withColumn(
        "file_name", url_decode(coalesce("file_name", lit("")))
    ).drop("part_no")


def _build_csv_text(lines: DataFrame, is_first_row: Column) -> Column:
    header = when(is_first_row, get_header(lines))
    return concat_ws("\n", header, when(col("line_no") > 1, col("line_text"))).alias(
        "text"
    )
