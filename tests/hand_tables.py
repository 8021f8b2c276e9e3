"""Build small datasets for tests with hand-computed expected results."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from offcentre.sources.tables import CSV_MEASUREMENTS, MEASUREMENTS, SCHEMAS

ORIGIN = [0.0, 0.0, 0.0, 0.0]
AWAY = [100.0, 0.0, 0.0, 0.0]

# Minimal versions of the two default models: one centre at the origin and one far along the first feature axis.
SAVED_MODELS = [
    {"model_name": "kmeans_5", "algorithm_name": "kMeans", "centres": [ORIGIN, AWAY]},
    {
        "model_name": "bisecting_6",
        "algorithm_name": "bisectingKMeans",
        "centres": [ORIGIN, AWAY],
        "tree_nodes": [(1, ORIGIN, None), (2, ORIGIN, 0), (3, AWAY, 1)],
    },
]


def write_tables(spark, folder: Path, **tables: list[dict]) -> str:
    """Write the given tables and the saved models as Parquet. Columns omitted from a row are null."""
    for name, rows in ({"saved_models": SAVED_MODELS} | tables).items():
        schema = to_arrow_schema(spark.createDataFrame([], SCHEMAS[name]).schema)
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_measurement_row(*values: float | None, **columns: object) -> dict:
    """Build a row with ``values`` as its leading measurements and the rest defaulting to 0."""
    return (
        dict.fromkeys(MEASUREMENTS.columns, 0.0)
        | dict(zip(MEASUREMENTS.columns, values, strict=False))
        | columns
    )


def make_csv_lines(records: list[str]) -> list[dict]:
    """Build one row per line of a single exported CSV file, including the header."""
    lines = enumerate(
        [",".join(["Id", *CSV_MEASUREMENTS.columns, "Species"]), *records], 1
    )
    return [
        {"line_id": i, "file_name": "one.csv", "line_no": i, "line_text": text}
        for i, text in lines
    ]
