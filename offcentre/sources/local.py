"""Build small tables, such as centres and scores, from local Python values."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame via Arrow, so that evaluating it does not require a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def create_arrow_table(records: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples, whose values may be NumPy scalars or arrays."""
    rows = [
        dict(zip(schema.names, map(_to_python_value, record), strict=True))
        for record in records
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def _to_python_value(value: object) -> object:
    return value.tolist() if isinstance(value, np.ndarray | np.generic) else value
