"""Type inference and validation of raw CSV lines before clustering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    count,
    from_csv,
    get,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from offcentre.functions.features import INFINITY
from offcentre.sources.csv_lines import get_column_names, is_record
from offcentre.workspace import cached, materialize_to_parquet

# In order of precedence: a column's inferred type is the first one compatible with all of its values.
TYPES = ("int", "bigint", "decimal", "double", "date", "timestamp", "boolean", "string")
FEATURE_TYPES = ("int", "bigint", "decimal", "double", "boolean")

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Inf)\z"
_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"


def infer_types(lines: DataFrame) -> DataFrame:
    """Return each column's non-null count (``n_values``) and the ``inferred_type`` compatible with every record.

    Each value maps to a bitmask of compatible types, and the masks are combined per column with bitwise AND.
    """
    column_names = get_column_names(lines)
    # Keep header lines as all-null rows, so that a table without records still lists its columns.
    fields_df = _parse_fields(lines, len(column_names)).select(
        posexplode(array(*map(_field, range(len(column_names))))).alias(
            "column_no", "text"
        )
    )
    common_mask = bit_and(_compatible_types(F.col("text")))
    candidate_types = (
        when(common_mask.bitwiseAND(_type_bitmask(name)) != 0, name) for name in TYPES
    )
    return (
        fields_df.groupBy("column_no")
        .agg(
            count("text").alias("n_values"),
            coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        )
        .select(
            "column_no",
            get(lit(column_names), "column_no").alias("column_name"),
            "n_values",
            "inferred_type",
            F.col("inferred_type").isin(*FEATURE_TYPES).alias("usable_as_feature"),
        )
    )


def validate(
    lines: DataFrame, schema: str, features: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Add ``status``, ``bad_column`` and the typed ``record`` to every record line.

    ``schema`` declares the fields in header order. The status is the first of ``field_count``,
    ``not_a_number``, ``missing_feature``, ``infinite_feature`` and ``no_<required field>`` that applies,
    or else ``ok``; ``bad_column`` is the leftmost field that fails that check.
    """
    record_schema = StructType.fromDDL(schema)
    raw_cols = {
        name: _field(position) for position, name in enumerate(record_schema.names)
    }
    feature_cols = {name: col for name, col in raw_cols.items() if name in features}
    checks = [
        ("field_count", None, F.col("_fields.ragged").isNotNull()),
        *(
            ("not_a_number", name, ~col.rlike(_NUMBER_PATTERN))
            for name, col in feature_cols.items()
        ),
        *(
            ("missing_feature", name, col.isNull() | (col == "NaN"))
            for name, col in feature_cols.items()
        ),
        *(
            ("infinite_feature", name, F.abs(col.try_cast("double")) == INFINITY)
            for name, col in feature_cols.items()
        ),
        *((f"no_{name.lower()}", name, raw_cols[name].isNull()) for name in required),
        ("ok", None, lit(True)),
    ]
    statuses, bad_columns, conditions = map(list, zip(*checks, strict=True))
    record = struct(
        *(
            raw_cols[field.name].try_cast(field.dataType).alias(field.name)
            for field in record_schema
        )
    )
    return (
        _parse_fields(lines.filter(is_record()), len(record_schema))
        .withColumn(
            "_fault",
            coalesce(
                *(when(condition, idx) for idx, condition in enumerate(conditions))
            ),
        )
        .withColumns(
            {
                "status": get(lit(statuses), "_fault"),
                "bad_column": get(lit(bad_columns), "_fault"),
            }
        )
        .withColumn("record", when(F.col("status") == "ok", record))
        .drop("_fields", "_fault")
    )


def write_validated(
    validated_df: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the typed ``records`` that passed ``validate``, and a ``quarantine`` of the invalid lines."""
    is_valid = F.col("status") == "ok"
    with cached(
        validated_df.withColumn("line_text", when(~is_valid, F.col("line_text")))
    ) as df:
        valid_df = materialize_to_parquet(
            df.filter(is_valid).select("line_id", "record.*"), f"{output_dir}/records"
        )
        return valid_df, materialize_to_parquet(
            df.filter(~is_valid).drop("record"), f"{output_dir}/quarantine"
        )


def _parse_fields(lines: DataFrame, n_fields: int) -> DataFrame:
    """Parse record lines into unquoted string fields; ``ragged`` is set if the field count is not ``n_fields``."""
    schema = ", ".join(
        [*(f"field_{position} string" for position in range(n_fields)), "ragged string"]
    )
    options = {"columnNameOfCorruptRecord": "ragged"}
    return lines.withColumn(
        "_fields", from_csv(when(is_record(), F.col("line_text")), schema, options)
    )


def _field(position: int) -> Column:
    return F.col(f"_fields.field_{position}")


def _type_bitmask(*types: str) -> int:
    return sum(1 << TYPES.index(name) for name in types)


def _compatible_types(text: Column) -> Column:
    integer_value = text.try_cast("decimal(38, 0)")
    integer_mask = (
        when(length(text) < 10, _type_bitmask("int", "bigint", "decimal", "double"))
        .when(
            integer_value.between(-(2**31), 2**31 - 1),
            _type_bitmask("int", "bigint", "decimal", "double"),
        )
        .when(
            integer_value.between(-(2**63), 2**63 - 1),
            _type_bitmask("bigint", "decimal", "double"),
        )
        .when(integer_value.isNotNull(), _type_bitmask("decimal", "double"))
        .otherwise(_type_bitmask("double"))
    )
    datetime_mask = when(text.contains(" "), _type_bitmask("timestamp")).otherwise(
        _type_bitmask("date", "timestamp")
    )
    return (
        when(text.isNull(), None)
        .when(~text.contains(".") & text.rlike(_INTEGER_PATTERN), integer_mask)
        .when(text.rlike(_NUMBER_PATTERN), _type_bitmask("double"))
        .when(
            text.rlike(_DATETIME_PATTERN) & text.try_cast("timestamp_ntz").isNotNull(),
            datetime_mask,
        )
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), _type_bitmask("boolean"))
        .otherwise(0)
    )
