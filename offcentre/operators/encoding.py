"""Ordinal encoding of string columns by descending frequency, starting at 0, with ties in code point order.

Columns are encoded sequentially. A row is dropped at its first null string column, so each column's
frequencies are computed over the remaining rows. The code table stays a DataFrame, so there is no limit
on column cardinality.
"""

import dataclasses
from collections.abc import Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from offcentre.functions.features import Features
from offcentre.functions.names import column
from offcentre.operators.joins import SizedTable, lookup_join, estimate_row_bytes
from offcentre.operators.ranking import with_row_number

CODE_SCHEMA = "column_name string, category string, n_rows bigint, code double"


@dataclasses.dataclass(frozen=True, eq=False)
class CategoryCodes:
    """Fitted category codes: the full ``table`` (see ``CODE_SCHEMA``) and a lookup table per column.

    An instance created without arguments encodes no columns and leaves rows unchanged.
    """

    table: DataFrame | None = None
    by_column: Mapping[str, SizedTable] = dataclasses.field(default_factory=dict)

    @classmethod
    def learn(cls, rows: DataFrame, columns: Sequence[str] | None = None) -> Self:
        """Fit codes for ``columns``, which defaults to all string columns."""
        columns = text_columns(rows) if columns is None else columns
        return (
            cls.of_table(build_code_table(rows, columns), columns) if columns else cls()
        )

    @classmethod
    def of_table(cls, table: DataFrame, columns: Sequence[str]) -> Self:
        """Create an instance from a materialised code table."""
        stats_df = table.groupBy("column_name").agg(
            count("*"), F.sum(estimate_row_bytes(table.schema))
        )
        sizes = {name: size for name, *size in stats_df.collect()}

        def build_lookup(name: str) -> SizedTable:
            lookup_df = table.filter(col("column_name") == name).select(
                "category", "code"
            )
            return SizedTable(
                lookup_df.toDF(name, index_column_name(name)), *sizes.get(name, (0, 0))
            )

        return cls(table, {name: build_lookup(name) for name in columns})

    def needed_by(self, features: Features) -> Self:
        """Return a copy that only encodes the columns whose codes are used as features."""
        lookups = {
            name: table
            for name, table in self.by_column.items()
            if index_column_name(name) in features.columns
        }
        return dataclasses.replace(self, by_column=lookups)

    def unseen_code(self, name: str) -> float:
        """Return the code for unseen categories, which is the column's number of fitted categories."""
        return float(self.by_column[name].n_rows)

    def append(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_index`` for each fitted string column of ``rows``. Null values get a null index."""
        for name in self.columns_in(rows):
            code = coalesce(
                column(index_column_name(name)), lit(self.unseen_code(name))
            )
            rows = lookup_join(rows, self.by_column[name], [name])
            rows = rows.withColumn(
                index_column_name(name), when(column(name).isNotNull(), code)
            )
        return rows

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace each fitted string column with ``<column>_index``, dropping rows where any of them is null."""
        names = self.columns_in(rows)
        return self.append(rows.filter(all_not_null(names))).drop(*map(column, names))

    def columns_in(self, rows: DataFrame) -> list[str]:
        """Return the string columns of ``rows`` that have fitted codes."""
        return [name for name in text_columns(rows) if name in self.by_column]


NO_CODES = CategoryCodes()


def encode_text(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace string columns with codes fitted on the same DataFrame."""
    return CategoryCodes.learn(rows, columns).encode(rows)


def build_code_table(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count and rank the values of all ``columns`` in one scan. The result has schema ``CODE_SCHEMA``."""
    category_structs = [
        struct(lit(name), when(all_not_null(columns[:position]), column(name)))
        for position, name in enumerate(columns)
    ]
    counts_df = (
        rows.select(
            inline(
                array(*category_structs).cast(
                    "array<struct<column_name: string, category: string>>"
                )
            )
        )
        .filter(col("category").isNotNull())
        .groupBy("column_name", "category")
        .agg(count("*").alias("n_rows"))
    )
    ranked_df = with_row_number(
        counts_df, "column_name", [desc("n_rows"), asc("category")], "code"
    )
    return ranked_df.withColumn("code", col("code").cast("double"))


def compare_codes(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare codes fitted independently on two DataFrames."""

    def fit_codes(rows: DataFrame, alias: str) -> DataFrame:
        return build_code_table(rows, columns).select(
            "column_name", "category", col("code").alias(alias)
        )

    status = (
        when(col("new_code").isNull(), "train_only")
        .when(col("train_code").isNull(), "new_only")
        .when(col("train_code") == col("new_code"), "same")
        .otherwise("changed")
    )
    joined_df = fit_codes(train_df, "train_code").join(
        fit_codes(new_df, "new_code"), ["column_name", "category"], "full"
    )
    return joined_df.withColumn("status", status)


def text_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def index_column_name(name: str) -> str:
    """Return the name of the column that holds a string column's codes."""
    return f"{name}_index"


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true where all of ``columns`` are non-null."""
    condition = lit(True)
    for name in columns:
        condition &= column(name).isNotNull()
    return condition


def first_null_column(columns: Sequence[str]) -> Column:
    """Return an expression for the name of the first null column in ``columns``, or null if there is none."""
    return coalesce(
        *(when(column(name).isNull(), name) for name in columns),
        lit(None).cast("string"),
    )
