"""Feature specifications for vectors stored in separate columns or in a single array column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, expr, lit, size
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from offcentre.functions.names import column, quote_identifier

INFINITY = float("inf")


@dataclass(frozen=True)
class ColumnFeatures:
    """An ordered list of numeric or boolean feature columns, cast to double.

    If ``means`` and ``deviations`` are given, values are standardised to z-scores, and a feature with zero
    standard deviation becomes 0. The source columns always keep their original units.
    """

    columns: Sequence[str]
    means: Sequence[float] | None = None
    deviations: Sequence[float] | None = None

    def __post_init__(self) -> None:
        if isinstance(self.columns, str) or not self.columns:
            raise ValueError("Features must be a non-empty list of column names.")

    @property
    def width(self) -> int:
        return len(self.columns)

    def check(self, schema: StructType) -> None:
        """Raise unless every feature is a numeric or boolean column of ``schema``."""
        for name in self.columns:
            data_type = _get_column_type(name, schema)
            if not isinstance(data_type, NumericType | BooleanType):
                raise TypeError(
                    f"Feature {name!r} must be numeric or boolean, not {data_type.simpleString()}."
                )

    def unscaled(self) -> "ColumnFeatures":
        """Return the same features without standardisation."""
        return ColumnFeatures(self.columns)

    def terms(self) -> list[str]:
        """Return the SQL expression for each feature."""
        if self.means is None:
            return self._values()
        return list(map(_standardise_sql, self._values(), self.means, self.deviations))

    def vector(self) -> Column:
        """The coordinates as one ``array<double>``."""
        return expr(f"array({', '.join(self.terms())})")

    def complete(self) -> Column:
        """True where no feature is null or NaN."""
        return expr(
            " AND ".join(
                f"{value} IS NOT NULL AND NOT isnan({value})"
                for value in self._values()
            )
        )

    def finite(self) -> Column:
        """True where no feature is null, NaN or infinite. Spark orders NaN above infinity."""
        predicates = (
            f"{value} IS NOT NULL AND abs({value}) < double('inf')"
            for value in self._values()
        )
        return expr(" AND ".join(predicates))

    def misshapen(self) -> Column:
        """True where the vector length differs from ``width``. Always false for separate columns."""
        return lit(False)

    def _values(self) -> list[str]:
        return [f"double({quote_identifier(name)})" for name in self.columns]


@dataclass(frozen=True)
class ListFeatures:
    """An array column with ``width`` numeric features per row. Has the same interface as ``ColumnFeatures``."""

    name: str
    width: int

    @property
    def columns(self) -> Sequence[str]:
        return (self.name,)

    def check(self, schema: StructType) -> None:
        data_type = _get_column_type(self.name, schema)
        if not (
            isinstance(data_type, ArrayType)
            and isinstance(data_type.elementType, NumericType)
        ):
            raise TypeError(
                f"Feature {self.name!r} must be a list of numbers, not {data_type.simpleString()}."
            )

    def unscaled(self) -> "ListFeatures":
        return self

    def terms(self) -> list[str]:
        return [
            f"double(get({quote_identifier(self.name)}, {i}))"
            for i in range(self.width)
        ]

    def vector(self) -> Column:
        return column(self.name).cast("array<double>")

    def complete(self) -> Column:
        # array_contains returns null instead of false if the array is null or contains a null.
        no_missing_values = array_contains(self.vector(), float("nan")).eqNullSafe(
            False
        )
        return no_missing_values & ~self.misshapen()

    def finite(self) -> Column:
        values = self.vector()
        return (
            self.complete()
            & (array_min(values) > -INFINITY)
            & (array_max(values) < INFINITY)
        )

    def misshapen(self) -> Column:
        return column(self.name).isNotNull() & (size(column(self.name)) != self.width)


type Features = ColumnFeatures | ListFeatures
type FeatureSpec = Features | Sequence[str]


def as_features(features: FeatureSpec) -> Features:
    """Wrap a list of column names in ``ColumnFeatures``; return existing ``Features`` unchanged."""
    return (
        features
        if isinstance(features, ColumnFeatures | ListFeatures)
        else ColumnFeatures(features)
    )


def _standardise_sql(value: str, mean: float, deviation: float) -> str:
    if deviation:
        return f"(({value} - {float(mean)!r}D) / {float(deviation)!r}D)"
    return f"IF(abs({value}) < double('inf'), 0D, {value})"


def _get_column_type(name: str, schema: StructType) -> DataType:
    if name not in schema.names:
        raise ValueError(f"Feature {name!r} is not among the columns {schema.names}.")
    return schema[name].dataType
