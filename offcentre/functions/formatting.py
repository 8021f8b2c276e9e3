"""Column expressions for formatting human-readable anomaly reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    format_string,
    get,
    length,
    lit,
    regexp_replace,
    transform,
    when,
)

from offcentre.functions.features import INFINITY, Features


def anomaly_message(features: Features, algorithm: str | Column) -> Column:
    """A ``message`` such as ``Anomaly detected in row for KMeans: [5.0, 3.25, -1.0]``, in original units."""
    values = array_join(transform(features.unscaled().vector(), shortest_decimal), ", ")
    parts = ["Anomaly detected in row for ", algorithm, ": [", values, "]"]
    return concat(*map(lit, parts)).alias("message")


def shortest_decimal(value: Column) -> Column:
    """Format a double as the shortest string that round-trips, such as ``5.0``, ``1.0E-4`` or ``Infinity``.

    A cast is enough for moderate magnitudes. Before Java 19 it adds extra digits to some very large and very
    small values (2.0E23 becomes 1.9999999999999998E23), so every precision is tried for those.
    """
    cast_str = value.cast("string")
    magnitude = F.abs(value)
    can_use_cast = (
        (magnitude == 0)
        | ((magnitude >= 1e-3) & (magnitude < 1e7))
        | (magnitude >= INFINITY)
    )
    candidates = array(
        *(format_string(f"%.{precision}E", value) for precision in range(1, 16))
    )
    shortest = get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )
    normalised = regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    return (
        when(can_use_cast, cast_str)
        .when(length(normalised) < length(cast_str), normalised)
        .otherwise(cast_str)
    )
