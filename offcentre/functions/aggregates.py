"""Mean and standard deviation that are exact for constant input. ``values`` is a column name or SQL expression.

Floating-point rounding can put the average of identical doubles slightly below their value, so a threshold
of the mean plus n standard deviations would flag every row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def mean(values: str) -> Column:
    """Return the arithmetic mean."""
    return expr(f"IF(min({values}) = max({values}), min({values}), avg({values}))")


def variance(values: str) -> Column:
    """Return the population variance."""
    return expr(f"IF(min({values}) = max({values}), 0D, var_pop({values}))")


def deviation(values: str) -> Column:
    """Return the population standard deviation."""
    return sqrt(variance(values))


def sigma_threshold(values: str, n_sigmas: float) -> Column:
    """Return the mean plus ``n_sigmas`` population standard deviations."""
    return mean(values) + n_sigmas * deviation(values)
