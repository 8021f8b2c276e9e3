"""Compute exact medians for groups of any size.

Spark's built-in ``median`` collects all distinct values of a group in one task. This module instead tracks a
value range per group that is known to contain the median. While a range has too many rows for one task, a
histogram narrows it about 4096-fold per pass, shuffling only counts. Only the remaining rows are then sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    shiftright,
    sort_array,
    try_divide,
    when,
)

from offcentre import limits
from offcentre.operators.joins import SizedTable, lookup_join, measure_table
from offcentre.workspace import checkpoint_table

BINS = 4096


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: Column | str, output_col: str
) -> DataFrame:
    """Return the group columns and the median of the double-typed ``value_col`` as ``output_col``.

    For an even count, the median is the mean of the two middle values. Nulls, NaNs and null group keys are ignored.
    """
    values_df = df.select(*group_cols, value_col).toDF(*group_cols, "_value").dropna()
    is_unresolved = col("median").isNull()
    is_oversized = is_unresolved & (col("n_inside") > limits.TASK_ROWS)
    ranges_df = checkpoint_table(_initial_ranges(values_df, group_cols))
    while (oversized := measure_table(ranges_df.filter(is_oversized))).n_rows:
        ranges_df = checkpoint_table(
            ranges_df.filter(~is_oversized).unionByName(
                _narrow_ranges(values_df, group_cols, oversized)
            )
        )
    medians_df = _select_medians(
        values_df, group_cols, measure_table(ranges_df.filter(is_unresolved))
    )
    return medians_df.union(
        ranges_df.filter(~is_unresolved).select(*group_cols, "median")
    ).withColumnRenamed("median", output_col)


def _initial_ranges(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Initialise each range to cover its whole group. The two middle ranks are relative to the range's start."""
    low = F.min("_value")
    high = F.max("_value")
    n_rows = count("*")
    return values_df.groupBy(*group_cols).agg(
        low.alias("low"),
        high.alias("high"),
        n_rows.alias("n_inside"),
        shiftright(n_rows - 1, 1).alias("lower_middle"),
        shiftright(n_rows, 1).alias("upper_middle"),
        when(low == high, low).alias("median"),
    )


def _narrow_ranges(
    values_df: DataFrame, group_cols: Sequence[str], ranges: SizedTable
) -> DataFrame:
    """Narrow each range to the one or two histogram bins that contain its middle rows."""
    value = col("_value")
    low = col("low")
    high = col("high")
    interior_bin = floor(try_divide(value / 2 - low / 2, high / 2 - low / 2) * BINS)
    # Each endpoint gets its own bin so that every pass makes progress, even on an infinite range.
    bin_no = (
        when(value == low, -1).when(value == high, BINS + 1).otherwise(interior_bin)
    )
    median_bins_df = (
        _filter_to_ranges(values_df, group_cols, ranges)
        .groupBy(*group_cols, "lower_middle", "upper_middle", bin_no)
        .agg(
            count("*").alias("size"),
            F.min(value).alias("first"),
            F.max(value).alias("last"),
        )
        .withColumn(
            "n_before",
            F.sum("size").over(Window.partitionBy(*group_cols).orderBy("first"))
            - col("size"),
        )
        .filter("n_before <= upper_middle AND lower_middle < n_before + size")
    )
    # The median is resolved by one bin of equal values, or by two bins: it is the midpoint of the gap between them.
    lower, upper = F.min("last"), F.max("first")
    return median_bins_df.groupBy(*group_cols).agg(
        F.min("first").alias("low"),
        F.max("last").alias("high"),
        F.sum("size").alias("n_inside"),
        F.max(col("lower_middle") - col("n_before")).alias("lower_middle"),
        F.max(col("upper_middle") - col("n_before")).alias("upper_middle"),
        when(lower <= upper, lower / 2 + upper / 2).alias("median"),
    )


def _select_medians(
    values_df: DataFrame, group_cols: Sequence[str], ranges: SizedTable
) -> DataFrame:
    """Compute each median by sorting the values in its range, which has at most ``limits.TASK_ROWS`` rows."""
    median = expr(
        "get(ordered, int(lower_middle)) / 2 + get(ordered, int(upper_middle)) / 2"
    )
    return (
        _filter_to_ranges(values_df, group_cols, ranges)
        .groupBy(*group_cols, "lower_middle", "upper_middle")
        .agg(sort_array(collect_list("_value")).alias("ordered"))
        .select(*group_cols, median.alias("median"))
    )


def _filter_to_ranges(
    values_df: DataFrame, group_cols: Sequence[str], ranges: SizedTable
) -> DataFrame:
    return lookup_join(values_df, ranges, group_cols).filter(
        "_value BETWEEN low AND high"
    )
