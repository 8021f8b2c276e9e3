"""Ranking within groups that may be too large for a single task."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from offcentre.functions.names import column
from offcentre.sources.local import create_local_dataframe
from offcentre.workspace import checkpoint_table


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the limit in every input partition before the shuffle (``WindowGroupLimit``, for ``n``
    up to 1000 by default), so a skewed group shuffles at most ``n`` rows per partition.
    """
    rank_no = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).filter(col("rank_no") <= n)


def take_first_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, nulls last, with a 1-based ``row_no`` prepended.

    Each partition emits only its local top ``n``, and the result is independent of the input partitioning.
    """
    order_by = [column(name).asc_nulls_last() for name in df.columns]
    return (
        df.orderBy(order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(order_by)).alias("row_no"), "*")
    )


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 0-based row number within each of a few large groups. ``order_by`` must define a total order.

    A window would sort each group in one task. Here the sort is range-partitioned, and a row's number
    is its position in its partition plus the sizes of the group's earlier partitions. The sorted rows are
    checkpointed so that a lost executor cannot change the partitions after they were counted.
    """
    sorted_df = checkpoint_table(
        df.orderBy(group_col, *order_by).withColumns(
            {"_part": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # Safe to collect: at most one row per partition, plus one per group.
    partition_stats = (
        sorted_df.groupBy("_part", group_col)
        .agg(F.min("_place").alias("first_place"), count("*"))
        .collect()
    )
    running_counts, offsets = Counter(), []
    for partition_id, key, first_row_id, size in sorted(
        partition_stats, key=lambda row: row.first_place
    ):
        offsets.append((partition_id, key, running_counts[key] - first_row_id))
        running_counts[key] += size
    offsets = create_local_dataframe(
        df.sparkSession,
        offsets,
        sorted_df.select("_part", group_col).schema.add("_offset", "long"),
    )
    numbered_df = sorted_df.join(broadcast(offsets), [group_col, "_part"]).withColumn(
        output_col, expr("_place + _offset")
    )
    return numbered_df.drop("_part", "_place", "_offset")
