"""Find runs of consecutive anomalies (gaps and islands) within ordered groups that may be heavily skewed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from offcentre.functions.names import column
from offcentre.operators.joins import find_hot_keys, semi_join, anti_join
from offcentre.operators.scoring import exceeds_radius


def find_anomaly_runs(
    scored_df: DataFrame, group_col: str, time_col: str, key_col: str, radius: float
) -> DataFrame:
    """Return every maximal run of anomalies in each group, with rows ordered by ``time_col`` and then ``key_col``.

    ``scored_df`` must have ``sq_dist``. Duplicate rows count once, and rows with a null group or time are ignored.
    The output columns are the group, ``first_key``, ``started_at``, ``ended_at``, ``n_rows`` and ``max_sq_dist``.
    """
    events_df = scored_df.select(
        column(group_col).alias("group"),
        column(time_col).alias("time"),
        column(key_col).alias("key"),
        when(exceeds_radius(radius), col("sq_dist")).alias("sq_dist"),
    ).dropna(subset=["group", "time"])
    return _merge_run_fragments(
        _summarise_run_fragments(_split_skewed_groups(events_df))
    ).withColumnRenamed("group", group_col)


def _split_skewed_groups(events_df: DataFrame) -> DataFrame:
    """Range-partition skewed groups into consecutive slices; every other group is a single slice."""
    hot_keys = find_hot_keys(events_df, ["group"])
    non_skewed_df = anti_join(events_df, hot_keys, ["group"]).withColumn(
        "slice_no", lit(0)
    )
    if not hot_keys.n_rows:
        return non_skewed_df
    # Deduplicate first, since range partitioning cannot split identical rows across partitions.
    skewed_df = (
        semi_join(events_df, hot_keys, ["group"])
        .distinct()
        .repartitionByRange("group", "time", "key")
    )
    return non_skewed_df.unionByName(
        skewed_df.withColumn("slice_no", spark_partition_id())
    )


def _summarise_run_fragments(events_df: DataFrame) -> DataFrame:
    """Aggregate the runs within each slice. The end of a slice always yields a fragment, which may be empty."""
    window = Window.partitionBy("group", "slice_no").orderBy("time", "key")
    is_anomaly = col("sq_dist").isNotNull()
    windowed_df = events_df.withColumns(
        {
            "n_breaks": count_if(~is_anomaly).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_key": lead("key").over(window),
        }
    )
    ends_slice = col("next_key").isNull()
    return (
        windowed_df.filter(ends_slice | (is_anomaly & (col("next_key") != col("key"))))
        .groupBy("group", "slice_no", "n_breaks")
        .agg(
            F.max(ends_slice).alias("ends_slice"),
            F.min(when(is_anomaly, struct("time", "key"))).alias("first"),
            F.max(when(is_anomaly, col("time"))).alias("ended_at"),
            count("sq_dist").alias("n_rows"),
            F.max("sq_dist").alias("max_sq_dist"),
        )
    )


def _merge_run_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments across slices. Only boundary fragments (at most two per slice) share a window partition."""
    follows_break = col("n_breaks") > 0
    inner_id = when(follows_break & ~col("ends_slice"), struct("slice_no", "n_breaks"))
    window = Window.partitionBy("group", "inner_id").orderBy("slice_no", "n_breaks")
    return (
        fragments_df.withColumn("inner_id", inner_id)
        .withColumn("run_no", count_if(follows_break).over(window))
        .filter(col("n_rows") > 0)
        .groupBy("group", "inner_id", "run_no")
        .agg(
            F.min("first")["key"].alias("first_key"),
            F.min("first")["time"].alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_rows").alias("n_rows"),
            F.max("max_sq_dist").alias("max_sq_dist"),
        )
        .drop("inner_id", "run_no")
    )
