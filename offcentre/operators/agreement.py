"""Agreement metrics that compare a clustering with ground-truth classes or with another clustering."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    grouping_id,
    lit,
    log,
    posexplode,
    try_divide,
    when,
)

from offcentre.functions.names import column
from offcentre.model import ClusterModel
from offcentre.operators.scoring import predict_labels

# Values of grouping_id(model_name, cluster_no, class) for the cells and the two marginals of a contingency table.
_CELL, _CLUSTER, _CLASS = 0, 1, 2


def contingency_table(
    df: DataFrame, models: Mapping[str | int, ClusterModel], class_column: str
) -> DataFrame:
    """Count rows by ``model_name``, ``cluster_no`` and ``class``, with one scan for all models.

    Rows are pre-aggregated by their combination of labels, so only the counts are exploded per model.
    """
    labels = predict_labels(df, list(models.values()))
    return (
        df.select(labels.alias("labels"), column(class_column).alias("class"))
        .groupBy("labels", "class")
        .count()
        .select(posexplode("labels").alias("model_no", "cluster_no"), "class", "count")
        .groupBy(
            get(lit(list(models)), "model_no").alias("model_name"),
            "cluster_no",
            "class",
        )
        .agg(F.sum("count").alias("n_rows"))
    )


def compute_agreement_metrics(counts_df: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``purity``, ``adjusted_rand`` and ``nmi`` per model from a ``contingency_table`` result.

    The adjusted Rand index follows Hubert and Arabie (1985), and mutual information is normalised by the
    mean of the two entropies. A metric is null if its denominator is 0.
    """
    keys = ["model_name", "cluster_no", "class"]
    totals_df = counts_df.groupingSets(
        [keys, ["model_name", "cluster_no"], ["model_name", "class"]], *keys
    ).agg(
        grouping_id().alias("level"),
        F.sum("n_rows").alias("size"),
        F.max("n_rows").alias("largest"),
    )
    size = col("size").cast("double")

    def sum_at_level(level: int, value: Column) -> Column:
        return F.sum(when(col("level") == level, value))

    n_rows = sum_at_level(_CELL, col("size"))

    def count_pairs(level: int) -> Column:
        return sum_at_level(level, size * (size - 1) / 2)

    def entropy(level: int) -> Column:
        is_multi_group = sum_at_level(level, lit(1)) > 1
        return when(
            is_multi_group, log(n_rows) - sum_at_level(level, size * log(size)) / n_rows
        ).otherwise(0.0)

    total_pairs = n_rows.cast("double") * (n_rows - 1) / 2
    cluster_pairs = count_pairs(_CLUSTER)
    class_pairs = count_pairs(_CLASS)
    adjusted_rand = try_divide(
        2 * (total_pairs * count_pairs(_CELL) - cluster_pairs * class_pairs),
        cluster_pairs * (total_pairs - class_pairs)
        + class_pairs * (total_pairs - cluster_pairs),
    )
    entropy_sum = entropy(_CLUSTER) + entropy(_CLASS)
    mutual_info = greatest(entropy_sum - entropy(_CELL), lit(0.0))
    return totals_df.groupBy("model_name").agg(
        n_rows.alias("n_rows"),
        (sum_at_level(_CLUSTER, col("largest")) / n_rows).alias("purity"),
        adjusted_rand.alias("adjusted_rand"),
        try_divide(2 * mutual_info, entropy_sum).alias("nmi"),
    )
