"""Summary statistics for features, text columns and clusters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from offcentre.functions import aggregates, distances
from offcentre.functions.features import ColumnFeatures, Features
from offcentre.functions.names import column, quote_identifier
from offcentre.model import ClusterModel
from offcentre.operators.encoding import text_columns
from offcentre.operators.medians import exact_medians
from offcentre.operators.ranking import top_n_per_group
from offcentre.operators.scoring import with_nearest_centre

# 2**14 registers give a HyperLogLog sketch a standard error of under 1%.
_SKETCH_BITS = 14


def audit_features(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's null, NaN, infinite and finite values and summarise the finite ones, in one scan."""

    def audit_column(col_name: str) -> Column:
        value_sql = f"double({quote_identifier(col_name)})"
        finite_sql = f"IF(abs({value_sql}) < double('inf'), {value_sql}, NULL)"
        return struct(
            lit(col_name).alias("feature"),
            expr(f"count_if({value_sql} IS NULL) AS n_null"),
            expr(f"count_if(isnan({value_sql})) AS n_nan"),
            expr(f"count_if(abs({value_sql}) = double('inf')) AS n_infinite"),
            expr(f"count({finite_sql}) AS n_finite"),
            expr(f"min({finite_sql}) AS min_value"),
            expr(f"max({finite_sql}) AS max_value"),
            aggregates.mean(finite_sql).alias("mean_value"),
            aggregates.deviation(finite_sql).alias("stddev_value"),
        )

    return rows.agg(array(*map(audit_column, columns)).alias("audits")).select(
        inline("audits")
    )


def count_categories(rows: DataFrame) -> DataFrame:
    """Return each text column's non-null count and approximate cardinality, in one scan with fixed-size sketches."""

    def count_values(col_name: str) -> Column:
        # Values are hashed first because the sketch would ignore the empty string.
        hashed = when(column(col_name).isNotNull(), xxhash64(column(col_name)))
        return struct(
            lit(col_name).alias("column_name"),
            count(column(col_name)).alias("n_values"),
            hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_BITS)).alias(
                "approx_distinct"
            ),
        )

    return rows.agg(
        array(*map(count_values, text_columns(rows))).alias("counts")
    ).select(inline("counts"))


def standardize_features(rows: DataFrame, features: Features) -> ColumnFeatures:
    """Return feature columns standardised by their means and population standard deviations in ``rows``."""
    if not isinstance(features, ColumnFeatures):
        raise TypeError(
            "Only separate feature columns can be standardised, not a list column."
        )
    feature_exprs = features.unscaled().terms()
    agg_exprs = (
        array(*map(agg_fn, feature_exprs))
        for agg_fn in (aggregates.mean, aggregates.deviation)
    )
    ((means, stddevs),) = rows.agg(*agg_exprs).collect()
    if None in means:
        raise ValueError("There are no usable rows to scale by.")
    return ColumnFeatures(features.columns, means, stddevs)


def compute_class_means(
    rows: DataFrame, features: Features, label_col: str, n_classes: int
) -> dict[object, list[float]]:
    """Return the mean vectors of the ``n_classes`` most frequent labels, in label order. Ties favour lower labels."""
    mean_vector = expr(
        f"array({', '.join(f'avg({term})' for term in features.terms())})"
    )
    top_classes_df = (
        rows.filter(column(label_col).isNotNull())
        .groupBy(column(label_col).alias("label"))
        .agg(count("*").alias("n_rows"), mean_vector.alias("mean"))
        .orderBy(desc("n_rows"), "label")
        .limit(n_classes)
    )
    return dict(sorted((row.label, row.mean) for row in top_classes_df.collect()))


def profile_clusters(rows: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the count, range, exact median, mean and standard deviation of each feature per non-empty cluster."""
    group_cols = ["cluster_no", "position"]
    values_df = with_nearest_centre(rows, model).select(
        "cluster_no",
        posexplode(model.features.unscaled().vector()).alias("position", "value"),
    )
    stats_df = values_df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        aggregates.mean("value").alias("mean_value"),
        aggregates.deviation("value").alias("stddev_value"),
    )
    feature_name = get(lit(list(model.features.columns)), "position").alias("feature")
    return stats_df.join(
        exact_medians(values_df, group_cols, "value", "median_value"), group_cols
    ).select(
        "cluster_no",
        feature_name,
        "n_rows",
        "min_value",
        "median_value",
        "max_value",
        "mean_value",
        "stddev_value",
    )


def select_exemplars(
    rows: DataFrame, model: ClusterModel, key_col: str, n: int
) -> DataFrame:
    """Return each cluster's ``n`` rows nearest its centre (side ``core``) and ``n`` furthest (side ``edge``)."""
    candidates_df = with_nearest_centre(rows, model).select(
        "cluster_no", explode(lit(["core", "edge"])).alias("side"), key_col, "sq_dist"
    )
    sort_key = when(col("side") == "core", col("sq_dist")).otherwise(-col("sq_dist"))
    ranked_df = top_n_per_group(
        candidates_df, ["cluster_no", "side"], [sort_key, col(key_col)], n
    )
    return ranked_df.select("cluster_no", "side", "rank_no", key_col, "sq_dist")


def compute_drift_by_period(
    training_df: DataFrame, new_df: DataFrame, model: ClusterModel, period_col: str
) -> DataFrame:
    """Compare each cluster's row share and mean in every period of ``new_df`` with the training data.

    Empty clusters are included. ``centre_shift`` is the distance from a centre to the mean of its new rows.
    """
    train_counts = dict(
        with_nearest_centre(training_df, model).groupBy("cluster_no").count().collect()
    )
    train_sizes = lit(
        [float(train_counts.get(cluster_no, 0)) for cluster_no in range(model.k)]
    )
    mean_vector = array(*(avg(expr(term)) for term in model.features.terms()))
    period_stats_df = (
        with_nearest_centre(new_df, model)
        .groupBy(period_col, "cluster_no")
        .agg(
            struct(count("*").alias("size"), mean_vector.alias("mean")).alias("cluster")
        )
        .groupBy(period_col)
        .agg(
            F.sum("cluster.size").alias("n_period"),
            map_from_entries(collect_list(struct("cluster_no", "cluster"))).alias(
                "clusters"
            ),
        )
    )
    cluster_stats = try_element_at("clusters", col("cluster_no"))
    n_rows = coalesce(cluster_stats["size"], lit(0))
    sq_diffs = zip_with(
        cluster_stats["mean"],
        "centre",
        lambda mean, centre: (mean - centre) * (mean - centre),
    )
    return period_stats_df.select(
        "*", posexplode(distances.centre_array(model)).alias("cluster_no", "centre")
    ).select(
        period_col,
        "cluster_no",
        n_rows.alias("n_rows"),
        (n_rows / col("n_period")).alias("new_share"),
        try_divide(
            train_sizes[col("cluster_no")], lit(sum(train_counts.values()))
        ).alias("train_share"),
        sqrt(aggregate(sq_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_shift"
        ),
    )


def with_main_feature(scored_df: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the feature in which each scored row deviates most from its centre. Ties favour the earlier feature.

    ``deviation`` is its signed difference from the centre, and ``main_share`` is its fraction of ``sq_dist``.
    """
    centre = distances.assigned_centre(model)
    deviations = [
        expr(term) - centre[position]
        for position, term in enumerate(model.features.terms())
    ]
    abs_deviations = array(*map(F.abs, deviations))
    max_index = (array_position(abs_deviations, array_max(abs_deviations)) - 1).cast(
        "int"
    )
    explained_df = scored_df.withColumns(
        {
            "main_feature": lit(list(model.features.columns))[max_index],
            "deviation": array(*deviations)[max_index],
        }
    )
    return explained_df.withColumn(
        "main_share", expr("try_divide(deviation * deviation, sq_dist)")
    )
