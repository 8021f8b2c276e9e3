"""Per-row silhouette scores for a label column, using squared Euclidean distance.

With ``a`` a row's mean squared distance to the other rows of its cluster and ``b`` the minimum such mean to
another cluster, the silhouette is ``(b - a) / max(a, b)``. Both are derived from each cluster's size, mean and
variance, so the cost is one aggregation and one scan, with no pairwise distances.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from offcentre import limits
from offcentre.functions import aggregates, kernels
from offcentre.functions.boxes import BoxTree
from offcentre.functions.features import (
    Features,
    FeatureSpec,
    ListFeatures,
    as_features,
)
from offcentre.functions.names import column
from offcentre.operators.joins import (
    lookup_join,
    measure_table,
    materialise_and_measure,
)
from offcentre.operators.neighbours import find_nearest_targets
from offcentre.workspace import checkpoint_table, distribute_package


def with_silhouette(df: DataFrame, features: FeatureSpec, label_col: str) -> DataFrame:
    """Add ``silhouette`` and ``neighbour``, the label that gives ``b`` (the lowest on a tie).

    Rows must have finite features and a non-null label. A row in a singleton cluster scores 0; with only
    one cluster both columns are null. Label cardinality is unbounded: above a threshold, the cluster summaries
    stay distributed and are joined to the rows.
    """
    features = as_features(features)
    features.check(df.schema)
    distribute_package(df.sparkSession)
    summaries_df = _summarise_clusters(df, features, label_col)
    max_labels = limits.HANDED_VALUES // features.width
    local_summaries = summaries_df.limit(max_labels + 1).toArrow()
    if local_summaries.num_rows <= max_labels:
        distances_df = _compare_map_side(
            df, features, label_col, local_summaries.sort_by("label")
        )
    else:
        distances_df = _compare_by_joins(
            df, features, label_col, checkpoint_table(summaries_df)
        )

    intra_dist = col("_found.inside")
    inter_dist = col("_found.outside")
    score = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    output_cols = {
        "neighbour": col("_found.neighbour"),
        "silhouette": when(inter_dist.isNotNull(), score),
    }
    return distances_df.withColumns(output_cols).drop("_found")


def silhouette_by_label(
    df: DataFrame, features: FeatureSpec, label_col: str
) -> DataFrame:
    """Return ``n_rows``, ``mean_silhouette`` and ``n_negative`` for each label."""
    projected_df = df.select(
        *map(column, dict.fromkeys([label_col, *as_features(features).columns]))
    )
    return (
        with_silhouette(projected_df, features, label_col)
        .groupBy(column(label_col))
        .agg(
            count("*").alias("n_rows"),
            avg("silhouette").alias("mean_silhouette"),
            count_if(col("silhouette") < 0).alias("n_negative"),
        )
    )


def mean_silhouette(df: DataFrame, features: FeatureSpec, label_col: str) -> DataFrame:
    """Return one row: ``n_rows``, ``n_clusters`` and the mean ``silhouette`` over all rows."""
    return silhouette_by_label(df, features, label_col).agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        count("*").alias("n_clusters"),
        (F.sum(col("mean_silhouette") * col("n_rows")) / F.sum("n_rows")).alias(
            "silhouette"
        ),
    )


def _summarise_clusters(df: DataFrame, features: Features, label_col: str) -> DataFrame:
    feature_stats_df = (
        df.select(
            column(label_col).alias("label"),
            posexplode(features.vector()).alias("position", "value"),
        )
        .groupBy("label", "position")
        .agg(
            count("*").alias("size"),
            aggregates.mean("value").alias("mean"),
            aggregates.variance("value").alias("variance"),
        )
    )
    sorted_stats = sort_array(collect_list(struct("position", "mean", "variance")))
    variance = aggregate(sorted_stats["variance"], lit(0.0), lambda acc, x: acc + x)
    return feature_stats_df.groupBy("label", "size").agg(
        sorted_stats["mean"].alias("mean"), variance.alias("variance")
    )


def _compare_map_side(
    df: DataFrame, features: Features, label_col: str, summaries: pa.Table
) -> DataFrame:
    """Add cluster distances as ``_found``, using summaries shipped to every task: one scan and no shuffle."""
    result_schema = (
        StructType()
        .add("inside", "double")
        .add("outside", "double")
        .add("neighbour", df.schema[label_col].dataType)
    )
    if not summaries.num_rows:
        return df.withColumn("_found", lit(None).cast(result_schema))
    labels, sizes, means, variances = (
        values.combine_chunks() for values in summaries.columns
    )
    clusters = _ClusterSummaries(
        labels,
        sizes.to_numpy(),
        kernels.as_block(means, features.width).T,
        variances.to_numpy(),
    )

    @arrow_udf(result_schema)
    def compute_distances(vectors: pa.Array, assigned_labels: pa.Array) -> pa.Array:
        return clusters.measure(
            kernels.as_block(vectors, features.width), assigned_labels
        )

    return df.withColumn(
        "_found", compute_distances(features.vector(), column(label_col))
    )


def _compare_by_joins(
    df: DataFrame, features: Features, label_col: str, summaries_df: DataFrame
) -> DataFrame:
    """Add ``_found`` using a lookup join to each row's assigned cluster and a nearest-neighbour join to the rest."""
    points_df = df.withColumn(
        "_point",
        struct(column(label_col).alias("label"), features.vector().alias("vector")),
    )
    # With the standard deviation as an extra coordinate, finding ``b`` becomes a nearest-neighbour search.
    queries_df = points_df.select(
        "_point", "_point.label", array_append("_point.vector", 0.0).alias("place")
    )
    targets_df = summaries_df.select(
        "label", array_append("mean", sqrt("variance")).alias("place")
    )
    nearest_df = find_nearest_targets(
        queries_df,
        "_point",
        targets_df,
        "label",
        ListFeatures("place", features.width + 1),
        "label",
    )
    nearest_df = checkpoint_table(
        nearest_df.toDF("_point", "neighbour", "outside").withColumn(
            "label", col("_point.label")
        )
    )

    sq_diffs = zip_with(
        "_point.vector", "mean", lambda value, mean: (value - mean) * (value - mean)
    )
    mean_sq_dist = aggregate(sq_diffs, lit(0.0), lambda acc, x: acc + x) + col(
        "variance"
    )
    intra_dist = try_divide(mean_sq_dist * col("size"), col("size") - 1).alias("inside")
    result_struct = struct(intra_dist, "outside", "neighbour").alias("_found")
    distances_df = lookup_join(
        nearest_df, measure_table(summaries_df), ["label"]
    ).select("_point", result_struct)
    return lookup_join(
        points_df, materialise_and_measure(distances_df), ["_point"]
    ).drop("_point")


@dataclass(frozen=True, eq=False)
class _ClusterSummaries:
    """Summary statistics for all clusters, sorted by label."""

    labels: pa.Array
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def measure(self, block: kernels.Block, assigned_labels: pa.Array) -> pa.Array:
        """Return ``a`` as ``inside``, ``b`` as ``outside`` and its label as ``neighbour``; null where undefined."""
        labels = self.labels.cast(assigned_labels.type)
        assigned_indices = pc.index_in(assigned_labels, labels).to_numpy()
        n_others = self.sizes[assigned_indices] - 1
        intra_dist = (
            self._mean_sq_dist(block, assigned_indices)
            * self.sizes[assigned_indices]
            / np.maximum(n_others, 1)
        )
        neighbours = self._nearest_other(block, assigned_indices)
        fields = [
            pa.array(intra_dist, mask=n_others == 0),
            pa.array(self._mean_sq_dist(block, neighbours), mask=neighbours < 0),
            labels.take(pa.array(neighbours, mask=neighbours < 0)),
        ]
        return pa.StructArray.from_arrays(fields, ["inside", "outside", "neighbour"])

    def _mean_sq_dist(
        self, block: kernels.Block, cluster_indices: np.ndarray
    ) -> np.ndarray:
        return (
            kernels.sq_distance_to_assigned(block, self.means, cluster_indices)
            + self.variances[cluster_indices]
        )

    def _nearest_other(
        self, block: kernels.Block, assigned_indices: np.ndarray
    ) -> np.ndarray:
        if len(self.sizes) > limits.SCANNED_CLUSTERS:
            return self._tree.nearest(
                np.vstack([block, np.zeros(len(assigned_indices))]),
                barred=assigned_indices,
            )[0]
        mean_sq_dists = (
            kernels.squared_distances(block, self.means) + self.variances[:, None]
        )
        mean_sq_dists[assigned_indices, np.arange(len(assigned_indices))] = np.inf
        nearest = mean_sq_dists.argmin(axis=0)
        return np.where(nearest == assigned_indices, -1, nearest)

    @functools.cached_property
    def _tree(self) -> BoxTree:
        """Spatial index of the means, with standard deviation appended so the nearest other cluster gives ``b``."""
        return BoxTree.of(np.vstack([self.means.T, np.sqrt(self.variances)]))
