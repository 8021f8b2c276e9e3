"""Train a separate k-means model for every group of a table, regardless of group size.

A group that fits in one task is shuffled once and trained entirely in that task. Groups with hot keys stay
distributed across the cluster and are trained together in shared passes. Both paths run the same training code.
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from offcentre import limits
from offcentre.functions.features import Features, ListFeatures
from offcentre.functions.kernels import Moments, as_block
from offcentre.functions.names import column
from offcentre.model import ClusterModel
from offcentre.operators.joins import (
    grouped_for_heavy_work,
    find_hot_keys,
    measure_table,
    anti_join,
)
from offcentre.operators.kmeans import SEED, Fit, init_random_centres, run_lloyd
from offcentre.operators.points import DEFAULT_GROUP, PointBlocks, Points, TaskPoints
from offcentre.operators.quality import evaluate_clusterings, compute_cluster_moments
from offcentre.operators.seeding import describe_groups, collect_distinct_points
from offcentre.operators.training import K_RANGE, select_best_key
from offcentre.sources.local import create_arrow_table, create_local_dataframe
from offcentre.workspace import checkpoint_table, distribute_package

# Takes points and their group numbers, and yields result records that start with a group number.
type Trainer = Callable[[Points, Sequence[int]], Iterator[tuple]]


def refit_per_group(df: DataFrame, group_col: str, model: ClusterModel) -> DataFrame:
    """Run k-means separately on each group, initialised from the model's centres.

    Returns the group key, ``cluster_no``, ``centre``, ``n_rows`` and ``iterations`` for every centre.
    """

    def train(points: Points, groups: Sequence[int]) -> Iterator[tuple]:
        fits = run_lloyd(points, [Fit(model.centres, group_no) for group_no in groups])
        for fit, moments in zip(
            fits, compute_cluster_moments(points, fits), strict=True
        ):
            for cluster_no, centre in enumerate(fit.centres):
                yield fit.group, cluster_no, centre, moments.sizes[
                    cluster_no
                ], fit.iterations

    result_ddl = "cluster_no int, centre array<double>, n_rows bigint, iterations int"
    return _train_groups(df, group_col, model.features, train, result_ddl)


def sweep_per_group(
    df: DataFrame,
    group_col: str,
    features: Features,
    *,
    min_distinct: int,
    ks: Sequence[int] = K_RANGE,
    seed: int = SEED,
) -> DataFrame:
    """Fit and score k-means separately on each group for every k in ``ks``.

    Returns the group key, ``n_rows``, ``k``, ``centres``, ``silhouette`` and ``is_best`` for every k. A group
    with fewer than ``min_distinct`` distinct points is not fitted and gets a single row with a null ``k``.
    """

    def train(points: Points, groups: Sequence[int]) -> Iterator[tuple]:
        distinct_points = collect_distinct_points(points, groups, limit=min_distinct)
        eligible_groups = {}
        for group_no, moments in describe_groups(points, groups).items():
            if len(distinct_points[group_no]) >= min_distinct:
                eligible_groups[group_no] = moments
            else:
                yield group_no, moments.sizes[0], None, None, None, False
        yield from _sweep_groups(points, eligible_groups, ks, seed)

    result_ddl = "n_rows bigint, k int, centres array<array<double>>, silhouette double, is_best boolean"
    return _train_groups(df, group_col, features, train, result_ddl)


def _sweep_groups(
    points: Points, group_moments: Mapping[int, Moments], ks: Sequence[int], seed: int
) -> Iterator[tuple]:
    fits = run_lloyd(points, init_random_centres(points, group_moments, ks, seed))
    metrics = dict(zip(fits, evaluate_clusterings(points, fits), strict=True))
    for group_fits in itertools.batched(fits, len(ks)):
        fits_by_k = dict(zip(ks, group_fits, strict=True))
        best_k = select_best_key(
            {k: metrics[fit].silhouette for k, fit in fits_by_k.items()}
        )
        for k, fit in fits_by_k.items():
            yield fit.group, metrics[fit].n_rows, k, fit.centres, metrics[
                fit
            ].silhouette, k == best_k


def _train_groups(
    df: DataFrame, group_col: str, features: Features, train: Trainer, result_ddl: str
) -> DataFrame:
    distribute_package(df.sparkSession)
    vectors_df = df.select(
        column(group_col).alias("key"), features.vector().alias("vector")
    ).dropna(subset="key")
    schema = StructType([vectors_df.schema["key"], *StructType.fromDDL(result_ddl)])
    hot_keys = find_hot_keys(vectors_df, ["key"])
    if hot_keys.n_rows > limits.GROUPS_PER_TURN:
        # With this many groups, one task each saturates the cluster. Distribute only those too large for a task.
        hot_keys = measure_table(
            hot_keys.rows.filter(
                col("group_size") * features.width > limits.TASK_VALUES
            )
        )
    result_dfs = [
        _train_in_tasks(
            anti_join(vectors_df, hot_keys, ["key"]), features.width, train, schema
        )
    ]
    if hot_keys.n_rows:
        for batch in itertools.batched(
            hot_keys.rows.toLocalIterator(), limits.GROUPS_PER_TURN
        ):
            result_dfs.append(
                _train_distributed(
                    vectors_df,
                    [row.key for row in batch],
                    features.width,
                    train,
                    schema,
                )
            )
    return functools.reduce(DataFrame.unionByName, result_dfs).withColumnRenamed(
        "key", group_col
    )


def _train_in_tasks(
    vectors_df: DataFrame, n_features: int, train: Trainer, schema: StructType
) -> DataFrame:
    def train_group(key: tuple, table: pa.Table) -> pa.Table:
        records = train(
            TaskPoints(as_block(table["vector"], n_features)), [DEFAULT_GROUP]
        )
        return create_arrow_table(
            [(key[0].as_py(), *values) for _, *values in records], schema
        )

    return grouped_for_heavy_work(vectors_df, ["key"]).applyInArrow(train_group, schema)


def _train_distributed(
    vectors_df: DataFrame,
    keys: list,
    n_features: int,
    train: Trainer,
    schema: StructType,
) -> DataFrame:
    spark = vectors_df.sparkSession
    group_lookup_df = create_local_dataframe(
        spark,
        zip(keys, itertools.count()),
        StructType(schema.fields[:1]).add("group_no", "long"),
    )
    training_df = vectors_df.join(broadcast(group_lookup_df), "key")
    with PointBlocks.of(
        training_df, ListFeatures("vector", n_features), col("group_no")
    ) as points:
        records = [
            (keys[group_no], *values)
            for group_no, *values in train(points, range(len(keys)))
        ]
    return checkpoint_table(create_local_dataframe(spark, records, schema))
