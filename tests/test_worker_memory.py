"""Python worker memory usage must not grow with partition size or the number of centres."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import rand

from offcentre import ClusterModel, ColumnFeatures
from offcentre.functions import kernels
from offcentre.operators.plain_silhouette import estimate_plain_silhouette
from offcentre.operators.points import PointBlocks

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
XY_FEATURES = ColumnFeatures(("x", "y"))


def generate_random_points(spark, n_rows):
    return spark.range(n_rows, numPartitions=1).select(
        rand(1).alias("x"), rand(2).alias("y")
    )


@pytest.mark.parametrize("n_copies", [1, 2], ids=["distinct", "tied"])
def test_nearest_centre_memory_is_bounded_with_many_centres(n_copies):
    rng = np.random.default_rng(0)
    centres = rng.random((1000, 4))
    expected = rng.integers(1000, size=10_000)
    tracemalloc.start()
    labels = kernels.nearest_centre(
        centres[expected].T, np.tile(centres, (n_copies, 1))
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(labels, expected)
    assert peak < 10 << 20


def test_large_partition_is_split_into_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    with PointBlocks.of(
        generate_random_points(spark, 1_000_000), XY_FEATURES
    ) as points:
        n_bytes = [
            row.n_bytes
            for row in points._blocks.mapInArrow(
                get_batch_sizes, "n_bytes long"
            ).collect()
        ]
    assert sum(n_bytes) > 16_000_000
    assert max(n_bytes) < 7 << 20


def test_user_configured_max_batch_bytes_is_preserved(spark, setting):
    setting(MAX_BATCH_BYTES_KEY, "20m")
    PointBlocks.of(generate_random_points(spark, 1), XY_FEATURES)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "20m"


def test_plain_silhouette_builds_point_blocks_with_one_worker_per_task(
    spark, monkeypatch, capsys
):
    original_enter = PointBlocks.__enter__
    monkeypatch.setattr(
        PointBlocks,
        "__enter__",
        lambda points: points._blocks.explain() or original_enter(points),
    )
    result = estimate_plain_silhouette(
        generate_random_points(spark, 60), ClusterModel(XY_FEATURES, [[0, 0], [1, 1]])
    )
    assert sum(row.n_rows for row in result.collect()) == 60
    assert capsys.readouterr().out.count("MapInArrow") == 1
