"""Streaming results must match a single batch run, regardless of micro-batching, restarts or crashes."""

import datetime
import math
import os
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from offcentre import ColumnFeatures
from offcentre.sources.models import read_saved_model
from offcentre.sources.tables import stream_table
from offcentre.streaming.online_kmeans import OnlineKMeans
from tests import brute_force as brute
from tests.comparing import assert_same_rows

XY_FEATURES = ColumnFeatures(["x", "y"])
CLUSTER_CENTRES = [(0, 0), (20, 0), (0, 20)]


@pytest.fixture
def landing(odd_dir, tmp_path):
    """Create a landing directory with the saved models and an empty readings table."""
    shutil.copytree(
        f"{odd_dir}/saved_models.parquet", tmp_path / "data/saved_models.parquet"
    )
    (tmp_path / "data/readings.parquet").mkdir()
    return tmp_path / "data"


def compute_monthly_updates(data_dir: str) -> list[tuple]:
    readings = brute.measured(data_dir, "readings")
    centres, weights = brute.read_saved_centres(data_dir, "kmeans_5"), np.zeros(5)
    for _, month_pdf in readings.groupby(readings.uploaded_at.dt.to_period("M")):
        points = month_pdf[brute.FEATURES].to_numpy()
        labels, _ = brute.nearest(points, centres)
        weights /= 2
        for label in set(labels):
            members = points[labels == label]
            centres[label] = (weights[label] * centres[label] + members.sum(axis=0)) / (
                weights[label] + len(members)
            )
            weights[label] += len(members)
    return [(label, *centres[label], weights[label]) for label in range(5)]


def test_online_kmeans_matches_monthly_updates_regardless_of_batch_order(
    spark, odd_dir, tmp_path
):
    job = OnlineKMeans(
        spark, read_saved_model(spark, odd_dir, "kmeans_5"), str(tmp_path)
    )
    job.start(
        stream_table(spark, odd_dir, "readings", maxFilesPerTrigger=2),
        availableNow=True,
    ).awaitTermination()
    assert_same_rows(
        [(label, *centre, weight) for label, centre, weight in job.result().collect()],
        compute_monthly_updates(odd_dir),
    )
