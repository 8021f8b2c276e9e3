"""Tests for cluster execution: shared storage, code distribution, and recovery from executor loss."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from offcentre import workspace
from offcentre.operators.points import PointBlocks
from offcentre.operators.training import fit
from offcentre.sources.tables import MEASUREMENTS, read_finite_rows

SIMULATED_CLUSTER_FIT_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from offcentre import workspace
from offcentre.operators.training import fit

workspace._is_local = lambda spark: False
settings = {"spark.checkpoint.dir": "shared folder", "spark.ui.enabled": "false"}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
assert fit(spark.range(10), ["id"], "kmeans", k=2)[0].k == 2
"""


def test_cluster_session_requires_checkpoint_dir():
    # Stub a cluster session with a dummy master and checkpoint directory.
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_temp_path(session, "job")
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert workspace.new_temp_path(session, "job").startswith(
        "hdfs:///shared/offcentre/job-"
    )


def test_local_session_falls_back_to_warehouse_dir():
    # Stub a local session with a dummy warehouse directory.
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/data/warehouse"}, sparkContext=context
    )
    assert workspace.get_shared_folder(session) == "file:/data/warehouse/checkpoints"


def test_workers_import_library_from_shared_folder(tmp_path):
    command = [
        sys.executable,
        "-c",
        SIMULATED_CLUSTER_FIT_SCRIPT,
        str(Path(workspace.__file__).parent.parent),
    ]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=300)
    assert len(list(tmp_path.glob("shared folder/offcentre/library-*.zip"))) == 1


def test_training_recomputes_points_after_cache_loss(spark, tiny_dir, monkeypatch):
    def fit_centres():
        return fit(
            read_finite_rows(spark, tiny_dir, "specimens"),
            MEASUREMENTS,
            "bisectingkmeans",
            k=4,
        )[0].centres

    def evict_cache_and_compute_totals(points, measures):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master().removeRdd(
                rdd_id, True
            )
        return original_totals(points, measures)

    expected_centres = fit_centres()
    original_totals = PointBlocks.totals
    monkeypatch.setattr(PointBlocks, "totals", evict_cache_and_compute_totals)
    assert np.array_equal(fit_centres(), expected_centres)
