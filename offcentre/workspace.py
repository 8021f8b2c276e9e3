"""Manage the shared folder for intermediate tables, default outputs and the code distributed to executors."""

import io
import os
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from offcentre.sources import folders

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Records the last limit set by this library, to distinguish it from one set by the application.
_OFFCENTRE_BATCH_BYTES_KEY = "spark.offcentre.batchBytes"

_distributed_app_ids: set[str] = set()
_distribution_lock = threading.Lock()
_batch_limit_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a local session may leave it unset, and then uses its warehouse."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/offcentre/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint_table(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared folder, so that it survives executor loss."""
    sc = table.sparkSession.sparkContext
    folder = get_shared_folder(table.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return table.checkpoint()


def materialize_to_parquet(table: DataFrame, folder: str) -> DataFrame:
    """Write ``table`` to a new Parquet folder and read it back."""
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache ``table`` inside a ``with`` block. Lost partitions are recomputed from the source."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def limit_arrow_batch_bytes(spark: SparkSession, max_bytes: int) -> None:
    """Limit the session's Arrow batches to about ``max_bytes``, unless the application has set its own limit.

    Spark's default is 64 MB, and a task holds several off-heap copies of each batch sent to a Python worker.
    """
    with _batch_limit_lock:
        if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) in (
            None,
            spark.conf.get(_OFFCENTRE_BATCH_BYTES_KEY, None),
        ):
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, max_bytes)
            spark.conf.set(_OFFCENTRE_BATCH_BYTES_KEY, max_bytes)


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    In local mode, add it to the workers' ``PYTHONPATH``. On a cluster, ship a zip archive via the shared folder.
    """
    sc = spark.sparkContext
    with _distribution_lock:
        if sc.applicationId in _distributed_app_ids:
            return
        if _is_local(spark):
            paths = [
                str(Path(__file__).parent.parent),
                sc.environment.get("PYTHONPATH"),
            ]
            sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
        else:
            sc.addPyFile(_write_archive(spark))
        _distributed_app_ids.add(sc.applicationId)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _write_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_modules(archive, resources.files(__package__), __package__)
    path = f"{new_temp_path(spark, 'library')}.zip"
    folders.write_bytes(spark, path, buffer.getvalue())
    return folders.qualify_path(spark, path)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
