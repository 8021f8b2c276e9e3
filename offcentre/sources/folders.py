"""Small-file I/O and directory listing on any Hadoop-compatible file system. Nothing here deletes or overwrites."""

import re

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker from a completed Spark write."""
    return [subfolder for subfolder, _ in glob_subfolders(spark, folder, "_SUCCESS")]


def glob_subfolders(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[str, str]]:
    """Return sorted ``(subfolder, entry)`` name pairs for entries matching ``pattern`` (``?`` is any character)."""
    fs, glob_path = _get_fs_and_path(spark, f"{literal(folder)}/*/{pattern}")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(glob_path)
    )
    # Fetch all paths as one string, since a Py4J call per path would slow down a long-running stream.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(
        re.findall(
            rf"/([^/]+)/({re.escape(pattern).replace(r'\?', '.')})[,}}]", listing
        )
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new small file; fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
