"""Numbered table versions under one folder, listed through the Hadoop file system.

A job that must never overwrite what it reads writes each result as
``<root>/version=<n>`` and reads the newest complete version (one with a
``_SUCCESS`` marker). Works on any file system Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write finished."""
    path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def publish(spark: SparkSession, root: str, version: int) -> None:
    """Mark a version complete whose tables were written into folders of their own."""
    path, fs = _fs(spark, f"{version_path(root, version)}/_SUCCESS")
    fs.create(path, True).close()


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def latest_before(spark: SparkSession, root: str, version: int) -> int | None:
    """The newest complete version strictly below ``version``."""
    earlier = [v for v in complete_versions(spark, root) if v < version]
    return earlier[-1] if earlier else None


def delete_own(spark: SparkSession, root: str) -> None:
    """Delete a folder that the calling run has made itself."""
    path, fs = _fs(spark, root)
    fs.delete(path, True)
