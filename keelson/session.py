"""Session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the folder named
by ``spark.checkpoint.dir``, which on a cluster is a shared file system that
every executor and the driver can reach. In local mode (tests, laptops) a
fresh temporary folder is taken when the setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC rendering, adaptive execution for
# skewed keys and partition coalescing, Arrow for the few pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "keelson",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the folder set through
    ``SparkContext.setCheckpointDir``). Only a local-mode session without
    the setting gets a fresh temporary folder; a cluster session without it
    is an error, since a machine-local folder is invisible to executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="keelson-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"

