"""Spark session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings this library is tuned for.  Adaptive execution coalesces small
# shuffle partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "sightline", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings.

    On a cluster, leave ``master`` unset so that spark-submit decides, and set
    ``spark.checkpoint.dir`` to a folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job working data.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without one
    gets a fresh temporary folder; a cluster session must name a shared
    folder, since executors can be lost and must find the data again.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sightline-checkpoints-"))
    return sc.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, folder: str) -> tuple:
    """A folder's file system and path, on whatever storage it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def folder_exists(spark: SparkSession, folder: str) -> bool:
    file_system, path = _hadoop_path(spark, folder)
    return file_system.exists(path)


def qualified_folder(spark: SparkSession, folder: str) -> str:
    """The folder as Spark sees it: with scheme, and absolute on the file
    system that the session uses by default."""
    file_system, path = _hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder; only for folders that the caller made in the same run."""
    file_system, path = _hadoop_path(spark, folder)
    file_system.delete(path, True)
