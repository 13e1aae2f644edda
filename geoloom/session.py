"""Session helpers: where jobs keep their files, and a session for command-line use."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs keep their landing roots, checkpoints and stream state under it, so
    every executor sees the same files and a lost executor loses nothing.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_root(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one job run."""
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/geoloom/{label}-{stamp}-{uuid.uuid4().hex[:10]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; errors of the storage are raised, not taken for an absence."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def builder(app_name: str = "geoloom", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed join partitions; the UI stays off.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if master:
        b = b.master(master)
    return b
