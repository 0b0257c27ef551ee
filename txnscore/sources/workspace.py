"""Shared output folders for the jobs' tables, models and checkpoints.

Jobs write their tables (ledgers, quarantines, model folders, streaming
checkpoints) under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder: every
executor and a restarted driver must see the same files.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


class WorkspaceNotConfigured(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` or the context's checkpoint dir."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: driver and executors share this host's disk.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txnscore-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a folder shared by driver and executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``shared_path(spark, "ledger", "runs")``."""
    return "/".join([shared_root(spark), "txnscore", *[p.strip("/") for p in parts]])


def dataset_key(base_dir: str) -> str:
    """A short stable key of an input folder, so each dataset's outputs live apart."""
    return hashlib.md5(base_dir.rstrip("/").encode()).hexdigest()[:12]


def dataset_path(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A path below the shared folder that belongs to the dataset in ``base_dir``."""
    return shared_path(spark, "datasets", dataset_key(base_dir), *parts)
