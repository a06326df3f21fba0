"""Session-level helpers: tables by name and scratch space on the shared file system."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Spark's own setting is used when present.  Only a local session without one
    gets a fresh folder, because a machine-local folder is useless to a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tripmart-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tripmart-{label}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so that a local path can be handed to Python code."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def ensure_local_dir(uri: str) -> None:
    """Create a local folder for ``file:`` URIs; other schemes create folders on write."""
    path = local_path(uri)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)


def folder_url(folder: str) -> str:
    """A URL for ``folder`` that ``urllib`` can open: ``file:///...`` for local folders."""
    if folder.startswith("file://"):
        return folder
    if folder.startswith("file:"):
        return "file://" + folder[len("file:"):]
    if "://" in folder:
        return folder
    return "file://" + folder
