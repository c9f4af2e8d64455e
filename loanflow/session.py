"""Session helpers: shared work folders and file-system checks.

Jobs that write intermediate or round-trip data put it under the shared folder
the cluster names in ``spark.checkpoint.dir``.  Only a local session that has
none gets a private folder, so laptop runs and tests work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# The folder name of a partition whose column is NULL.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a private one on a local master only."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="loanflow-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder, unique to one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Plain file-system path of a ``file:`` URI (other URIs are returned unchanged)."""
    if uri.startswith("file://"):
        return uri[len("file://") :]
    if uri.startswith("file:"):
        return uri[len("file:") :]
    return uri


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a path exists on its Hadoop file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(uri)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, uri: str) -> list[str]:
    """Names of the entries directly under a folder on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(uri)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def is_local_path(uri: str) -> bool:
    return uri.startswith("file:") or uri.startswith("/") or "://" not in uri


def ensure_parent(uri: str) -> None:
    """Create the parent folder of a local path (Hadoop writers create their own)."""
    if is_local_path(uri):
        os.makedirs(os.path.dirname(local_path(uri).rstrip("/")) or ".", exist_ok=True)
