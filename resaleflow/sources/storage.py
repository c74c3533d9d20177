"""Shared storage locations and atomic, versioned publishing of file tables.

Outputs go under the cluster's shared folder named by ``spark.checkpoint.dir``. A
published table is a folder of versions, ``<root>/version=<id>/``; a version counts only
once Spark's job commit has written its ``_SUCCESS`` marker, and readers take the newest
committed version. A run stopped part-way therefore leaves nothing visible, a rerun
publishes a complete new version, and no earlier file is deleted by this library.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone
from zlib import crc32

from pyspark.sql import SparkSession

VERSION_PREFIX = "version="
COMMIT_MARKER = "_SUCCESS"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    if value:
        return value
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this library's outputs: the session's checkpoint folder.

    When none is configured and Spark runs in local mode, a private temporary folder is
    created and set as the checkpoint folder; on a cluster a missing setting is an error.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for outputs and checkpoints")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="resaleflow-"))
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_version_id() -> str:
    """A fresh, lexicographically time-ordered version id."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/resaleflow/{job}/{new_version_id()}"


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder where each run of ``job`` on the tables in ``data_dir`` publishes, one version after the other."""
    tables = data_dir.rstrip("/")
    return f"{shared_root(spark)}/resaleflow/{job}/{tables.rpartition('/')[2]}-{crc32(tables.encode()):08x}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in the folder ``path``."""
    p, fs = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]


def next_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{new_version_id()}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under ``root``, or None when there is none."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    for name in sorted((n for n in folder_names(spark, root) if n.startswith(VERSION_PREFIX)), reverse=True):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}", COMMIT_MARKER)):
            return f"{root.rstrip('/')}/{name}"
    return None


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob ``pattern`` whose writing was finished."""
    p, fs = _fs(spark, f"{pattern}/{COMMIT_MARKER}")
    return sorted(str(status.getPath().getParent()) for status in fs.globStatus(p) or [])


def put_in_place(spark: SparkSession, written: str, folder: str) -> None:
    """Make the folder ``written`` the one at ``folder``, beside it; what was there stays under a hidden name of its own.

    Nothing is deleted. Readers of ``folder`` find the old files, for a moment between two renames no
    folder, then the new ones. A folder with anything but Spark's output files in it is left alone.
    """
    p, fs = _fs(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(p):
        others = [n for status in fs.listStatus(p) if not (n := status.getPath().getName()).startswith(("part-", "_", "."))]
        if others:
            raise FileExistsError(f"{folder} holds {others[0]}, which isn't a written table's")
        if not fs.rename(p, path(p.getParent(), f".{p.getName()}.{new_version_id()}")):
            raise OSError(f"{folder} can't be set aside")
    if not fs.rename(path(written), p):
        raise OSError(f"{written} can't be put in the place of {folder}")


def publish_parquet(df, root: str) -> str:
    """Publish ``df`` as a new Parquet version of the table at ``root``; returns the version path."""
    path = next_version_path(root)
    df.write.mode("errorifexists").parquet(path)
    return path


def read_published_parquet(spark: SparkSession, root: str):
    """The newest committed Parquet version of the table at ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)
