"""Session helpers: where jobs keep their tables and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_PACKAGE_FOLDER = "staylens"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Job outputs, progress logs and streaming checkpoints live below it, so
    every executor can reach them and they outlive a lost executor.  When the
    setting is absent and Spark runs in local mode (tests, a laptop), a fresh
    temporary folder is taken and registered as the checkpoint folder.  On a
    cluster without the setting the call fails, because a machine-local
    folder would not be visible to the other nodes.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running staylens jobs on a cluster"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """Folder of one job below the shared folder, e.g. ``<shared>/staylens/<job>``."""
    return "/".join([shared_dir(spark), _PACKAGE_FOLDER, job, *parts])


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the shared folder."""
    return job_dir(spark, job, uuid.uuid4().hex)


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` when it is local, else None."""
    if path.startswith("file:"):
        return path[len("file:"):] if not path.startswith("file://") else path[len("file://"):]
    if "://" in path:
        return None
    return path


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that Spark uses for ``path``, and the path in it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists where Spark reads and writes it."""
    fs, jpath = _file_system(spark, path)
    return bool(fs.exists(jpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries in the folder ``path``; none if it does not exist."""
    fs, jpath = _file_system(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(jpath)] if fs.exists(jpath) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made with :func:`fresh_dir`, or below
    its own store, in this run."""
    fs, jpath = _file_system(spark, path)
    fs.delete(jpath, True)


def data_key(data_dir: str) -> str:
    """Short stable key of a data folder, so outputs for different inputs
    never overwrite each other."""
    return hashlib.md5(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
