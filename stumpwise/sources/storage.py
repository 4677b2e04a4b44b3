"""Where jobs keep their outputs, checkpoints and state.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs that write
tables, keep streaming checkpoints or cut lineage put their files under it. In a
local session without that setting, a fresh temporary folder is used instead and
set as the session's checkpoint folder (on a cluster a machine-local folder
would be wrong, so there the setting is required).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared working folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="stumpwise-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job under the shared root; ``fresh`` gives every run its own."""
    name = f"{job}-{uuid.uuid4().hex[:12]}" if fresh else job
    return os.path.join(shared_root(spark), name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store Spark finds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, in order of their names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(place) or []
    return sorted(status.getPath().toString() for status in found)


def new_version(folder: str) -> str:
    """A new place under ``folder`` for output that readers shall see whole or not at all."""
    return f"{folder}/version-{uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a fully written version the current one of its folder.

    This writes one empty file, named by the time. Earlier versions stay for jobs that are
    reading them; versions that were never published are never read.
    """
    folder, name = version.rsplit("/", 1)
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/published-{time.time_ns():020d}-{name}")
    mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark, False).close()


def current_version(spark: SparkSession, folder: str) -> str | None:
    """The version of ``folder`` that was published last, if any was."""
    marks = paths_like(spark, f"{folder}/published-*")
    return f"{folder}/version-{marks[-1].rsplit('-', 1)[1]}" if marks else None


def input_mark(path: str) -> str:
    """A short name for an input's path, to keep the outputs of different inputs apart."""
    return hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:12]
