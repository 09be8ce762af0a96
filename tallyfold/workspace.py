"""Where jobs keep what they write: a folder under the cluster's shared checkpoint location.

Every executor must reach that folder, so it is read from the session (``spark.checkpoint.dir``),
never invented on one machine. Each job run takes a fresh sub-folder, so runs never overwrite one
another and nothing has to be deleted first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    """The session names no shared folder for the job's files."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (Spark or session configuration)."""
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        raise WorkspaceError(
            "spark.checkpoint.dir is not set; point it at a folder all executors can reach"
        )
    return value.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path for one run of ``purpose`` under the shared root."""
    return f"{shared_root(spark)}/tallyfold/{purpose}-{uuid.uuid4().hex[:16]}"
