"""Session settings the jobs rely on, and the shared work folder they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_PREFIXES = ("local",)


def use_utc(spark: SparkSession) -> None:
    """Raw times are wall-clock times in UTC; every job parses and formats in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster that jobs may write intermediate tables to.

    It is the session's ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without one
    gets a fresh temporary folder, which is then also made its checkpoint
    directory; a cluster session without the setting is an error, because a
    machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith(_LOCAL_PREFIXES):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running ridecell jobs"
        )
    root = tempfile.mkdtemp(prefix="ridecell-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/ridecell/{job}/{uuid.uuid4().hex}"
