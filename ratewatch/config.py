"""Session settings and the shared work folder.

Jobs that write tables or cut lineage use a folder under the cluster's
``spark.checkpoint.dir``. A local session without that setting (tests, a
laptop) gets a fresh temporary folder; on a cluster the setting is required,
because a machine-local folder is not visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> None:
    """Pin the session to UTC: every time text in this library is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ratewatch jobs")
    path = tempfile.mkdtemp(prefix="ratewatch-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for tables written by jobs."""
    base = checkpoint_dir(spark)
    return "/".join([base.rstrip("/"), "ratewatch", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """An unused path under the shared work area for one run of a job; Spark's writers create it."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex}")
