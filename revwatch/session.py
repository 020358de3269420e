"""Session settings and shared work folders.

All event times are UTC instants. Window boundaries are epoch-aligned whatever
the session zone, but formatted labels (``yyyyMMddHHmmss``) and casts of text
without an offset follow the session zone, so every job pins it to UTC.

Intermediate and output tables that jobs write themselves go under the folder
the cluster names in ``spark.checkpoint.dir``: shared, reliable storage that
survives the loss of an executor. Only when nothing is configured (a local test
session) is a fresh temporary folder made and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads the folder the cluster configured. If none is set and the session
    runs in local mode (as in a test), a new temporary folder is made and
    registered as the session's checkpoint folder, so ``DataFrame.checkpoint``
    works too. On a cluster a machine-local folder would be lost with its
    executor, so an unset folder is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...)")
    local = tempfile.mkdtemp(prefix="revwatch-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of a job, under the checkpoint root.

    The path is not created; Spark writers and streams create it. Runs never
    share a folder, so nothing has to be cleared between them.
    """
    return f"{checkpoint_root(spark)}/revwatch/{name}-{uuid.uuid4().hex[:12]}"
