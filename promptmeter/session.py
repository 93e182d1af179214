"""Session settings and the shared work folder.

Every job pins the session time zone to UTC (days are UTC days) and reads the
cluster's shared checkpoint folder from ``spark.checkpoint.dir``. Output that a
job writes for itself (exports, streaming checkpoints, lineage cuts) goes under
that folder, never under a machine-local temporary directory on a cluster.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every query relies on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A JSON object with a repeated key keeps the last value instead of failing the job.
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # A task that writes to a few folders keeps a file open in each instead of sorting all its rows first.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "8")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured a fresh temporary folder is
    created and registered; on a cluster the setting is required.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="promptmeter-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder of ``job`` over ``source`` under the shared checkpoint folder, the same on every call.

    A job that runs again finds its earlier output there: exports and ingests
    publish a new run beside it, streams resume from their saved progress.
    """
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/promptmeter/{job}/{name}"


def work_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under the shared checkpoint folder; new on every call."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/promptmeter/{job}/{uuid.uuid4().hex}"
