"""Spark session settings and the shared work folder.

Jobs never pick machine-local folders themselves: checkpoints, streaming state and
intermediate tables live under the folder named by ``spark.checkpoint.dir``. Only when that
setting is absent *and* Spark runs in local mode (tests, a laptop) do we create one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter at scale; every one is a plain Spark configuration key.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "wattsight", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All event and reading times are UTC; hour and day boundaries are taken in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. If it is unset in local mode, a fresh folder is
    created and registered; on a cluster an unset value is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="wattsight-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which job ``name`` keeps what it has read of ``source``, the same on every call.

    A rerun, or a restart after a stop, finds it and goes on where the last run ended.
    """
    return os.path.join(shared_dir(spark), "jobs", f"{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    path = os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
    return path
