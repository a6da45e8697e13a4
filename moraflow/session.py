"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution with skew-join splitting, and local date-times.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "moraflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults (caller settings win)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_released(spark: SparkSession) -> AbstractContextManager[None]:
    """Free the shuffle files of each job as soon as it ends, not when the driver next collects its garbage. For jobs in a row that
    write their results and read them back, so that their shuffles don't add up on the executors' disks."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def partitioning_reused(spark: SparkSession) -> AbstractContextManager[None]:
    """Let a join leave rows where an earlier join on some of its keys has put them, instead of shuffling them again by all keys."""
    return _setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only a local-mode
    session without one gets a fresh temporary folder; a cluster session must name it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    # spark.checkpoint.dir cannot change once the session runs; the context's checkpoint directory can
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moraflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/moraflow/{job}/{uuid.uuid4().hex}"
