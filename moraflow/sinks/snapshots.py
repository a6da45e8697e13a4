"""Dated table snapshots.

A snapshot of run date D lives under ``<base>/run_date=D/version=<v>/``. Each write goes to a new
version folder, and the committer writes ``_SUCCESS`` only after every task's files are in place, so
readers take the newest version that has ``_SUCCESS``: they see the whole previous snapshot or the
whole new one, never a partial write. Rewriting D publishes a newer version; other dates are never
touched and nothing is deleted.

The snapshots of many dates written together store a row once for all the dates over which it stays the same, in the folder of
the first of them. ``snapshot_read`` puts each date's whole table together again.

Tables that only make sense together are published together: ``publish_together`` names their folders in one
file, and readers that go through ``published_together`` never see one table of a date beside another's
older version.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.sinks import storage


#: marks a version folder whose snapshot also holds rows from the same version's earlier dates
_SPANS = "_SPANS"
#: the date from which a stored row no longer holds
HELD_UNTIL = "held_until"


def _date_dir(base: str, run_date) -> str:
    return f"{base.rstrip('/')}/run_date={run_date}"


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def snapshots_write(parts: Sequence[DataFrame], base: str, run_dates: Iterable) -> None:
    """Write the snapshots of all ``run_dates``, one job for each of ``parts``, and publish them once all are done.

    The parts have each row once for the dates over which it stays the same: the first one is its ``run_date``, and ``held_until`` is
    the date from which it no longer holds (null if it holds to the last of ``run_dates``)."""
    version = new_version()
    for part in parts:
        (part.withColumn("version", F.lit(version)).write.mode("append").option("compression", "zstd")
         .partitionBy("run_date", "version").parquet(base))
    for run_date in run_dates:
        for mark in (_SPANS, "_SUCCESS"):
            storage.create_empty(parts[0].sparkSession, f"{_date_dir(base, run_date)}/version={version}/{mark}")


def snapshot_write(df: DataFrame, base: str, run_date) -> str:
    """Write ``df`` as the snapshot of ``run_date``; returns the version folder written."""
    target = f"{_date_dir(base, run_date)}/version={new_version()}"
    df.write.mode("errorifexists").parquet(target)
    return target


def latest_version(spark: SparkSession, base: str, run_date) -> str | None:
    folder = _date_dir(base, run_date)
    for name in reversed(storage.list_names(spark, folder)):
        if name.startswith("version=") and storage.exists(spark, f"{folder}/{name}/_SUCCESS"):
            return f"{folder}/{name}"
    return None


def snapshot_read(spark: SparkSession, base: str, run_date) -> DataFrame:
    """The published snapshot of ``run_date``."""
    path = latest_version(spark, base, run_date)
    if path is None:
        raise FileNotFoundError(f"no published snapshot for {run_date} under {base}")
    if not storage.exists(spark, f"{path}/{_SPANS}"):
        return spark.read.parquet(path)
    base, day = base.rstrip("/"), F.lit(str(run_date)).cast("date")
    rows = spark.read.option("basePath", base).parquet(f"{base}/run_date=*/{path.rpartition('/')[2]}")
    holds = (F.col("run_date") <= day) & (F.col(HELD_UNTIL).isNull() | (F.col(HELD_UNTIL) > day))
    return rows.filter(holds).drop("run_date", "version", HELD_UNTIL)


def snapshot_dates(spark: SparkSession, base: str) -> list[str]:
    """Run dates that have a published snapshot, ascending."""
    dates = [name.split("=", 1)[1] for name in storage.list_names(spark, base)
             if name.startswith("run_date=")]
    return [d for d in sorted(dates) if latest_version(spark, base, d) is not None]


def publish_together(spark: SparkSession, base: str, run_date, folders: dict[str, str]) -> None:
    """Make ``folders`` (a written folder per table name) the state of ``run_date``, all at once."""
    storage.write_text(spark, f"{base.rstrip('/')}/published/{run_date}.json", json.dumps(folders, sort_keys=True))


def published_dates(spark: SparkSession, base: str) -> list[str]:
    """Run dates whose tables were published together, ascending."""
    return [name[:-len(".json")] for name in storage.list_names(spark, f"{base.rstrip('/')}/published") if name.endswith(".json")]


def published_together(spark: SparkSession, base: str, run_date) -> dict[str, str]:
    """The folder of each table that belongs to the published state of ``run_date``."""
    return json.loads(storage.read_text(spark, f"{base.rstrip('/')}/published/{run_date}.json"))
