"""Redo loads when corrected delta files arrive for dates that failed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.plans import backfill
from moraflow.session import shuffles_released
from moraflow.sinks.snapshots import snapshot_read
from moraflow.sources import archives
from moraflow.sources.tables import Tables

#: makes the corrected delta lines of the failed dates from their lines as they stand
Correction = Callable[[DataFrame], DataFrame]


def dates_failed_by_delta(t: Tables, plan: backfill.DatePlan) -> list[dt.date]:
    """Dates that a replay skipped for their delta alone: all their archives can be read."""
    failed = [day for day, reason in plan.skipped if reason == backfill.DELTA_FAILED]
    if not failed:
        return []
    status = archives.archive_status(t.debt_archives.filter(F.col("run_date").isin(*failed)))
    whole = status.groupBy("run_date").agg(F.bool_and("readable").alias("whole")).filter("whole")
    return sorted(r["run_date"] for r in whole.collect())


def corrected_feed_reload(spark: SparkSession, root: str, correct: Correction, out: str | None = None) -> DataFrame:
    """Replay all dates, then redo them from the first corrected date on; per contact its status as read, after the first replay
    and after the reload.

    The reload starts from the snapshots of the last date applied before, so earlier dates are neither read nor computed again
    and keep their snapshots; each later date gets a new version of its own. A corrected date is applied even when no line of its
    delta is left. The corrected dates and their lines are written to ``corrected_dates`` and ``corrected_lines``.
    """
    t = Tables(spark, root)
    first, out = backfill.run_backfill(spark, root, out)
    before = first.folded.select("detalle_id", "status_start", F.col("status_final").alias("status_old"))
    dates = dates_failed_by_delta(t, first.plan)
    spark.createDataFrame([(d,) for d in dates], "run_date date").write.parquet(f"{out}/corrected_dates")
    if not dates:
        return before.withColumn("status_new", F.col("status_old"))
    lines = t.servicio_delta_lines
    correct(lines.filter(F.col("run_date").isin(*dates))).select(lines.columns).write.parquet(f"{out}/corrected_lines")
    corrected = spark.read.schema(lines.schema).parquet(f"{out}/corrected_lines")
    again = reload_from(t, first.plan.applied, dates, corrected, out)
    after = again.folded.select("detalle_id", F.col("status_final").alias("status_new"))
    return before.join(after, "detalle_id").select("detalle_id", "status_start", "status_old", "status_new")


def reload_from(t: Tables, applied: list[dt.date], corrected_dates: list[dt.date], corrected: DataFrame, out: str) -> backfill.Replay:
    """Load the corrected dates and all ``applied`` dates after the first of them, from the snapshots under ``out`` on."""
    spark, start = t.spark, min(corrected_dates)
    kept = [d for d in applied if d < start]
    services, contacts = t.master_servicio, t.detalle_moroso
    if kept:
        services, contacts = (snapshot_read(spark, f"{out}/{name}", kept[-1]) for name in ("master_servicio", "detalle_moroso"))
    unchanged = [d for d in applied if d > start and d not in corrected_dates]
    lines = t.servicio_delta_lines.filter(F.col("run_date").isin(*unchanged)).unionByName(corrected)
    plan = backfill.DatePlan(sorted([*unchanged, *corrected_dates]), [])
    result = backfill.replay_dates(t, plan, services, contacts, lines)
    with shuffles_released(spark):
        result.folded.write.option("compression", "zstd").parquet(f"{out}/contact_reload")
        result.folded = spark.read.parquet(f"{out}/contact_reload")
        backfill.write_snapshots(spark, t, result, services, out)
    return result
