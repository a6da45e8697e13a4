"""Extract, snapshot and debt-feed staging jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.functions import day_month
from moraflow.plans.common import resolve_run_date
from moraflow.session import run_dir
from moraflow.sinks.snapshots import snapshot_read, snapshot_write
from moraflow.sources import archives
from moraflow.sources.tables import Tables

MASTER_TABLES = ("master_cliente", "master_cuenta", "master_servicio", "moroso", "detalle_moroso",
                 "core_sistema", "core_estado_servicio")


def source_table_extract(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Copy every master table, whole, into a dated snapshot; returns the service snapshot.

    The tables under ``root`` stand for the operational database here; ``sources.tables.jdbc_table_scan``
    reads the same tables from a database in parallel ranges.
    """
    t = Tables(spark, root)
    day = resolve_run_date(t, run_date)
    out = out or run_dir(spark, "source_table_extract")
    for name in MASTER_TABLES:
        snapshot_write(getattr(t, name), f"{out}/{name}", day)
    return snapshot_read(spark, f"{out}/master_servicio", day)


def snapshot_write_job(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Write the services as read as the snapshot of ``run_date`` and read the published one back."""
    t = Tables(spark, root)
    day = resolve_run_date(t, run_date)
    out = out or run_dir(spark, "snapshot_write")
    snapshot_write(t.master_servicio, f"{out}/master_servicio", day)
    return snapshot_read(spark, f"{out}/master_servicio", day)


def debt_feed_table(lines: DataFrame) -> DataFrame:
    """The expected debt text of each date (``TRAN_DEUDA_<ddMM>.txt``) as a table: one row per data
    line with its fields split at '|' and the member's header line, also split."""
    expected = F.concat(F.lit("TRAN_DEUDA_"), day_month("run_date"), F.lit(".txt"))
    debt = lines.filter(F.col("member") == expected)
    # one header per member: bounded by the number of archives
    headers = (debt.filter(F.col("line_no") == 1)
               .select("path", "member", F.split("line", r"\|", -1).alias("header")))
    rows = debt.filter(F.col("line_no") > 1)
    return (rows.join(headers, ["path", "member"], "left")
            .select("run_date", "path", "line_no", "header", F.split("line", r"\|", -1).alias("fields")))


def debt_feed_apply(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage each date's unzipped debt feed into the dated debt table that the debt step reads."""
    out = out or run_dir(spark, "debt_feed_apply")
    table = debt_feed_table(archives.archive_lines(Tables(spark, root).debt_archives))
    table.write.partitionBy("run_date").parquet(f"{out}/debt_feed")
    return spark.read.parquet(f"{out}/debt_feed").select("run_date", "path", "line_no", "header", "fields")

