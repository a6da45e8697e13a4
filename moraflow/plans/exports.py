"""Previous-working-day export queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moraflow.config import EXPORT_CLIENT_ID
from moraflow.functions import report_file_name
from moraflow.operators import export
from moraflow.operators.sizing import broadcast_if_small
from moraflow.plans.common import as_date
from moraflow.session import run_dir
from moraflow.sinks.text import LINE_SEPARATOR, ordered_text_export, read_report_lines, report_text_export_by
from moraflow.sinks.text import report_text_export as write_report
from moraflow.sources.tables import Tables


def latest_run_date(t: Tables):
    """Today's export by default: the most recent run date of the run log (one-row action)."""
    return t.run_log.agg(F.max("run_date").alias("d")).first()["d"]


def report_date_of(run_date):
    """The report date (previous working day) of one run date, computed by the same expression."""
    import datetime as dt

    day = as_date(run_date)
    return day - dt.timedelta(days=3 if day.weekday() == 0 else 1)


def previous_working_day(spark: SparkSession, root: str) -> DataFrame:
    """Report date and file name of every run date."""
    return export.report_dates(Tables(spark, root).run_log)


def report_slice(spark: SparkSession, root: str, run_date=None,
                 client_id: int = EXPORT_CLIENT_ID) -> DataFrame:
    """One client's export rows for the previous working day of ``run_date``."""
    t = Tables(spark, root)
    day = as_date(run_date) if run_date else latest_run_date(t)
    return export.report_slice(t.export_activity, report_date_of(day), client_id)


def export_report_file(spark: SparkSession, activity: DataFrame, report_date, out_dir: str,
                       client_id: int = EXPORT_CLIENT_ID) -> DataFrame:
    """Write the report file of ``report_date`` and return its lines as read back."""
    rows = export.report_slice(activity, report_date, client_id).select("line")
    name = f"10_{as_date(report_date):%Y%m%d}.txt"
    path = write_report(rows, out_dir, name)
    return read_report_lines(spark, path)


def report_text_export(spark: SparkSession, root: str, report_date=None,
                       client_id: int = EXPORT_CLIENT_ID, out_dir: str | None = None) -> DataFrame:
    """Write one report date's file (default: today's export) and read its lines back."""
    t = Tables(spark, root)
    report_date = as_date(report_date) if report_date else report_date_of(latest_run_date(t))
    return export_report_file(spark, t.export_activity, report_date,
                              out_dir or run_dir(spark, "report_text_export"), client_id)


def daily_export(spark: SparkSession, root: str, run_date=None, client_id: int = EXPORT_CLIENT_ID,
                 out_dir: str | None = None) -> DataFrame:
    """Export the client's previous-working-day activity of ``run_date`` (default: today)."""
    t = Tables(spark, root)
    day = as_date(run_date) if run_date else latest_run_date(t)
    return export_report_file(spark, t.export_activity, report_date_of(day),
                              out_dir or run_dir(spark, "daily_export"), client_id)


def export_line_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per run date, the report file name and how many lines it will hold."""
    t = Tables(spark, root)
    return export.export_line_counts(export.report_dates(t.run_log), t.export_activity)


def write_reports_per_run_date(spark: SparkSession, lines: DataFrame, report_map: DataFrame,
                               out_dir: str) -> str:
    """Write one report file per run date under ``out_dir/run_date=<d>/<file_name>``; run dates
    without rows get an empty file."""
    # the map holds one row per run date: a calendar, small by construction
    names = [(row["d"], row["file_name"]) for row in
             report_map.select(F.col("run_date").cast("string").alias("d"), "file_name").collect()]
    return report_text_export_by(lines, "run_date", names, out_dir)


def multi_date_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Backfill every run date's export at once: one file per run date, read back."""
    t = Tables(spark, root)
    out_dir = out_dir or run_dir(spark, "multi_date_export")
    # one row per run date; broadcast only when the calendar is small, so a date's activity is
    # never funnelled through one shuffle partition
    report_map = broadcast_if_small(export.report_dates(t.run_log))
    write_reports_per_run_date(spark, export.export_lines(report_map, t.export_activity), report_map, out_dir)
    back = spark.read.option("lineSep", LINE_SEPARATOR).text(out_dir)
    return back.select(F.col("run_date").cast("date").alias("run_date"),
                       F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
                       F.col("value").alias("line"))


def export_supplement(spark: SparkSession, root: str, client_id: int = EXPORT_CLIENT_ID,
                      out_dir: str | None = None) -> DataFrame:
    """The activity that no daily export delivered, also written as one supplementary file per activity date
    (``activity_date=<d>/<report file name>``)."""
    t = Tables(spark, root)
    missed = export.undelivered_activity(export.report_dates(t.run_log), t.export_activity, client_id)
    # one row per activity date: a calendar
    names = [(row["d"], row["file_name"]) for row in missed.select("activity_date").distinct().select(
        F.col("activity_date").cast("string").alias("d"), report_file_name("activity_date").alias("file_name")).collect()]
    report_text_export_by(missed.select("activity_date", F.coalesce("line", F.lit("")).alias("line")), "activity_date", names,
                          out_dir or run_dir(spark, "export_supplement"))
    return missed


def ordered_activity_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the whole period's activity as text files that form one sorted list in name order, and return every row with its place.

    The sorted rows are stored once with a number that grows from range to range; a row's place follows from the sizes of the ranges
    before its own. No row moves again for it.
    """
    store = run_dir(spark, "ordered_activity_archive")
    activity = Tables(spark, root).export_activity.withColumn("line", F.coalesce("line", F.lit("")))
    order = ["activity_date", "client_id", "recorded_at", "line"]
    activity.orderBy(*order).withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{store}/rows")
    rows = spark.read.parquet(f"{store}/rows").withColumn("range", F.shiftright("at", 33))
    ordered_text_export(rows, "line", ["at"], out or f"{store}/files")
    ranges = rows.groupBy("range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))  # one row per task that sorted
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranges.select("range", "first", before.alias("before"))
    return rows.join(broadcast_if_small(starts), "range").select(
        (F.col("at") - F.col("first") + F.col("before") + 1).alias("position"), *order)
