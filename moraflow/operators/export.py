"""The previous-working-day export of one client's activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.config import EXPORT_CLIENT_ID
from moraflow.functions import previous_working_day, report_file_name
from moraflow.operators.sizing import broadcast_if_small


def report_dates(run_dates: DataFrame) -> DataFrame:
    """``run_date, report_date, file_name`` for each distinct run date."""
    days = run_dates.select("run_date").distinct()
    return days.select("run_date", previous_working_day("run_date").alias("report_date"),
                       report_file_name(previous_working_day("run_date")).alias("file_name"))


def client_activity(activity: DataFrame, client_id: int = EXPORT_CLIENT_ID) -> DataFrame:
    return activity.filter(F.col("client_id") == F.lit(client_id))


def report_slice(activity: DataFrame, report_date, client_id: int = EXPORT_CLIENT_ID) -> DataFrame:
    """The client's rows of one report date, repeats kept, whatever their recording time. The date
    filter reaches the parquet scan (and prunes date partitions when the table has them)."""
    return client_activity(activity, client_id).filter(F.col("activity_date") == F.lit(report_date))


def export_lines(report_map: DataFrame, activity: DataFrame, client_id: int = EXPORT_CLIENT_ID) -> DataFrame:
    """One row per run date and source row of its report date: ``run_date, file_name, line`` with
    null lines as empty strings. ``report_map`` is joined on the report date, and a report date
    serving two run dates appears under both."""
    rows = client_activity(activity, client_id).select(F.col("activity_date").alias("report_date"), "line")
    return (rows.join(report_map, "report_date", "inner")
            .select("run_date", "file_name", F.coalesce("line", F.lit("")).alias("line")))


def export_line_counts(report_map: DataFrame, activity: DataFrame, client_id: int = EXPORT_CLIENT_ID) -> DataFrame:
    """Per run date, the file name and the number of lines its export writes (0 when none).
    Activity is counted per date before the join, so only one row per date is shuffled."""
    counts = (client_activity(activity, client_id).groupBy(F.col("activity_date").alias("report_date"))
              .agg(F.count(F.lit(1)).alias("lines")))
    return (report_map.join(counts, "report_date", "left")
            .select("run_date", "file_name", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def undelivered_activity(report_map: DataFrame, activity: DataFrame, client_id: int = EXPORT_CLIENT_ID) -> DataFrame:
    """The client's rows that no export of ``report_map`` held: ``activity_date, line, recorded_at, reason``.

    An export holds the rows recorded before its run date began, so of several exports of one report date
    the last one decides. ``reason`` is 'no_run' for a date that was never exported, else 'late'. Dates
    outside the exported period are not considered; repeats are kept.
    """
    # one row per report date: a calendar
    last_runs = broadcast_if_small(report_map.groupBy("report_date").agg(F.max("run_date").alias("last_run")))
    first, last = report_map.agg(F.min("report_date"), F.max("report_date")).first()
    rows = client_activity(activity, client_id).filter(F.col("activity_date").between(F.lit(first), F.lit(last)))
    held = F.col("recorded_at") < F.col("last_run").cast("timestamp_ntz")
    return (rows.join(last_runs, F.col("activity_date") == F.col("report_date"), "left")
            .filter(~F.coalesce(held, F.lit(False)))
            .select("activity_date", "line", "recorded_at",
                    F.when(F.col("last_run").isNull(), "no_run").otherwise("late").alias("reason")))
