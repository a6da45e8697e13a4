"""Calendar helpers of the daily load and export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moraflow.config import EXPORT_FILE_PREFIX


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def previous_working_day(run_date: Column | str) -> Column:
    """The report date of a run date: Monday goes back three days, any other day one.

    There is no holiday calendar, so Sunday gives Saturday and both Saturday and Monday give Friday.
    """
    d = _c(run_date)
    return F.date_sub(d, F.when(F.weekday(d) == 0, F.lit(3)).otherwise(F.lit(1)))


def report_file_name(report_date: Column | str, prefix: str = EXPORT_FILE_PREFIX) -> Column:
    """Export file name: prefix, the report date as yyyyMMdd, '.txt'."""
    return F.concat(F.lit(prefix), F.date_format(_c(report_date), "yyyyMMdd"), F.lit(".txt"))


def day_month(run_date: Column | str) -> Column:
    """The ddMM stamp used in feed file names."""
    return F.date_format(_c(run_date), "ddMM")
