"""Shared pieces of the runnable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from moraflow.sources.tables import Tables


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def latest_delta_date(t: Tables) -> dt.date | None:
    """Today's load by default: the most recent run date that has delta lines (one-row action)."""
    row = t.servicio_delta_lines.agg(F.max("run_date").alias("d")).first()
    return row["d"] if row else None


def resolve_run_date(t: Tables, run_date=None) -> dt.date:
    if run_date is not None:
        return as_date(run_date)
    latest = latest_delta_date(t)
    if latest is None:
        raise ValueError("no delta lines to choose a run date from")
    return latest
