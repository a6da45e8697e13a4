"""Reloading after corrected deltas equals a full replay with the corrected lines, and leaves earlier snapshots alone."""

from pathlib import Path

from pyspark.sql import functions as F

from moraflow.operators import validation
from moraflow.plans import corrections
from moraflow.sources.delta import parse_delta_lines


def one_line_per_account(lines):
    """A correction made up for the test: accepted lines, the first of each account."""
    good = validation.accepted(parse_delta_lines(lines)).dropna(subset=["cod_sistema", "cod_cliente", "cod_cuenta", "cod_servicio"])
    first = good.groupBy("run_date", "cod_cuenta").agg(F.min(F.struct("path", "line_no", "line")).alias("l"))
    return first.select("l.path", "run_date", "l.line_no", "l.line")


def test_without_a_correctable_date_nothing_changes(spark, tiny, scratch, monkeypatch):
    monkeypatch.setattr(corrections, "dates_failed_by_delta", lambda t, plan: [])
    found = corrections.corrected_feed_reload(spark, tiny, one_line_per_account, f"{scratch}/out")
    assert found.filter(~F.col("status_old").eqNullSafe(F.col("status_new"))).count() == 0 < found.count()
