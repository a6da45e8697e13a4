"""Delta parsing, validation and keyed service-update queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.operators import updates, validation
from moraflow.plans.common import resolve_run_date
from moraflow.session import run_dir
from moraflow.sources.delta import parse_delta_lines
from moraflow.sources.tables import Tables

PARSED_COLUMNS = ("path", "run_date", "line_no", "cod_sistema", "cod_cliente", "cod_cuenta",
                  "cod_servicio", "cod_estado", "reject_reason")
DELTA_VALUES = ("cod_sistema", "cod_cliente", "cod_cuenta", "cod_servicio", "cod_estado")


def parsed_delta(t: Tables, run_date=None) -> DataFrame:
    lines = t.servicio_delta_lines
    if run_date is not None:
        lines = lines.filter(F.col("run_date") == F.lit(run_date))
    return parse_delta_lines(lines)


def delta_file_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every non-empty delta line, typed, with a reject reason for the rejected ones, whose text is kept
    under ``<out>/quarantine``."""
    parsed = parsed_delta(Tables(spark, root))
    (validation.rejected(parsed).select("path", "run_date", "line_no", "line", "reject_reason")
     .write.parquet(f"{out or run_dir(spark, 'delta_file_parse')}/quarantine"))
    return parsed.select(*PARSED_COLUMNS)


def delta_reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected delta lines per run date and reason, and whether the date fails."""
    return validation.delta_reject_summary(parsed_delta(Tables(spark, root)))


def delta_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated keys among the accepted delta lines of each run date."""
    return validation.delta_key_violations(parsed_delta(Tables(spark, root)))


def delta_unmatched_keys(spark: SparkSession, root: str) -> DataFrame:
    """Accepted delta lines, all dates, whose key names no service line."""
    t = Tables(spark, root)
    source = validation.accepted(parsed_delta(t)).select("path", "run_date", "line_no", *DELTA_VALUES)
    return updates.unmatched_keys(source, t.master_servicio)


def primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated service keys, the guard of every keyed update."""
    return updates.primary_key_check(Tables(spark, root).master_servicio)


def debtor_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Null or repeated debtor ids; the contact update must not run unless this is empty."""
    return updates.debtor_key_check(Tables(spark, root).moroso)


def service_state_merge(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """The services after a matched-only update from one date's accepted delta rows."""
    t = Tables(spark, root)
    day = resolve_run_date(t, run_date)
    source = validation.accepted(parsed_delta(t, day))
    return updates.service_state_merge(t.master_servicio, source)


def service_state_change_log(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    """Service lines one date's delta touched, with the state before and after."""
    t = Tables(spark, root)
    day = resolve_run_date(t, run_date)
    source = validation.accepted(parsed_delta(t, day))
    return updates.service_state_change_log(t.master_servicio, source)
