"""The daily jobs: service update, service-and-contact batch, and the full gated daily load.

Each job validates before it writes anything, writes every output as a dated snapshot under its run
folder, and returns its result read back from what it wrote, so the lineage handed back is short.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from moraflow.config import STATUS_RULES
from moraflow.operators import feeds, runs, updates, validation
from moraflow.operators.cascade import CONTACT_COLUMNS, restamp_contacts, restamped_snapshot
from moraflow.operators.matching import phone_pair_flags, qualified_service_lines
from moraflow.plans.common import resolve_run_date
from moraflow.schemas import SERVICE_COLUMNS, TABLE_SCHEMAS
from moraflow.session import run_dir
from moraflow.sinks.snapshots import publish_together, snapshot_write
from moraflow.sources import archives
from moraflow.sources.delta import parse_delta_lines
from moraflow.sources.tables import Tables

log = logging.getLogger(__name__)

CONTACT_RESULT = ("detalle_id", "moroso", "status_before", "status_after")

DebtStep = Callable[[DataFrame, dt.date], DataFrame | None]


@dataclass
class DayOutcome:
    """What one date's job did: whether it applied, why not, and the folders it wrote."""

    run_date: dt.date
    applied: bool
    reason: str | None = None
    outputs: dict[str, str] = field(default_factory=dict)


def day_lines(t: Tables, run_date: dt.date) -> DataFrame:
    return t.servicio_delta_lines.filter(F.col("run_date") == F.lit(run_date))


def validate_delta(parsed: DataFrame) -> dict:
    """The date's verdict row as a dict (one-row action); a date without lines is 'ok', empty."""
    row = validation.delta_date_verdicts(parsed).first()
    if row is None:
        return {"accepted": 0, "rejected": 0, "key_violations": 0, "verdict": "ok"}
    return row.asDict()


def apply_service_delta(t: Tables, run_date: dt.date, services: DataFrame, out: str,
                        verdict: dict | None = None, lines: DataFrame | None = None) -> DayOutcome:
    """Validate the date's delta, quarantine its rejected lines and write the merged services.

    Fails (writes nothing but the quarantine) above the reject limit or on a key violation.
    ``verdict`` is the date's verdict when the caller has already computed it; ``lines`` are its delta
    lines when they do not come from the stored table.
    """
    parsed = parse_delta_lines(day_lines(t, run_date) if lines is None else lines)
    verdict = validate_delta(parsed) if verdict is None else verdict
    outcome = DayOutcome(run_date, applied=False)
    quarantine = validation.rejected(parsed).select("path", "run_date", "line_no", "line", "reject_reason")
    outcome.outputs["quarantine"] = snapshot_write(quarantine, f"{out}/quarantine", run_date)
    if verdict["verdict"] != "ok":
        outcome.reason = (f"delta failed: {verdict['rejected']} rejected lines, "
                          f"{verdict['key_violations']} key violations")
        return outcome
    merged = updates.service_state_merge(services, validation.accepted(parsed)).select(*SERVICE_COLUMNS)
    outcome.outputs["master_servicio"] = snapshot_write(merged, f"{out}/master_servicio", run_date)
    outcome.applied = True
    return outcome


def restamp_and_write(t: Tables, run_date: dt.date, services: DataFrame, contacts: DataFrame,
                      out: str, outcome: DayOutcome) -> None:
    """Run the ordered rules over ``services``; write the day's contact audit and snapshot."""
    qualified = qualified_service_lines(t.moroso, t.master_cliente, t.core_sistema, t.master_cuenta,
                                        services, t.core_estado_servicio, STATUS_RULES)
    restamped = restamp_contacts(contacts, t.moroso, phone_pair_flags(qualified))
    outcome.outputs["contact_audit"] = snapshot_write(
        restamped.drop("cod_luna", "telef"), f"{out}/contact_audit", run_date)
    audit = t.spark.read.parquet(outcome.outputs["contact_audit"])
    outcome.outputs["detalle_moroso"] = snapshot_write(
        restamped_snapshot(audit, CONTACT_COLUMNS), f"{out}/detalle_moroso", run_date)


def _empty(spark: SparkSession, columns, schema_of: DataFrame) -> DataFrame:
    return spark.createDataFrame([], schema_of.select(*columns).schema)


def daily_service_update(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """Validate one date's delta and set the state of every matching service line.

    Returns the services snapshot written for the date, or no rows when the date fails.
    """
    t = Tables(spark, root)
    day = resolve_run_date(t, run_date)
    out = out or run_dir(spark, "daily_service_update")
    outcome = apply_service_delta(t, day, t.master_servicio, out)
    if not outcome.applied:
        log.warning("service update of %s not applied: %s", day, outcome.reason)
        return _empty(spark, SERVICE_COLUMNS, t.master_servicio)
    return spark.read.parquet(outcome.outputs["master_servicio"])


def contact_update_for(t: Tables, day: dt.date, services: DataFrame, contacts: DataFrame,
                       out: str, verdict: dict | None = None, lines: DataFrame | None = None) -> DayOutcome:
    """Service update, then the ordered contact rules over the updated services. Both snapshots are published
    together, for readers that need the services and contacts of the same load.

    Callers check the debtor ids first (``require_unique_debtors``), before they write anything."""
    outcome = apply_service_delta(t, day, services, out, verdict, lines)
    if outcome.applied:
        merged = t.spark.read.parquet(outcome.outputs["master_servicio"])
        restamp_and_write(t, day, merged, contacts, out, outcome)
        publish_together(t.spark, out, day, {name: outcome.outputs[name] for name in ("master_servicio", "detalle_moroso")})
    return outcome


def contact_result(spark: SparkSession, outcome: DayOutcome) -> DataFrame:
    return spark.read.parquet(outcome.outputs["contact_audit"]).select(*CONTACT_RESULT)


def no_contacts(spark: SparkSession) -> DataFrame:
    schema = TABLE_SCHEMAS["detalle_moroso"]
    fields = {f.name: f for f in schema.fields}
    return spark.createDataFrame([], StructType([
        fields["detalle_id"], fields["moroso"],
        StructField("status_before", fields["tipo_estado"].dataType),
        StructField("status_after", fields["tipo_estado"].dataType)]))


def daily_contact_update(spark: SparkSession, root: str, run_date=None, out: str | None = None) -> DataFrame:
    """The day's service-and-contact batch: delta into services, then the three ordered rules."""
    t = Tables(spark, root)
    day = resolve_run_date(t, run_date)
    out = out or run_dir(spark, "daily_contact_update")
    updates.require_unique_debtors(t.moroso)
    outcome = contact_update_for(t, day, t.master_servicio, t.detalle_moroso, out)
    if not outcome.applied:
        log.warning("contact update of %s not applied: %s", day, outcome.reason)
        return no_contacts(spark)
    return contact_result(spark, outcome)


def check_feeds(t: Tables, day: dt.date) -> str | None:
    """Why ``day`` cannot be loaded (not ready, or an unreadable debt archive), or None."""
    run_dates = t.spark.createDataFrame([(day,)], "run_date date")
    gate = feeds.feed_arrival_gate(feeds.dated_feed_manifest(run_dates), t.landing_listing).first()
    if gate is None or not gate["ready"]:
        return "feeds not ready"
    day_archives = t.debt_archives.filter(F.col("run_date") == F.lit(day))
    status = (archives.archive_status(day_archives)
              .agg(F.count(F.lit(1)).alias("n"), F.sum((~F.col("readable")).cast("int")).alias("bad")).first())
    if not status or status["n"] == 0:
        return "no debt archive"
    if status["bad"]:
        return "debt archive cannot be read"
    return None


def run_daily_load(spark: SparkSession, root: str, run_date=None, out: str | None = None,
                   debt_step: DebtStep | None = None) -> DayOutcome:
    """Run one date's daily load and return what it did.

    Gate on both feeds, check the debt archives, validate the delta, and only then write: the
    files to fetch, the extracted debt lines (handed to ``debt_step``), the quarantine, the merged
    service snapshot, the contact audit and snapshot, and the load report rows.
    """
    t = Tables(spark, root)
    day = resolve_run_date(t, run_date)
    out = out or run_dir(spark, "daily_load")
    reason = check_feeds(t, day)
    verdict = None
    if reason is None:
        verdict = validate_delta(parse_delta_lines(day_lines(t, day)))
        if verdict["verdict"] != "ok":
            reason = "delta failed validation"
    if reason is not None:
        return DayOutcome(day, applied=False, reason=reason)
    updates.require_unique_debtors(t.moroso)
    run_dates = spark.createDataFrame([(day,)], "run_date date")
    manifest = feeds.dated_feed_manifest(run_dates)
    outputs: dict[str, str] = {}
    outputs["fetch"] = snapshot_write(feeds.incremental_file_select(manifest, t.landing_listing),
                                      f"{out}/fetch", day)
    debt_lines = archives.archive_lines(t.debt_archives.filter(F.col("run_date") == F.lit(day)))
    outputs["debt_lines"] = snapshot_write(debt_lines, f"{out}/debt_lines", day)
    if debt_step is not None:
        debt_step(spark.read.parquet(outputs["debt_lines"]), day)
    outcome = contact_update_for(t, day, t.master_servicio, t.detalle_moroso, out, verdict)
    outcome.outputs.update(outputs)
    if outcome.applied:
        facts = feeds.expected_file_facts(manifest, t.landing_listing)
        report = runs.load_report(facts, t.landing_listing, t.run_log.filter(F.col("run_date") == F.lit(day)))
        outcome.outputs["load_report"] = snapshot_write(report, f"{out}/load_report", day)
    return outcome


def daily_load(spark: SparkSession, root: str, run_date=None, out: str | None = None,
               debt_step: DebtStep | None = None) -> DataFrame:
    """One date's daily load; returns each distinct contact's status before and after, or no rows
    when the date may not be loaded."""
    outcome = run_daily_load(spark, root, run_date, out, debt_step)
    if not outcome.applied:
        log.warning("daily load of %s not applied: %s", outcome.run_date, outcome.reason)
        return no_contacts(spark)
    return contact_result(spark, outcome)

