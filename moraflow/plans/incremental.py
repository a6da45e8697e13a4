"""The daily contact update from stored counts: each date costs what its delta changed, not the whole tables.

``begin`` stores the service lines that can supply a phone, how many of them each (link, phone) pair has per state
group, and every contact's status. ``load_date`` then applies one date's delta. What a date stored is published together, so an interrupted load
leaves the state of the date before and can simply run again. Dates are loaded in order; when one is redone, the dates
after it are redone too. Begin anew, in another folder, when debtors, customers or accounts have changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.config import STATUS_RULES
from moraflow.operators import incremental, replay, validation
from moraflow.plans.backfill import DatePlan, date_plan, replay_dates, valid_rule_states
from moraflow.session import run_dir
from moraflow.sinks.snapshots import publish_together, published_dates, published_together, snapshot_write
from moraflow.sources.delta import parse_delta_lines
from moraflow.sources.tables import Tables, key_type

_KEY_TYPES = "cod_sistema smallint, cod_cliente bigint, k_cuenta string, k_servicio string"
_SCHEMAS = {
    "lines": f"{_KEY_TYPES}, cod_luna bigint, telefono string, s0 smallint, m bigint",
    "states": f"{_KEY_TYPES}, state smallint",
    "counts": "cod_luna bigint, telefono string, " + ", ".join(f"c{j} bigint" for j in range(len(STATUS_RULES))),
    "contacts": "detalle_id bigint, moroso bigint, cod_luna bigint, telefono string, status_before int, status_after int",
}


def _schema(spark: SparkSession, name: str) -> str:
    return _SCHEMAS[name].replace("string", key_type(spark))


def _stored(spark: SparkSession, out: str, name: str, before: dt.date | None = None) -> DataFrame:
    """Table ``name`` of all published dates (those before ``before``), with each row's ``run_date``."""
    dates = [d for d in published_dates(spark, out) if before is None or d < str(before)]
    folders = [f for f in (published_together(spark, out, d).get(name) for d in dates) if f]
    if not folders:
        return spark.createDataFrame([], f"{_schema(spark, name)}, run_date date")
    return (spark.read.schema(f"{_schema(spark, name)}, run_date date, version string")
            .option("basePath", f"{out}/{name}").parquet(*folders).drop("version"))


def begin(t: Tables, out: str, dates: list[dt.date]) -> None:
    """Replay ``dates``, at least one, in one plan and store what later loads continue from, as of the last of them."""
    spark, as_of = t.spark, dates[-1]
    done = replay_dates(t, DatePlan(dates, []))
    lines = replay.phone_lines(t.master_servicio, t.master_cuenta, t.master_cliente, t.core_sistema, t.moroso, done.events)
    lines = lines.withColumn("s0", F.when(F.col("evs").isNull(), F.col("s0")).otherwise(F.element_at("evs", -1)["state"])).drop("evs")
    folders = {"lines": snapshot_write(lines, f"{out}/lines", as_of)}
    stored = spark.read.schema(_schema(spark, "lines")).parquet(folders["lines"])
    folders["counts"] = snapshot_write(incremental.line_counts(stored, valid_rule_states(t)), f"{out}/counts", as_of)
    day_before = replay.status_as_of(F.col("trace"), F.col("status_start"), F.lit(as_of - dt.timedelta(days=1)))
    contacts = done.folded.select("detalle_id", "moroso", "cod_luna", incremental.contact_phone().alias("telefono"),
                                  day_before.alias("status_before"), F.col("status_final").alias("status_after"))
    folders["contacts"] = snapshot_write(contacts, f"{out}/contacts", as_of)
    publish_together(spark, out, as_of, folders)


def accepted_delta(t: Tables, day: dt.date) -> DataFrame:
    return validation.accepted(parse_delta_lines(t.servicio_delta_lines.filter(F.col("run_date") == F.lit(day))))


def load_date(t: Tables, out: str, day: dt.date, accepted: DataFrame, arrived: DataFrame | None = None) -> None:
    """Apply the ``accepted`` delta rows of ``day``, then the status rules to every contact that they or its own row affect.

    ``arrived`` are contact rows that are new or edited since the last load.
    """
    spark = t.spark
    delta = accepted.select(*replay._keyed(accepted), F.col("cod_estado").alias("state")).dropDuplicates(list(replay.KEY))
    folders = {"states": snapshot_write(delta, f"{out}/states", day)}
    delta = spark.read.schema(_schema(spark, "states")).parquet(folders["states"])
    changes = incremental.count_changes(_stored(spark, out, "lines", day), _stored(spark, out, "states", day), delta, valid_rule_states(t))
    folders["counts"] = snapshot_write(changes, f"{out}/counts", day)
    changes = spark.read.schema(_schema(spark, "counts")).parquet(folders["counts"])

    counts = _stored(spark, out, "counts", day).drop("run_date")
    affected = incremental.affected_contacts(_stored(spark, out, "contacts", day), incremental.regrouped_pairs(counts, changes))
    if arrived is not None:
        new = incremental.arriving_contacts(arrived, t.moroso)
        affected = affected.join(new, "detalle_id", "left_anti").unionByName(new)
    folders["contacts"] = snapshot_write(incremental.restamp(affected, counts.unionByName(changes)), f"{out}/contacts", day)
    publish_together(spark, out, day, folders)


def changed_contacts(spark: SparkSession, out: str) -> DataFrame:
    """The status changes of all loads under ``out``, from the date it began with."""
    return (_stored(spark, out, "contacts").filter(~F.col("status_before").eqNullSafe(F.col("status_after")))
            .select("run_date", "detalle_id", "status_before", "status_after"))


def incremental_contact_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bring the contacts up to date from stored counts; returns the contacts whose status the latest date changed.

    A new ``out`` begins with a replay of all dates but the latest. A later run with the same ``out`` loads the dates
    that came since, one by one."""
    t = Tables(spark, root)
    out = out or run_dir(spark, "incremental_contact_update")
    applied = date_plan(t).applied
    if applied and not published_dates(spark, out):
        begin(t, out, applied[:-1] or applied)
    for day in applied:
        if str(day) > published_dates(spark, out)[-1]:
            load_date(t, out, day, accepted_delta(t, day))
    return changed_contacts(spark, out).filter(F.col("run_date") == F.lit(applied[-1] if applied else None))
