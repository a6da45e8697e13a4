"""One date's daily load straight from the files in a landing folder.

The landing folder holds one folder per run date (``yyyy-MM-dd``) with that date's debt archives and delta text files, in
subfolders or not. The other tables are read as stored.
"""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.config import DEBT_FEED_POSITION, DELTA_FEED_POSITION, RUN_STAGES
from moraflow.operators import feeds, runs, updates
from moraflow.plans import daily
from moraflow.plans.common import as_date
from moraflow.schemas import TABLE_SCHEMAS
from moraflow.session import run_dir
from moraflow.sinks import storage
from moraflow.sinks.snapshots import snapshot_write
from moraflow.sources import archive_files
from moraflow.sources.delta import parse_delta_lines, read_text_lines
from moraflow.sources.tables import Tables

log = logging.getLogger(__name__)

_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")
_LandedFile = tuple[str, int, int]


def feed_files(spark: SparkSession, landing: str, day: str) -> dict[int, list[_LandedFile]]:
    """The files of each feed (by its place in the feed templates) in the folder of ``day``, as path, bytes and modification time."""
    found = storage.list_files(spark, f"{landing.rstrip('/')}/{day}")
    names = {i: re.compile(re.escape(t).replace(re.escape("$$$"), "[^/]*") + "$") for i, t in enumerate(feeds.template_list())}
    return {i: [f for f in found if name.search(f[0])] for i, name in names.items()}


def latest_complete_day(spark: SparkSession, landing: str) -> str | None:
    """The newest date folder that holds files of every feed."""
    days = [n for n in storage.list_names(spark, landing) if _DAY.fullmatch(n)]
    return next((d for d in reversed(days) if all(feed_files(spark, landing, d).values())), None)


def _report(spark: SparkSession, day: dt.date, files: dict[int, list[_LandedFile]], marks: dict[str, dt.datetime]) -> DataFrame:
    """The load report's rows from the landed files and the times that this load measured."""
    manifest = feeds.dated_feed_manifest(spark.createDataFrame([(day,)], "run_date date"))
    seen = [("remote", marks["check_start"], r["path"], r["remote_name"], sum(f[1] for f in files[r["position"]]),
             dt.datetime.fromtimestamp(max(f[2] for f in files[r["position"]]) / 1000, dt.UTC).replace(tzinfo=None)) for r in manifest.collect()]
    listing = spark.createDataFrame(seen, TABLE_SCHEMAS["landing_listing"])
    log_rows = [(1, day, 1, stage, i, marks[stage]) for i, stage in enumerate(RUN_STAGES, 1) if stage in marks]
    return runs.load_report(feeds.expected_file_facts(manifest, listing), listing, spark.createDataFrame(log_rows, TABLE_SCHEMAS["run_log"]))


def run_landing_load(spark: SparkSession, root: str, landing: str, run_date=None, out: str | None = None,
                     debt_step: daily.DebtStep | None = None) -> daily.DayOutcome:
    """Load one date from its landed files and return what was done.

    Both feeds must be there, every archive readable, the delta valid and the debtor ids unique before anything is written:
    the extracted debt lines (handed to ``debt_step``), the quarantine with file and line number, the service snapshot, the
    contact audit and snapshot, and the load report rows. Without ``run_date`` the newest date with both feeds is loaded.
    """
    marks: dict[str, dt.datetime] = {}

    def mark(*stages: str) -> None:
        marks.update(dict.fromkeys(stages, dt.datetime.now(dt.UTC).replace(tzinfo=None)))

    mark("check_start")
    name = str(as_date(run_date)) if run_date is not None else latest_complete_day(spark, landing)
    if name is None:
        raise ValueError(f"no date under {landing} has files of both feeds")
    day, files = as_date(name), feed_files(spark, landing, name)
    if not all(files.values()):
        return daily.DayOutcome(day, applied=False, reason="feeds not ready")
    t, out = Tables(spark, root), out or run_dir(spark, "landing_folder_load")
    mark("download_start", "download_end")  # the files are here already
    # the files that were checked are the files that are read, whatever lands meanwhile
    debt = archive_files.archive_directory(spark, [f[0] for f in files[DEBT_FEED_POSITION]], day)
    if archive_files.archive_file_status(debt).filter(~F.col("readable")).limit(1).count():
        return daily.DayOutcome(day, applied=False, reason="debt archive cannot be read")
    lines = read_text_lines(spark, [f[0] for f in files[DELTA_FEED_POSITION]]).withColumn("run_date", F.lit(day))
    verdict = daily.validate_delta(parse_delta_lines(lines))
    if verdict["verdict"] != "ok":
        return daily.DayOutcome(day, applied=False, reason="delta failed validation")
    updates.require_unique_debtors(t.moroso)
    debt_lines = snapshot_write(archive_files.archive_file_lines(debt), f"{out}/debt_lines", day)
    mark("unzip_end", "debt_start")
    if debt_step is not None:
        debt_step(spark.read.parquet(debt_lines), day)
    mark("debt_end")
    outcome = daily.contact_update_for(t, day, t.master_servicio, t.detalle_moroso, out, verdict, lines)
    mark("service_end")
    outcome.outputs["debt_lines"] = debt_lines
    outcome.outputs["load_report"] = snapshot_write(_report(spark, day, files, marks), f"{out}/load_report", day)
    return outcome


def landing_folder_load(spark: SparkSession, root: str, landing: str, run_date=None, out: str | None = None,
                        debt_step: daily.DebtStep | None = None) -> DataFrame:
    """One date's load from its landed files; returns each distinct contact's status before and after, or no rows when the date
    may not be loaded."""
    outcome = run_landing_load(spark, root, landing, run_date, out, debt_step)
    if not outcome.applied:
        log.warning("landed files of %s not loaded: %s", outcome.run_date, outcome.reason)
        return daily.no_contacts(spark)
    return daily.contact_result(spark, outcome)
