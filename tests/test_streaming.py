"""Streaming jobs equal their batch computation, also when files land in steps across restarts."""

import datetime as dt
import os
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from moraflow.sinks.snapshots import snapshot_dates, snapshot_read
from moraflow.sources.tables import Tables

STATIC = ("core_sistema", "core_estado_servicio", "master_cliente", "master_cuenta", "master_servicio",
          "moroso", "detalle_moroso", "landing_listing", "run_log", "export_activity")


def landing_root(source: str, target: str, streamed: dict[str, list]) -> str:
    """A table folder whose static tables link to ``source`` and whose streamed tables are folders of
    files, one per run date (the dates in ``streamed[name]`` are landed, the rest held back)."""
    os.makedirs(target, exist_ok=True)
    for name in STATIC + tuple(n for n in ("servicio_delta_lines", "debt_archives") if n not in streamed):
        link = os.path.join(target, f"{name}.parquet")
        if not os.path.exists(link):
            os.symlink(os.path.join(source, f"{name}.parquet"), link)
    for name, dates in streamed.items():
        land(source, target, name, dates)
    return target


def land(source: str, target: str, name: str, dates) -> None:
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    folder = os.path.join(target, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    column = table.column("run_date").to_pylist()
    for day in dates:
        rows = table.filter([d == day for d in column])
        pq.write_table(rows, os.path.join(folder, f"part-{day}.parquet"))


def run_dates(source: str, name: str):
    return sorted(set(pq.read_table(os.path.join(source, f"{name}.parquet"), columns=["run_date"])
                      .column("run_date").to_pylist()))


def stored_once(spark, out: str, source: str) -> bool:
    """Each date's contact snapshot is whole, though the newest state holds few rows more than one date has, and beside the snapshots
    only the contacts that changed."""
    folder = max(Path(out).glob("state/batch_id=*/*/detalle_moroso"), key=lambda p: int(p.parts[-3].split("=")[1]))
    contacts, dates = Tables(spark, source).detalle_moroso.count(), snapshot_dates(spark, str(folder))
    assert len(dates) > 2 and {snapshot_read(spark, str(folder), d).count() for d in dates} == {contacts}
    assert {p.name for p in folder.parent.iterdir() if p.is_dir()} == {"master_servicio", "detalle_moroso", "contact_replay"}
    changes = spark.read.parquet(f"{folder.parent}/contact_replay")
    assert changes.columns == ["detalle_id", "trace"] and changes.filter(F.size("trace") == 0).isEmpty()
    return spark.read.parquet(str(folder)).count() < 2 * contacts


def test_repeated_debtor_stops_the_contact_update(spark, tiny):
    from moraflow.operators.updates import require_unique_debtors

    debtors = Tables(spark, tiny).moroso
    require_unique_debtors(debtors)
    with pytest.raises(ValueError, match="null or repeated"):
        require_unique_debtors(debtors.unionByName(debtors.limit(1).withColumn("cod_luna", F.lit(-1).cast("long"))))
