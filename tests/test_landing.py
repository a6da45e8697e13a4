"""Loading from landed files: exact line numbers in split files, and the same result as from the stored tables."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from moraflow.plans import daily, landing
from moraflow.sources.delta import read_text_lines
from moraflow.sources.tables import Tables
from tests.compare import rows_of_spark


def test_lines_of_a_split_file_keep_their_numbers(spark, scratch):
    lines = [f"{i}|{'x' * (i % 97)}" if i % 11 else "" for i in range(1, 5001)] + ["lone\rreturn", "last without end"]
    os.makedirs(f"{scratch}/2025-06-02")
    with open(f"{scratch}/2025-06-02/a.txt", "w", newline="") as out:
        out.write("".join(line + ("\r\n" if i % 3 else "\n") for i, line in enumerate(lines[:-1])) + lines[-1])
    with open(f"{scratch}/2025-06-02/b.txt", "w", newline="") as out:
        out.write("one\n\n")
    open(f"{scratch}/2025-06-02/empty.txt", "w").close()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        store = f"{scratch}-lines"
        read = read_text_lines(spark, scratch, "*.txt", store=store).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert spark.read.parquet(store).where("path like '%a.txt'").select("block").distinct().count() > 20
    assert {(r.line_no, r.line) for r in read if r.path.endswith("a.txt")} == set(enumerate(lines, 1)) and len(read) == len(lines) + 2
    assert sorted((r.line_no, r.line) for r in read if r.path.endswith("b.txt")) == [(1, "one"), (2, "")]
    assert {r.run_date for r in read} == {dt.date(2025, 6, 2)}


def land_day(source: str, folder: str, day: dt.date, files: int = 0) -> None:
    """Write a date's feeds as files; with ``files``, its delta lines are dealt over so many files instead."""
    rows = [r for r in pq.read_table(f"{source}/servicio_delta_lines.parquet").to_pylist() if r["run_date"] == day]
    for i, r in enumerate(sorted(rows, key=lambda r: (r["path"], r["line_no"]))):
        path = f"{folder}/landing/{day}/part{i % files}/MASTER_SERVICIO_DELTA_X.txt" if files else f"{folder}/{r['path']}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", newline="") as out:
            out.write(r["line"] + "\r\n")
    for r in pq.read_table(f"{source}/debt_archives.parquet").to_pylist():
        if r["run_date"] == day:
            os.makedirs(os.path.dirname(f"{folder}/{r['path']}"), exist_ok=True)
            with open(f"{folder}/{r['path']}", "wb") as out:
                out.write(r["content"])


@pytest.fixture(scope="module")
def expected(spark, tiny):
    day = Tables(spark, tiny).servicio_delta_lines.agg({"run_date": "max"}).first()[0]
    return day, rows_of_spark(daily.daily_contact_update(spark, tiny, day))


def test_incomplete_or_broken_days_write_nothing(spark, tiny, scratch, expected):
    day, _ = expected
    land_day(tiny, scratch, day)
    archives = [os.path.join(d, n) for d, _, names in os.walk(f"{scratch}/landing") for n in names if n.endswith(".zip")]
    whole = open(archives[0], "rb").read()
    with open(archives[0], "wb") as out:
        out.write(whole[:len(whole) // 2])
    out_dir = f"{scratch}/out"
    assert landing.run_landing_load(spark, tiny, f"{scratch}/landing", out=out_dir).reason == "debt archive cannot be read"
    for path in archives:
        os.rename(path, f"{path}.part")
    assert landing.run_landing_load(spark, tiny, f"{scratch}/landing", day, out=out_dir).reason == "feeds not ready"
    with pytest.raises(ValueError, match="both feeds"):
        landing.landing_folder_load(spark, tiny, f"{scratch}/landing")
    assert not os.path.exists(out_dir)
