"""Round trips through the real readers and writers."""

import datetime as dt
import io
import os
import subprocess
import sys
import zipfile

from pyspark.sql import functions as F

from moraflow.sinks.snapshots import snapshot_dates, snapshot_read, snapshot_write
from moraflow.sinks.text import read_report_lines, report_text_export
from moraflow.sources import archives
from moraflow.sources.delta import parse_delta_lines, read_text_lines

DAY = dt.date(2025, 6, 2)


def make_zip(members: list[tuple[str, bytes]]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buffer.getvalue()


def archive_rows(spark):
    # made-up debt feed contents for the test
    good = make_zip([("TRAN_DEUDA_0206.txt", b"H1|H2\r\n1|a\r\n2|b\n3|c"),
                     ("old/TRAN_DEUDA_0206.txt", b"H1|H2\r\nlater|wins\r\n"),
                     ("notes.log", b"x\n"), ("folder/", b"")])
    truncated = make_zip([("TRAN_DEUDA_0206.txt", b"H\r\n" * 1000)])[:-40]
    rows = [("landing/2025-06-02/b0/TRAN_DEUDA_0206.zip", DAY, dt.datetime(2025, 6, 2, 7), len(good), good),
            ("landing/2025-06-02/b1/TRAN_DEUDA_0206.zip", DAY, dt.datetime(2025, 6, 2, 7), len(truncated), truncated),
            ("landing/2025-06-02/b2/TRAN_DEUDA_0206.zip.part", DAY, dt.datetime(2025, 6, 2, 7), 3, b"PK\x03")]
    return spark.createDataFrame(rows, "path string, run_date date, modified timestamp_ntz, length bigint, content binary")


def test_zip_lines_flatten_and_later_member_wins(spark):
    lines = archives.archive_lines(archive_rows(spark)).orderBy("member", "line_no").collect()
    got = [(r["member"], r["line_no"], r["line"]) for r in lines]
    assert got == [("TRAN_DEUDA_0206.txt", 1, "H1|H2"), ("TRAN_DEUDA_0206.txt", 2, "later|wins"),
                   ("notes.log", 1, "x")]
    assert {r["path"] for r in lines} == {"landing/2025-06-02/b0/TRAN_DEUDA_0206.zip"}


def test_zip_inventory_reports_unreadable(spark):
    inventory = archives.archive_members(archive_rows(spark)).collect()
    unreadable = [r for r in inventory if not r["readable"]]
    assert [r["path"] for r in unreadable] == ["landing/2025-06-02/b1/TRAN_DEUDA_0206.zip"]
    readable = {r["member"]: r for r in inventory if r["readable"]}
    assert set(readable) == {"TRAN_DEUDA_0206.txt", "old/TRAN_DEUDA_0206.txt", "notes.log"}
    assert readable["TRAN_DEUDA_0206.txt"]["overwritten"] and not readable["old/TRAN_DEUDA_0206.txt"]["overwritten"]
    assert readable["TRAN_DEUDA_0206.txt"]["lines"] == 4
    assert readable["TRAN_DEUDA_0206.txt"]["bytes"] == len(b"H1|H2\r\n1|a\r\n2|b\n3|c")


def test_report_file_bytes(spark, scratch):
    # made-up export lines for the test, with accents, a tab and a null
    rows = [("a|ñ|x",), ("  spaced\tout ",), (None,), ("",)]
    df = spark.createDataFrame(rows, "line string").repartition(3)
    path = report_text_export(df, scratch, "10_20250530.txt")
    data = open(path.replace("file:", ""), "rb").read()
    assert sorted(data.split(b"\r\n")[:-1]) == sorted(["a|ñ|x".encode(), b"  spaced\tout ", b"", b""])
    assert data.endswith(b"\r\n") and data.count(b"\r\n") == 4
    # writing again replaces the file; an empty result gives an empty file
    report_text_export(spark.createDataFrame([], "line string"), scratch, "10_20250530.txt")
    assert os.path.getsize(os.path.join(scratch, "10_20250530.txt")) == 0
    assert [n for n in os.listdir(scratch) if not n.startswith(".")] == ["10_20250530.txt"]
    assert read_report_lines(spark, os.path.join(scratch, "10_20250530.txt")).count() == 0


def test_snapshot_replace_keeps_other_dates(spark, scratch):
    first = spark.createDataFrame([(1, "a "), (1, "a "), (2, None)], "k int, v string")
    snapshot_write(first, scratch, "2025-06-02")
    snapshot_write(spark.createDataFrame([(9, "z")], "k int, v string"), scratch, "2025-06-03")
    assert sorted(map(tuple, snapshot_read(spark, scratch, "2025-06-02").collect()), key=repr) == \
        sorted([(1, "a "), (1, "a "), (2, None)], key=repr)
    snapshot_write(spark.createDataFrame([(5, "new")], "k int, v string"), scratch, "2025-06-02")
    assert [tuple(r) for r in snapshot_read(spark, scratch, "2025-06-02").collect()] == [(5, "new")]
    assert [tuple(r) for r in snapshot_read(spark, scratch, "2025-06-03").collect()] == [(9, "z")]
    assert snapshot_dates(spark, scratch) == ["2025-06-02", "2025-06-03"]


def test_delta_text_files_round_trip(spark, scratch):
    folder = os.path.join(scratch, "landing", "2025-06-02", "b000")
    os.makedirs(folder)
    with open(os.path.join(folder, "MASTER_SERVICIO_DELTA_0206.txt"), "wb") as f:
        f.write(b"1|10|A|S1|20\r\n\r\n1|x|A|S2|20\n1|10|A|S3|\r\n")
    lines = read_text_lines(spark, os.path.join(scratch, "landing"), "MASTER_SERVICIO_DELTA_*.txt")
    got = sorted((r["run_date"], r["line_no"], r["line"]) for r in lines.collect())
    assert got == [(DAY, 1, "1|10|A|S1|20"), (DAY, 2, ""), (DAY, 3, "1|x|A|S2|20"), (DAY, 4, "1|10|A|S3|")]
    parsed = {r["line_no"]: r["reject_reason"] for r in parse_delta_lines(lines).collect()}
    assert parsed == {1: None, 3: "not_a_number", 4: None}


def test_landed_archives_reader(spark, scratch):
    folder = os.path.join(scratch, "landing", "2025-06-02", "b000")
    os.makedirs(folder)
    with open(os.path.join(folder, "TRAN_DEUDA_0206.zip"), "wb") as f:
        f.write(make_zip([("TRAN_DEUDA_0206.txt", b"H\r\n1\r\n")]))
    landed = archives.read_landed_archives(spark, os.path.join(scratch, "landing"))
    assert [r["run_date"] for r in landed.collect()] == [DAY]
    assert archives.archive_lines(landed).filter(F.col("line") == "1").count() == 1


def test_delimited_delta_scan_with_latin1_file(spark, scratch):
    from moraflow.sources.delta import delimited_delta_scan

    folder = os.path.join(scratch, "landing", "2025-06-03", "b000")
    os.makedirs(folder)
    with open(os.path.join(folder, "MASTER_SERVICIO_DELTA_0306.txt"), "wb") as f:
        f.write("1|10|AÑ|S1|20\r\n1|10|A|S2|999\r\n".encode("latin-1"))
    accepted, rejected = delimited_delta_scan(spark, os.path.join(scratch, "landing"), encoding="ISO-8859-1")
    assert [(r["cod_cuenta"], r["cod_estado"], r["run_date"]) for r in accepted.collect()] == \
        [("AÑ", 20, dt.date(2025, 6, 3))]
    assert [(r["line_no"], r["reject_reason"]) for r in rejected.collect()] == [(2, "out_of_range")]


def test_local_session_without_a_checkpoint_setting_gets_one_folder(tmp_path):
    # a fresh process whose Spark configuration folder is empty, so spark.checkpoint.dir is unset
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    script = (
        "from moraflow.session import build_session, shared_dir, run_dir\n"
        "s = build_session('no-checkpoint-setting', master='local[1]')\n"
        "assert s.conf.get('spark.checkpoint.dir', None) is None\n"
        "first = shared_dir(s)\n"
        "assert shared_dir(s) == first and run_dir(s, 'job').startswith(first + '/')\n"
        "s.range(3).write.parquet(run_dir(s, 'job'))\n"
        "assert s.range(3).checkpoint().count() == 3\n")
    env = {**os.environ, "SPARK_CONF_DIR": str(conf_dir)}
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", script], cwd=root, env=env, capture_output=True, text=True,
                          timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
