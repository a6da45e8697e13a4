"""Archives read member by member from their files give what reading them whole gives."""

import datetime as dt
import os
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moraflow.sources import archive_files, archives
from moraflow.sources.tables import Tables
from tests.compare import rows_of_spark


@pytest.mark.parametrize("method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED])
def test_members_spread_over_tasks(spark, scratch, method):
    path, day = f"{scratch}/many.zip", dt.date(2025, 6, 2)
    with zipfile.ZipFile(path, "w", method) as out:
        for i in range(12):
            out.writestr(f"folder{i}/part{i % 11}.txt", "".join(f"{i}|line {n}\r\n" for n in range(archives.BATCH_ROWS + i)))
    assert (os.path.getsize(path) > archive_files.SMALL_FILE) == (method == zipfile.ZIP_STORED)
    directory = archive_files.archive_directory(spark, [path], day)
    assert directory.where("kept").count() == 11
    tasks = archive_files.archive_file_lines(directory).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks >= 10
    lines = archive_files.archive_file_lines(directory)
    whole = archives.archive_lines(archives.read_landed_archives(spark, path).withColumn("run_date", F.lit(day)))
    assert lines.columns == whole.columns
    assert lines.drop("path").exceptAll(whole.drop("path")).count() == 0 and lines.count() == whole.count()


def test_stored_archives_as_files(spark, tiny, scratch):
    rows = [r for r in pq.read_table(f"{tiny}/debt_archives.parquet").to_pylist() if r["path"].endswith(".zip")]
    for r in rows:
        os.makedirs(os.path.dirname(f"{scratch}/{r['path']}"), exist_ok=True)
        with open(f"{scratch}/{r['path']}", "wb") as out:
            out.write(r["content"])
    stored = Tables(spark, tiny).debt_archives.withColumn("path", F.concat(F.lit(f"{scratch}/"), "path"))
    directory = archive_files.archive_directory(spark, [f"{scratch}/{r['path']}" for r in rows])
    status = archive_files.archive_file_status(directory)
    assert rows_of_spark(status) == rows_of_spark(archives.archive_status(stored).select("path", "readable"))
    good = [r.path for r in status.where("readable").collect()]
    assert 0 < len(good) < len(rows)
    lines = archive_files.archive_file_lines(archive_files.archive_directory(spark, good))
    assert rows_of_spark(lines.drop("run_date")) == rows_of_spark(archives.archive_lines(stored).drop("run_date"))


def test_broken_and_empty_archives(spark, scratch):
    # deliberately damaged files, made up for the test
    with zipfile.ZipFile(f"{scratch}/good.zip", "w") as out:
        out.writestr("a.txt", "some text that is stored as it is\n" * 50)
    content = open(f"{scratch}/good.zip", "rb").read()
    damaged = {"cut": content[:-40], "flipped": content.replace(b"text", b"tExt", 1), "void": b"", "short": b"PK", "words": b"no archive " * 99}
    for name, data in damaged.items():
        with open(f"{scratch}/{name}.zip", "wb") as out:
            out.write(data)
    zipfile.ZipFile(f"{scratch}/empty.zip", "w").close()
    paths = {name: f"{scratch}/{name}.zip" for name in [*damaged, "good", "empty"]}
    directory = archive_files.archive_directory(spark, list(paths.values()))
    status = {r.path: r.readable for r in archive_files.archive_file_status(directory).collect()}
    assert status == {path: name in ("good", "empty") for name, path in paths.items()}
    assert archive_files.archive_file_lines(archive_files.archive_directory(spark, [paths["empty"]])).count() == 0
    with pytest.raises(Exception, match="Bad CRC"):
        archive_files.archive_file_lines(archive_files.archive_directory(spark, [paths["flipped"]])).collect()
