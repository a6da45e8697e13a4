"""Landed ZIP archives of any size: each member is read by a task of its own, straight from the file.

A ZIP file ends with a directory that tells where every member lies. One small task per archive reads the directory;
the members then spread over the cluster, and each task reads only its member's bytes. No archive is ever one row, so
neither Spark's limit of 2 GiB a value nor a task's memory bounds its size.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.sources.archives import BATCH_ROWS, LINE_SCHEMA, _file_members, _member_lines

#: members beyond this number share tasks
MAX_TASKS = 10_000
SMALL_FILE = 1 << 20

_DIRECTORY = "path string, run_date date, place int, base_name string, kept boolean"
_CHECKED = "path string, readable boolean"
# what broken content raises; a storage failure is none of these and lets Spark run the task again
_BROKEN = (zipfile.BadZipFile, zlib.error, EOFError, ValueError, NotImplementedError, RuntimeError)


def _open_file(path: str) -> pa.NativeFile | io.BytesIO:
    """The file, open for reading at any place. Small files are read at once: looking for a ZIP directory may seek to before
    their start, which storage files refuse."""
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path))
    file = store.open_input_file(name)
    if file.size() > SMALL_FILE:
        return file
    with file:
        return io.BytesIO(file.read())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _directory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("run_date", pa.date32()), ("place", pa.int32()), ("base_name", pa.string()), ("kept", pa.bool_())])
    for row in _rows(batches):
        with _open_file(row["path"]) as file:
            try:
                members = _file_members(zipfile.ZipFile(file))
            except _BROKEN:
                members = None
        found = [{"place": i, "base_name": base, "kept": not overwritten} for i, (_, base, overwritten) in enumerate(members or [])]
        yield pa.RecordBatch.from_pylist([row | m for m in found or [{"place": None, "base_name": None, "kept": members is not None}]], schema)


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("readable", pa.bool_())])
    for row in _rows(batches):
        readable = row["kept"]
        if row["place"] is not None:
            with _open_file(row["path"]) as file:
                try:
                    archive = zipfile.ZipFile(file)
                    with archive.open(_file_members(archive)[row["place"]][0]) as member:
                        while member.read(1 << 20):  # the checksum is compared at the end
                            pass
                    readable = True
                except _BROKEN:
                    readable = False
        yield pa.RecordBatch.from_pylist([{"path": row["path"], "readable": readable}], schema)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("path", pa.string()), ("run_date", pa.date32()), ("member", pa.string()), ("line_no", pa.int32()), ("line", pa.string())])
    for row in _rows(batches):
        with _open_file(row["path"]) as file:
            archive = zipfile.ZipFile(file)
            lines, first = [], 1
            for line in _member_lines(archive, _file_members(archive)[row["place"]][0]):
                lines.append(line)
                if len(lines) == BATCH_ROWS:
                    yield _line_batch(row, first, lines, schema)
                    lines, first = [], first + len(lines)
            yield _line_batch(row, first, lines, schema)


def _line_batch(row: dict, first: int, lines: list[str], schema: pa.Schema) -> pa.RecordBatch:
    n = len(lines)
    return pa.RecordBatch.from_pydict({"path": [row["path"]] * n, "run_date": [row["run_date"]] * n, "member": [row["base_name"]] * n,
                                       "line_no": range(first, first + n), "line": lines}, schema)


def archive_directory(spark: SparkSession, paths: list[str], run_date=None) -> DataFrame:
    """One row per file inside the archives at ``paths``, each in a partition of its own: ``path``, ``run_date``, its ``place``,
    ``base_name`` and whether it is ``kept`` (no later file of the archive has the same base name).

    An archive without files has one row with a null ``place``; there ``kept`` is false if its directory cannot be read.
    """
    files = spark.createDataFrame([(p, run_date) for p in paths], "path string, run_date date")
    members = files.repartitionByRange(max(1, min(len(paths), MAX_TASKS)), "path").mapInArrow(_directory, _DIRECTORY)
    return members.repartitionByRange(max(1, min(members.count(), MAX_TASKS)), "path", "place")


def archive_file_status(directory: DataFrame) -> DataFrame:
    """Whether each archive can be read completely, every file inside it included: ``path, readable``."""
    return directory.mapInArrow(_check, _CHECKED).groupBy("path").agg(F.bool_and("readable").alias("readable"))


def archive_file_lines(directory: DataFrame) -> DataFrame:
    """The lines of all kept files, as ``archives.archive_lines`` gives them. Fails on an archive that cannot be read."""
    return directory.mapInArrow(_kept_lines, LINE_SCHEMA)


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [r for r in batch.to_pylist() if r["place"] is not None and r["kept"]]
        yield from _lines([pa.RecordBatch.from_pylist(rows, batch.schema)])


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
