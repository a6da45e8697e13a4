"""Debt-feed ZIP archives, expanded on the executors.

Spark's readers do not open ZIP files, so each archive row (``path, run_date, content``) goes through
``mapInArrow``: the archive is opened from its bytes, verified, and its members are streamed line by
line into bounded Arrow batches. Parallelism is per archive; an archive never passes through the
driver. Folders inside an archive are flattened to base names and, when two members share a base
name, the later member wins and the earlier one yields nothing.

This module only uses the standard library and pyarrow, and is pickled by value, so executors run it
without importing the package.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
)

BATCH_ROWS = 8192

MEMBER_SCHEMA = StructType([
    StructField("path", StringType()), StructField("run_date", DateType()),
    StructField("readable", BooleanType()), StructField("member", StringType()),
    StructField("base_name", StringType()), StructField("bytes", LongType()),
    StructField("lines", LongType()), StructField("overwritten", BooleanType()),
])

STATUS_SCHEMA = StructType([
    StructField("path", StringType()), StructField("run_date", DateType()),
    StructField("readable", BooleanType()),
])

LINE_SCHEMA = StructType([
    StructField("path", StringType()), StructField("run_date", DateType()),
    StructField("member", StringType()), StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError,
                   NotImplementedError, RuntimeError)


def _open_verified(content: bytes) -> zipfile.ZipFile | None:
    """The archive, or None when it cannot be read completely (bad directory, data or CRC)."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if archive.testzip() is not None:
            return None
        return archive
    except _ARCHIVE_ERRORS:
        return None


def _file_members(archive: zipfile.ZipFile) -> list[tuple[zipfile.ZipInfo, str, bool]]:
    """File members in archive order as (info, base name, overwritten by a later member)."""
    files = [info for info in archive.infolist() if not info.is_dir()]
    last = {}
    for index, info in enumerate(files):
        last[info.filename.rsplit("/", 1)[-1]] = index
    return [(info, info.filename.rsplit("/", 1)[-1], last[info.filename.rsplit("/", 1)[-1]] != i)
            for i, info in enumerate(files)]


def _member_lines(archive: zipfile.ZipFile, info: zipfile.ZipInfo):
    """Lines of a member: split at CRLF or LF, terminator removed; trailing text is a line."""
    with archive.open(info) as handle:
        for raw in handle:
            if raw.endswith(b"\r\n"):
                raw = raw[:-2]
            elif raw.endswith(b"\n"):
                raw = raw[:-1]
            yield raw.decode("utf-8", errors="replace")


def _batch(cols: dict[str, list], arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(cols, schema=arrow_schema)


def _rows(batches):
    for batch in batches:
        data = batch.to_pydict()
        yield from zip(data["path"], data["run_date"], data["content"], strict=True)


def _inventory(batches):
    arrow_schema = pa.schema([("path", pa.string()), ("run_date", pa.date32()),
                              ("readable", pa.bool_()), ("member", pa.string()),
                              ("base_name", pa.string()), ("bytes", pa.int64()),
                              ("lines", pa.int64()), ("overwritten", pa.bool_())])
    cols = {name: [] for name in arrow_schema.names}
    for path, run_date, content in _rows(batches):
        archive = _open_verified(content)
        members = _file_members(archive) if archive is not None else [(None, None, None)]
        for info, base, overwritten in members:
            cols["path"].append(path)
            cols["run_date"].append(run_date)
            cols["readable"].append(archive is not None)
            cols["member"].append(info.filename if info else None)
            cols["base_name"].append(base)
            cols["bytes"].append(info.file_size if info else None)
            cols["lines"].append(sum(1 for _ in _member_lines(archive, info)) if info else None)
            cols["overwritten"].append(overwritten)
            if len(cols["path"]) >= BATCH_ROWS:
                yield _batch(cols, arrow_schema)
                cols = {name: [] for name in arrow_schema.names}
    yield _batch(cols, arrow_schema)


def _status(batches):
    arrow_schema = pa.schema([("path", pa.string()), ("run_date", pa.date32()), ("readable", pa.bool_())])
    cols = {name: [] for name in arrow_schema.names}
    for path, run_date, content in _rows(batches):
        cols["path"].append(path)
        cols["run_date"].append(run_date)
        cols["readable"].append(_open_verified(content) is not None)
    yield _batch(cols, arrow_schema)


def _lines(batches):
    arrow_schema = pa.schema([("path", pa.string()), ("run_date", pa.date32()),
                              ("member", pa.string()), ("line_no", pa.int32()),
                              ("line", pa.string())])
    cols = {name: [] for name in arrow_schema.names}
    for path, run_date, content in _rows(batches):
        archive = _open_verified(content)
        if archive is None:
            continue
        for info, base, overwritten in _file_members(archive):
            if overwritten:
                continue
            for number, line in enumerate(_member_lines(archive, info), start=1):
                cols["path"].append(path)
                cols["run_date"].append(run_date)
                cols["member"].append(base)
                cols["line_no"].append(number)
                cols["line"].append(line)
                if len(cols["path"]) >= BATCH_ROWS:
                    yield _batch(cols, arrow_schema)
                    cols = {name: [] for name in arrow_schema.names}
    yield _batch(cols, arrow_schema)


def zip_archives(archives: DataFrame) -> DataFrame:
    """Archive rows whose path ends in '.zip' (case-sensitive; partial uploads are skipped)."""
    return archives.filter(F.col("path").endswith(".zip")).select("path", "run_date", "content")


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per file member of each readable archive (``readable`` true), or one row with null
    member fields for an archive that cannot be read."""
    return zip_archives(archives).mapInArrow(_inventory, MEMBER_SCHEMA)


def archive_status(archives: DataFrame) -> DataFrame:
    """One row per '.zip' archive: ``path, run_date, readable`` (verified, nothing else decoded)."""
    return zip_archives(archives).mapInArrow(_status, STATUS_SCHEMA)


def archive_lines(archives: DataFrame) -> DataFrame:
    """One row per line of every kept member of every readable archive:
    ``path, run_date, member (base name), line_no (1-based), line``."""
    return zip_archives(archives).mapInArrow(_lines, LINE_SCHEMA)


def read_landed_archives(spark, landing: str | list[str], glob: str = "*.zip") -> DataFrame:
    """Archives as landed on storage (a folder or paths), in the shape of ``debt_archives``: the run date comes
    from the ``yyyy-MM-dd`` folder of the path."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(landing))
    return files.select(
        "path",
        F.to_date(F.regexp_extract("path", r"/(\d{4}-\d{2}-\d{2})/", 1)).alias("run_date"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        "length", "content")


cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))
