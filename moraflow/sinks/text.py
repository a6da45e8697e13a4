"""The report text file: one value per line, UTF-8, CRLF after every line, no header."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.sinks import storage
from moraflow.sinks.snapshots import new_version

LINE_SEPARATOR = "\r\n"


def _single_part(spark, folder: str) -> str | None:
    parts = [name for name in storage.list_names(spark, folder) if name.startswith("part-")]
    if len(parts) > 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    return f"{folder}/{parts[0]}" if parts else None


def publish_file(spark, part: str | None, staging: str, target: str) -> None:
    """Rename the written part file onto ``target`` (replacing it), or publish an empty file."""
    if part is None:
        part = f"{staging}/empty"
        storage.create_empty(spark, part)
    storage.replace(spark, part, target)


def lines_of(df: DataFrame, column: str) -> DataFrame:
    """The report lines of ``column``: text, with a null value as an empty line."""
    return df.select(F.coalesce(F.col(column).cast("string"), F.lit("")).alias("value"))


def report_text_export(df: DataFrame, out_dir: str, file_name: str) -> str:
    """Write the first column of ``df`` as ``out_dir/file_name``, replacing an earlier file.

    The upstream plan runs in parallel; its rows are then shuffled into one task, which writes the
    single file (one file has one writer), and the file is renamed into place, so no data passes
    through the driver. A null value is an empty line; an empty result gives an empty file.
    Returns the file's path.
    """
    spark = df.sparkSession
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    (lines_of(df, df.columns[0]).repartition(1)
     .write.option("lineSep", LINE_SEPARATOR).option("maxRecordsPerFile", 0).text(f"{staging}/parts"))
    target = f"{out_dir}/{file_name}"
    publish_file(spark, _single_part(spark, f"{staging}/parts"), staging, target)
    storage.remove_own(spark, staging)
    return target


def report_text_export_by(df: DataFrame, key: str, names: list[tuple[str, str]], out_dir: str) -> str:
    """Write one report file per value of ``key``: ``out_dir/<key>=<value>/<name>`` for each
    ``(value, name)`` of ``names``, from the ``line`` column of ``df``.

    Rows are shuffled by ``key`` so each value's lines are in one task, which writes that value's
    single file; the files are then renamed into place. Values without rows get an empty file.
    """
    spark = df.sparkSession
    out_dir = out_dir.rstrip("/")
    staging = f"{out_dir}/_staging-{uuid.uuid4().hex}"
    (df.select(F.coalesce(F.col("line").cast("string"), F.lit("")).alias("value"),
               F.col(key).cast("string").alias(key))
     .repartition(key)
     .write.partitionBy(key).option("lineSep", LINE_SEPARATOR).option("maxRecordsPerFile", 0)
     .text(f"{staging}/parts"))
    for value, name in names:
        part = _single_part(spark, f"{staging}/parts/{key}={value}")
        publish_file(spark, part, f"{staging}", f"{out_dir}/{key}={value}/{name}")
    storage.remove_own(spark, staging)
    return out_dir


def ordered_text_export(df: DataFrame, column: str, order: list[str], base: str) -> str:
    """Write the report lines of ``column`` as part files that, read in name order, are sorted by ``order``; returns their folder.

    Each task writes one range of the order. A run writes a new version folder under ``base``; the newest one with ``_SUCCESS`` counts,
    so a reader sees the old files or the new ones, never a mixture.
    """
    target = f"{base.rstrip('/')}/version={new_version()}"
    lines_of(df.orderBy(*order), column).write.option("lineSep", LINE_SEPARATOR).text(target)
    return target


def read_report_lines(spark, path: str) -> DataFrame:
    """Read a report file back as ``(file_name, line)`` rows."""
    return (spark.read.option("lineSep", LINE_SEPARATOR).text(path)
            .select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
                    F.col("value").alias("line")))
