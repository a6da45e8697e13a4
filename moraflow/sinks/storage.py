"""Thin access to the cluster file system (Hadoop FileSystem) for listing and renaming."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Every file at any depth under ``path``: its path, bytes and modification time in milliseconds."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename ``source`` onto ``target``, replacing an existing file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs, jsrc = _fs(spark, source)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jtarget = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(jtarget.getParent())
    context.rename(jsrc, jtarget, options)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears at ``path`` at once, replacing an older one."""
    staged = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, jpath = _fs(spark, staged)
    stream = fs.create(jpath, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    replace(spark, staged, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
