"""Reading the corpus tables and storing intermediate results that several steps use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.session import run_dir
from moraflow.sources.tables import table_path

#: a word of a plain text: a run of anything but ASCII white space
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the folder that all executors share and read it back, so that later steps
    neither recompute it nor depend on the executors that made it."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(doc_id: Column, fold: int, folds: int = 5) -> Column:
    """Whether a document belongs to one of ``folds`` parts that depend on its identifier alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
